"""Every job that has reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck
from tidewatch.plans import events, messaging, monitoring
from tidewatch.plans.oracles import reference_sql

JOBS = {
    "fluctuation_alerts": monitoring.fluctuation_alerts,
    "fluctuation_skip_first": monitoring.fluctuation_skip_first,
    "latest_reading_per_sensor": monitoring.latest_reading_per_sensor,
    "rising_alerts": monitoring.rising_alerts,
    "idle_counts": monitoring.idle_counts,
    "sensor_activity_sessions": monitoring.sensor_activity_sessions,
    "sensor_uptime_daily": monitoring.sensor_uptime_daily,
    "tumbling_window_stats": monitoring.tumbling_window_stats,
    "freezing_alarms": monitoring.freezing_alarms,
    "key_by_sensor": monitoring.key_by_sensor,
    "reading_validation": monitoring.reading_validation,
    "lateness_audit_1s": events.lateness_audit_1s,
    "lateness_audit_3500ms": events.lateness_audit_3500ms,
    "lateness_audit_60s": events.lateness_audit_60s,
    "lateness_summary_hourly": events.lateness_summary_hourly,
    "late_event_split": events.late_event_split,
    "lateness_by_sensor": events.lateness_by_sensor,
    "nested_description_filter": events.nested_description_filter,
    "nested_event_frequency_moments": events.nested_event_frequency_moments,
    "text_message_decode": messaging.text_message_decode,
    "tick_partition_routing": messaging.tick_partition_routing,
    "message_dedup": messaging.message_dedup,
    "offset_gap_audit": messaging.offset_gap_audit,
    "topic_partition_summary": messaging.topic_partition_summary,
    "freezing_incidents": monitoring.freezing_incidents,
    "clean_readings_table": monitoring.clean_readings_table,
    "window_late_corrections": monitoring.window_late_corrections,
    "unusual_readings": monitoring.unusual_readings,
    "sensor_hourly_series": monitoring.sensor_hourly_series,
    "sensor_schedule_report": monitoring.sensor_schedule_report,
}


def test_every_reference_query_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    got = JOBS[name](spark, tables_dir).collect()
    want = duck(tables_dir).execute(reference_sql()[name]).fetchall()
    assert_same_rows(got, want, name)
