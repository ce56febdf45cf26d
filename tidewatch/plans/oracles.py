"""Reference SQL (DuckDB dialect) stating what the jobs return, used to test them.

Each constant computes one job's result over views named after the tables. The queries are
deliberately direct - whole-key windows and recursion - and serve only as a check of the
Spark plans, which compute the same results without gathering a key in one task.
"""

from __future__ import annotations

FLUCTUATION_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, reading FROM sensor_readings WHERE reading IS NOT NULL),
p AS (SELECT seq, id, reading, lag(reading) OVER (PARTITION BY id ORDER BY seq) AS prev FROM d),
c AS (SELECT seq, id, reading AS temperature, abs(reading - coalesce(prev, 0::FLOAT))::FLOAT AS changes FROM p)
SELECT * FROM c WHERE changes > 10 AND NOT isnan(changes)
"""

FLUCTUATION_SKIP_FIRST_SQL = """
WITH d AS (SELECT DISTINCT seq, id, reading FROM sensor_readings WHERE reading IS NOT NULL),
p AS (SELECT seq, id, reading, lag(reading) OVER (PARTITION BY id ORDER BY seq) AS prev FROM d),
c AS (SELECT seq, id, reading AS temperature, abs(reading - prev)::FLOAT AS changes FROM p WHERE prev IS NOT NULL)
SELECT * FROM c WHERE changes > 10 AND NOT isnan(changes)
"""

LATEST_READING_PER_SENSOR_SQL = """
SELECT id, max(seq) AS seq, arg_max(reading, seq) AS reading, arg_max(timestamp, seq) AS timestamp
FROM sensor_readings WHERE reading IS NOT NULL GROUP BY id
"""

# Flags each row as a reset or a rise against the previous reading (NaN comparisons are
# false; NaN is recognised by its text, since a null filter on the column can lead DuckDB's
# optimizer to fold isnan() to false), then steps through each sensor's rows in (timestamp, seq) order carrying the
# pending deadline.
RISING_ALERTS_SQL = """
WITH RECURSIVE a AS (
  SELECT DISTINCT seq, id, reading, timestamp, reading::VARCHAR IN ('nan', '-nan') AS nan FROM sensor_readings
), d AS (
  SELECT * FROM a WHERE reading IS NOT NULL
), p AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp, seq) AS rn,
         coalesce(lag(reading) OVER (PARTITION BY id ORDER BY timestamp, seq), 0::FLOAT) AS prev,
         coalesce(lag(nan) OVER (PARTITION BY id ORDER BY timestamp, seq), false) AS prev_nan
  FROM d
), r AS (
  SELECT id, rn, timestamp,
         (NOT prev_nan AND prev = 0) OR (NOT nan AND NOT prev_nan AND reading < prev) AS is_reset,
         NOT (NOT prev_nan AND prev = 0) AND NOT nan AND NOT prev_nan AND reading > prev AS is_rise
  FROM p
), walk(id, rn, deadline, fired) AS (
  SELECT id, 0::BIGINT, NULL::BIGINT, NULL::BIGINT FROM r WHERE rn = 1
  UNION ALL
  SELECT w.id, r.rn,
    CASE WHEN r.is_reset THEN NULL
         WHEN r.is_rise AND (w.deadline IS NULL OR w.deadline < r.timestamp) THEN r.timestamp + 1000
         WHEN w.deadline < r.timestamp THEN NULL
         ELSE w.deadline END,
    CASE WHEN w.deadline < r.timestamp THEN w.deadline END
  FROM walk w JOIN r ON r.id = w.id AND r.rn = w.rn + 1
), last AS (
  SELECT id, max(rn) AS rn FROM r GROUP BY id
)
SELECT id, fired AS alert_ts, 'Temperature of sensor ' || id || ' monotonically increased for 1 second' AS message
FROM walk WHERE fired IS NOT NULL
UNION ALL
SELECT w.id, w.deadline, 'Temperature of sensor ' || w.id || ' monotonically increased for 1 second'
FROM walk w JOIN last l ON w.id = l.id AND w.rn = l.rn WHERE w.deadline IS NOT NULL
"""

SENSOR_ACTIVITY_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, reading, timestamp, reading::VARCHAR IN ('nan', '-nan') AS nan FROM sensor_readings),
p AS (SELECT *, lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp, seq) AS prev_ts FROM d),
s AS (SELECT *, sum(CASE WHEN prev_ts IS NULL OR timestamp - prev_ts > 60000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY timestamp, seq ROWS UNBOUNDED PRECEDING) AS session FROM p)
SELECT id, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS readings,
       min(CASE WHEN NOT nan THEN reading END) AS min_reading, max(CASE WHEN NOT nan THEN reading END) AS max_reading
FROM s GROUP BY id, session
"""

SENSOR_UPTIME_DAILY_SQL = """
WITH d AS (SELECT DISTINCT seq, id, timestamp FROM sensor_readings),
m AS (SELECT id, timestamp - (timestamp % 86400000 + 86400000) % 86400000 AS day_start,
             timestamp - (timestamp % 60000 + 60000) % 60000 AS minute, count(*) AS n
      FROM d GROUP BY ALL)
SELECT id, day_start, sum(n)::BIGINT AS readings, count(*) AS active_minutes, count(*) / 1440.0 AS uptime
FROM m GROUP BY id, day_start
"""

IDLE_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, timestamp FROM nested_events),
p AS (SELECT id, timestamp,
        row_number() OVER (PARTITION BY id ORDER BY timestamp, seq) AS num,
        lead(timestamp) OVER (PARTITION BY id ORDER BY timestamp, seq) AS nxt FROM d)
SELECT id, num, timestamp + 60000 AS fired_at FROM p WHERE nxt IS NULL OR nxt - timestamp > 60000
"""

TUMBLING_WINDOW_STATS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, reading, timestamp FROM sensor_readings
           WHERE reading IS NOT NULL AND NOT isnan(reading)),
w AS (SELECT *, timestamp - (((timestamp - 1000) % 10000) + 10000) % 10000 AS window_start FROM d)
SELECT id, window_start, window_start + 10000 AS window_end, count(*) AS n,
       min(reading) AS min_reading, max(reading) AS max_reading
FROM w GROUP BY id, window_start
"""

FREEZING_ALARMS_SQL = """
SELECT DISTINCT seq, id, 'Freezing Alarm for ' || id AS alarm
FROM sensor_readings WHERE reading < 32 AND NOT isnan(reading)
"""

KEY_BY_SENSOR_SQL = """
SELECT DISTINCT seq, id, reading, timestamp FROM sensor_readings
"""

READING_VALIDATION_SQL = """
SELECT DISTINCT seq, id,
  CASE WHEN reading IS NULL THEN 'null_reading'
       WHEN isnan(reading) THEN 'nan_reading'
       WHEN id LIKE ' %' OR id LIKE '% ' THEN 'padded_id'
       WHEN length(id) > 1 AND id LIKE '0%' THEN 'leading_zero_id'
       ELSE 'ok' END AS status
FROM sensor_readings
"""

LATENESS_AUDIT_1S_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark FROM d)
SELECT *, coalesce(timestamp <= watermark, false) AS is_late FROM w
"""

LATENESS_AUDIT_3500MS_SQL = """
WITH d AS (SELECT DISTINCT * FROM example_events),
w AS (SELECT *, greatest(coalesce(max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) - 3500 AS watermark FROM d)
SELECT *, timestamp <= watermark AS is_late FROM w
"""

LATENESS_AUDIT_60S_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM nested_events),
w AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS watermark FROM d)
SELECT *, coalesce(timestamp <= watermark, false) AS is_late FROM w
"""

LATENESS_SUMMARY_HOURLY_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark FROM d),
l AS (SELECT *, coalesce(timestamp <= watermark, false) AS is_late FROM w)
SELECT timestamp - timestamp % 3600000 AS hour_start, count(*) AS n_rows, count(*) FILTER (WHERE is_late) AS n_late,
       max(watermark - timestamp) FILTER (WHERE is_late) AS max_lateness_ms
FROM l GROUP BY 1
"""

LATENESS_BY_SENSOR_SQL = """
WITH d AS (SELECT DISTINCT * FROM sensor_readings),
w AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS watermark FROM d),
l AS (SELECT *, coalesce(timestamp <= watermark, false) AS is_late FROM w)
SELECT id, count(*) AS n_rows, count(*) FILTER (WHERE is_late) AS n_late,
       max(watermark - timestamp) FILTER (WHERE is_late) AS max_lateness_ms,
       count(*) FILTER (WHERE is_late) / count(*) AS late_share
FROM l GROUP BY id
"""

LATE_EVENT_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM nested_events),
w AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000 AS watermark FROM d)
SELECT * FROM w WHERE timestamp <= watermark
"""

NESTED_DESCRIPTION_FILTER_SQL = """
SELECT DISTINCT ON (seq) * FROM nested_events WHERE description.id > 0
"""

NESTED_EVENT_FREQUENCY_MOMENTS_SQL = """
WITH d AS (SELECT DISTINCT seq, id FROM nested_events), c AS (SELECT id, count(*) AS c FROM d GROUP BY id)
SELECT count(*) AS f0, sum(c)::BIGINT AS f1, sum(c * c)::BIGINT AS f2 FROM c
"""

TEXT_MESSAGE_DECODE_SQL = """
SELECT DISTINCT partition, "offset", decode(value) AS value FROM bus_messages WHERE topic = 'plant.ticks.text'
"""

TICK_PARTITION_ROUTING_SQL = """
WITH m AS (SELECT DISTINCT partition, "offset", decode(value) AS value FROM bus_messages WHERE topic = 'plant.ticks.text'),
n AS (SELECT *, TRY_CAST(value AS BIGINT) AS num FROM m WHERE regexp_full_match(value, '-?[0-9]+'))
SELECT partition, "offset", value, CASE num % 2 WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS target_partition
FROM n WHERE num IS NOT NULL
"""

MESSAGE_DEDUP_SQL = """
SELECT key, value, topic, partition, min("offset") AS "offset",
       arg_min(timestamp, "offset") AS timestamp, arg_min(timestampType, "offset") AS timestampType
FROM bus_messages GROUP BY topic, partition, key, value
"""

OFFSET_GAP_AUDIT_SQL = """
WITH o AS (SELECT DISTINCT topic, partition, "offset" FROM bus_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS nxt FROM o)
SELECT topic, partition, "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

TOPIC_PARTITION_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM bus_messages)
SELECT topic, partition, count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_values,
       sum(octet_length(value))::BIGINT AS value_bytes
FROM m GROUP BY topic, partition
"""

FREEZING_INCIDENTS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, reading, timestamp FROM sensor_readings
           WHERE reading IS NOT NULL AND reading::VARCHAR NOT IN ('nan', '-nan')),
n AS (SELECT *, reading < 32 AS cold, lead(timestamp) OVER w AS next_ts, row_number() OVER w AS k,
             row_number() OVER (PARTITION BY id, reading < 32 ORDER BY timestamp, seq) AS j
      FROM d WINDOW w AS (PARTITION BY id ORDER BY timestamp, seq))
SELECT id, arg_min(seq, k) AS start_seq, min(timestamp) AS start_ts,
       CASE WHEN bool_or(next_ts IS NULL) THEN NULL ELSE arg_max(next_ts, k) END AS end_ts,
       count(*) AS readings, min(reading) AS min_reading
FROM n WHERE cold GROUP BY id, k - j
"""

SENSOR_SCHEDULE_REPORT_SQL = """
WITH p AS (SELECT min(timestamp) AS a, max(timestamp) AS b FROM sensor_readings),
e AS (SELECT * FROM sensor_registry QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY entry_id DESC) = 1),
ids AS (SELECT id FROM sensor_readings UNION SELECT sensor_id FROM sensor_registry),
marks AS (SELECT id, timestamp AS t FROM sensor_readings UNION SELECT id, a FROM ids, p UNION SELECT id, b FROM ids, p),
s AS (SELECT id, t - lag(t, 1, t) OVER (PARTITION BY id ORDER BY t) AS length FROM marks),
n AS (SELECT id, count(DISTINCT seq) AS readings FROM sensor_readings GROUP BY id)
SELECT s.id, e.sensor_id IS NOT NULL AS registered, e.interval_ms, e.location, coalesce(any_value(n.readings), 0) AS readings,
       max(length) AS longest_silence_ms,
       CASE WHEN e.interval_ms >= 1 THEN count(*) FILTER (length > e.interval_ms) END AS silences,
       CASE WHEN e.interval_ms >= 1 THEN coalesce(sum(length - e.interval_ms) FILTER (length > e.interval_ms), 0) END AS overdue_ms
FROM s LEFT JOIN e ON e.sensor_id = s.id LEFT JOIN n ON n.id = s.id
GROUP BY s.id, e.sensor_id, e.interval_ms, e.location
"""

# NaN is recognised by its text, as above.
CLEAN_READINGS_TABLE_SQL = r"""
WITH d AS (SELECT DISTINCT seq, id, reading, timestamp FROM sensor_readings WHERE reading IS NOT NULL AND reading::VARCHAR NOT IN ('nan', '-nan')),
e AS (SELECT sensor_id, location FROM sensor_registry QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY entry_id DESC) = 1),
p AS (SELECT *, trim(id, ' ') AS t, ltrim(trim(id, ' '), '0') AS z FROM d),
q AS (SELECT *, CASE WHEN z <> '' THEN z WHEN t LIKE '0%' THEN '0' ELSE t END AS plain FROM p),
s AS (SELECT *, CASE WHEN id IN (SELECT sensor_id FROM e) THEN id WHEN plain IN (SELECT sensor_id FROM e) THEN plain ELSE id END AS found FROM q)
SELECT seq, id, found, e.sensor_id IS NOT NULL, reading, timestamp, location FROM s LEFT JOIN e ON found = e.sensor_id
"""

WINDOW_LATE_CORRECTIONS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, reading, timestamp FROM sensor_readings),
m AS (SELECT *, max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1000 AS mark FROM d),
w AS (SELECT *, timestamp - ((timestamp - 1000) % 10000 + 10000) % 10000 AS start FROM m
      WHERE reading IS NOT NULL AND reading::VARCHAR NOT IN ('nan', '-nan')),
f AS (SELECT *, coalesce(start + 9999 > mark, true) AS timely FROM w)
SELECT id, start, count(*) FILTER (timely), min(reading) FILTER (timely), max(reading) FILTER (timely), count(*), min(reading), max(reading)
FROM f GROUP BY id, start HAVING bool_or(NOT timely)
"""

UNUSUAL_READINGS_SQL = """
WITH d AS (SELECT DISTINCT seq, id, reading, timestamp, timestamp // 3600000 % 24 AS hour FROM sensor_readings
           WHERE reading IS NOT NULL AND reading::VARCHAR NOT IN ('nan', '-nan', 'inf', '-inf')),
u AS (SELECT id, hour, median(reading::DOUBLE) AS usual FROM d GROUP BY id, hour)
SELECT seq, id, timestamp, reading, usual, reading::DOUBLE - usual FROM d JOIN u USING (id, hour) WHERE abs(reading::DOUBLE - usual) > 10
"""

SENSOR_HOURLY_SERIES_SQL = """
WITH d AS (SELECT DISTINCT seq, id, reading, timestamp, timestamp - timestamp % 3600000 AS hour FROM sensor_readings
           WHERE reading IS NOT NULL AND reading::VARCHAR NOT IN ('nan', '-nan')),
c AS (SELECT DISTINCT hour AS tick FROM d),
h AS (SELECT id, hour, count(*) AS n, arg_max(reading, (timestamp, seq)) AS reading, max(timestamp) AS seen FROM d GROUP BY id, hour)
SELECT id, tick, CASE WHEN hour = tick THEN n ELSE 0 END, reading, seen FROM h JOIN c ON hour <= tick
QUALIFY row_number() OVER (PARTITION BY id, tick ORDER BY hour DESC) = 1
"""

_SQL = {
    "fluctuation_alerts": FLUCTUATION_ALERTS_SQL,
    "fluctuation_skip_first": FLUCTUATION_SKIP_FIRST_SQL,
    "latest_reading_per_sensor": LATEST_READING_PER_SENSOR_SQL,
    "rising_alerts": RISING_ALERTS_SQL,
    "idle_counts": IDLE_COUNTS_SQL,
    "sensor_activity_sessions": SENSOR_ACTIVITY_SESSIONS_SQL,
    "sensor_uptime_daily": SENSOR_UPTIME_DAILY_SQL,
    "tumbling_window_stats": TUMBLING_WINDOW_STATS_SQL,
    "freezing_alarms": FREEZING_ALARMS_SQL,
    "key_by_sensor": KEY_BY_SENSOR_SQL,
    "reading_validation": READING_VALIDATION_SQL,
    "lateness_audit_1s": LATENESS_AUDIT_1S_SQL,
    "lateness_audit_3500ms": LATENESS_AUDIT_3500MS_SQL,
    "lateness_audit_60s": LATENESS_AUDIT_60S_SQL,
    "lateness_summary_hourly": LATENESS_SUMMARY_HOURLY_SQL,
    "late_event_split": LATE_EVENT_SPLIT_SQL,
    "lateness_by_sensor": LATENESS_BY_SENSOR_SQL,
    "nested_description_filter": NESTED_DESCRIPTION_FILTER_SQL,
    "nested_event_frequency_moments": NESTED_EVENT_FREQUENCY_MOMENTS_SQL,
    "text_message_decode": TEXT_MESSAGE_DECODE_SQL,
    "tick_partition_routing": TICK_PARTITION_ROUTING_SQL,
    "message_dedup": MESSAGE_DEDUP_SQL,
    "offset_gap_audit": OFFSET_GAP_AUDIT_SQL,
    "topic_partition_summary": TOPIC_PARTITION_SUMMARY_SQL,
    "freezing_incidents": FREEZING_INCIDENTS_SQL,
    "clean_readings_table": CLEAN_READINGS_TABLE_SQL,
    "window_late_corrections": WINDOW_LATE_CORRECTIONS_SQL,
    "unusual_readings": UNUSUAL_READINGS_SQL,
    "sensor_hourly_series": SENSOR_HOURLY_SERIES_SQL,
    "sensor_schedule_report": SENSOR_SCHEDULE_REPORT_SQL,
}


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    return dict(_SQL)
