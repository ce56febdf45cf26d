"""Sensor monitoring jobs over the ``sensor_readings`` and ``nested_events`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import sensor_reading_line
from tidewatch.operators import eventtime, monitors, reports, transforms
from tidewatch.session import new_job_dir
from tidewatch.sinks import echo, read_output, write_split, write_table
from tidewatch.sources import distinct_by, read_table


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_readings")


def fluctuation_alerts(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Sensors whose reading jumped by more than ``threshold`` from the previous one."""
    return monitors.fluctuation_alerts(_readings(spark, tables_dir), threshold)


def fluctuation_skip_first(spark: SparkSession, tables_dir: str, threshold: float = 10.0) -> DataFrame:
    """Fluctuation alerts where each sensor's first reading only primes the monitor."""
    return monitors.fluctuation_alerts(_readings(spark, tables_dir), threshold, skip_first=True)


def latest_reading_per_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's last received reading: the fluctuation monitor's final state."""
    return monitors.latest_readings(_readings(spark, tables_dir))


def rising_alerts(spark: SparkSession, tables_dir: str, duration_ms: int = 1000) -> DataFrame:
    """Sensors whose reading rose and did not fall again within ``duration_ms``."""
    return monitors.rising_alerts(_readings(spark, tables_dir), duration_ms)


def idle_counts(spark: SparkSession, tables_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Lifetime event counts per source, reported when the source goes quiet."""
    return monitors.idle_counts(read_table(spark, tables_dir, "nested_events"), gap_ms)


def sensor_activity_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 60_000) -> DataFrame:
    """Per-sensor sessions of activity split at ``gap_ms`` of quiet: span, size and range."""
    return monitors.activity_sessions(_readings(spark, tables_dir), gap_ms)


def sensor_uptime_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, active minutes and uptime share of the day."""
    readings = distinct_by(_readings(spark, tables_dir).select("seq", "id", "timestamp"), "seq")
    return monitors.daily_uptime(readings)


def tumbling_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, minimum and maximum per sensor in 10 s windows offset by 1 s."""
    return eventtime.tumbling_window_stats(_readings(spark, tables_dir), 10_000, 1_000)


def freezing_alarms(spark: SparkSession, tables_dir: str, limit: float = 32.0) -> DataFrame:
    """Pass every reading to the main table and alarms below ``limit`` to a side table.

    Returns the side table ``freezing-alarms``.
    """
    out = new_job_dir(spark, "freezing_alarms")
    readings = distinct_by(_readings(spark, tables_dir), "seq")
    main = write_table(readings, f"{out}/readings")
    alarms = monitors.freezing_alarms(spark.read.parquet(main), limit)
    side = write_table(alarms, f"{out}/freezing-alarms")
    return spark.read.parquet(side)


def key_by_sensor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings (copies once) with all rows of a sensor in the same partition."""
    return transforms.key_by(_readings(spark, tables_dir), "id", distinct_on="seq")


def reading_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify readings; usable ones pass on, the rest go to the quarantine.

    Returns ``seq, id, status`` for every distinct reading.
    """
    out = new_job_dir(spark, "reading_validation")
    readings = distinct_by(_readings(spark, tables_dir), "seq")
    status = monitors.reading_status(readings)
    checked = readings.withColumn("status", status)
    accepted, quarantine = write_split(checked, F.col("status") == "ok", f"{out}/readings")
    schema = checked.schema
    result = read_output(spark, accepted, schema).unionByName(read_output(spark, quarantine, schema))
    return result.select("seq", "id", "status")


def console_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Print every reading as ``SensorReading(id,reading,timestamp)``; returns the lines."""
    out = new_job_dir(spark, "console_lines")
    readings = distinct_by(_readings(spark, tables_dir), "seq")
    lines = echo(readings.select("seq", sensor_reading_line().alias("line")), "line")
    return spark.read.parquet(write_table(lines, f"{out}/lines"))


def freezing_incidents(spark: SparkSession, tables_dir: str, limit: float = 32.0) -> DataFrame:
    """When each sensor fell below ``limit``, when it recovered and how cold it got."""
    return monitors.freezing_incidents(_readings(spark, tables_dir), limit)


def sensor_schedule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each sensor was silent and overdue by its registered reporting interval."""
    return monitors.schedule_report(_readings(spark, tables_dir), read_table(spark, tables_dir, "sensor_registry"))


def clean_readings_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings with the registered sensor they belong to and its location; null and NaN readings are quarantined."""
    out = new_job_dir(spark, "clean_readings_table")
    readings = distinct_by(_readings(spark, tables_dir), "seq")
    usable = F.col("reading").isNotNull() & ~F.isnan("reading")
    accepted, _ = write_split(readings, usable, f"{out}/readings")
    traced = reports.trace_sensors(read_output(spark, accepted, readings.schema), read_table(spark, tables_dir, "sensor_registry"))
    columns = ["seq", "id", "sensor_id", "registered", "reading", "timestamp", "location"]
    return spark.read.parquet(write_table(traced.select(columns), f"{out}/clean"))


def window_late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-second windows that late readings touch, as first published and as they should be."""
    return reports.late_corrections(_readings(spark, tables_dir))


def unusual_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than 10 from what the sensor usually shows at that hour of the day."""
    return reports.unusual_readings(distinct_by(_readings(spark, tables_dir), "seq"))


def sensor_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All sensors on one hourly clock, each hour with the sensor's last known reading."""
    return reports.hourly_series(distinct_by(_readings(spark, tables_dir), "seq"))
