"""Stream jobs equal their table forms across micro-batches, stops and restarts.

Inputs are the small tables landed as several files in arrival order; a job runs over
part of them, stops, and resumes from its checkpoint after more files arrive.
"""

from __future__ import annotations

import json
import math
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.landing import land
from tidewatch.operators import eventtime
from tidewatch.sources import messages, read_bus, read_table, stream_bus, stream_table
from tidewatch.streaming import jobs
from tidewatch.plans import messaging, streams


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    """Small batches spend their time on starting workers and committing state, once for each partition."""
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def plain_reading(value: bytes) -> tuple[str, float, int] | None:
    """``id, reading, timestamp`` of a JSON payload that can be published, else None."""
    try:
        doc = json.loads(value)
        stamp, reading = str(doc["timestamp"]), float(doc["reading"])
    except (ValueError, KeyError, TypeError):
        return None
    fits = isinstance(doc["id"], str) and re.fullmatch("-?[0-9]+", stamp) and math.isfinite(reading)
    return (doc["id"], reading, int(stamp)) if fits else None


def _dir():
    return tempfile.mkdtemp(prefix="tidewatch-stream-test-")


def _two_runs(spark, table_file, name, order, start_job, parts=5, per_trigger=1, landing=None):
    """Run a job over the first two files, stop, land the rest and resume."""
    d = _dir()
    land(table_file, f"{d}/land", parts, order, first=0, count=2, landing=landing)
    _run(start_job(stream_table(spark, f"{d}/land", name, max_files_per_trigger=per_trigger), d))
    land(table_file, f"{d}/land", parts, order, first=2, landing=landing)
    _run(start_job(stream_table(spark, f"{d}/land", name, max_files_per_trigger=per_trigger), d))
    return d


IN_ORDER, SWAPPED, REVERSED = [0, 1, 2, 3, 4], [1, 0, 3, 2, 4], [4, 3, 2, 1, 0]


def test_small_files_are_read_together(spark, sf0001):
    d = _dir()
    land(f"{sf0001}/sensor_readings.parquet", f"{d}/sensor_readings.parquet", 12, ["seq"])
    _run(jobs.to_files(streams._table_stream(spark, d, "sensor_readings"), f"{d}/out", f"{d}/ck"))
    batches = [name for name in os.listdir(f"{d}/ck/commits") if name.isdigit()]
    assert batches == ["0"] and spark.read.parquet(f"{d}/out").count() == spark.read.parquet(f"{d}/sensor_readings.parquet").count()


def test_resumable_ingest_has_no_gaps_or_repeats(spark, sf0001):
    table = f"{sf0001}/nested_events.parquet"
    d = _two_runs(spark, table, "nested_events", ["seq"], lambda s, d: jobs.ingest_events(s, f"{d}/out", f"{d}/ck"))
    got = spark.read.parquet(f"{d}/out")
    want = read_table(spark, sf0001, "nested_events").dropDuplicates(["seq"])
    assert got.count() == got.select("seq").distinct().count()
    assert_same_rows(got.select(*want.columns).collect(), want.collect(), "ingest")


def test_copies_are_known_however_late_and_state_follows_gaps(spark):
    """Made-up rows, each twice, read in a mixed order; every value that JSON or pandas could confuse comes through."""
    d, values = _dir(), [None, float("nan"), float("inf"), -0.0, 0.1, 3.4e38]
    numbers = [n for n in range(5000) if n != 2500]
    rows = [(n, f"ü\n\"{n}" if n % 3 else None, values[n % 6], None if n % 7 == 0 else 2**62 + n) for n in numbers]
    schema = "seq bigint, id string, reading float, timestamp bigint"
    mixed = [rows[(i * 1237) % len(rows)] for i in range(len(rows))]
    for i, part in enumerate([mixed[:3000], mixed[2000:], rows[::-1]]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{d}/land/part={i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{d}/land/*")
    _run(jobs.to_files(jobs.drop_arrival_copies(stream), f"{d}/out", f"{d}/ck"))
    assert_same_rows(spark.read.parquet(f"{d}/out").collect(), spark.createDataFrame(rows, schema).collect(), "first arrivals")
    state = spark.read.format("statestore").option("stateVarName", "seen").load(f"{d}/ck")
    ranges = state.selectExpr("length(user_map_value.ranges) / 16 AS n")
    assert ranges.agg(F.sum("n")).first()[0] == 5 + 1  # one for each run of 1024 numbers, and one more for the gap


def test_archive_hour_folders_exactly_once(spark, sf0001):
    table = f"{sf0001}/sensor_readings.parquet"
    d = _two_runs(spark, table, "sensor_readings", ["seq"], lambda s, d: jobs.archive_readings(s, f"{d}/out", f"{d}/ck"))
    got = spark.read.schema("seq bigint, id string, reading float, timestamp bigint, bucket string").parquet(f"{d}/out")
    assert got.count() == got.select("seq").distinct().count() == read_table(spark, sf0001, "sensor_readings").select("seq").distinct().count()
    hours = got.select("bucket", F.date_format(F.timestamp_millis("timestamp"), "yyyy-MM-dd--HH").alias("h"))
    assert hours.where(F.col("bucket") != F.col("h")).count() == 0
    files = got.select("bucket", F.input_file_name().alias("file")).distinct()
    assert files.count() <= jobs.FILES_PER_FOLDER * 5 * files.select("bucket").distinct().count()  # five batches


def test_archive_hides_files_of_an_uncommitted_batch(spark, sf0001):
    """A batch that failed after some tasks had written their files leaves them behind; readers must not see them."""
    d = _dir()
    land(f"{sf0001}/sensor_readings.parquet", f"{d}/land", 4, ["seq"], first=0, count=1)
    run = lambda fail: jobs.archive_readings(
        stream_table(spark, f"{d}/land", "sensor_readings").withColumn("reading", F.when(F.col("seq") != fail, F.col("reading")).otherwise(F.raise_error(F.lit("made-up crash")))),
        f"{d}/out", f"{d}/ck")
    _run(run(-1))
    committed = spark.read.parquet(f"{d}/out").count()
    land(f"{sf0001}/sensor_readings.parquet", f"{d}/land", 4, ["seq"], first=1)
    last = read_table(spark, sf0001, "sensor_readings").agg(F.max("seq")).first()[0]
    with pytest.raises(Exception, match="made-up crash"):
        run(last).awaitTermination()
    assert spark.read.parquet(f"{d}/out").count() == committed > 0
    _run(run(-1))
    got = spark.read.parquet(f"{d}/out")
    assert got.count() == got.select("seq").distinct().count() == 6000


def test_lateness_stream_equals_table_audit(spark, sf0001):
    table = f"{sf0001}/sensor_readings.parquet"
    d = _two_runs(spark, table, "sensor_readings", ["seq"], lambda s, d: jobs.lateness_flags(s, d, f"{d}/ck"))
    got = spark.read.parquet(f"{d}/flags").drop("batch")
    want = eventtime.lateness_audit(read_table(spark, sf0001, "sensor_readings"), 1000)
    assert_same_rows(got.select(*want.columns).collect(), want.collect(), "lateness")


def _event_time_run(spark, table_file, name, job, landing, batches_before_restart=2, **options):
    """Run ``job`` over files landed in the order ``landing``, with a restart, up to the end of the stream."""
    d = _dir()
    spark.createDataFrame([], "event_time timestamp").write.parquet(f"{d}/endings")

    def run():
        stream = stream_table(spark, f"{d}/land", name, max_files_per_trigger=1)
        _run(job(stream, f"{d}/out", f"{d}/ck", endings=f"{d}/endings", **options))

    land(table_file, f"{d}/land", 5, ["seq"], first=0, count=batches_before_restart, landing=landing)
    run()
    land(table_file, f"{d}/land", 5, ["seq"], first=batches_before_restart, landing=landing)
    run()
    jobs.end_stream(spark, f"{d}/endings")
    run()
    return spark.read.parquet(f"{d}/out").where("outcome = 'accepted'"), jobs.read_late_rows(spark, f"{d}/out")


def test_routed_ticks_stream_restarts(spark, sf0001):
    table = f"{sf0001}/bus_messages.parquet"
    d = _dir()

    def run():
        stream = stream_bus(spark, f"{d}/land", ["plant.ticks.text"], max_files_per_trigger=1)
        _run(jobs.route_ticks(stream, f"{d}/out", f"{d}/bus", f"{d}/ck"))

    land(table, f"{d}/land", 4, ["offset"], first=0, count=2)
    run()
    land(table, f"{d}/land", 4, ["offset"], first=2)
    run()
    got = spark.read.parquet(f"{d}/out").where("outcome = 'accepted'").select("partition", "offset", "value", "target_partition")
    want = messaging.tick_partition_routing(spark, sf0001)
    assert_same_rows(got.collect(), want.collect(), "routed ticks")
    sent = messages(read_bus(spark, f"{d}/bus/plant.ticks.routed"))
    by_partition = lambda df, p: df.select(F.col(p).alias("p"), F.col("value").cast("string").alias("value")).collect()
    assert_same_rows(by_partition(sent, "partition"), by_partition(want, "target_partition"), "published ticks")


def test_exactly_once_publish_requires_checkpoint(spark, sf0001):
    stream = stream_table(spark, f"{sf0001}/sensor_readings.parquet", "sensor_readings")
    with pytest.raises(ValueError):
        jobs.publish_readings_exactly_once(stream, f"{_dir()}/topic", None)


def test_filter_and_keyed_print_streams_restart(spark, sf0001):
    from tidewatch.operators import transforms

    table = f"{sf0001}/nested_events.parquet"
    events = read_table(spark, sf0001, "nested_events").dropDuplicates(["seq"])
    d = _two_runs(spark, table, "nested_events", ["seq"], lambda s, d: jobs.filter_nested_events(s, f"{d}/out", f"{d}/ck"))
    got = spark.read.parquet(f"{d}/out")
    assert got.count() == got.select("seq").distinct().count()
    assert {r.seq for r in got.collect()} == {r.seq for r in transforms.nested_description_filter(events).collect()}
    d = _two_runs(spark, table, "nested_events", ["seq"], lambda s, d: jobs.keyed_nested_events(s, f"{d}/out", f"{d}/ck"))
    got = spark.read.parquet(f"{d}/out")
    assert got.count() == got.select("seq").distinct().count() == events.count()


def test_watermarked_print_stream_keeps_late_rows(spark, sf0001):
    table = f"{sf0001}/sensor_readings.parquet"
    d = _two_runs(spark, table, "sensor_readings", ["seq"], lambda s, d: jobs.watermarked_readings(s, f"{d}/out", f"{d}/ck"))
    got = spark.read.parquet(f"{d}/out")
    assert got.count() == got.select("seq").distinct().count() == 6000


def test_exactly_once_publish_after_restart(spark, sf0001):
    table = f"{sf0001}/sensor_readings.parquet"
    d = _two_runs(
        spark, table, "sensor_readings", ["seq"],
        lambda s, d: jobs.publish_readings_exactly_once(s, f"{d}/bus", f"{d}/ck"),
    )
    got = jobs.read_published_readings(spark, f"{d}/bus")
    want = read_table(spark, sf0001, "sensor_readings").dropDuplicates(["seq"])
    assert messages(read_bus(spark, f"{d}/bus/plant.readings")).count() == 6000
    assert_same_rows(got.collect(), want.select("seq", "id", "reading", "timestamp").collect(), "published")
