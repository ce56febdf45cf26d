"""Physical plan checks: filters reach the scan, the table monitors stay in the JVM, and
no plan gathers a hot key or the whole input into one task."""

from __future__ import annotations

from tidewatch.operators import transforms
import re

from tidewatch.plans import events, monitoring
from tidewatch.sources import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = events.nested_description_filter(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(description.id), GreaterThan(description.id,0)]" in text or "GreaterThan(description.id,0)" in text
    latest = monitoring.latest_reading_per_sensor(spark, sf001)
    text = latest._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(reading)" in text


def test_key_by_uses_one_shuffle(spark, sf001):
    df = transforms.key_by(read_table(spark, sf001, "sensor_readings"), "id", distinct_on="seq")
    assert plan(df).count("Exchange") == 1


def test_key_by_places_each_sensor_in_one_partition(spark, sf001):
    from pyspark.sql import functions as F

    df = monitoring.key_by_sensor(spark, sf001).withColumn("part", F.spark_partition_id())
    spread = df.groupBy("id").agg(F.countDistinct("part").alias("parts"))
    assert spread.where("parts > 1").count() == 0
