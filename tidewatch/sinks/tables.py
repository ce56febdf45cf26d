"""Output tables.

A job that keeps good rows and sets bad rows aside writes both in a single pass: the rows
go to one Parquet table partitioned by ``outcome``, whose ``outcome=accepted`` folder is the
output table and whose other folders are the quarantine. The input is therefore read and
transformed once, however many outputs it feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet to a new ``path``; an existing path is an error, never replaced."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_split(df: DataFrame, accepted: Column, path: str, drop: list[str] | None = None) -> tuple[str, str]:
    """Write ``df`` once, split by ``accepted`` into an output table and a quarantine.

    ``drop`` names columns used only to decide the split. ``path`` must not exist yet.
    Returns the paths of the output table and of the quarantine.
    """
    from pyspark.sql import functions as F

    outcome = F.when(F.coalesce(accepted, F.lit(False)), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))
    df.withColumn("outcome", outcome).drop(*(drop or [])).write.mode("errorifexists").partitionBy("outcome").parquet(path)
    return f"{path}/outcome={ACCEPTED}", f"{path}/outcome={QUARANTINED}"


def read_output(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an output table; a table that received no rows reads as empty with ``schema``."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
