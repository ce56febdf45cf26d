"""Batch and stream readers for the sensor and event tables.

Every table is read with its fixed schema, so a scan prunes to the columns a job uses and
pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def distinct_by(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows received twice: rows equal in ``keys`` are copies, so one of them is kept.

    This hash-shuffles on the keys; apply filters before it so that fewer rows move.
    """
    return df.dropDuplicates(list(keys))


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files (or one file) of table ``name`` as a stream.

    A micro-batch takes files up to one of the limits, their number or their size together.

    A single file is addressed through a one-file glob, since a file stream source lists
    folders. Files are taken oldest first, so a landing folder filled in arrival order
    replays in that order.
    """
    if path.endswith(".parquet"):
        path = path[:-1] + "[t]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(path)
