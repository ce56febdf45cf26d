"""Payloads that are nearly right are set aside, and published messages read back in full."""

from __future__ import annotations

import pyarrow as pa
from tidewatch.session import new_job_dir
from tidewatch.sources import messages
from tidewatch.streaming import jobs


def test_archive_keeps_rows_in_any_order(spark):
    """Four files with interleaved arrival numbers and copies, one per batch."""
    folder = new_job_dir(spark, "disorder-test")
    rows = spark.range(6_000).selectExpr("id * 100 as seq", "cast(id % 7 as string) as id", "if(id % 50 = 0, float('NaN'), float(id)) as reading", "1772400000000 + id as timestamp")
    for part in range(4):
        piece = rows.where(f"seq div 100 % 4 = {part}")
        piece.union(piece.limit(20)).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = lambda: spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
    for name, job in (("archive", jobs.archive_readings), ("printed", jobs.watermarked_readings)):
        job(stream(), f"{folder}/{name}", f"{folder}/{name}-checkpoint").awaitTermination()
        assert spark.read.parquet(f"{folder}/{name}").select("seq").distinct().count() == 6_000
        assert spark.read.parquet(f"{folder}/{name}").count() == 6_000
    assert spark.read.parquet(f"{folder}/printed").where("line like '%,NaN,%'").count() == 120
