"""Connected components of a graph of links, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.session import new_job_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both bigint): its smallest reachable node.

    Each round hangs larger neighbours, then smaller ones, on the smallest neighbour, which
    turns every component into a star in a few rounds. A round's links are written to the shared work
    folder, so lineage stays short and a lost executor costs one round at most.
    """
    spark, folder = links.sparkSession, new_job_dir(links.sparkSession, "components")
    edges, before, number = links.where("a <> b").selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct(), None, 0
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        smaller.union(lowest.select("a", F.col("m").alias("b"))).distinct().write.parquet(f"{folder}/{number}")
        edges = spark.read.parquet(f"{folder}/{number}")
        after = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if after == before:
            break
        before, number = after, number + 1
    return edges.union(edges.select("b", "b").distinct()).toDF("node", "component")
