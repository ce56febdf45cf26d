"""Row-wise transforms of the event tables: filters, JSON export and keying."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nested_description_filter(events: DataFrame, min_exclusive: int = 0) -> DataFrame:
    """Keep nested events whose ``description.id`` is above ``min_exclusive``.

    A null description or description id fails the test and is dropped.
    """
    return events.where(F.col("description.id") > F.lit(min_exclusive))


def events_to_json(events: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """``seq`` and ``json``: one JSON document per event, nesting kept, null fields left out."""
    fields = fields or [c for c in events.columns if c != "seq"]
    return events.select("seq", F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}).alias("json"))


def key_by(df: DataFrame, key: str, distinct_on: str | None = None) -> DataFrame:
    """Bring rows with the same ``key`` into the same partition, leaving them unchanged.

    With ``distinct_on``, copies (rows repeating that column) are dropped in the same
    shuffle: the hash partitioning on ``key`` already clusters ``(key, distinct_on)``, so the
    de-duplication adds no exchange.
    """
    keyed = df.repartition(key)
    if distinct_on:
        keyed = keyed.dropDuplicates([key, distinct_on])
    return keyed
