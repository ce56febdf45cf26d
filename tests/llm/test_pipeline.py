"""The corpus pipeline keeps clean documents and drops or cuts planted ones."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.dtypes == docs.dtypes, name
        after = {r.doc_id for r in kept.select("doc_id").collect()}
        assert after < before or name == "line_dedup", name
        assert len(after) > 0.6 * len(before), name


def test_run(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.where("length < 1 or offset + length > 1024").count() == 0 < pieces.count()
