"""Jobs over the ``documents`` and ``embeddings`` tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import toxicity
from tidewatch.llm.decontamination import find_leaks
from tidewatch.llm.language_model import score_texts, train
from tidewatch.llm.license_scan import scan_licenses
from tidewatch.llm.line_dedup import dedup_lines
from tidewatch.llm.near_duplicates import near_duplicates
from tidewatch.llm.packing import checksums, pack
from tidewatch.llm.quality_rules import rate_quality
from tidewatch.llm.substring_dedup import remove_repeats
from tidewatch.llm.token_files import read_token_files, write_token_files
from tidewatch.llm.vector_search import top_k
from tidewatch.session import new_job_dir
from tidewatch.sources import read_table


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and which items it comes from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, run: n + run["length"]).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def _fold(parts: int) -> Column:
    """A document's fold: the checksum of its id modulo ``parts``; fold 1 is held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document by a classifier trained on two of three label folds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"), learn=_fold(3) != 1)
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id",
        F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.col("toxic").alias("rejected"),
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that occurred earlier, and how many lines went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "removed_lines", "text")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others, in 1/1024 steps."""
    table = read_table(spark, tables_dir, "embeddings")
    steps = F.expr("transform(embedding, x -> floor(cast(x as double) * 1024))")
    finite = F.expr("forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))")
    vectors = table.where(finite).select("vec_id", steps.alias("vector"))
    found = top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)
    return found.select("query_id", "rank", "vec_id", "score")


def _tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return checksums(pack(docs, _tokenizer("byte_bpe_50k.json"), length=1024, end_token=0))


def token_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token files and report each as read back from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    folder = new_job_dir(spark, "token_dataset")
    write_token_files(docs, _tokenizer("word_bpe_49k.json"), folder, end_token=1)
    return read_token_files(spark, folder)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, from 75 % shared five-word shingles on."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document by a model trained on four of five folds."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5) == 1, F.lit(False))
    model = train(docs.where(~held_out))
    scored = score_texts(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"), "base_score", "score",
    )


def repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur more than once."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word statistics of every document, and whether it passes the fixed limits and is usual for its language and source."""
    return rate_quality(read_table(spark, tables_dir, "documents"))


def license_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence texts and notices in every document, with their place and coverage."""
    return scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses")
