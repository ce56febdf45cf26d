"""Quality rules: fixed limits on a text's words, then outliers among texts of its language and source.

Text statistics differ between languages and sources, so no fixed limits suit them all. Each group's usual statistics are
estimated by the minimum covariance determinant: of all sets of three quarters of the group's texts, the one whose
statistics have the smallest covariance determinant. Junk texts can't distort an estimate that leaves them out. Texts far from
it by Mahalanobis distance are rejected.

Everything is written in DataFrame functions. A group's estimate is a few sums, combined before rows move, so a group
may hold any share of all texts.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.session import new_job_dir

BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words

#: Texts that a group needs for an estimate of its own; smaller groups of a language are taken together.
MIN_GROUP = 100

#: Concentration steps from each start; the determinant falls with each and soon settles.
STEPS = 4

#: Statistics of the vector, each with a difference that is too small to matter.
FEATURES = {"length": 0.05, "symbols": 0.02, "repeats": 0.05, "duplicates": 0.05, "capitals": 0.03, "variety": 0.03}

#: Rejected are texts beyond twelve deviations: statistics of good texts have longer tails than normal ones.
CUTOFF = 12.0**2

#: Median squared distance of six independent normal statistics.
MEDIAN = 5.348


def _total(values: str) -> str:
    return f"aggregate({values}, 0L, (n, x) -> n + x)"


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (``text`` and others) without the text, but with counts of its words, symbols and repetitions.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (with a word), ``n_dup_lines`` (equal
    to an earlier line), ``n_repeat_words`` (words in runs of three that the text holds twice or more), ``n_capitals`` and
    ``n_distinct`` (different words). A null text has none of them.
    """
    text = F.coalesce("text", F.lit(""))
    kept = [c for c in docs.columns if c != "text"]
    length = lambda column: F.length(column).cast("bigint")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, BLANKS, "") != "")
    d = docs.select(
        *kept,
        F.filter(F.split(text, f"[{BLANKS}]+"), lambda w: w != "").alias("words"),
        lines.alias("lines"),
        length(F.translate(text, BLANKS, "")).alias("word_chars"),
        (length(text) - length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        length(F.regexp_replace(text, r"\P{Lu}+", "")).alias("n_capitals"),
    )
    d = d.select(
        "*",
        F.expr("filter(transform(words, (w, i) -> if(i + 2 < size(words), xxhash64(w, words[i + 1], words[i + 2]), NULL)), x -> x IS NOT NULL)").alias("runs"),
    )
    # Only texts that repeat a run need its places: those of equal runs stand together once sorted.
    d = d.withColumn("sorted", F.expr("if(size(array_distinct(runs)) < size(runs), sort_array(transform(runs, (run, i) -> struct(run, i AS place))), array())"))
    d = d.withColumn(
        "places",
        F.expr("sort_array(transform(filter(sorted, (x, i) -> x.run = get(sorted, i - 1).run OR x.run = get(sorted, i + 1).run), x -> x.place))"),
    )
    return d.select(
        *kept,
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.expr(_total("transform(places, (p, i) -> least(3, coalesce(get(places, i + 1) - p, 3)))")).alias("n_repeat_words"),
        "n_capitals",
        F.size(F.array_distinct("words")).cast("bigint").alias("n_distinct"),
    )


def _features() -> list[Column]:
    """The statistics of :data:`FEATURES`: shares, and logarithms of what grows by factors."""
    chars, words = F.greatest("word_chars", F.lit(1)), F.greatest("n_words", F.lit(1))
    return [
        F.log(chars / words),
        F.log1p(F.col("n_symbols") / chars),
        F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        F.log1p(F.col("n_capitals") / chars),
        # Longer texts repeat more words; the ratio of logarithms hardly depends on the length.
        F.log1p("n_distinct") / F.log1p(words),
    ]


def _lower(i: int, j: int) -> str:
    return f"l{i}{j}"


def _cholesky(size: int) -> list[str]:
    """SQL for the lower triangular factor of the matrix in columns ``c00, c10, c11, ...``, entry by entry."""
    steps = []
    for i in range(size):
        for j in range(i + 1):
            rest = "".join(f" - {_lower(i, k)} * {_lower(j, k)}" for k in range(j))
            value = f"sqrt(c{i}{j}{rest})" if i == j else f"(c{i}{j}{rest}) / {_lower(j, j)}"
            steps.append(f"{value} AS {_lower(i, j)}")
    return steps


def _estimate(points: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Mean and factored covariance of ``z0, z1, ...`` for each key, and the logarithm of the determinant.

    A tenth of the unit matrix is mixed in, so that statistics which are equal in nearly all texts don't make it singular.
    """
    means = [F.avg(f"z{i}").alias(f"m{i}") for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    sums = points.groupBy(keys).agg(*means, *[F.avg(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"p{i}{j}") for i, j in pairs])
    covariance = [f"0.9 * (p{i}{j} - m{i} * m{j}) + {0.1 if i == j else 0.0} AS c{i}{j}" for i, j in pairs]
    found = sums.selectExpr("*", *covariance)
    for step in _cholesky(size):
        found = found.selectExpr("*", step)
    logdet = reduce(add, [F.log(_lower(i, i)) for i in range(size)])
    return found.select(*keys, *[f"m{i}" for i in range(size)], *[_lower(i, j) for i, j in pairs], logdet.alias("logdet"))


def _distances(points: DataFrame, estimates: DataFrame, keys: list[str], size: int) -> DataFrame:
    """``points`` with ``distance``, the squared Mahalanobis distance from each estimate of their group."""
    d = points.join(estimates, keys)
    for i in range(size):
        rest = "".join(f" - {_lower(i, k)} * y{k}" for k in range(i))
        d = d.selectExpr("*", f"(z{i} - m{i}{rest}) / {_lower(i, i)} AS y{i}")
    distance = reduce(add, [F.col(f"y{i}") * F.col(f"y{i}") for i in range(size)])
    return d.select(*points.columns, *[c for c in estimates.columns if c == "start"], distance.alias("distance"))


def _written(table: DataFrame, path: str) -> DataFrame:
    """``table`` by way of a file: Spark knows its size then, and sends a small one to all tasks instead of moving groups."""
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _closest(points: DataFrame, keys: list[str], path: str) -> DataFrame:
    """Three quarters of each key's points: those of the smallest ``distance``."""
    limits = points.groupBy(keys).agg(F.percentile_approx("distance", 0.75, 10_000).alias("limit"))
    return points.join(_written(limits, path), keys).where("distance <= limit")


def rate_quality(docs: DataFrame) -> DataFrame:
    """Statistics of every text and whether it is worth keeping.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. Adds to ``doc_id`` the counts of
    :func:`text_statistics`, ``base_failed`` (fewer than :data:`MIN_WORDS` words, or more than half of them in repeated
    runs), ``distance`` from the usual texts of the group (null if ``base_failed`` or without an estimate) and ``kept``.

    Every row is judged by itself: repeated rows get the same result, and null or empty texts fail. A null language or
    source is a value like any other. Texts of groups below :data:`MIN_GROUP` are judged with the other small groups of
    their language, and where these are too few as well, by the fixed limits alone.
    """
    spark, folder, size = docs.sparkSession, new_job_dir(docs.sparkSession, "quality_rules"), len(FEATURES)
    counted = text_statistics(docs.select("doc_id", "text", "lang", "source"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counted = counted.withColumn("base_failed", failed).withColumn("row_key", F.monotonically_increasing_id())
    counted.select("*", *[f.alias(f"x{i}") for i, f in enumerate(_features())]).write.parquet(f"{folder}/statistics")
    rows = spark.read.parquet(f"{folder}/statistics")

    # A group is known by its language and source; small ones have no source of their own.
    name = lambda column: F.coalesce(F.concat(F.lit("="), column), F.lit("null"))
    rows = rows.withColumns({"language": name("lang"), "origin": name("source")})
    counts = rows.where("NOT base_failed").groupBy("language", "origin").agg(F.count(F.lit(1)).alias("texts"))
    large = _written(counts.where(F.col("texts") >= MIN_GROUP).select("language", "origin", F.col("origin").alias("group")), f"{folder}/groups")
    rows = rows.join(large, ["language", "origin"], "left").withColumn("group", F.coalesce("group", F.lit("small")))
    usual = rows.where("NOT base_failed")

    # Centre and scale by medians, so that a difference of 1 means the same in every statistic.
    keys = ["language", "group"]
    middle = [F.percentile_approx(f"x{i}", 0.5, 10_000).alias(f"mid{i}") for i in range(size)]
    centres = usual.groupBy(keys).agg(F.count(F.lit(1)).alias("texts"), *middle).where(F.col("texts") >= MIN_GROUP).drop("texts")
    centres = _written(centres, f"{folder}/centres")
    centred = usual.join(centres, keys)
    spread = [F.percentile_approx(F.abs(F.col(f"x{i}") - F.col(f"mid{i}")), 0.5, 10_000).alias(f"mad{i}") for i in range(size)]
    scales = centres.join(centred.groupBy(keys).agg(*spread), keys)
    scales = _written(scales, f"{folder}/scales")
    scaled = [
        ((F.col(f"x{i}") - F.col(f"mid{i}")) / F.greatest(1.4826 * F.col(f"mad{i}"), F.lit(least))).alias(f"z{i}")
        for i, least in enumerate(FEATURES.values())
    ]
    points = _written(usual.join(scales, keys).select("row_key", *keys, *scaled), f"{folder}/points")

    # Three starts: the texts closest to the medians by the sum, the squares and the largest of their differences.
    sizes, searched = [F.abs(f"z{i}") for i in range(size)], [*keys, "start"]
    starts = F.array(reduce(add, sizes), reduce(add, [x * x for x in sizes]), F.greatest(*sizes))
    near = points.select("*", F.posexplode(starts).alias("start", "distance"))
    for step in range(STEPS + 1):
        closest = _closest(near, searched, f"{folder}/limits_{step}")
        estimates = _written(_estimate(closest, searched, size), f"{folder}/estimates_{step}")
        near = _distances(points, estimates, keys, size)
    best = estimates.groupBy(keys).agg(F.min_by(F.struct(*[c for c in estimates.columns if c not in searched]), "logdet").alias("e"))
    judged = _distances(points, _written(best.select(*keys, "e.*"), f"{folder}/best"), keys, size)
    # The chosen texts lie closer together than all usual ones do: scale distances to the median of normal statistics.
    factors = judged.groupBy(keys).agg(F.greatest(F.percentile_approx("distance", 0.5, 10_000) / MEDIAN, F.lit(1.0)).alias("factor"))
    distances = judged.join(_written(factors, f"{folder}/factors"), keys).select("row_key", (F.col("distance") / F.col("factor")).alias("distance"))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)
    out = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return rows.join(distances, "row_key", "left").select(*out, kept.alias("kept"), "distance")
