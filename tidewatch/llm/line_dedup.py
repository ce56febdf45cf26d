"""Delete runs of lines that already occurred earlier in the corpus, by winnowing line hashes.

A run counts once it has ``min_lines`` lines or ``min_words`` words. Every window of ``min_lines``
lines, and every shorter one with enough words, elects its smallest line hash (the first of equal ones). An
elected line is a fingerprint, selected once however many windows elect it. Equal windows elect equal lines at
the same place, so a fingerprint whose hash was selected at no other position lies in no repeated run and is never
looked at again. Positions that share a hash are joined, and the match is extended to both sides of the
fingerprint through the windows that elected it; overlapping ones make up the longest common run. Of each
repeated run the first occurrence stays.

Everything is DataFrame operations: no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LINES = 3
#: A passage of so many words counts on however few lines it stands.
MIN_WORDS = 50


def _windows(length: int, min_lines: int, min_words: int) -> str:
    """SQL for the windows of ``length`` of the ``lines``. Those made of long lines alone are left out, as each
    of these lines is a window itself."""
    part = f"slice(lines, k + 1, {length})"
    wanted = [f"aggregate({part}, 0, (n, x) -> n + x.words) >= {min_words}"] if length < min_lines else []
    wanted += [f"exists({part}, x -> x.words < {min_words})"] if length > 1 else []
    starts = f"if(size(lines) >= {length}, sequence(0, size(lines) - {length}), array())"
    # Two differently seeded hashes: equal pairs mean equal lines at any corpus size.
    return f"""
        transform(filter({starts}, k -> {" and ".join(wanted) or "true"}), k -> struct(
            array_min(transform({part}, x -> struct(x.h as h, x.i as i))) as elected,
            lines[k].i as first, lines[k + {length} - 1].i as last,
            xxhash64(transform({part}, x -> x.h)) as w1,
            xxhash64(1, transform({part}, x -> x.h)) as w2))"""


def repeated_runs(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Line ranges to delete: ``_id, _key`` (see :func:`dedup_lines`) and ``runs``, an array of
    ``first, last`` line numbers (from 0), one for each repeated window."""
    line = F.expr(r"""
        filter(transform(split(text, '\n', -1), (x, i) -> struct(
            i as i, xxhash64(trim(x)) as h, trim(x) = '' as blank, regexp_count(x, '[^\\s]+') as words)), x -> not x.blank)""")
    rows = docs.select("_id", "_key", line.alias("lines"))
    window = F.expr(f"concat({', '.join(_windows(n, min_lines, min_words) for n in range(1, min_lines + 1))})")
    windows = rows.select("_id", "_key", F.explode(window).alias("w")).select("_id", "_key", "w.*")
    place = F.struct("_id", "_key", "first", "last")
    # A hash selected at two positions has a smallest and a largest one (as numbers, these need no sorting).
    position = F.xxhash64("_id", "_key", "elected.i")
    selected = windows.groupBy(F.col("elected.h").alias("h")).agg(F.min(position).alias("low"), F.max(position).alias("high"))
    shared = selected.where("low < high").select("h")
    matched = windows.withColumn("h", F.col("elected.h")).join(shared, "h").select("_id", "_key", "first", "last", "w1", "w2")
    original = matched.groupBy("w1", "w2").agg(F.min(place).alias("original"), F.max(place).alias("latest"))
    later = matched.join(original.where("original < latest").drop("latest"), ["w1", "w2"]).where(place > F.col("original"))
    return later.groupBy("_id", "_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))


def dedup_lines(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every later repetition of consecutive lines deleted that are ``min_lines`` or more, or
    have ``min_words`` or more words (split at white space).

    Adds ``removed_lines`` (replacing a column of that name); the other columns are unchanged but for
    ``text``. Lines end at ``\\n`` and are compared without blanks at their ends. Blank lines do not
    count towards a run and go with the run around them. Earlier means a smaller ``doc_id`` (null
    first), then an earlier line; runs repeated within a document count. Texts are judged as they
    came in, not on what is left.

    Null and empty texts stay. A text that loses all its lines becomes empty. Rows equal in both
    ``doc_id`` and ``text`` count as one document and get the same result.
    """
    least = F.lit(-(1 << 63)).cast("bigint")
    docs = docs.drop("removed_lines")
    # The input row travels as one value, so that its columns can have any name.
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col("doc_id").cast("bigint"), least).alias("_id"), F.xxhash64("text").alias("_key"))
    runs = repeated_runs(rows.select("_id", "_key", "row.text"), min_lines, min_words)
    gone = F.expr("array_distinct(flatten(transform(runs, r -> sequence(r.first, r.last))))")
    found = rows.join(runs.select("_id", "_key", gone.alias("gone")), ["_id", "_key"], "left")
    lines = F.split("row.text", "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(F.col("lines"), i)), "\n")
    )
    removed = F.greatest(F.coalesce(F.size("gone"), F.lit(0)).cast("bigint"), F.lit(0))
    out = found.withColumn("lines", F.when(F.col("gone").isNotNull(), lines))
    columns = [text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns]
    return out.select(*columns, removed.alias("removed_lines"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents without repeated runs of lines; those left with no text go."""
    clean = dedup_lines(docs)
    emptied = (F.col("removed_lines") > 0) & (F.trim("text") == "")
    columns = [F.length("text").cast(dict(docs.dtypes)[c]).alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns]
    return clean.where(~F.coalesce(emptied, F.lit(False))).select(columns)
