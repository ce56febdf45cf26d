"""Skew-safe ordered scans within a key.

Several monitors need, for every row, something about the row before or after it in its
key's order (the previous reading, the next event time, the position, a running total).
A plain ``Window.partitionBy(key)`` would sort all rows of a key in one task, and one hot
sensor can hold a third of all rows. Instead the order column is cut into ranges
(*buckets*) sized from its quantiles, so that no bucket holds more than about
``rows_per_bucket`` rows of all keys together:

1. a window over ``(key, bucket)`` computes the local lag, lead, position and sums;
2. a summary with one row per non-empty ``(key, bucket)`` (last row, first row, counts);
3. a window over that summary by key and bucket carries values across bucket borders;
4. the carries join back on ``(key, bucket)``; the summary side is small, so Spark
   broadcasts it when its measured size allows and shuffles it otherwise.

When all rows fit one bucket the carry steps are left out of the plan.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 4_000_000
#: Quantile ranges that the order column is measured in, and the most buckets on either side of a cell's start.
CELLS = 16
_STEPS = 1 << 40


@dataclass(frozen=True)
class Buckets:
    """Ranges of an integer order column, narrow where it has many rows.

    ``cells`` are ``(start, width)`` pairs in ascending order: from each start on, buckets are as wide
    as the pair says. The first pair is for all values below the second's start, counted down from there.
    Both ends are open, so a value far from all others falls in a bucket of its own and leaves the
    rest as they are. Without cells there is one bucket.
    """

    column: str
    rows: int
    cells: tuple[tuple[float, float], ...] = ()

    @property
    def single(self) -> bool:
        return not self.cells

    def expr(self) -> Column:
        if self.single:
            return F.lit(0).cast("long")
        value = F.col(self.column).cast("double")
        cell = reduce(add, [(value >= F.lit(start)).cast("int") for start, _ in self.cells[1:]], F.lit(0))
        start = F.element_at(F.array(*[F.lit(s) for s, _ in self.cells]), cell + 1)
        width = F.element_at(F.array(*[F.lit(w) for _, w in self.cells]), cell + 1)
        step = F.floor(F.greatest(F.least((value - start) / width, F.lit(_STEPS - 1.0)), F.lit(-float(_STEPS))))
        return cell.cast("long") * F.lit(2 * _STEPS) + step


def plan_buckets(df: DataFrame, column: str, rows_per_bucket: int | None = None) -> Buckets:
    """Choose buckets of about ``rows_per_bucket`` rows from the distribution of ``column``.

    Counts the rows, and reads quantiles only when they exceed one bucket. A cell takes the smaller
    width of its neighbours where they are denser: its own may be stretched by a few stray values.
    """
    target = rows_per_bucket or ROWS_PER_BUCKET
    n = df.agg(F.count(column)).first()[0]
    if n <= target:
        return Buckets(column, n)
    quantiles = F.percentile_approx(column, [i / CELLS for i in range(CELLS + 1)], 10_000)
    marks = [float(m) for m in df.agg(quantiles).first()[0]]
    borders = sorted(set(marks))
    if len(borders) == 1:
        return Buckets(column, n, ((borders[0], 1.0),))
    share = [marks.count(end) for end in borders[1:]]  # a frequent value ends several cells
    own = [max(1.0, (end - start) * target * CELLS / (n * k)) for start, end, k in zip(borders, borders[1:], share)]
    widths = [min(own[max(0, i - 1) : i + 2]) for i in range(len(own))]
    return Buckets(column, n, tuple(zip([borders[1], *borders[1:-1]], widths)))


@dataclass
class ScanSpec:
    """What an ordered scan adds to each row.

    * ``prev``: ``{out: col}`` - ``col`` of the previous row in key order (null on the first);
    * ``next``: ``{out: col}`` - ``col`` of the next row in key order (null on the last);
    * ``next_present``: ``{out: col}`` - ``col`` of the nearest later row where it is not null;
    * ``sum_before``: ``{out: col}`` - sum of ``col`` over all earlier rows of the key (0 first);
    * ``max_before``: ``{out: col}`` - largest ``col`` over all earlier rows of the key (null first);
    * ``position``: name of a column numbering the key's rows from 1;
    * ``distinct_on``: a column whose repeats are copies; later copies are dropped first.
      Copies must be equal in the order columns, so that they sit next to each other.
    """

    prev: dict[str, str] = field(default_factory=dict)
    next: dict[str, str] = field(default_factory=dict)
    next_present: dict[str, str] = field(default_factory=dict)
    sum_before: dict[str, str] = field(default_factory=dict)
    max_before: dict[str, str] = field(default_factory=dict)
    position: str | None = None
    distinct_on: str | None = None


def ordered_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    buckets: Buckets,
    spec: ScanSpec,
) -> DataFrame:
    """Add the columns of ``spec`` to ``df``, scanning each key's rows in ``order``.

    ``buckets`` must be monotone in ``order`` (its column is the first order column).
    """
    b = "_bucket"
    data = df.withColumn(b, buckets.expr())
    raw = data
    w = Window.partitionBy(*keys, b).orderBy(*order)
    if spec.distinct_on:
        d = spec.distinct_on
        data = data.withColumn("_copy", F.coalesce(F.lag(d).over(w) == F.col(d), F.lit(False)))
        data = data.where(~F.col("_copy")).drop("_copy")

    local_cols = [F.row_number().over(w).alias("_lpos")]
    local_cols += [F.lag(c).over(w).alias(f"_lp_{o}") for o, c in spec.prev.items()]
    local_cols += [F.lead(c).over(w).alias(f"_ln_{o}") for o, c in spec.next.items()]
    local_cols += [
        F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_ls_{o}")
        for o, c in spec.sum_before.items()
    ]
    local_cols += [
        F.max(c).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_lm_{o}") for o, c in spec.max_before.items()
    ]
    local_cols += [
        F.first(c, ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing)).alias(f"_lx_{o}")
        for o, c in spec.next_present.items()
    ]
    if spec.next:
        local_cols.append(F.lead(F.lit(True)).over(w).isNull().alias("_llast"))
    local = data.select("*", *local_cols)

    single = buckets.single
    if not single:
        order_key = F.struct(*order)
        aggs = [F.count(F.lit(1)).alias("_n")]
        if spec.prev:
            aggs.append(F.max_by(F.struct(*[F.col(c).alias(o) for o, c in spec.prev.items()]), order_key).alias("_last"))
        if spec.next:
            aggs.append(F.min_by(F.struct(*[F.col(c).alias(o) for o, c in spec.next.items()]), order_key).alias("_first"))
        aggs += [F.sum(c).alias(f"_t_{o}") for o, c in spec.sum_before.items()]
        aggs += [F.max(c).alias(f"_m_{o}") for o, c in spec.max_before.items()]
        aggs += [
            F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"_x_{o}") for o, c in spec.next_present.items()
        ]
        # Last, first and largest values do not change when copies are counted twice, so
        # their summary comes straight from the scan with a map-side aggregate; counts and
        # sums need the windowed rows, where copies are already dropped.
        counted = bool(spec.position or spec.sum_before)
        summary = (local if counted else raw).groupBy(*keys, b).agg(*aggs)
        wb = Window.partitionBy(*keys).orderBy(b) if keys else Window.orderBy(b)
        before = wb.rowsBetween(Window.unboundedPreceding, -1)
        carry_cols = [F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_cpos")]
        if spec.prev:
            carry_cols.append(F.lag("_last").over(wb).alias("_cprev"))
        if spec.next:
            carry_cols.append(F.lead("_first").over(wb).alias("_cnext"))
        carry_cols += [
            F.coalesce(F.sum(f"_t_{o}").over(before), F.lit(0)).alias(f"_cs_{o}") for o in spec.sum_before
        ]
        carry_cols += [F.max(f"_m_{o}").over(before).alias(f"_cm_{o}") for o in spec.max_before]
        after = wb.rowsBetween(1, Window.unboundedFollowing)
        carry_cols += [F.first(f"_x_{o}", ignorenulls=True).over(after).alias(f"_cx_{o}") for o in spec.next_present]
        carry = summary.select(*keys, b, *carry_cols)
        local = local.join(carry, [*keys, b], "left")

    out = []
    for o in spec.prev:
        lp = F.col(f"_lp_{o}")
        out.append((lp if single else F.when(F.col("_lpos") == 1, F.col(f"_cprev.{o}")).otherwise(lp)).alias(o))
    for o in spec.next:
        ln = F.col(f"_ln_{o}")
        out.append((ln if single else F.when(F.col("_llast"), F.col(f"_cnext.{o}")).otherwise(ln)).alias(o))
    for o in spec.next_present:
        lx = F.col(f"_lx_{o}")
        out.append((lx if single else F.coalesce(lx, F.col(f"_cx_{o}"))).alias(o))
    for o in spec.sum_before:
        ls = F.col(f"_ls_{o}")
        out.append((ls if single else ls + F.col(f"_cs_{o}")).alias(o))
    for o in spec.max_before:
        lm = F.col(f"_lm_{o}")
        out.append((lm if single else F.greatest(lm, F.col(f"_cm_{o}"))).alias(o))
    if spec.position:
        pos = F.col("_lpos").cast("long")
        out.append((pos if single else pos + F.col("_cpos")).alias(spec.position))
    return local.select(*df.columns, *out)
