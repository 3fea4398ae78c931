"""Exact quantiles that stay distributed, per group or over a whole column.

Spark's ``percentile`` and ``median`` are exact but keep a map of every
distinct value of a group in one task's memory, and ``percentile_approx`` is
not exact. This operator finds exact order statistics without gathering a
group anywhere:

1. Count each distinct value per group (partial aggregation, so a value that
   repeats a billion times is one row after the map side).
2. Deal these pairs out by range of (group, value), with boundaries that Spark
   samples from the pairs themselves, and save them once to the shared
   checkpoint folder with the number of their range. Whatever the values'
   type and spread, a range holds about as many distinct values as any other,
   and more values make more ranges. Ranges only spread the work; they never
   change the answer.
3. Sum counts per (group, range) and turn them into starting offsets and the
   group total ``n``: a window over one row per range.
4. Each requested quantile needs at most two ranks. The offsets say which
   range holds each of them; only those ranges are ranked value by value,
   with a running sum inside the range. A group that holds a third of all
   rows is thus never ranked in one task, and most of it is never ranked.
5. Combine the picked values per group.

Two definitions are offered, both exact:

* ``linear``: interpolate at zero-based rank ``h = (n - 1) p`` (Hyndman and
  Fan type 7, NumPy's default): ``x[j] + (h - j) (x[j+1] - x[j])``.
* ``rank``: the ``ceil(n p)``-th value, or the mean of the ``n p``-th and the
  next one when ``n p`` is whole (type 2); ``p = 0`` gives the first value and
  ``p = 1`` the last.

``n p`` and ``(n - 1) p`` are computed in DECIMAL, never in binary floating
point, so ``p = 0.07`` on 100 values is exactly rank 7.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trxlens.session import cut_lineage

SUB_STEPS = 16
_P_TYPE = "decimal(20,18)"
_N_TYPE = "decimal(38,18)"


@dataclass(frozen=True)
class QuantileSpec:
    """One requested quantile: output column name, fraction ``p`` in [0, 1], definition."""

    name: str
    p: Decimal
    method: str = "linear"

    def __post_init__(self) -> None:
        p = Decimal(str(self.p))
        if not Decimal(0) <= p <= Decimal(1):
            raise ValueError(f"quantile fraction must lie in [0, 1], got {self.p}")
        if self.method not in ("linear", "rank"):
            raise ValueError(f"unknown quantile method {self.method!r}")
        object.__setattr__(self, "p", p)


def median_spec(name: str = "median_value") -> QuantileSpec:
    """The median: the middle value, or the mean of the two middle values."""
    return QuantileSpec(name, Decimal("0.5"), "linear")


def _rank_pair(spec: QuantileSpec, n: Column) -> tuple[Column, Column, Column]:
    """1-based ranks ``a`` and ``b`` and the weight of ``b``; the result is ``x[a] + w (x[b] - x[a])``."""
    p = F.lit(str(spec.p)).cast(_P_TYPE)
    n_dec = n.cast(_N_TYPE)
    if spec.method == "linear":
        h = (n_dec - F.lit(1)) * p
        j = F.floor(h)
        a = (j + F.lit(1)).cast("long")
        b = F.least(j + F.lit(2), n).cast("long")
        w = h - j
    else:
        k = n_dec * p
        whole = k == F.floor(k)
        kl = F.floor(k).cast("long")
        a = F.when(whole & (kl == 0), F.lit(1)).when(whole, kl).otherwise(F.ceil(k)).cast("long")
        b = F.when(whole & (kl > 0) & (kl < n), kl + 1).otherwise(a).cast("long")
        w = F.when(whole & (kl > 0) & (kl < n), F.lit(Decimal("0.5"))).otherwise(F.lit(Decimal(0)))
    return a, b, w.cast(_N_TYPE)


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as an ordinary key value (a NULL group is a group)."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def value_counts(df: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL values per group with their multiplicity, column ``_w``."""
    return (
        df.select(*group_cols, value_col)
        .where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(F.count(F.lit(1)).alias("_w"))
    )


def order_bucket(x: Column, steps: int = SUB_STEPS) -> Column:
    """An order-preserving bucket number of a value, from a fixed rule.

    Buckets follow the sign and the octave of ``|x| + 1`` with ``steps``
    equal steps inside each octave (a piecewise-linear log2), so values of a
    long-tailed amount column spread over a few hundred buckets with no pass
    over the data. ``x <= y`` implies ``bucket(x) <= bucket(y)``.
    """
    ax = F.abs(x.cast("double")) + F.lit(1.0)
    octave = F.floor(F.log2(ax))
    level = F.floor(F.lit(float(steps)) * (octave + ax / F.pow(F.lit(2.0), octave) - F.lit(1.0))).cast("long")
    return F.when(x < 0, -level - F.lit(1)).otherwise(level)


def ranged_pairs(counts: DataFrame, value_col: str, group_cols: Sequence[str] = ()) -> DataFrame:
    """``counts`` saved once, with the number ``_b`` of the range of (group, value) that each row fell into.

    The range numbers order like the values within a group. They come from
    sampled boundaries, so they hold only for the saved rows. Callers that
    compute more than quantiles from the same pairs save them with this and
    pass the result on: the pairs are then written and their source read once.
    """
    dealt = counts.repartitionByRange(*[F.col(c) for c in (*group_cols, value_col)])
    return cut_lineage(dealt.withColumn("_b", F.spark_partition_id()))


def _bucketed_counts(
    counts: DataFrame, value_col: str, weight_col: str, group_cols: Sequence[str]
) -> tuple[list[str], bool, DataFrame, DataFrame]:
    """(group keys, whether global, pairs with their range, per-range offsets with the group total ``_n``)."""
    global_only = not group_cols
    # Without group columns everything is one group under a constant key; the
    # per-group side tables then hold one row per range, a proven size for a
    # broadcast.
    g = ["_g"] if global_only else list(group_cols)
    key_cols = [F.lit(0).alias("_g")] if global_only else [F.col(c) for c in g]
    saved = counts if "_b" in counts.columns else ranged_pairs(counts, value_col, group_cols)
    d = saved.select(
        *key_cols, F.col(value_col).alias("_x"), F.col(weight_col).cast("long").alias("_w"), "_b"
    ).where(F.col("_x").isNotNull() & (F.col("_w") > 0))
    per_bucket = d.groupBy(*g, "_b").agg(F.sum("_w").alias("_bw"))
    running = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    offsets = per_bucket.select(
        *g,
        "_b",
        "_bw",
        (F.sum("_bw").over(running) - F.col("_bw")).alias("_off"),
        F.sum("_bw").over(Window.partitionBy(*g)).alias("_n"),
    )
    return g, global_only, d, offsets


def rank_intervals(
    counts: DataFrame,
    value_col: str,
    weight_col: str,
    group_cols: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Rank interval of every distinct value in its group's sorted list.

    ``counts`` holds (group, value, weight) with distinct non-NULL values per
    group. Returns ``(stats, ranked)``: ``stats`` has one row per group with
    ``_n``, the number of values; ``ranked`` has (group, ``_x``, ``_w``,
    ``_lo``, ``_hi``), the 1-based ranks that the value's copies occupy.
    Without group columns a constant key ``_g`` stands for the single group.

    The pairs feed several branches of the plan, so they are saved once unless
    ``counts`` already comes from :func:`ranged_pairs`.
    """
    g, global_only, d, offsets = _bucketed_counts(counts, value_col, weight_col, group_cols)
    starts = offsets.select(*g, "_b", "_off")
    starts = F.broadcast(starts) if global_only else starts
    in_bucket = Window.partitionBy(*g, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        join_null_safe(d, starts, [*g, "_b"])
        .withColumn("_hi", F.col("_off") + F.sum("_w").over(in_bucket))
        .withColumn("_lo", F.col("_hi") - F.col("_w") + F.lit(1))
        .drop("_b", "_off")
    )
    stats = offsets.groupBy(*g).agg(F.max("_n").alias("_n"))
    return stats, ranked


def exact_quantiles_from_counts(
    counts: DataFrame,
    value_col: str,
    weight_col: str,
    specs: Sequence[QuantileSpec],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles from (group, value, weight) rows with distinct values per group.

    Returns one row per group that has a value, with the group columns, ``n``
    (the number of values) and one DOUBLE column per spec. Without group
    columns it returns exactly one row; the quantiles are NULL and ``n`` is 0
    when there is no value.

    Only the ranges that hold a requested rank are ranked value by value;
    every other range contributes just its count. ``counts`` may come from
    :func:`ranged_pairs`; otherwise it is saved first.
    """
    g, global_only, d, offsets = _bucketed_counts(counts, value_col, weight_col, group_cols)
    n = F.col("_n")
    pairs = [_rank_pair(s, n) for s in specs]
    ranks = F.array_distinct(F.array(*[r for a, b, _ in pairs for r in (a, b)]))
    # Every offsets row knows its group's total, so it can tell which wanted
    # ranks fall inside its range: at most two per requested quantile and group.
    first, last = F.col("_off"), F.col("_off") + F.col("_bw")
    needed = offsets.select(
        *g, "_b", "_off", "_n", F.filter(ranks, lambda r: (r > first) & (r <= last)).alias("_rs")
    ).where(F.size("_rs") > 0)
    needed = F.broadcast(needed) if global_only else needed
    in_bucket = Window.partitionBy(*g, "_b").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (
        join_null_safe(d, needed, [*g, "_b"])
        .withColumn("_hi", F.col("_off") + F.sum("_w").over(in_bucket))
        .withColumn("_lo", F.col("_hi") - F.col("_w") + F.lit(1))
    )
    hits = ranked.select(
        *g, "_n", "_x", F.explode(F.filter("_rs", lambda r: (r >= F.col("_lo")) & (r <= F.col("_hi")))).alias("_r")
    )
    # At most two ranks per requested quantile and group: a bounded list. A
    # global aggregate yields its one row even when there is no value.
    collected = [F.max("_n").alias("_n"), F.map_from_entries(F.collect_list(F.struct("_r", "_x"))).alias("_m")]
    picked = hits.agg(*collected) if global_only else hits.groupBy(*g).agg(*collected)

    def combine(a: Column, b: Column, w: Column) -> Column:
        lo_v = F.col("_m")[a].cast("double")
        hi_v = F.col("_m")[b].cast("double")
        return F.when(n > 0, lo_v + w.cast("double") * (hi_v - lo_v))

    return picked.select(
        *([] if global_only else g),
        F.coalesce(n, F.lit(0)).cast("long").alias("n"),
        *[combine(a, b, w).alias(s.name) for s, (a, b, w) in zip(specs, pairs)],
    )


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    specs: Sequence[QuantileSpec],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Exact quantiles of ``value_col`` over raw rows, NULLs skipped, repeated rows each time."""
    counts = value_counts(df, value_col, group_cols)
    return exact_quantiles_from_counts(counts, value_col, "_w", specs, group_cols)
