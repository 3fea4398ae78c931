"""Joins, projections, ordering and previews over DataFrames.

Joins keep Spark's semantics (duplicate keys multiply, NULL keys never match)
but are arranged so that a key holding a third of the left side cannot pin
one task: hot keys found in one pass are salted (their left rows spread over
many tasks, their right rows copied), adaptive execution splits what remains
skewed on the left side of inner, left, semi and anti joins, and right and
full outer joins, where it could not, are rewritten as a left-side join plus
the right rows whose key never occurs on the left. Spark chooses broadcasts by
a side's bytes.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trxlens.operators.quantiles import SUB_STEPS, order_bucket, rank_intervals, ranged_pairs
from trxlens.session import cut_lineage

JOIN_TYPES = ("cross", "inner", "left", "right", "full", "semi", "anti")


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every pair of a left row and a right row: all left columns, then all right columns."""
    return left.crossJoin(right)


def hot_keys(df: DataFrame, key: str, support: float) -> list:
    """Key values that may hold more than ``support`` of the rows (one pass, at most ``1 / support`` values).

    ``DataFrame.stat.freqItems`` may report a few keys below the threshold;
    they are only salted without need.
    """
    found = df.stat.freqItems([key], support).first()[0]
    return [k for k in found if k is not None]


def _hot_counts(per_key: DataFrame, support: float) -> list:
    """Key values with more than ``support`` of the rows, from counts ``_n`` per key ``_lk`` (fewer than ``1 / support``)."""
    total = per_key.agg(F.sum("_n")).first()[0] or 0
    return [r[0] for r in per_key.where(F.col("_lk").isNotNull() & (F.col("_n") > support * total)).select("_lk").collect()]


def _salted(left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: list, salts: int):
    """Spread each hot key's left rows over ``salts`` sub-keys and copy its right rows to every sub-key."""
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    left_salt = F.when(F.col(left_key).isin(hot), F.pmod(row_hash, F.lit(salts))).otherwise(F.lit(0))
    right_salt = F.when(
        F.col(right_key).isin(hot), F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))
    ).otherwise(F.array(F.lit(0).cast("long")))
    return left.withColumn("_salt", left_salt.cast("long")), right.withColumn("_salt", F.explode(right_salt))


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    right_key_alias: str | None = None,
    hot_key_support: float | None = None,
    salts: int | None = None,
) -> DataFrame:
    """Join on ``left_key = right_key``; the right key may be renamed to keep both.

    ``how`` is one of inner, left, right, full, semi, anti. Semi and anti
    joins return only the left columns. Outer joins keep unmatched rows of the
    preserved side once each, with NULLs on the other side.

    With ``hot_key_support``, left keys holding more than that share of the
    rows are salted: their rows spread over ``salts`` tasks (by default the
    shuffle partition count) and only their right rows are copied, so one
    client holding a third of the log never lands in one task.
    """
    if how not in JOIN_TYPES or how == "cross":
        raise ValueError(f"unsupported equi-join type {how!r}")
    per_key = None
    if how in ("right", "full"):
        # One count per left key tells both the hot keys and which right rows have no partner.
        per_key = cut_lineage(left.groupBy(F.col(left_key).alias("_lk")).agg(F.count(F.lit(1)).alias("_n")))
        hot = _hot_counts(per_key, hot_key_support) if hot_key_support else []
    else:
        hot = hot_keys(left, left_key, hot_key_support) if hot_key_support else []
    n_salts = salts or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def join(lft: DataFrame, rgt: DataFrame, lkey: str, rkey: str, spark_how: str) -> DataFrame:
        if not hot:
            return lft.join(rgt, lft[lkey] == rgt[rkey], spark_how)
        ls, rs = _salted(lft, rgt, lkey, rkey, hot, n_salts)
        return ls.join(rs, (ls[lkey] == rs[rkey]) & (ls["_salt"] == rs["_salt"]), spark_how).drop(ls["_salt"]).drop(
            rs["_salt"]
        )

    if how in ("semi", "anti"):
        r = right.select(F.col(right_key).alias("_rk")).where(F.col("_rk").isNotNull())
        # Only the presence of a key matters: reduce the right side to its distinct keys first.
        r = r.distinct()
        return join(left, r, left_key, "_rk", "left_" + how).select(*left.columns)

    rkey = right_key_alias or right_key
    r = right.withColumnRenamed(right_key, rkey) if rkey != right_key else right
    if how in ("inner", "left"):
        return join(left, r, left_key, rkey, how)

    # right / full: the matched (or left-preserving) part plus the right rows
    # whose key never occurs on the left, found against the distinct left keys.
    matched = join(left, r, left_key, rkey, "inner" if how == "right" else "left")
    left_keys = per_key.select("_lk").where(F.col("_lk").isNotNull())
    right_only = r.join(left_keys, r[rkey] == left_keys["_lk"], "left_anti")
    filler = [F.lit(None).cast(f.dataType).alias(f.name) for f in left.schema.fields]
    right_only = right_only.select(*filler, *[F.col(c) for c in r.columns])
    return matched.unionByName(right_only)


def theta_join(left: DataFrame, right: DataFrame, condition: str | Column, how: str = "inner") -> DataFrame:
    """Join on any boolean condition, such as a range of the right side containing a left value.

    The condition may be SQL text, read with the sides' column names; give
    the sides aliases to refer to them as ``a.x`` and ``b.y``. Spark chooses
    the plan by the sides' bytes; for ranges, :func:`band_join` scales further.
    """
    cond = F.expr(condition) if isinstance(condition, str) else condition
    spark_how = {"semi": "left_semi", "anti": "left_anti"}.get(how, how)
    return left.join(right, cond, spark_how)


def band_join(
    left: DataFrame, value_col: str, bands: DataFrame, lo_col: str = "lo_amt", hi_col: str = "hi_amt"
) -> DataFrame:
    """Each left row joined to every band ``lo <= value < hi`` that holds its value; a NULL bound is open.

    The join runs on order buckets: every band is listed once per bucket it
    spans, every left row gets the bucket of its value, and the range condition
    is checked within matching buckets. Values beyond the outermost buckets
    belong to those, so the number of buckets is fixed and none is lost. Left
    rows with a NULL value match no band.
    """
    v, lo, hi = F.col(value_col), F.col(lo_col), F.col(hi_col)
    cond = v.isNotNull() & (lo.isNull() | (v >= lo)) & (hi.isNull() | (v < hi))
    top = F.lit(SUB_STEPS * 64).cast("long")

    def bucket(x: Column) -> Column:
        return F.greatest(-top, F.least(top, order_bucket(x)))

    first = F.when(lo.isNull(), -top).otherwise(bucket(lo))
    last = F.when(hi.isNull(), top).otherwise(bucket(hi))
    spread = bands.withColumn("_bk", F.explode(F.when(first <= last, F.sequence(first, last))))
    keyed = left.where(v.isNotNull()).withColumn("_bk", bucket(v))
    return keyed.join(spread, "_bk", "inner").where(cond).drop("_bk")


def join_tables(
    left: DataFrame, right: DataFrame, condition: str | Column | None = None, how: str = "inner"
) -> DataFrame:
    """The general table join: no condition is a cross join, else ``condition`` under ``how``."""
    if condition is None:
        if how not in ("inner", "cross"):
            raise ValueError("a join without a condition must be a cross join")
        return cross_join(left, right)
    cond = F.expr(condition) if isinstance(condition, str) else condition
    spark_how = {"semi": "left_semi", "anti": "left_anti"}.get(how, how)
    return left.join(right, cond, spark_how)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Named columns in request order; a dotted name follows a nested path.

    An unknown name is an error (Spark's analysis error), never a silent drop.
    """
    if not names:
        raise ValueError("no columns requested")
    if list(names) == ["*"]:
        return df.select("*")
    return df.select(*[F.col(n) for n in names])


def select_top_level(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Top-level columns only, in request order; a nested or absent name is an error."""
    top = set(df.columns)
    missing = [n for n in names if n not in top]
    if missing:
        raise ValueError(f"no such top-level column(s): {', '.join(missing)}; have {', '.join(df.columns)}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def select_by_position(df: DataFrame, position: int) -> DataFrame:
    """The column at zero-based ``position`` of the schema, under its own name."""
    if not 0 <= position < len(df.columns):
        raise IndexError(f"position {position} outside a schema of {len(df.columns)} columns")
    return df.select(df[df.columns[position]])


def select_matching(df: DataFrame, requested: Sequence[str], warn: bool = True) -> DataFrame:
    """Requested columns matched exactly against the schema, in the schema's order.

    A name requested twice appears once; names that match nothing are
    reported with a warning and skipped.
    """
    wanted = set(requested)
    keep = [c for c in df.columns if c in wanted]
    missing = sorted(wanted - set(df.columns))
    if missing and warn:
        warnings.warn(f"unknown column(s) skipped: {', '.join(missing)}", stacklevel=2)
    return df.select(*[F.col(f"`{c}`") for c in keep])


def expand_interval(df: DataFrame, lo: str, hi: str, out: str, chunk: int = 4096) -> DataFrame:
    """One row per integer of ``[lo, hi]`` for every input row, as column ``out``.

    Long intervals are cut into chunks of ``chunk`` integers and the chunks
    are spread over all tasks before they are expanded, so a value repeated a
    billion times never becomes one array or one task's work.
    """
    starts = df.withColumn("_start", F.explode(F.sequence(F.col(lo), F.col(hi), F.lit(chunk).cast("long"))))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = starts.repartition(parts)
    expanded = spread.withColumn(
        out, F.explode(F.sequence(F.col("_start"), F.least(F.col("_start") + F.lit(chunk - 1), F.col(hi))))
    )
    return expanded.drop("_start")


def sort_column(df: DataFrame, column: str) -> DataFrame:
    """One column in ascending order, NULLs first, numbered 1..n as ``pos``.

    Equal values are interchangeable, so each distinct value's positions
    follow from how many values sort before it. The column is reduced to
    (value, count) pairs, every pair gets its rank interval from a bucketed
    running sum, and the interval is expanded back into one row per position.
    No step orders or holds the whole column in one task.
    """
    counts = ranged_pairs(df.groupBy(column).agg(F.count(F.lit(1)).alias("_w")), column)
    nulls = counts.where(F.col(column).isNull()).select(F.lit(0).alias("_g"), F.col("_w").alias("_nulls"))
    _, ranked = rank_intervals(counts.where(F.col(column).isNotNull()), column, "_w")
    null_rows = nulls.select(F.lit(1).cast("long").alias("_lo"), F.col("_nulls").alias("_hi"))
    null_rows = expand_interval(null_rows, "_lo", "_hi", "pos").select(
        "pos", F.lit(None).cast(df.schema[column].dataType).alias(column)
    )
    # The NULL count is one row at most: a proven size for a broadcast.
    shifted = ranked.join(F.broadcast(nulls), "_g", "left").select(
        F.col("_x").alias(column),
        (F.col("_lo") + F.coalesce(F.col("_nulls"), F.lit(0))).alias("_lo"),
        (F.col("_hi") + F.coalesce(F.col("_nulls"), F.lit(0))).alias("_hi"),
    )
    value_rows = expand_interval(shifted, "_lo", "_hi", "pos").select("pos", column)
    return null_rows.unionByName(value_rows)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] = ()) -> DataFrame:
    """At most ``n`` rows in a stated order (columns ascending, NULLs first), numbered ``row_no`` 1..n.

    Spark plans ``orderBy().limit()`` as a top-k per task followed by a merge
    of ``n`` rows per task, never a full sort. The (at most ``n``) kept rows
    are numbered by sorting them as one bounded array.
    """
    keys = list(order_by)
    rest = [c for c in df.columns if c not in keys]
    top = df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n) if keys else df.limit(n)
    packed = top.agg(F.sort_array(F.collect_list(F.struct(*keys, *rest))).alias("_rows"))
    numbered = packed.select(F.posexplode("_rows").alias("_pos", "_row"))
    return numbered.select(
        (F.col("_pos") + 1).cast("int").alias("row_no"), *[F.col("_row")[c].alias(c) for c in df.columns]
    )
