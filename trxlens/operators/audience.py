"""Counting different clients: approximately for any range of days, and exactly with all subtotals.

Neither kind of count can be added up from its parts, since a client of two
days or two regions is one client. Daily sketches can be merged instead; for
exact counts each client is first reduced to one row per group it belongs to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trxlens.operators import transactions as trx

# 2^14 registers: a standard error of 0.8 percent, 16 KB a day at most.
SKETCH_BITS = 14


def daily_sketches(log: DataFrame, client: str = "CLT_COD") -> DataFrame:
    """One row per transaction day: ``trx_date`` and ``clients``, a mergeable sketch of that day's clients."""
    dated = trx.normalize_date(log, on_bad="drop")
    return dated.groupBy("trx_date").agg(F.hll_sketch_agg(client, SKETCH_BITS).alias("clients"))


def active_clients(sketches: DataFrame, first: dt.date, last: dt.date, lengths: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Estimated clients of the last ``days`` days, for every day from ``first`` to ``last`` and each of ``lengths``.

    Returns ``as_of, days, client_count``; 0 for ranges without transactions.
    """
    spark = sketches.sparkSession
    asked = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("as_of"), F.array(*map(F.lit, lengths)).alias("days"))
    asked = asked.select("as_of", F.explode("days").alias("days"))
    days = asked.select("as_of", "days", F.explode(F.sequence(F.date_sub("as_of", F.col("days") - 1), F.col("as_of"))).alias("trx_date"))
    merged = days.join(sketches, "trx_date").groupBy("as_of", "days").agg(F.hll_union_agg("clients").alias("clients"))
    count = F.coalesce(F.hll_sketch_estimate("clients"), F.lit(0)).cast("double")
    return asked.join(merged, ["as_of", "days"], "left").select("as_of", "days", count.alias("client_count"))


def exact_active_clients(log: DataFrame, as_of: dt.date | str, days: int, client: str = "CLT_COD") -> DataFrame:
    """The exact number of different clients of one range, from the log itself."""
    window = trx.recent_window(log, as_of, days, on_bad="drop").where(F.col("trx_date") <= F.lit(as_of).cast("date"))
    return window.select(client).distinct().agg(F.count(client).alias("client_count"))


def distinct_cube(rows: DataFrame, member: str, own: Sequence[str], varying: Sequence[str], weight: str) -> DataFrame:
    """Exact number of different ``member`` values for every subset of the grouping columns, the empty one included.

    ``own`` columns have one value per member, ``varying`` ones any number, so
    members are made distinct per subset of the ``varying`` columns only. Each
    level adds up what the one before it left; no task sees a group whole.
    Returns the columns (NULL where not grouped by), ``all_<column>`` for each,
    ``member_count`` and ``weight_sum``.
    """

    def with_subtotals(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
        for c in columns:
            both = F.array(F.struct(F.col(c).alias("v"), F.lit(False).alias("all")), F.struct(F.lit(None).cast(frame.schema[c].dataType).alias("v"), F.lit(True).alias("all")))
            frame = frame.withColumn("_b", F.explode(both)).withColumns({c: F.col("_b.v"), f"all_{c}": F.col("_b.all")}).drop("_b")
        return frame

    flags = [f"all_{c}" for c in varying]
    per_member = rows.groupBy(member, *own, *varying).agg(F.sum(weight).alias("_w"))
    per_member = with_subtotals(per_member, varying).groupBy(member, *own, *varying, *flags).agg(F.sum("_w").alias("_w"))
    groups = per_member.groupBy(*own, *varying, *flags).agg(F.count(F.lit(1)).alias("_n"), F.sum("_w").alias("_w"))
    groups = with_subtotals(groups, own)
    return groups.groupBy(*own, *varying, *flags, *[f"all_{c}" for c in own]).agg(F.sum("_n").alias("member_count"), F.sum("_w").alias("weight_sum"))
