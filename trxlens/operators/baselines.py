"""Amounts compared with what the same client usually spent before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trxlens.operators.quantiles import exact_quantiles_from_counts, median_spec
from trxlens.session import cut_lineage


def unusual_amounts(log: DataFrame, days: int = 30, times: int = 20, fewest: int = 5) -> DataFrame:
    """Rows of ``log`` (``CLT_COD``, ``TRX_AMT``, DATE ``trx_date``) over ``times`` the client's median of the ``days`` before.

    Adds ``usual_amount``, that exact median, and ``basis_count``, the number
    of amounts behind it. Rows with fewer than ``fewest`` such amounts, or a
    median that is not positive, are left out, as are NULL amounts and dates.

    Exact medians are worked out only for days that may hold such a row. Those
    follow from one row per client and day, with the number of amounts below
    each power of four: the day's largest amount must pass ``times`` the
    least value that the median can have.
    """
    known = log.where("TRX_AMT IS NOT NULL AND trx_date IS NOT NULL")
    counts = cut_lineage(known.groupBy("CLT_COD", "trx_date", "TRX_AMT").agg(F.count(F.lit(1)).alias("_w")))
    floors = [0, *(4**k for k in range(31) if times * 4**k < 1 << 63)]
    limits = [max(1, 4 * floor) for floor in floors]
    below = [F.sum(F.when(F.col("TRX_AMT") < limit, F.col("_w")).otherwise(0)).alias(f"_b{k}") for k, limit in enumerate(limits)]
    daily = counts.groupBy("CLT_COD", "trx_date").agg(F.max("TRX_AMT").alias("_top"), F.sum("_w").alias("_n"), *below)
    before = Window.partitionBy("CLT_COD").orderBy(F.unix_date("trx_date")).rangeBetween(-days, -1)
    sums = daily.select("CLT_COD", "trx_date", "_top", *[F.sum(c).over(before).alias(c) for c in ("_n", *(f"_b{k}" for k in range(len(limits))))])
    may_pass = F.lit(False)
    for k, floor in enumerate(floors):
        may_pass = may_pass | ((F.col("_top") > times * floor) & (2 * F.col(f"_b{k}") >= F.col("_n")))
    possible = sums.where((F.col("_n") >= fewest) & may_pass).select("CLT_COD", F.col("trx_date").alias("_day"))
    wanted = possible.select("*", F.explode(F.sequence(F.date_sub("_day", days), F.date_sub("_day", 1))).alias("trx_date"))
    basis = counts.join(wanted, ["CLT_COD", "trx_date"]).groupBy("CLT_COD", "_day", "TRX_AMT").agg(F.sum("_w").alias("_w"))
    usual = exact_quantiles_from_counts(basis, "TRX_AMT", "_w", [median_spec("usual_amount")], ["CLT_COD", "_day"])
    usual = usual.where("usual_amount > 0").select("CLT_COD", F.col("_day").alias("trx_date"), "usual_amount", F.col("n").alias("basis_count"))
    found = known.join(usual, ["CLT_COD", "trx_date"]).where(F.col("TRX_AMT") > times * F.col("usual_amount"))
    return found.select(*log.columns, "usual_amount", "basis_count")
