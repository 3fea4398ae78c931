"""How many of a set of time spans hold at every moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trxlens.operators.ordered_rows import running_total
from trxlens.session import cut_lineage


def open_over_time(spans: DataFrame, start: str, end: str) -> DataFrame:
    """The number of ``spans`` that hold, at each moment at which it changes.

    A span holds from ``start``, included, to ``end``, excluded; one without
    either, or that ends no later than it starts, never holds. Returns
    ``changed_at, open_count, is_peak``; ``is_peak`` marks the largest count.
    Starts and ends are added up per moment, and these are summed in ranges of time.
    """
    held = spans.where(F.col(start) < F.col(end))
    changes = held.select(F.explode(F.array(F.struct(F.col(start).alias("at"), F.lit(1).alias("step")), F.struct(F.col(end).alias("at"), F.lit(-1).alias("step")))).alias("c"))
    moments = changes.groupBy(F.col("c.at").alias("changed_at")).agg(F.sum("c.step").alias("step")).where("step <> 0")
    counts = cut_lineage(running_total(moments, "changed_at", "step", "open_count"))
    peak = counts.agg(F.max("open_count").alias("_peak"))
    return counts.crossJoin(F.broadcast(peak)).select("changed_at", "open_count", (F.col("open_count") == F.col("_peak")).alias("is_peak"))
