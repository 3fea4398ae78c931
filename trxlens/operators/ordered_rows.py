"""Looking back along ordered rows without putting a key, or the whole table, into one task.

A window function over a user's events gathers all of that user's rows in one
task. Here rows are dealt out by range of key and order, so that a key with a
third of all rows lies in many ranges. Each range looks back over its own rows.
What a range has to know of those before it is one value, carried over from
their last rows: one row per range, however many rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trxlens.session import cut_lineage

RANGE = "_range"
# What a task sorts at a time, however large the table is: about 250 MB.
ROWS_PER_TASK = 500_000


def spread(rows: DataFrame, *columns: str, ranges: bool = False, count: int | None = None) -> DataFrame:
    """``rows`` dealt out by ``columns`` to as many tasks as keep each at about ``ROWS_PER_TASK`` rows.

    Small tables go by the session's number of shuffle partitions, as usual.
    Rows are counted unless their ``count`` is known.
    """
    tasks = -(-(rows.count() if count is None else count) // ROWS_PER_TASK)
    number = [tasks] if tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return (rows.repartitionByRange if ranges else rows.repartition)(*number, *[F.col(c) for c in columns])


def in_ranges(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """``rows`` saved once, with the number ``_range`` of the range of (keys, order) that each fell into.

    Rows alike in keys and order fall into one range, and ranges are numbered in order.
    """
    dealt = spread(rows, *keys, *order, ranges=True)
    return cut_lineage(dealt.withColumn(RANGE, F.spark_partition_id()))


def carry_last(ranged: DataFrame, keys: Sequence[str], order: Sequence[str], name: str, value: Column, own: bool = False) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` among the key's earlier rows, or also the row's own with ``own``.

    ``ranged`` comes from :func:`in_ranges` with the same keys and order, which
    together must be unique and never NULL.
    """
    rows = spread(ranged, RANGE, *keys).withColumn("_value", value)
    key, place = F.struct(*keys), F.struct(*order)
    # Only its last key can go on behind a range.
    ends = rows.groupBy(RANGE, *keys).agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), place)).alias("_value"))
    ends = ends.groupBy(RANGE).agg(F.max(key).alias("_last"), F.min(key).alias("_first"), F.max_by(F.struct("_value"), key).alias("_end"))
    ends = cut_lineage(ends)
    # A range that begins with a key gets that key's value from the nearest range before it that ends with it.
    first = ends.select(RANGE, F.col("_first").alias("_key"), F.lit(0).alias("_side"), F.lit(None).cast(rows.schema["_value"].dataType).alias("_value"))
    sides = first.union(ends.select(RANGE, "_last", F.lit(1), "_end._value"))
    before = Window.partitionBy("_key").orderBy(RANGE, "_side").rowsBetween(Window.unboundedPreceding, -1)
    carried = sides.withColumn("_carried", F.last("_value", ignorenulls=True).over(before)).where("_side = 0").drop("_side", "_value")
    within = Window.partitionBy(RANGE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    found = rows.withColumn("_seen", F.last("_value", ignorenulls=True).over(within)).withColumn("_key", key)
    joined = found.join(F.broadcast(carried), [RANGE, "_key"], "left")  # one row per range at most
    return joined.select(*ranged.columns, F.coalesce("_seen", "_carried").alias(name))


def running_total(rows: DataFrame, order: str, value: str, name: str) -> DataFrame:
    """``rows`` (``order`` unique and never NULL) with the sum of ``value`` up to and including each row."""
    ranged = in_ranges(rows, [], [order])
    sums = ranged.groupBy(RANGE).agg(F.sum(value).alias("_sum"))
    # One row per range.
    offsets = sums.select(RANGE, (F.sum("_sum").over(Window.orderBy(RANGE)) - F.col("_sum")).alias("_before"))
    within = Window.partitionBy(RANGE).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = spread(ranged, RANGE, ranges=True).withColumn("_within", F.sum(value).over(within)).join(F.broadcast(offsets), RANGE)
    return summed.select(*rows.columns, (F.col("_before") + F.col("_within")).alias(name))


def match_latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str], opens: str, value: str, name: str) -> DataFrame:
    """Pair each closing row with the latest opening one of its key that no closing row before it has taken.

    ``opens`` tells opening rows from closing ones; keys and order together
    must be unique and never NULL. Returns the closing rows with ``name``, the
    ``value`` of their opening row, NULL if none was left.

    What is open forms a stack. An opening row and the one that closes it stand
    at the same height, with nothing at that height between them, so heights are
    worked out first and rows of one height then look back one step.
    """
    ranged = spread(in_ranges(rows, keys, order), RANGE, *keys)
    key, step = F.struct(*keys), F.when(F.col(opens), 1).otherwise(-1)
    within = Window.partitionBy(RANGE, *keys).orderBy(*order)
    sums = ranged.withColumn("_sum", F.sum(step).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    lowest = F.least(F.lit(0), F.min("_sum").over(within.rowsBetween(Window.unboundedPreceding, -1)))
    sums = cut_lineage(sums.withColumns({"_lowest": lowest, "_key": key}))
    ends = spread(sums, RANGE, "_key").groupBy(RANGE, "_key").agg(F.sum(step).alias("_total"), F.least(F.lit(0), F.min("_sum")).alias("_low"))
    ends = ends.groupBy(RANGE).agg(F.min("_key").alias("_first"), F.max(F.struct("_key", "_total", "_low")).alias("_last"))
    # One row per range: the height that a range's first key has reached in those before it.
    first = ends.select(RANGE, F.col("_first").alias("_key"), F.lit(0).alias("_side"), F.lit(0).cast("long").alias("_total"), F.lit(0).cast("long").alias("_low"))
    sides = cut_lineage(first.union(ends.select(RANGE, "_last._key", F.lit(1), "_last._total", "_last._low")))
    before = Window.partitionBy("_key").orderBy(RANGE, "_side").rowsBetween(Window.unboundedPreceding, -1)
    sides = sides.withColumn("_so_far", F.coalesce(F.sum("_total").over(before), F.lit(0)))
    sides = sides.withColumn("_height", F.col("_so_far") - F.least(F.lit(0), F.min(F.col("_so_far") + F.col("_low")).over(before)))
    carried = sides.where("_side = 0").select(RANGE, "_key", "_height")
    placed = sums.join(F.broadcast(carried), [RANGE, "_key"], "left").withColumn("_height", F.coalesce("_height", F.lit(0)))
    height = F.col("_sum") - step + F.col("_height") - F.least(F.lit(0), F.col("_height") + F.col("_lowest"))
    levels = placed.withColumn("_level", height + F.when(F.col(opens), 1).otherwise(0)).select(*rows.columns, "_level")
    again = in_ranges(levels, [*keys, "_level"], order)
    found = carry_last(again, [*keys, "_level"], order, name, F.when(F.col(opens), F.col(value)))
    return found.where(~F.col(opens)).select(*rows.columns, F.when(F.col("_level") > 0, F.col(name)).alias(name))
