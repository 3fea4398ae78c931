"""Storing a transaction log partitioned by its transaction date.

The raw log carries its date as text, so a window filter has to read and
parse every row. Stored once with the parsed date as a partition column, the
same window becomes a partition filter: Spark lists and reads only the days
the window covers. Every operator in :mod:`trxlens.operators.transactions`
accepts a DATE column for ``date_col`` and leaves it untouched, so the filter
reaches the file listing.

:func:`store_log` stores a whole log at once and keeps rows whose date cannot
be read in the NULL-date partition. :func:`store_loads` adds arrival days to a
growing store and puts unreadable rows into a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trxlens.functions.parsing import trx_date

DATE_PARTITION = "trx_date"
LOAD_PARTITION = "load_date"


def store_log(log: DataFrame, path: str, date_col: str = "TRX_DAT") -> None:
    """Write ``log`` under ``path``, partitioned by the date read from ``date_col``.

    Rows are brought together by day, so a day gets few files; Spark splits a
    day that is too large for one task and joins small ones.
    """
    dated = log.withColumn(DATE_PARTITION, trx_date(date_col))
    dated.hint("rebalance", DATE_PARTITION).write.mode("errorifexists").partitionBy(DATE_PARTITION).parquet(path)


def read_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored log, with ``trx_date`` as a DATE partition column."""
    return spark.read.option("basePath", path).parquet(path)


def store_loads(log: DataFrame, path: str, unreadable_path: str, arrival_col: str = "recv_ts") -> None:
    """Add the arrival days that ``log`` holds to the store; each is one load and must be there whole.

    Rows go to the partition of their transaction day and load, those without
    a readable date to ``unreadable_path``. A load replaces exactly its own
    partitions, so running it again adds nothing.
    """
    dated = log.withColumns({DATE_PARTITION: trx_date("TRX_DAT"), LOAD_PARTITION: F.to_date(arrival_col)})
    readable = dated.where(F.col(DATE_PARTITION).isNotNull()).hint("rebalance", DATE_PARTITION)
    unreadable = dated.where(F.col(DATE_PARTITION).isNull()).drop(DATE_PARTITION).hint("rebalance", LOAD_PARTITION)
    for rows, target, parts in (
        (readable, path, (DATE_PARTITION, LOAD_PARTITION)),
        (unreadable, unreadable_path, (LOAD_PARTITION,)),
    ):
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*parts).parquet(target)


def load_report(stored: DataFrame, unreadable: DataFrame, amount_col: str = "TRX_AMT") -> DataFrame:
    """One row per load of the store: its rows, amounts and transaction days, and which of these were new."""
    first_load = F.min(LOAD_PARTITION).over(Window.partitionBy(DATE_PARTITION))
    per_day = (
        stored.groupBy(LOAD_PARTITION, DATE_PARTITION)
        .agg(F.count(F.lit(1)).alias("n"), F.sum(amount_col).alias("amount"))
        .withColumn("new", first_load == F.col(LOAD_PARTITION))
    )
    unread = unreadable.groupBy(LOAD_PARTITION).agg(F.count(F.lit(1)).alias("bad"))
    both = per_day.unionByName(unread, allowMissingColumns=True)
    return both.groupBy(LOAD_PARTITION).agg(
        (F.coalesce(F.sum("n"), F.lit(0)) + F.coalesce(F.sum("bad"), F.lit(0))).alias("row_count"),
        F.coalesce(F.sum("bad"), F.lit(0)).alias("unreadable_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount_sum"),
        F.count(DATE_PARTITION).alias("day_count"),
        F.count_if("new").alias("new_day_count"),
        F.min(DATE_PARTITION).alias("oldest_day"),
    )
