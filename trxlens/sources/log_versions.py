"""Comparing two stored versions of a log without reading the days that did not change.

A version is stored by arrival day with a digest of every day's rows. Days
with equal digests hold the same rows, in whatever order they were written, so
only the others are read and compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = "arrival_day"


def _digest(columns: list[str]) -> list[Column]:
    """Number of rows and two sums of 64-bit hashes, which do not depend on the rows' order but on their copies."""
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])  # hashes skip NULLs
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), missing, *columns).cast("decimal(38,0)"))
    return [F.count(F.lit(1)).alias("n"), total(1).alias("one"), total(2).alias("two")]


def store_version(log: DataFrame, path: str, arrival_col: str = "recv_ts") -> None:
    """Write ``log`` under ``path`` by arrival day, and the days' digests beside it."""
    dated = log.withColumn(DAY, F.to_date(arrival_col))
    dated.hint("rebalance", DAY).write.mode("errorifexists").partitionBy(DAY).parquet(f"{path}/rows")
    stored = log.sparkSession.read.schema(dated.schema).parquet(f"{path}/rows")
    stored.groupBy(DAY).agg(*_digest(log.columns)).write.mode("errorifexists").parquet(f"{path}/digests")


def changed_days(spark: SparkSession, old_path: str, new_path: str) -> list:
    """Arrival days whose rows differ between two versions, also those that only one of them has."""
    old, new = (spark.read.parquet(f"{p}/digests") for p in (old_path, new_path))
    same = old.join(new, old[DAY].eqNullSafe(new[DAY]) & (old.n == new.n) & (old.one == new.one) & (old.two == new.two), "left_semi")
    differing = old.union(new).select(DAY).distinct().join(same.select(F.col(DAY).alias("_d")), F.col(DAY).eqNullSafe(F.col("_d")), "left_anti")
    return [r[0] for r in differing.collect()]  # a row per day


def version_diff(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Rows whose number of copies differs between two stored versions, with ``old_count`` and ``new_count``.

    Rows are the same if all columns are identical, NULLs alike.
    """
    days = changed_days(spark, old_path, new_path)
    wanted = F.col(DAY).isin([d for d in days if d is not None])
    wanted = wanted | F.col(DAY).isNull() if None in days else wanted
    sides = []
    for path, counts in ((old_path, (1, 0)), (new_path, (0, 1))):
        rows = spark.read.option("basePath", f"{path}/rows").parquet(f"{path}/rows").where(wanted).drop(DAY)
        sides.append(rows.withColumns({"_old": F.lit(counts[0]), "_new": F.lit(counts[1])}))
    columns = [c for c in sides[0].columns if c not in ("_old", "_new")]
    counted = sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("_old").alias("old_count"), F.sum("_new").alias("new_count"))
    return counted.where("old_count <> new_count")
