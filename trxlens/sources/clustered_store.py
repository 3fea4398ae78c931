"""A log stored in files that each cover few clients and few days.

Sorting by client makes questions about a day read every file, and the other
way round. Here rows follow a curve that halves clients and days in turn, so
every file is narrow in both. A small table lists each file's range of either;
a question opens only the files whose ranges it meets.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trxlens.functions.parsing import trx_date

_BITS = 8  # steps per axis of the curve


def _client_place(client: Column) -> Column:
    """A number from 0 to 65,535 that spreads clients evenly."""
    return F.pmod(F.xxhash64(client), F.lit(1 << 16))


def store_clustered(log: DataFrame, path: str, rows_per_file: int = 5_000_000, fewest_files: int = 64) -> None:
    """Write every row of ``log`` with its ``trx_date`` (NULL if the text is no date), and the list of files.

    Days are cut into 256 parts of about as many rows each, so that busy weeks
    get files of their own. A client with many rows fills files alone, one after another by date.
    """
    dated = log.withColumn("trx_date", trx_date("TRX_DAT"))
    number = F.unix_date("trx_date")
    cuts = dated.select(number.cast("double").alias("d")).approxQuantile("d", [i / (1 << _BITS) for i in range(1, 1 << _BITS)], 0.001)
    day = F.lit(0)
    for cut in sorted(set(cuts)):
        day = day + F.when(number > cut, 1).otherwise(0)
    client = F.shiftright(_client_place(F.col("CLT_COD")), 16 - _BITS)
    curve = F.lit(0).cast("long")
    for bit in range(_BITS):
        for axis, place in ((client, 2 * bit + 1), (day, 2 * bit)):
            curve = curve + F.shiftleft(F.shiftright(axis, bit).bitwiseAND(1).cast("long"), place)
    files = max(fewest_files, -(-log.count() // rows_per_file))
    placed = dated.withColumn("_curve", curve)
    placed = placed.repartitionByRange(files, "_curve", "CLT_COD", "trx_date", "recv_ts").drop("_curve")
    placed.write.mode("errorifexists").parquet(f"{path}/rows")
    stored = log.sparkSession.read.parquet(f"{path}/rows")
    place = _client_place(F.col("CLT_COD"))
    ranges = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(place).alias("client_from"), F.max(place).alias("client_to"), F.min("trx_date").alias("day_from"), F.max("trx_date").alias("day_to"), F.count(F.lit(1)).alias("row_count")
    )
    ranges.write.mode("errorifexists").parquet(f"{path}/files")


def files_for(spark: SparkSession, path: str, client: str | None = None, days: tuple[dt.date, dt.date] | None = None) -> list[str]:
    """The files that can hold rows of ``client`` dated within ``days`` (both ends included)."""
    files = spark.read.parquet(f"{path}/files")
    if client is not None:
        files = files.where(_client_place(F.lit(client)).between(F.col("client_from"), F.col("client_to")))
    if days is not None:
        files = files.where((F.col("day_from") <= F.lit(days[1])) & (F.col("day_to") >= F.lit(days[0])))
    return [r.file for r in files.select("file").collect()]


def read_clustered(spark: SparkSession, path: str, client: str | None = None, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """The stored rows of ``client`` and of ``days``, read from the files that can hold them."""
    schema, files = spark.read.parquet(f"{path}/rows").schema, files_for(spark, path, client, days)
    rows = spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
    if client is not None:
        rows = rows.where(F.col("CLT_COD") == client)
    if days is not None:
        rows = rows.where(F.col("trx_date").between(F.lit(days[0]), F.lit(days[1])))
    return rows
