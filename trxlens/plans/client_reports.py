"""Reports on how many clients are active and where, and questions answered from a clustered copy of the log.

Each function takes the session and the folder that holds the tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trxlens.operators import audience
from trxlens.operators import transactions as trx
from trxlens.operators.baselines import unusual_amounts
from trxlens.operators.ordered_rows import match_latest
from trxlens.plans.trx_reports import AS_OF, TRX_PARSED_VIEW_SQL, _city_key
from trxlens.session import cut_lineage, fresh_path
from trxlens.sources import clustered_store
from trxlens.sources.tables import read_table

FIRST_DAY = dt.date(2024, 1, 1)
BUSY_CLIENT, QUIET_CLIENT = "CL9990000001", "CL0000000001"


def trx_active_clients(spark: SparkSession, data_dir: str, first: dt.date = FIRST_DAY, last: dt.date = AS_OF) -> DataFrame:
    """Daily, weekly and monthly active clients for every day, from one stored sketch per transaction day.

    The standard error is 0.8 percent; ``operators.audience.exact_active_clients`` counts one range exactly.
    """
    path = fresh_path(spark, "client-sketches")
    audience.daily_sketches(read_table(spark, data_dir, "trx_log")).write.parquet(path)
    return audience.active_clients(spark.read.parquet(path), first, last)


def trx_client_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of different clients by month, region and segment, with all subtotals."""
    log = trx.normalize_date(read_table(spark, data_dir, "trx_log"), on_bad="drop")
    per_client = log.groupBy("CLT_COD", F.trunc("trx_date", "month").alias("month"), "CTY_NAM").agg(F.count(F.lit(1)).alias("n"))
    cities = read_table(spark, data_dir, "city_regions").groupBy(_city_key(F.col("city_name")).alias("_key")).agg(F.min_by("region_name", "city_id").alias("region_name"))
    accounts = read_table(spark, data_dir, "client_accounts").select("CLT_COD", F.lower("segment").alias("segment"))
    placed = per_client.withColumn("_key", _city_key(F.col("CTY_NAM"))).join(cities, "_key", "left")
    placed = placed.groupBy("CLT_COD", "month", "region_name").agg(F.sum("n").alias("n")).join(accounts, "CLT_COD", "left")
    cube = audience.distinct_cube(placed, "CLT_COD", ["segment"], ["month", "region_name"], "n")
    return cube.select(
        "month", "region_name", "segment", "all_month", "all_region_name", "all_segment", F.col("member_count").alias("client_count"), F.col("weight_sum").alias("trx_count")
    ).withColumnsRenamed({"all_month": "all_months", "all_region_name": "all_regions", "all_segment": "all_segments"})


def trx_clustered_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log so that questions about a client, a few days or both open only a part of the files.

    Returns, for five such questions, the rows found, their total and the files opened.
    """
    path = fresh_path(spark, "clustered-log")
    clustered_store.store_clustered(read_table(spark, data_dir, "trx_log"), path)
    day, week = (dt.date(2024, 6, 15),) * 2, (dt.date(2024, 3, 1), dt.date(2024, 3, 7))
    questions = [(BUSY_CLIENT, None), (QUIET_CLIENT, None), (None, day), (None, week), (BUSY_CLIENT, day)]
    files = spark.read.parquet(f"{path}/files").agg(F.count(F.lit(1)).alias("files_total"))
    answers = None
    for number, (client, days) in enumerate(questions, 1):
        opened = len(clustered_store.files_for(spark, path, client, days))
        found = clustered_store.read_clustered(spark, path, client, days).agg(
            F.lit(number).alias("filter_no"), F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum("TRX_AMT"), F.lit(0)).alias("amount_sum"), F.lit(opened).cast("long").alias("files_read")
        )
        answers = found if answers is None else answers.union(found)
    return answers.crossJoin(F.broadcast(files))


def trx_refund_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every refund with the time of the purchase it takes back, NULL where none is left.

    Among a client's transactions of one absolute amount, a refund takes back
    the latest purchase at or before its time that no earlier refund has taken.
    """
    log = read_table(spark, data_dir, "trx_log").where("TRX_AMT <> 0")
    timed = log.select("CLT_COD", F.abs("TRX_AMT").alias("amount"), trx.event_seconds(log).alias("at"), (F.col("TRX_AMT") < 0).alias("refund")).where("at IS NOT NULL")
    # Numbers tell equal transactions apart, and are saved with them; purchases come before refunds of the same second.
    timed = cut_lineage(timed.withColumns({"number": F.monotonically_increasing_id(), "purchase": ~F.col("refund")}))
    matched = match_latest(timed, ["CLT_COD", "amount"], ["at", "refund", "number"], "purchase", "at", "bought")
    moment = lambda c: F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, {c})")
    return matched.select("CLT_COD", "amount", moment("at").alias("refunded_at"), moment("bought").alias("purchased_at"))


def trx_unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of more than 20 times what the client usually spent in the 30 days before, for fraud review."""
    return unusual_amounts(trx.normalize_date(read_table(spark, data_dir, "trx_log"), on_bad="drop"))


# Reference SQL (DuckDB dialect) over the tables registered as views.
TRX_UNUSUAL_AMOUNTS_SQL = f"""
WITH p AS ({TRX_PARSED_VIEW_SQL}),
d AS (SELECT DISTINCT CLT_COD, trx_date FROM p WHERE trx_date IS NOT NULL),
b AS (SELECT d.CLT_COD, d.trx_date, quantile_cont(p.TRX_AMT::DOUBLE, 0.5) AS usual_amount, count(*)::BIGINT AS basis_count
      FROM d JOIN p ON p.CLT_COD = d.CLT_COD AND p.trx_date >= d.trx_date - 30 AND p.trx_date < d.trx_date
      WHERE p.TRX_AMT IS NOT NULL GROUP BY d.CLT_COD, d.trx_date)
SELECT p.CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM, recv_ts, p.trx_date, usual_amount, basis_count
FROM p JOIN b ON b.CLT_COD = p.CLT_COD AND b.trx_date = p.trx_date
WHERE basis_count >= 5 AND usual_amount > 0 AND TRX_AMT > 20 * usual_amount"""
TRX_CLIENT_CUBE_SQL = f"""
WITH p AS ({TRX_PARSED_VIEW_SQL}),
c AS (SELECT lower(regexp_replace(city_name, '^\\s+|\\s+$', '', 'g')) AS k, arg_min(region_name, city_id) AS region_name FROM city_regions GROUP BY k),
r AS (SELECT date_trunc('month', trx_date)::DATE AS month, c.region_name, lower(a.segment) AS segment, p.CLT_COD FROM p
      LEFT JOIN c ON c.k = lower(regexp_replace(p.CTY_NAM, '^\\s+|\\s+$', '', 'g')) LEFT JOIN client_accounts a ON a.CLT_COD = p.CLT_COD
      WHERE trx_date IS NOT NULL)
SELECT month, region_name, segment, grouping(month) = 1 AS all_months, grouping(region_name) = 1 AS all_regions, grouping(segment) = 1 AS all_segments,
  count(DISTINCT CLT_COD)::BIGINT AS client_count, count(*)::BIGINT AS trx_count
FROM r GROUP BY CUBE (month, region_name, segment) HAVING count(*) > 0"""
TRX_ACTIVE_CLIENTS_EXACT_SQL = f"""
WITH p AS (SELECT DISTINCT CLT_COD, trx_date FROM ({TRX_PARSED_VIEW_SQL})),
a AS (SELECT as_of::DATE AS as_of, days FROM range(DATE '2024-01-01', DATE '2024-07-01', INTERVAL 1 DAY) r(as_of), (VALUES (1), (7), (30)) d(days))
SELECT a.as_of, a.days, count(DISTINCT CLT_COD)::DOUBLE AS client_count FROM a
LEFT JOIN p ON p.trx_date > a.as_of - a.days AND p.trx_date <= a.as_of GROUP BY a.as_of, a.days"""
TRX_CLUSTERED_STORE_ANSWERS_SQL = f"""
WITH p AS ({TRX_PARSED_VIEW_SQL}),
q(filter_no, client, first, last) AS (VALUES (1, '{BUSY_CLIENT}', NULL, NULL), (2, '{QUIET_CLIENT}', NULL, NULL), (3, NULL, DATE '2024-06-15', DATE '2024-06-15'),
  (4, NULL, DATE '2024-03-01', DATE '2024-03-07'), (5, '{BUSY_CLIENT}', DATE '2024-06-15', DATE '2024-06-15'))
SELECT filter_no, count(p.CLT_COD)::BIGINT AS row_count, coalesce(sum(TRX_AMT), 0)::BIGINT AS amount_sum FROM q
LEFT JOIN p ON (client IS NULL OR CLT_COD = client) AND (first IS NULL OR trx_date BETWEEN first AND last) GROUP BY filter_no"""
