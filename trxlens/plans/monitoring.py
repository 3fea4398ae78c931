"""Monitoring of the transaction log: re-sent rows, reports as they stood, daily loads, limits and client scores.

Each function takes the session and the folder that holds the tables and
returns a DataFrame. Dates are read from the log's date text by position;
rows without a readable date are left out unless a function says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trxlens.operators import transactions as trx
from trxlens.operators.quantiles import exact_quantiles_from_counts, median_spec, rank_intervals, ranged_pairs
from trxlens.plans.trx_reports import AS_OF, DAYS, TRX_PARSED_VIEW_SQL
from trxlens.session import cut_lineage, fresh_path
from trxlens.sources import log_store
from trxlens.sources.tables import read_table

FIRST_DAY = dt.date(2024, 1, 1)
_FIELDS = ("CLT_COD", "CTY_NAM", "TRX_AMT", "TRX_DAT", "TRX_TIM")


def trx_resend_free_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """The recent summary with re-sent copies counted once, and how many copies that left out.

    Rows alike in all but their arrival are copies of one transaction when
    they arrive more than 24 hours after the first of them; closer repeats are
    transactions of their own. Only the few groups whose arrivals lie that far
    apart are compared with their rows.
    """
    log = read_table(spark, data_dir, "trx_log").select(*_FIELDS, "recv_ts")
    rows = cut_lineage(trx.recent_window(log, as_of, days, on_bad="drop").drop("trx_date"))
    first = rows.groupBy(*_FIELDS).agg(F.min("recv_ts").alias("_first"), F.max("recv_ts").alias("_last"))
    limit = F.col("_first") + F.expr("INTERVAL 24 HOURS")
    wide = first.where(F.col("_last") > limit).select(*[F.col(c).alias(f"_{c}") for c in _FIELDS], limit.alias("_limit"))
    alike = F.lit(True)
    for c in _FIELDS:
        alike = alike & F.col(c).eqNullSafe(F.col(f"_{c}"))
    resent = F.coalesce(F.col("recv_ts") > F.col("_limit"), F.lit(False))
    pairs = cut_lineage(
        rows.join(wide, alike, "left").groupBy("TRX_AMT").agg(
            F.count_if(~resent).alias("_w"), F.count_if(resent).alias("_resent")
        )
    )
    summary = trx.summary_of_pairs(pairs.where(F.col("_w") > 0).select("TRX_AMT", "_w"), days)
    return summary.crossJoin(F.broadcast(pairs.agg(F.coalesce(F.sum("_resent"), F.lit(0)).alias("resent_count"))))


def trx_report_backfill(
    spark: SparkSession, data_dir: str, first: dt.date = FIRST_DAY, last: dt.date = AS_OF, days: int = DAYS
) -> DataFrame:
    """The recent report as it stood on every evening from ``first`` to ``last``, and what arrived too late for it.

    A row belongs to the reports of the evenings from its arrival until its
    date leaves the window, and is late for those between its date and its
    arrival. The log is reduced to counts per arrival day, date and amount
    before these are dealt out to the evenings.
    """
    log = trx.normalize_date(read_table(spark, data_dir, "trx_log"), on_bad="drop")
    reduced = log.groupBy(F.to_date("recv_ts").alias("arrived"), "trx_date", "TRX_AMT").agg(F.count(F.lit(1)).alias("n"))
    leaves = F.date_add("trx_date", days - 1)

    def evenings(start, end):
        start, end = F.greatest(start, F.lit(first)), F.least(end, F.lit(last))
        return F.when(start <= end, F.sequence(start, end))

    seen = reduced.select(F.explode(evenings(F.col("arrived"), leaves)).alias("as_of"), "TRX_AMT", "n", F.lit(False).alias("late"))
    missed = reduced.select(
        F.explode(evenings(F.col("trx_date"), F.least(leaves, F.date_sub("arrived", 1)))).alias("as_of"),
        "TRX_AMT",
        "n",
        F.lit(True).alias("late"),
    )
    per_amount = cut_lineage(reduced_by_evening(seen.unionByName(missed)))
    pairs = ranged_pairs(per_amount.where((F.col("_w") > 0) & F.col("TRX_AMT").isNotNull()), "TRX_AMT", ["as_of"])
    medians = exact_quantiles_from_counts(pairs, "TRX_AMT", "_w", [median_spec("amount_median")], ["as_of"]).drop("n")
    amount = F.col("TRX_AMT").cast("decimal(38,0)")
    totals = per_amount.groupBy("as_of").agg(
        F.sum("_w").alias("trx_count"),
        F.sum(amount * F.col("_w")).cast("long").alias("amount_sum"),
        F.sum("_late").alias("late_count"),
        F.sum(amount * F.col("_late")).cast("long").alias("late_amount"),
    )
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("as_of"))
    filled = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("trx_count", "amount_sum", "late_count", "late_amount")}
    joined = calendar.join(totals, "as_of", "left").join(medians, "as_of", "left").withColumns(filled)
    return joined.select("as_of", "trx_count", "amount_sum", "amount_median", "late_count", "late_amount")


def reduced_by_evening(rows: DataFrame) -> DataFrame:
    """Counts of punctual (``_w``) and late rows (``_late``) per evening and amount."""
    return rows.groupBy("as_of", "TRX_AMT").agg(
        F.coalesce(F.sum(F.when(~F.col("late"), F.col("n"))), F.lit(0)).alias("_w"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).alias("_late"),
    )


def trx_store_daily_loads(
    spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS, view: str = "trx_stored_window"
) -> DataFrame:
    """Store the log by transaction day, each arrival day as one load, and report every load.

    The stored transactions of the last ``days`` days become session view
    ``view``, which reads the partitions of those days only.
    """
    path, unreadable = fresh_path(spark, "log-store"), fresh_path(spark, "log-unreadable")
    log = read_table(spark, data_dir, "trx_log")
    log_store.store_loads(log, path, unreadable)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in log.schema)
    stored = spark.read.schema(f"{fields}, trx_date date, load_date date").parquet(path)
    trx.recent_window(stored, as_of, days, on_bad="drop", date_col="trx_date").createOrReplaceTempView(view)
    return log_store.load_report(stored, spark.read.schema(f"{fields}, load_date date").parquet(unreadable))


def trx_credit_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose spending within a calendar month passed their credit limit, and the first day it did.

    The log is reduced to one row per client and day before it meets the
    accounts, so a running total goes over at most 31 rows.
    """
    log = trx.normalize_date(read_table(spark, data_dir, "trx_log"), on_bad="drop").where(F.col("TRX_AMT").isNotNull())
    daily = log.groupBy("CLT_COD", "trx_date").agg(F.sum("TRX_AMT").alias("day_sum"))
    accounts = read_table(spark, data_dir, "client_accounts").where(F.col("credit_limit").isNotNull())
    spending = daily.join(accounts.select("CLT_COD", "credit_limit"), "CLT_COD").withColumn(
        "month", F.trunc("trx_date", "month")
    )
    month = Window.partitionBy("CLT_COD", "month")
    running = spending.withColumn("spent", F.sum("day_sum").over(month.orderBy("trx_date")))
    over = F.col("spent") > F.col("credit_limit")
    per_month = running.groupBy("CLT_COD", "month").agg(
        F.min(F.when(over, F.struct("trx_date", "spent"))).alias("first"),
        F.max("credit_limit").alias("credit_limit"),
        F.sum("day_sum").alias("month_total"),
    )
    return per_month.where(F.col("first").isNotNull()).select(
        "CLT_COD", "month", F.col("first.trx_date").alias("breach_date"), "first.spent", "credit_limit", "month_total"
    )


def trx_client_scores(spark: SparkSession, data_dir: str, classes: int = 5) -> DataFrame:
    """Every client scored from 1 to ``classes`` on how recently, how often and for how much it trades.

    A score follows from the share of clients with a smaller value. The ranks
    are found on the distinct values; what reaches the clients is the least
    value of each score, at most ``classes`` per measure.
    """
    log = trx.normalize_date(read_table(spark, data_dir, "trx_log"), on_bad="drop")
    clients = cut_lineage(
        log.groupBy("CLT_COD").agg(
            F.max("trx_date").alias("last_date"),
            F.count(F.lit(1)).alias("trx_count"),
            F.coalesce(F.sum("TRX_AMT"), F.lit(0)).alias("amount_sum"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_date").cast("long"),
        "frequency_score": F.col("trx_count"),
        "value_score": F.col("amount_sum"),
    }
    listed = F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), x.alias("x")) for name, x in measures.items()]))
    counts = clients.select(listed).groupBy("measure", "x").agg(F.count(F.lit(1)).alias("_w"))
    total, ranked = rank_intervals(counts, "x", "_w", ["measure"])
    score = (F.lit(1) + F.floor(F.lit(classes) * (F.col("_lo") - 1) / F.col("_n"))).cast("int")
    least = ranked.join(F.broadcast(total), "measure").groupBy("measure", score.alias("score")).agg(F.min("_x").alias("x"))
    steps = least.groupBy().pivot("measure", list(measures)).agg(F.collect_list(F.struct("score", "x")))

    def score_of(name, x):
        reached = F.filter(f"_{name}", lambda step: step["x"] <= x)
        return F.array_max(F.transform(reached, lambda step: step["score"])).alias(name)

    steps = steps.select(*[F.col(name).alias(f"_{name}") for name in measures])
    return clients.crossJoin(F.broadcast(steps)).select(
        "CLT_COD", "last_date", "trx_count", "amount_sum", *[score_of(name, x) for name, x in measures.items()]
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered as views.

TRX_RESEND_FREE_SUMMARY_SQL = f"""
WITH a AS (SELECT *, recv_ts > min(recv_ts) OVER (PARTITION BY CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM)
                     + INTERVAL 24 HOUR AS resent FROM ({TRX_PARSED_VIEW_SQL})),
w AS (SELECT * FROM a WHERE trx_date > DATE '2024-06-23'), k AS (SELECT * FROM w WHERE NOT resent)
SELECT count(*)::BIGINT AS trx_count, coalesce(sum(TRX_AMT), 0)::BIGINT AS amount_sum,
       quantile_cont(TRX_AMT::DOUBLE, 0.5) AS amount_median,
       coalesce(sum(TRX_AMT), 0)::DOUBLE / 7 AS mean_daily_amount, count(*)::DOUBLE / 7 AS mean_daily_count,
       CASE WHEN count(TRX_AMT) > 0 THEN sum(TRX_AMT)::DOUBLE / count(TRX_AMT) END AS mean_per_trade,
       (SELECT count(*) FROM w WHERE resent)::BIGINT AS resent_count
FROM k"""
TRX_REPORT_BACKFILL_SQL = f"""
WITH p AS (SELECT trx_date, TRX_AMT, recv_ts::DATE AS arrived FROM ({TRX_PARSED_VIEW_SQL}) WHERE trx_date IS NOT NULL),
d AS (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-06-30', INTERVAL 1 DAY))::DATE AS as_of),
s AS (SELECT as_of, count(*) AS n, sum(TRX_AMT) AS total, quantile_cont(TRX_AMT::DOUBLE, 0.5) AS med
      FROM d JOIN p ON trx_date > as_of - 7 AND arrived <= as_of GROUP BY as_of),
l AS (SELECT as_of, count(*) AS n, sum(TRX_AMT) AS total
      FROM d JOIN p ON trx_date BETWEEN as_of - 6 AND as_of AND arrived > as_of GROUP BY as_of)
SELECT d.as_of, coalesce(s.n, 0)::BIGINT AS trx_count, coalesce(s.total, 0)::BIGINT AS amount_sum, s.med AS amount_median,
       coalesce(l.n, 0)::BIGINT AS late_count, coalesce(l.total, 0)::BIGINT AS late_amount
FROM d LEFT JOIN s ON s.as_of = d.as_of LEFT JOIN l ON l.as_of = d.as_of"""
TRX_STORE_DAILY_LOADS_SQL = f"""
WITH p AS (SELECT *, recv_ts::DATE AS load_date FROM ({TRX_PARSED_VIEW_SQL})),
f AS (SELECT trx_date, min(load_date) AS first_load FROM p WHERE trx_date IS NOT NULL GROUP BY trx_date)
SELECT load_date, count(*)::BIGINT AS row_count, (count(*) - count(p.trx_date))::BIGINT AS unreadable_count,
       coalesce(sum(TRX_AMT) FILTER (WHERE p.trx_date IS NOT NULL), 0)::BIGINT AS amount_sum,
       count(DISTINCT p.trx_date)::BIGINT AS day_count,
       count(DISTINCT p.trx_date) FILTER (WHERE first_load = load_date)::BIGINT AS new_day_count,
       min(p.trx_date) AS oldest_day
FROM p LEFT JOIN f ON f.trx_date = p.trx_date GROUP BY load_date"""
TRX_CREDIT_LIMIT_BREACHES_SQL = f"""
WITH d AS (SELECT CLT_COD, trx_date, sum(TRX_AMT) AS day_sum FROM ({TRX_PARSED_VIEW_SQL})
           WHERE trx_date IS NOT NULL AND TRX_AMT IS NOT NULL GROUP BY CLT_COD, trx_date),
r AS (SELECT d.CLT_COD, date_trunc('month', trx_date)::DATE AS month, trx_date, credit_limit,
             sum(day_sum) OVER (PARTITION BY d.CLT_COD, date_trunc('month', trx_date) ORDER BY trx_date) AS spent,
             sum(day_sum) OVER (PARTITION BY d.CLT_COD, date_trunc('month', trx_date)) AS month_total
      FROM d JOIN client_accounts a ON a.CLT_COD = d.CLT_COD)
SELECT CLT_COD, month, min(trx_date) AS breach_date, arg_min(spent, trx_date)::BIGINT AS spent,
       any_value(credit_limit) AS credit_limit, any_value(month_total)::BIGINT AS month_total
FROM r WHERE spent > credit_limit GROUP BY CLT_COD, month"""
TRX_CLIENT_SCORES_SQL = f"""
WITH c AS (SELECT CLT_COD, max(trx_date) AS last_date, count(*)::BIGINT AS trx_count, coalesce(sum(TRX_AMT), 0)::BIGINT AS amount_sum
           FROM ({TRX_PARSED_VIEW_SQL}) WHERE trx_date IS NOT NULL GROUP BY CLT_COD)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // (SELECT count(*) FROM c))::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY trx_count) - 1) // (SELECT count(*) FROM c))::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY amount_sum) - 1) // (SELECT count(*) FROM c))::INT AS value_score
FROM c"""
