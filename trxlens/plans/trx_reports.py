"""Transaction-log reports over the ``trx_log`` table of a data folder.

Each function takes the session and the folder that holds the tables, reads
what it needs and returns a DataFrame; nothing is collected. The as-of date
and window length are parameters; the defaults describe the close of the
first half of 2024.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trxlens.cli import dispatch
from trxlens.operators import transactions as trx
from trxlens.operators.quantiles import join_null_safe, ranged_pairs
from trxlens.operators.relational import band_join, equi_join
from trxlens.session import cut_lineage, fresh_path
from trxlens.sources.tables import read_table, table_path

AS_OF = dt.date(2024, 6, 30)
DAYS = 7
# Clients holding more than this share of the rows joined to accounts are salted.
HOT_CLIENT_SHARE = 0.01
TRX_COLUMNS = ("CLT_COD", "CTY_NAM", "TRX_AMT", "TRX_DAT", "TRX_TIM", "recv_ts")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trx_log")


def _window(spark: SparkSession, data_dir: str, as_of, days: int) -> DataFrame:
    return trx.recent_window(_log(spark, data_dir), as_of, days, on_bad="drop")


def _slotted_window(spark: SparkSession, data_dir: str, as_of, days: int) -> DataFrame:
    return trx.with_slot(_window(spark, data_dir, as_of, days), on_bad="drop")


def trx_recent_count(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Number of transactions dated in the last ``days`` days (the log's count command)."""
    return trx.trade_count(_window(spark, data_dir, as_of, days))


def trx_recent_amount_sum(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Total amount of the last ``days`` days, 0 when empty (the sum command)."""
    return trx.amount_sum(_window(spark, data_dir, as_of, days))


def trx_recent_amount_median(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Exact median amount of the last ``days`` days (the median command)."""
    return trx.amount_median(_window(spark, data_dir, as_of, days))


def trx_recent_amount_median_approx(
    spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS, rank_error: float = 0.01
) -> DataFrame:
    """Approximate median amount within ``rank_error * n`` ranks, for very large logs."""
    accuracy = max(1, int(round(1.0 / rank_error))) * 10
    w = _window(spark, data_dir, as_of, days)
    return w.agg(F.percentile_approx("TRX_AMT", 0.5, accuracy).alias("amount_median_approx"))


def trx_recent_busiest_slots(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """The three busiest two-hour slots of the day over the last ``days`` days (the session command)."""
    return trx.top_slots(_slotted_window(spark, data_dir, as_of, days), 3)


def trx_recent_mean_daily_amount(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Total amount divided by the ``days`` requested (the mean amount command)."""
    return trx.mean_daily_amount(_window(spark, data_dir, as_of, days), days)


def trx_recent_mean_daily_count(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Transaction count divided by the ``days`` requested (the mean trade command)."""
    return trx.mean_daily_count(_window(spark, data_dir, as_of, days), days)


def trx_recent_mean_per_trade(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Mean amount per transaction with an amount (the single-mean command)."""
    return trx.mean_per_trade(_window(spark, data_dir, as_of, days))


def trx_recent_summary(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Every recent-window metric in one row, from one read of the log."""
    return trx.recent_summary(_log(spark, data_dir), as_of, days)


def trx_window_sweep(
    spark: SparkSession, data_dir: str, as_of=AS_OF, lengths: tuple[int, ...] = (1, 7, 30, 90, 182)
) -> DataFrame:
    """Recent-window metrics for several window lengths at once, for trend reports."""
    return trx.window_sweep(_log(spark, data_dir), as_of, lengths)


def trx_normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with a readable date, plus that date as ``trx_date``."""
    return trx.normalize_date(_log(spark, data_dir), on_bad="drop")


def trx_normalize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with a readable time, plus its ``HHmmss`` key as ``time_key``."""
    return trx.normalize_time(_log(spark, data_dir), on_bad="drop")


def trx_recent_window(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """The transactions of the last ``days`` days, future-dated ones included."""
    return _window(spark, data_dir, as_of, days)


def trx_time_range(spark: SparkSession, data_dir: str, start: int = 100000, end: int = 120000) -> DataFrame:
    """Transactions whose time of day lies in ``[start, end)`` (``HHmmss`` keys)."""
    return trx.time_range(_log(spark, data_dir), start, end, on_bad="drop")


def trx_daily_amount(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Total amount per active day of the window."""
    return trx.daily_amount(_window(spark, data_dir, as_of, days))


def trx_daily_count(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Transactions per active day of the window."""
    return trx.daily_count(_window(spark, data_dir, as_of, days))


def trx_daily_median_amount(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Exact median amount per active day of the window."""
    return trx.daily_median_amount(_window(spark, data_dir, as_of, days))


def trx_slot_counts(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Counts in each of the twelve two-hour slots over the window, zeros included."""
    return trx.slot_counts(_slotted_window(spark, data_dir, as_of, days))


def trx_city_slot_counts(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Twelve slot counts for every city text (as written) with rows in the window."""
    return trx.slot_counts_by(_slotted_window(spark, data_dir, as_of, days), ["CTY_NAM"])


def trx_client_top_slots(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Every client's three busiest two-hour slots over the window."""
    return trx.top_slots_by(_slotted_window(spark, data_dir, as_of, days), ["CLT_COD"], 3)


def trx_client_recent_stats(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Per client: count, total and exact median amount over the window."""
    return trx.client_recent_stats(_window(spark, data_dir, as_of, days))


def trx_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose date or time text cannot be read, with flags saying which.

    The rows are written to a quarantine table in the shared folder and the
    report is read back from it.
    """
    path = fresh_path(spark, "quarantine-trx")
    trx.bad_rows(_log(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def trx_region_recent_amount(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Recent count and total per region, matching city texts to the city table.

    The window is first reduced to one row per distinct city text, so the
    lookup join and its string normalisation touch hundreds of rows, not the
    log.
    """
    per_city = _window(spark, data_dir, as_of, days).groupBy("CTY_NAM").agg(
        F.count(F.lit(1)).alias("trx_count"), F.sum("TRX_AMT").alias("amount_sum")
    )
    cities = read_table(spark, data_dir, "city_regions").select(
        _city_key(F.col("city_name")).alias("_key"), "region_name"
    )
    matched = per_city.withColumn("_key", _city_key(F.col("CTY_NAM"))).join(
        cities, "_key", "left"
    )
    return matched.groupBy("region_name").agg(
        F.sum("trx_count").cast("long").alias("trx_count"),
        F.coalesce(F.sum("amount_sum"), F.lit(0)).cast("long").alias("amount_sum"),
    )


def _city_key(c):
    """City text compared without outer white space and without case."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def trx_segment_amount_percentiles(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Recent amount quartiles and 90th percentile per client segment.

    The window is reduced to (client, amount, count) before the account
    lookup, then to (segment, amount, count); the exact percentiles run on
    those pairs, spread over buckets of amounts within each segment.
    """
    pairs = (
        _window(spark, data_dir, as_of, days)
        .where(F.col("TRX_AMT").isNotNull())
        .groupBy("CLT_COD", "TRX_AMT")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    accounts = read_table(spark, data_dir, "client_accounts").select("CLT_COD", F.lower("segment").alias("segment"))
    # The busiest client has many distinct amounts: salt it on the way to its account. The pairs are saved
    # because the search for busy clients and the join both read them.
    pairs = cut_lineage(pairs)
    with_segment = equi_join(pairs, accounts, "CLT_COD", "CLT_COD", "left", "_acct", hot_key_support=HOT_CLIENT_SHARE)
    by_segment = with_segment.groupBy("segment", "TRX_AMT").agg(F.sum("_w").alias("_w"))
    quartiles = [("p25", "0.25"), ("p50", "0.5"), ("p90", "0.9")]
    out = trx.grouped_percentiles(by_segment, "segment", "TRX_AMT", "_w", quartiles)
    return out.select("segment", F.col("n").alias("trx_count"), "p25", "p50", "p90")


def trx_amount_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and total of the whole log per amount band, empty bands included."""
    bands = read_table(spark, data_dir, "amount_bands")
    log = _log(spark, data_dir).where(F.col("TRX_AMT").isNotNull()).select("TRX_AMT")
    hit = band_join(log, "TRX_AMT", bands.select("band_id", "lo_amt", "hi_amt"))
    per_band = hit.groupBy("band_id").agg(F.count(F.lit(1)).alias("trx_count"), F.sum("TRX_AMT").alias("amount_sum"))
    return bands.select("band_id", "band_name").join(per_band, "band_id", "left").select(
        "band_id",
        "band_name",
        F.coalesce("trx_count", F.lit(0)).cast("long").alias("trx_count"),
        F.coalesce("amount_sum", F.lit(0)).cast("long").alias("amount_sum"),
    )


def trx_unknown_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client codes in the log with no account, with their activity.

    The log is first reduced to one row per client code, so the anti join
    compares clients, not transactions, and a busy client is one row.
    """
    per_client = _log(spark, data_dir).groupBy("CLT_COD").agg(
        F.count(F.lit(1)).alias("trx_count"), F.min("recv_ts").alias("first_recv"), F.max("recv_ts").alias("last_recv")
    )
    accounts = read_table(spark, data_dir, "client_accounts").select("CLT_COD")
    return per_client.join(accounts, "CLT_COD", "left_anti")


def trx_client_daily_activity(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Per client and active day of the window: transactions and total, for spotting bursts of activity."""
    return _window(spark, data_dir, as_of, days).groupBy("CLT_COD", "trx_date").agg(
        F.count(F.lit(1)).alias("trx_count"), F.coalesce(F.sum("TRX_AMT"), F.lit(0)).cast("long").alias("amount_sum")
    )


def trx_city_recent_median(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Exact median amount per canonical city over the window; city texts that match no city form the NULL group.

    The window is reduced to (city text, amount, count) before the lookup, so
    the city match runs on distinct texts and the medians on distinct amounts.
    """
    pairs = _window(spark, data_dir, as_of, days).groupBy("CTY_NAM", "TRX_AMT").agg(F.count(F.lit(1)).alias("_w"))
    cities = read_table(spark, data_dir, "city_regions").select(
        _city_key(F.col("city_name")).alias("_key"), "city_name"
    )
    matched = pairs.withColumn("_key", _city_key(F.col("CTY_NAM"))).join(
        cities, "_key", "left"
    )
    by_city = ranged_pairs(
        matched.groupBy("city_name", "TRX_AMT").agg(F.sum("_w").alias("_w")), "TRX_AMT", ["city_name"]
    )
    counts = by_city.groupBy("city_name").agg(F.sum("_w").cast("long").alias("trx_count"))
    med = trx.grouped_percentiles(
        by_city.where(F.col("TRX_AMT").isNotNull()), "city_name", "TRX_AMT", "_w", [("amount_median", "0.5")]
    ).drop("n")
    return join_null_safe(counts, med, ["city_name"], "left")


def trx_refund_share(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Refunds (negative amounts) per client segment over the window: count, total and share of transactions.

    The window is reduced to one row per client before the account lookup.
    """
    amt = F.col("TRX_AMT")
    per_client = _window(spark, data_dir, as_of, days).groupBy("CLT_COD").agg(
        F.count(F.lit(1)).alias("trx_count"),
        F.count_if(amt < 0).alias("refund_count"),
        F.sum(F.when(amt < 0, amt)).alias("refund_amount"),
    )
    accounts = read_table(spark, data_dir, "client_accounts").select("CLT_COD", F.lower("segment").alias("segment"))
    by_segment = per_client.join(accounts, "CLT_COD", "left").groupBy("segment").agg(
        F.sum("trx_count").cast("long").alias("trx_count"),
        F.sum("refund_count").cast("long").alias("refund_count"),
        F.coalesce(F.sum("refund_amount"), F.lit(0)).cast("long").alias("refund_amount"),
    )
    return by_segment.withColumn("refund_share", F.col("refund_count") / F.col("trx_count"))


def trx_band_daily_counts(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Per amount band and active day of the window: count and total, to watch the mix of payment sizes."""
    window_rows = _window(spark, data_dir, as_of, days).select("trx_date", "TRX_AMT")
    bands = read_table(spark, data_dir, "amount_bands").select("band_id", "band_name", "lo_amt", "hi_amt")
    hit = band_join(window_rows, "TRX_AMT", bands)
    return hit.groupBy("band_id", "band_name", "trx_date").agg(
        F.count(F.lit(1)).alias("trx_count"), F.sum("TRX_AMT").cast("long").alias("amount_sum")
    )


def trx_client_slot_shift(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Per client, its busiest two-hour slot in the window and in the window of equal length before it.

    The current window has no upper bound (future-dated rows count); the
    previous one covers the ``days`` days before it. One read of the log
    covers both; each client's slot counts are aggregated once per window.
    A client absent from a window has a NULL slot there; ``shifted`` says
    whether both slots exist and differ.
    """
    as_of_d = trx._as_date(as_of)
    rows = trx.with_slot(_window(spark, data_dir, as_of_d, 2 * days), on_bad="drop")
    current = F.col("trx_date") > F.lit(trx.cutoff_date(as_of_d, days))
    tagged = rows.withColumn("_cur", current)
    top = trx.top_slots_by(tagged, ["CLT_COD", "_cur"], 1)
    per_client = top.groupBy("CLT_COD").agg(
        F.max(F.when(F.col("_cur"), F.col("slot"))).alias("current_slot"),
        F.max(F.when(~F.col("_cur"), F.col("slot"))).alias("previous_slot"),
    )
    return per_client.withColumn(
        "shifted", F.coalesce(F.col("current_slot") != F.col("previous_slot"), F.lit(False))
    )


def trx_client_dormancy(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = 30) -> DataFrame:
    """Account holders with no transaction dated in the last ``days`` days: last date and gap in days.

    The log is reduced to one row per client (its latest readable date)
    before it meets the accounts; clients who never traded have NULLs.
    """
    as_of_d = trx._as_date(as_of)
    last = trx.normalize_date(_log(spark, data_dir), on_bad="drop").groupBy("CLT_COD").agg(
        F.max("trx_date").alias("last_trx_date")
    )
    accounts = read_table(spark, data_dir, "client_accounts").select("CLT_COD")
    joined = accounts.join(last, "CLT_COD", "left")
    dormant = joined.where(
        F.col("last_trx_date").isNull() | (F.col("last_trx_date") <= F.lit(trx.cutoff_date(as_of_d, days)))
    )
    return dormant.select(
        "CLT_COD", "last_trx_date", F.datediff(F.lit(as_of_d), F.col("last_trx_date")).alias("gap_days")
    )


def trx_city_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per canonical city, every spelling of it found in the log with its count, for cleaning the city field.

    The log is reduced to one row per distinct city text first; texts that
    match no city appear under a NULL city.
    """
    spellings = _log(spark, data_dir).groupBy("CTY_NAM").agg(F.count(F.lit(1)).alias("trx_count"))
    cities = read_table(spark, data_dir, "city_regions").select(
        _city_key(F.col("city_name")).alias("_key"), "city_name"
    )
    matched = spellings.withColumn("_key", _city_key(F.col("CTY_NAM"))).join(
        cities, "_key", "left"
    )
    return matched.select("city_name", F.col("CTY_NAM").alias("spelling"), F.col("trx_count").cast("long"))


def trx_client_velocity(spark: SparkSession, data_dir: str, as_of=AS_OF, days: int = DAYS) -> DataFrame:
    """Per client, the most transactions within any one hour of the window, for spotting card testing.

    Rows need a readable date and time. They are counted per client and second
    before the sliding count, which runs hour by hour.
    """
    window_rows = _window(spark, data_dir, as_of, days)
    timed = window_rows.select("CLT_COD", trx.event_seconds(window_rows).alias("_sec")).where(
        F.col("_sec").isNotNull()
    )
    return trx.max_in_sliding_window(timed, "CLT_COD", "_sec", 3600)


def trx_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of log rows alike in all five fields: how many, and how far apart they arrived.

    Rows alike in every field may be genuine repeats or re-sent copies; a
    wide arrival spread points to a re-send. NULL fields group together.
    """
    fields = ["CLT_COD", "CTY_NAM", "TRX_AMT", "TRX_DAT", "TRX_TIM"]
    groups = _log(spark, data_dir).groupBy(*fields).agg(
        F.count(F.lit(1)).alias("copies"), F.min("recv_ts").alias("first_recv"), F.max("recv_ts").alias("last_recv")
    )
    spread = F.timestamp_diff("MICROSECOND", F.col("first_recv"), F.col("last_recv")) / F.lit(1_000_000.0)
    return groups.where(F.col("copies") > 1).withColumn("spread_seconds", spread)


def command_dispatch(spark: SparkSession, data_dir: str, as_of=AS_OF) -> DataFrame:
    """The command line's count verb on the log: ``select count from <log> where 7``."""
    return dispatch(spark, ["select", "count", "from", table_path(data_dir, "trx_log"), "where", "7"], as_of)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered as views under
# their own names, stating what each report returns; tests compare the
# reports with it.

# Parsed date, hour and HHmmss key of a trx_log row, by the same text rules.
TRX_PARSED_VIEW_SQL = """
SELECT *,
  CASE WHEN regexp_matches(TRX_DAT, '(?s)^[0-9]{4}.[0-9]{2}.[0-9]{2}')
       THEN try_strptime(substr(TRX_DAT, 1, 4) || substr(TRX_DAT, 6, 2) || substr(TRX_DAT, 9, 2), '%Y%m%d')::DATE
  END AS trx_date,
  CASE WHEN regexp_matches(TRX_TIM, '(?s)^[0-9]{2}.[0-9]{2}.[0-9]{2}')
        AND TRY_CAST(substr(TRX_TIM, 1, 2) AS INT) <= 23
        AND TRY_CAST(substr(TRX_TIM, 4, 2) AS INT) <= 59
        AND TRY_CAST(substr(TRX_TIM, 7, 2) AS INT) <= 59
       THEN TRY_CAST(substr(TRX_TIM, 1, 2) AS INT) END AS trx_hour,
  CASE WHEN regexp_matches(TRX_TIM, '(?s)^[0-9]{2}.[0-9]{2}.[0-9]{2}')
        AND TRY_CAST(substr(TRX_TIM, 1, 2) AS INT) <= 23
        AND TRY_CAST(substr(TRX_TIM, 4, 2) AS INT) <= 59
        AND TRY_CAST(substr(TRX_TIM, 7, 2) AS INT) <= 59
       THEN TRY_CAST(substr(TRX_TIM, 1, 2) AS INT) * 10000 + TRY_CAST(substr(TRX_TIM, 4, 2) AS INT) * 100
            + TRY_CAST(substr(TRX_TIM, 7, 2) AS INT) END AS time_key
FROM trx_log
"""
_W = f"WITH p AS ({TRX_PARSED_VIEW_SQL}), w AS (SELECT * FROM p WHERE trx_date > DATE '2024-06-23')"
_WS = _W + ", s AS (SELECT *, trx_hour // 2 AS slot FROM w WHERE trx_hour IS NOT NULL)"

TRX_RECENT_COUNT_SQL = _W + " SELECT count(*)::BIGINT AS trx_count FROM w"
TRX_RECENT_AMOUNT_SUM_SQL = _W + " SELECT coalesce(sum(TRX_AMT), 0)::BIGINT AS amount_sum FROM w"
TRX_RECENT_AMOUNT_MEDIAN_SQL = _W + " SELECT quantile_cont(TRX_AMT::DOUBLE, 0.5) AS amount_median FROM w"
TRX_RECENT_MEAN_DAILY_AMOUNT_SQL = _W + " SELECT coalesce(sum(TRX_AMT), 0)::DOUBLE / 7 AS mean_daily_amount FROM w"
TRX_RECENT_MEAN_DAILY_COUNT_SQL = _W + " SELECT count(*)::DOUBLE / 7 AS mean_daily_count FROM w"
TRX_RECENT_MEAN_PER_TRADE_SQL = (
    _W + " SELECT CASE WHEN count(TRX_AMT) > 0 THEN sum(TRX_AMT)::DOUBLE / count(TRX_AMT) END AS mean_per_trade FROM w"
)
TRX_RECENT_SUMMARY_SQL = _W + """
SELECT count(*)::BIGINT AS trx_count, coalesce(sum(TRX_AMT), 0)::BIGINT AS amount_sum,
       quantile_cont(TRX_AMT::DOUBLE, 0.5) AS amount_median,
       coalesce(sum(TRX_AMT), 0)::DOUBLE / 7 AS mean_daily_amount, count(*)::DOUBLE / 7 AS mean_daily_count,
       CASE WHEN count(TRX_AMT) > 0 THEN sum(TRX_AMT)::DOUBLE / count(TRX_AMT) END AS mean_per_trade
FROM w"""
TRX_WINDOW_SWEEP_SQL = f"""
WITH p AS ({TRX_PARSED_VIEW_SQL}), d(days) AS (VALUES (1), (7), (30), (90), (182))
SELECT d.days::INT AS days, count(p.trx_date)::BIGINT AS trx_count, coalesce(sum(p.TRX_AMT), 0)::BIGINT AS amount_sum,
       quantile_cont(p.TRX_AMT::DOUBLE, 0.5) AS amount_median,
       coalesce(sum(p.TRX_AMT), 0)::DOUBLE / d.days AS mean_daily_amount, count(p.trx_date)::DOUBLE / d.days AS mean_daily_count
FROM d LEFT JOIN p ON p.trx_date > DATE '2024-06-30' - d.days::INT
GROUP BY d.days"""
TRX_NORMALIZE_DATE_SQL = (
    f"SELECT CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM, recv_ts, trx_date FROM ({TRX_PARSED_VIEW_SQL}) "
    "WHERE trx_date IS NOT NULL"
)
TRX_NORMALIZE_TIME_SQL = (
    f"SELECT CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM, recv_ts, time_key FROM ({TRX_PARSED_VIEW_SQL}) "
    "WHERE time_key IS NOT NULL"
)
TRX_RECENT_WINDOW_SQL = _W + " SELECT CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM, recv_ts, trx_date FROM w"
TRX_TIME_RANGE_SQL = (
    f"SELECT CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM, recv_ts, time_key FROM ({TRX_PARSED_VIEW_SQL}) "
    "WHERE time_key >= 100000 AND time_key < 120000"
)
TRX_DAILY_AMOUNT_SQL = _W + " SELECT trx_date, sum(TRX_AMT)::BIGINT AS amount_sum FROM w GROUP BY trx_date"
TRX_DAILY_COUNT_SQL = _W + " SELECT trx_date, count(*)::BIGINT AS trx_count FROM w GROUP BY trx_date"
TRX_DAILY_MEDIAN_AMOUNT_SQL = (
    _W + " SELECT trx_date, quantile_cont(TRX_AMT::DOUBLE, 0.5) AS amount_median FROM w GROUP BY trx_date"
)
TRX_SLOT_COUNTS_SQL = _WS + """
SELECT r.slot::INT AS slot, count(s.slot)::BIGINT AS trx_count
FROM range(12) r(slot) LEFT JOIN s ON s.slot = r.slot GROUP BY r.slot"""
TRX_RECENT_BUSIEST_SLOTS_SQL = _WS + """,
c AS (SELECT r.slot, count(s.slot) AS n FROM range(12) r(slot) LEFT JOIN s ON s.slot = r.slot GROUP BY r.slot)
SELECT rank::INT AS rank, slot::INT AS slot, n::BIGINT AS trx_count
FROM (SELECT *, row_number() OVER (ORDER BY n DESC, slot) AS rank FROM c) WHERE rank <= 3"""
TRX_CITY_SLOT_COUNTS_SQL = _WS + """,
cities AS (SELECT DISTINCT CTY_NAM FROM s)
SELECT c.CTY_NAM, r.slot::INT AS slot, count(s.slot)::BIGINT AS trx_count
FROM cities c CROSS JOIN range(12) r(slot)
LEFT JOIN s ON s.CTY_NAM IS NOT DISTINCT FROM c.CTY_NAM AND s.slot = r.slot
GROUP BY c.CTY_NAM, r.slot"""
TRX_CLIENT_TOP_SLOTS_SQL = _WS + """,
clients AS (SELECT DISTINCT CLT_COD FROM s),
c AS (SELECT cl.CLT_COD, r.slot, count(s.slot) AS n FROM clients cl CROSS JOIN range(12) r(slot)
      LEFT JOIN s ON s.CLT_COD = cl.CLT_COD AND s.slot = r.slot GROUP BY cl.CLT_COD, r.slot)
SELECT CLT_COD, rank::INT AS rank, slot::INT AS slot, n::BIGINT AS trx_count
FROM (SELECT *, row_number() OVER (PARTITION BY CLT_COD ORDER BY n DESC, slot) AS rank FROM c) WHERE rank <= 3"""
TRX_CLIENT_RECENT_STATS_SQL = _W + """
SELECT CLT_COD, count(*)::BIGINT AS trx_count, coalesce(sum(TRX_AMT), 0)::BIGINT AS amount_sum,
       quantile_cont(TRX_AMT::DOUBLE, 0.5) AS amount_median
FROM w GROUP BY CLT_COD"""
TRX_BAD_ROWS_SQL = f"""
SELECT CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM, recv_ts, trx_date IS NULL AS bad_date, time_key IS NULL AS bad_time
FROM ({TRX_PARSED_VIEW_SQL}) WHERE trx_date IS NULL OR time_key IS NULL"""
TRX_REGION_RECENT_AMOUNT_SQL = _W + """
SELECT c.region_name, count(*)::BIGINT AS trx_count, coalesce(sum(w.TRX_AMT), 0)::BIGINT AS amount_sum
FROM w LEFT JOIN city_regions c
  ON lower(regexp_replace(w.CTY_NAM, '^\\s+|\\s+$', '', 'g')) = lower(c.city_name)
GROUP BY c.region_name"""
TRX_SEGMENT_AMOUNT_PERCENTILES_SQL = _W + """
SELECT lower(a.segment) AS segment, count(*)::BIGINT AS trx_count,
       quantile_cont(w.TRX_AMT::DOUBLE, 0.25) AS p25, quantile_cont(w.TRX_AMT::DOUBLE, 0.5) AS p50,
       quantile_cont(w.TRX_AMT::DOUBLE, 0.9) AS p90
FROM w LEFT JOIN client_accounts a ON a.CLT_COD = w.CLT_COD
WHERE w.TRX_AMT IS NOT NULL GROUP BY lower(a.segment)"""
TRX_AMOUNT_BAND_COUNTS_SQL = """
SELECT b.band_id, b.band_name, count(t.TRX_AMT)::BIGINT AS trx_count, coalesce(sum(t.TRX_AMT), 0)::BIGINT AS amount_sum
FROM amount_bands b LEFT JOIN trx_log t
  ON (b.lo_amt IS NULL OR t.TRX_AMT >= b.lo_amt) AND (b.hi_amt IS NULL OR t.TRX_AMT < b.hi_amt)
GROUP BY b.band_id, b.band_name"""
TRX_UNKNOWN_CLIENTS_SQL = """
SELECT CLT_COD, count(*)::BIGINT AS trx_count, min(recv_ts) AS first_recv, max(recv_ts) AS last_recv
FROM trx_log WHERE CLT_COD NOT IN (SELECT CLT_COD FROM client_accounts) GROUP BY CLT_COD"""
TRX_CLIENT_DAILY_ACTIVITY_SQL = _W + """
SELECT CLT_COD, trx_date, count(*)::BIGINT AS trx_count, coalesce(sum(TRX_AMT), 0)::BIGINT AS amount_sum
FROM w GROUP BY CLT_COD, trx_date"""
TRX_CITY_RECENT_MEDIAN_SQL = _W + """
SELECT c.city_name, count(*)::BIGINT AS trx_count, quantile_cont(w.TRX_AMT::DOUBLE, 0.5) AS amount_median
FROM w LEFT JOIN city_regions c
  ON lower(regexp_replace(w.CTY_NAM, '^\\s+|\\s+$', '', 'g')) = lower(c.city_name)
GROUP BY c.city_name"""
TRX_REFUND_SHARE_SQL = _W + """
SELECT lower(a.segment) AS segment, count(*)::BIGINT AS trx_count,
       count(*) FILTER (WHERE w.TRX_AMT < 0)::BIGINT AS refund_count,
       coalesce(sum(w.TRX_AMT) FILTER (WHERE w.TRX_AMT < 0), 0)::BIGINT AS refund_amount,
       (count(*) FILTER (WHERE w.TRX_AMT < 0))::DOUBLE / count(*) AS refund_share
FROM w LEFT JOIN client_accounts a ON a.CLT_COD = w.CLT_COD GROUP BY lower(a.segment)"""
TRX_BAND_DAILY_COUNTS_SQL = _W + """
SELECT b.band_id, b.band_name, w.trx_date, count(*)::BIGINT AS trx_count, sum(w.TRX_AMT)::BIGINT AS amount_sum
FROM w JOIN amount_bands b
  ON (b.lo_amt IS NULL OR w.TRX_AMT >= b.lo_amt) AND (b.hi_amt IS NULL OR w.TRX_AMT < b.hi_amt)
GROUP BY b.band_id, b.band_name, w.trx_date"""
TRX_CLIENT_SLOT_SHIFT_SQL = f"""
WITH p AS ({TRX_PARSED_VIEW_SQL}),
s AS (SELECT CLT_COD, trx_date > DATE '2024-06-23' AS cur, trx_hour // 2 AS slot FROM p
      WHERE trx_date > DATE '2024-06-16' AND trx_hour IS NOT NULL),
c AS (SELECT CLT_COD, cur, slot, count(*) AS n FROM s GROUP BY CLT_COD, cur, slot),
b AS (SELECT CLT_COD, cur, slot FROM (
        SELECT *, row_number() OVER (PARTITION BY CLT_COD, cur ORDER BY n DESC, slot) AS r FROM c) WHERE r = 1)
SELECT CLT_COD, max(CASE WHEN cur THEN slot END)::INT AS current_slot, max(CASE WHEN NOT cur THEN slot END)::INT AS previous_slot,
       coalesce(max(CASE WHEN cur THEN slot END) <> max(CASE WHEN NOT cur THEN slot END), false) AS shifted
FROM b GROUP BY CLT_COD"""
TRX_CLIENT_DORMANCY_SQL = f"""
WITH p AS ({TRX_PARSED_VIEW_SQL}),
last AS (SELECT CLT_COD, max(trx_date) AS last_trx_date FROM p WHERE trx_date IS NOT NULL GROUP BY CLT_COD)
SELECT a.CLT_COD, last.last_trx_date, date_diff('day', last.last_trx_date, DATE '2024-06-30')::INT AS gap_days
FROM client_accounts a LEFT JOIN last ON last.CLT_COD = a.CLT_COD
WHERE last.last_trx_date IS NULL OR last.last_trx_date <= DATE '2024-05-31'"""
TRX_CITY_SPELLING_REPORT_SQL = """
WITH s AS (SELECT CTY_NAM, count(*) AS n FROM trx_log GROUP BY CTY_NAM)
SELECT c.city_name, s.CTY_NAM AS spelling, s.n::BIGINT AS trx_count
FROM s LEFT JOIN city_regions c ON lower(regexp_replace(s.CTY_NAM, '^\\s+|\\s+$', '', 'g')) = lower(c.city_name)"""
TRX_CLIENT_VELOCITY_SQL = f"""
WITH p AS ({TRX_PARSED_VIEW_SQL}),
t AS (SELECT CLT_COD, epoch(trx_date::TIMESTAMP)::BIGINT + (time_key // 10000) * 3600 + ((time_key // 100) % 100) * 60
             + time_key % 100 AS sec
      FROM p WHERE trx_date > DATE '2024-06-23' AND time_key IS NOT NULL),
c AS (SELECT CLT_COD, count(*) OVER (PARTITION BY CLT_COD ORDER BY sec RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS n
      FROM t)
SELECT CLT_COD, max(n)::BIGINT AS max_in_window FROM c GROUP BY CLT_COD"""
TRX_DUPLICATE_CANDIDATES_SQL = """
SELECT CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM, count(*)::BIGINT AS copies, min(recv_ts) AS first_recv,
       max(recv_ts) AS last_recv, (epoch_us(max(recv_ts)) - epoch_us(min(recv_ts))) / 1000000.0 AS spread_seconds
FROM trx_log GROUP BY CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM HAVING count(*) > 1"""
