"""Table jobs over a folder of tables: column statistics, projections, ordering and joins.

Each function takes the session and the folder holding the tables and returns
a DataFrame. Statistics read one column of the transaction log (``TRX_AMT``)
or of the client accounts; joins pair the log with the client accounts, the
amount bands or the city table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trxlens.operators import relational as rel
from trxlens.operators import stats
from trxlens.sources.tables import read_table

TRX_ORDER = ("recv_ts", "CLT_COD", "CTY_NAM", "TRX_AMT", "TRX_DAT", "TRX_TIM")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trx_log")


def table_avg(spark: SparkSession, data_dir: str, column: str = "TRX_AMT") -> DataFrame:
    """Mean of one column of the transaction log."""
    return stats.table_avg(_log(spark, data_dir), column)


def table_mean(spark: SparkSession, data_dir: str, column: str = "TRX_AMT") -> DataFrame:
    """Mean of one column of the transaction log, under the name ``mean_value``."""
    return stats.table_mean(_log(spark, data_dir), column)


def table_sum(spark: SparkSession, data_dir: str, column: str = "TRX_AMT") -> DataFrame:
    """Exact sum of one column of the transaction log."""
    return stats.table_sum(_log(spark, data_dir), column)


def table_max(spark: SparkSession, data_dir: str, column: str = "TRX_AMT") -> DataFrame:
    """Largest value of one column of the transaction log."""
    return stats.table_max(_log(spark, data_dir), column)


def table_min(spark: SparkSession, data_dir: str, column: str = "TRX_AMT") -> DataFrame:
    """Smallest value of one column of the transaction log."""
    return stats.table_min(_log(spark, data_dir), column)


def table_median(spark: SparkSession, data_dir: str, column: str = "TRX_AMT") -> DataFrame:
    """Exact median of one column of the transaction log."""
    return stats.table_median(_log(spark, data_dir), column)


def table_percentile(spark: SparkSession, data_dir: str, column: str = "TRX_AMT", q: float = 90) -> DataFrame:
    """Exact interpolated percentile (0-100 scale) of one column of the transaction log."""
    return stats.table_percentile(_log(spark, data_dir), column, q)


def table_quantile_rank(spark: SparkSession, data_dir: str, column: str = "TRX_AMT", p: str = "0.9") -> DataFrame:
    """Exact rank quantile (0-1 scale) of one column of the transaction log."""
    return stats.table_quantile_rank(_log(spark, data_dir), column, p)


def table_percentile_approx(spark: SparkSession, data_dir: str, column: str = "TRX_AMT", p: float = 0.9) -> DataFrame:
    """Approximate percentile within a 1% rank error, for columns too large to rank exactly."""
    return stats.table_percentile_approx(_log(spark, data_dir), column, p, 0.01)


def table_column_profile(spark: SparkSession, data_dir: str, column: str = "credit_limit") -> DataFrame:
    """Every whole-column statistic of the accounts' credit limit in one row, from one read."""
    return stats.column_profile(read_table(spark, data_dir, "client_accounts"), column)


def mean_by_position(spark: SparkSession, data_dir: str, position: int = 2) -> DataFrame:
    """Mean of the log column at a zero-based schema position (the amount by default)."""
    return stats.mean_by_position(_log(spark, data_dir), position)


def select_by_position(spark: SparkSession, data_dir: str, position: int = 2) -> DataFrame:
    """The log column at a zero-based schema position (the amount by default)."""
    return rel.select_by_position(_log(spark, data_dir), position)


def sort_column(spark: SparkSession, data_dir: str, column: str = "TRX_AMT") -> DataFrame:
    """One log column in ascending order, NULLs first, numbered ``pos``."""
    return rel.sort_column(_log(spark, data_dir), column)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` log rows in arrival order (ties by every other column), numbered ``row_no``."""
    return rel.preview(_log(spark, data_dir), n, TRX_ORDER)


def _accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "client_accounts")


# Clients holding more than this share of the log are salted in account joins.
HOT_CLIENT_SHARE = 0.01


def _account_join(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    return rel.equi_join(
        _log(spark, data_dir),
        _accounts(spark, data_dir),
        "CLT_COD",
        "CLT_COD",
        how,
        "acct_CLT_COD",
        hot_key_support=HOT_CLIENT_SHARE,
    )


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions paired with their client's account."""
    return _account_join(spark, data_dir, "inner")


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions with their account where one exists, kept either way."""
    return _account_join(spark, data_dir, "left")


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts with their transactions, accounts without any kept."""
    return _account_join(spark, data_dir, "right")


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions and accounts, unmatched rows of both sides kept."""
    return _account_join(spark, data_dir, "full")


def join_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose client has an account, each once."""
    return _account_join(spark, data_dir, "semi")


def join_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose client has no account."""
    return _account_join(spark, data_dir, "anti")


def join_cross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city paired with every amount band (both tables are small and fixed)."""
    return rel.cross_join(read_table(spark, data_dir, "city_regions"), read_table(spark, data_dir, "amount_bands"))


def join_theta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction joined to the amount band whose range holds its amount (a range condition)."""
    bands = read_table(spark, data_dir, "amount_bands").select("band_id", "band_name", "lo_amt", "hi_amt")
    cond = "(lo_amt IS NULL OR TRX_AMT >= lo_amt) AND (hi_amt IS NULL OR TRX_AMT < hi_amt)"
    joined = rel.theta_join(_log(spark, data_dir), bands, cond, "inner")
    return joined.select(*[F.col(c) for c in _log(spark, data_dir).columns], "band_id", "band_name")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered as views.

TABLE_AVG_SQL = "SELECT avg(TRX_AMT) AS avg_value FROM trx_log"
TABLE_MEAN_SQL = "SELECT avg(TRX_AMT) AS mean_value FROM trx_log"
TABLE_SUM_SQL = "SELECT sum(TRX_AMT)::BIGINT AS sum_value FROM trx_log"
TABLE_MAX_SQL = "SELECT max(TRX_AMT) AS max_value FROM trx_log"
TABLE_MIN_SQL = "SELECT min(TRX_AMT) AS min_value FROM trx_log"
TABLE_MEDIAN_SQL = "SELECT quantile_cont(TRX_AMT::DOUBLE, 0.5) AS median_value FROM trx_log"
TABLE_PERCENTILE_SQL = "SELECT quantile_cont(TRX_AMT::DOUBLE, 0.9) AS percentile_value FROM trx_log"
TABLE_QUANTILE_RANK_SQL = """
WITH v AS (SELECT TRX_AMT AS x, row_number() OVER (ORDER BY TRX_AMT) AS rn FROM trx_log WHERE TRX_AMT IS NOT NULL),
k AS (SELECT count(*) AS n, count(*) * 0.9 AS k FROM v)
SELECT (CASE WHEN k.n = 0 THEN NULL
             WHEN k.k = floor(k.k) AND k.k = 0 THEN (SELECT x FROM v WHERE rn = 1)
             WHEN k.k = floor(k.k) AND k.k = k.n THEN (SELECT x FROM v WHERE rn = k.n)
             WHEN k.k = floor(k.k) THEN ((SELECT x FROM v WHERE rn = k.k) + (SELECT x FROM v WHERE rn = k.k + 1)) / 2.0
             ELSE (SELECT x FROM v WHERE rn = ceil(k.k)) END)::DOUBLE AS quantile_value
FROM k"""
TABLE_COLUMN_PROFILE_SQL = """
SELECT count(credit_limit)::BIGINT AS value_count, sum(credit_limit)::BIGINT AS sum_value, avg(credit_limit) AS avg_value,
       min(credit_limit) AS min_value, max(credit_limit) AS max_value,
       quantile_cont(credit_limit::DOUBLE, 0.5) AS median_value, quantile_cont(credit_limit::DOUBLE, 0.25) AS p25_value
FROM client_accounts"""
MEAN_BY_POSITION_SQL = "SELECT avg(TRX_AMT) AS mean_value FROM trx_log"
SELECT_BY_POSITION_SQL = "SELECT TRX_AMT FROM trx_log"
SORT_COLUMN_SQL = "SELECT row_number() OVER (ORDER BY TRX_AMT NULLS FIRST) AS pos, TRX_AMT FROM trx_log"
PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY recv_ts NULLS FIRST, CLT_COD NULLS FIRST, CTY_NAM NULLS FIRST, TRX_AMT NULLS FIRST,
                          TRX_DAT NULLS FIRST, TRX_TIM NULLS FIRST)::INT AS row_no,
       CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM, recv_ts
FROM trx_log
ORDER BY recv_ts NULLS FIRST, CLT_COD NULLS FIRST, CTY_NAM NULLS FIRST, TRX_AMT NULLS FIRST, TRX_DAT NULLS FIRST,
         TRX_TIM NULLS FIRST
LIMIT 20"""
_ACCOUNT_COLS = "a.CLT_COD AS acct_CLT_COD, a.segment, a.home_city, a.opened_on, a.credit_limit"
_TRX_COLS = "t.CLT_COD, t.CTY_NAM, t.TRX_AMT, t.TRX_DAT, t.TRX_TIM, t.recv_ts"
JOIN_INNER_SQL = f"SELECT {_TRX_COLS}, {_ACCOUNT_COLS} FROM trx_log t JOIN client_accounts a ON t.CLT_COD = a.CLT_COD"
JOIN_LEFT_SQL = f"SELECT {_TRX_COLS}, {_ACCOUNT_COLS} FROM trx_log t LEFT JOIN client_accounts a ON t.CLT_COD = a.CLT_COD"
JOIN_RIGHT_SQL = f"SELECT {_TRX_COLS}, {_ACCOUNT_COLS} FROM trx_log t RIGHT JOIN client_accounts a ON t.CLT_COD = a.CLT_COD"
JOIN_FULL_SQL = f"SELECT {_TRX_COLS}, {_ACCOUNT_COLS} FROM trx_log t FULL JOIN client_accounts a ON t.CLT_COD = a.CLT_COD"
JOIN_SEMI_SQL = f"SELECT {_TRX_COLS} FROM trx_log t SEMI JOIN client_accounts a ON t.CLT_COD = a.CLT_COD"
JOIN_ANTI_SQL = f"SELECT {_TRX_COLS} FROM trx_log t ANTI JOIN client_accounts a ON t.CLT_COD = a.CLT_COD"
JOIN_CROSS_SQL = "SELECT c.*, b.* FROM city_regions c CROSS JOIN amount_bands b"
JOIN_THETA_SQL = f"""
SELECT {_TRX_COLS}, b.band_id, b.band_name FROM trx_log t JOIN amount_bands b
  ON (b.lo_amt IS NULL OR t.TRX_AMT >= b.lo_amt) AND (b.hi_amt IS NULL OR t.TRX_AMT < b.hi_amt)"""
