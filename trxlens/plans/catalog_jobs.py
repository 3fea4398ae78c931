"""Catalog jobs: create tables, load exports into them, scan and query them by name.

Every job works in a database of its own, created under the shared folder,
so repeated runs never collide and never touch tables they did not create.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trxlens.operators.transactions import TRX_DECLARED_DDL
from trxlens.session import fresh_path
from trxlens.sources import catalog
from trxlens.sources.tables import read_table, table_path

TRX_JSON_DDL = "CLT_COD STRING, CTY_NAM STRING, TRX_AMT BIGINT, TRX_DAT STRING, TRX_TIM STRING"
SELECT_LARGE_AMOUNTS = "CLT_COD, TRX_AMT, TRX_DAT WHERE TRX_AMT >= 1000000"


def catalog_load_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw transaction table and append the ``\\x01``-delimited export to it."""
    db = catalog.create_database(spark)
    name = f"{db}.trx_raw"
    catalog.create_table(spark, name, TRX_DECLARED_DDL)
    lines = read_table(spark, data_dir, "trx_hive_lines")
    return catalog.load_text(spark, name, lines, line_col="line")


def catalog_load_csv_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a CSV-stored transaction table and append the headerless CSV export to it."""
    db = catalog.create_database(spark)
    name = f"{db}.trx_csv_tab"
    catalog.create_file_table(spark, name, TRX_DECLARED_DDL, "csv")
    return catalog.load_csv(spark, name, read_table(spark, data_dir, "trx_csv_lines"), line_col="line")


def catalog_load_json_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a JSON-stored transaction table and append the JSON Lines export under its schema."""
    db = catalog.create_database(spark)
    name = f"{db}.trx_json_tab"
    catalog.create_file_table(spark, name, TRX_JSON_DDL, "json")
    lines = read_table(spark, data_dir, "trx_json_lines")
    table, unreadable = catalog.load_json(spark, name, lines, line_col="line", keep=("line_id",))
    # The lines that are not one JSON object are reported in a table of their own.
    unreadable.write.mode("errorifexists").parquet(fresh_path(spark, "quarantine-json-table"))
    return table


def catalog_load_then_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw table if absent, load the delimited export, then report the amount statistics by name."""
    db = catalog.create_database(spark)
    name = f"{db}.trx_raw"
    catalog.create_table(spark, name, TRX_DECLARED_DDL)
    catalog.load_text(spark, name, read_table(spark, data_dir, "trx_hive_lines"), line_col="line")
    table = catalog.table_scan(spark, name)
    amt = F.col("TRX_AMT")
    return table.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum(amt).cast("long").alias("sum_value"),
        F.try_divide(F.sum(amt.cast("decimal(38,0)")).cast("double"), F.count(amt).cast("double")).alias("avg_value"),
        F.max(amt).alias("max_value"),
        F.min(amt).alias("min_value"),
    )


def catalog_table_select(spark: SparkSession, data_dir: str, select_text: str = SELECT_LARGE_AMOUNTS) -> DataFrame:
    """A caller's select list with a trailing clause, run against the log registered as a catalog table."""
    db = catalog.create_database(spark)
    name = f"{db}.trx_log"
    catalog.register_table(spark, name, table_path(data_dir, "trx_log"))
    return catalog.table_select(spark, name, select_text)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the client accounts, read back by name from the catalog."""
    db = catalog.create_database(spark)
    name = f"{db}.client_accounts"
    catalog.register_table(spark, name, table_path(data_dir, "client_accounts"))
    return catalog.table_scan(spark, name)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered as views.

_HIVE_FIELDS = """
WITH s AS (SELECT string_split(line, chr(1)) AS f FROM trx_hive_lines),
n AS (SELECT [CASE WHEN x = '\\N' THEN NULL ELSE x END FOR x IN f] AS f FROM s)"""
CATALOG_LOAD_TEXT_SQL = _HIVE_FIELDS + """
SELECT f[1] AS TRX_DAT, f[2] AS TRX_TIM, f[3] AS CLT_COD,
       CASE WHEN regexp_matches(f[4], '^[+-]?[0-9]+$') THEN TRY_CAST(f[4] AS INT) END AS TRX_AMT, f[5] AS CTY_NAM
FROM n"""
CATALOG_LOAD_THEN_STATS_SQL = f"""
WITH t AS ({CATALOG_LOAD_TEXT_SQL})
SELECT count(*)::BIGINT AS row_count, sum(TRX_AMT)::BIGINT AS sum_value, avg(TRX_AMT) AS avg_value,
       max(TRX_AMT) AS max_value, min(TRX_AMT) AS min_value FROM t"""
CATALOG_TABLE_SELECT_SQL = "SELECT CLT_COD, TRX_AMT, TRX_DAT FROM trx_log WHERE TRX_AMT >= 1000000"
TABLE_SCAN_SQL = "SELECT * FROM client_accounts"
CATALOG_LOAD_JSON_TABLE_SQL = """
WITH l AS (SELECT trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)) AS t
           FROM trx_json_lines WHERE NOT regexp_matches(line, '^\\s*$')),
j AS (SELECT t::JSON AS j FROM l WHERE json_valid(t) AND json_type(t) = 'OBJECT')
SELECT CASE WHEN json_type(j, '$.CLT_COD') = 'VARCHAR' THEN j->>'$.CLT_COD' END AS CLT_COD,
       CASE WHEN json_type(j, '$.CTY_NAM') = 'VARCHAR' THEN j->>'$.CTY_NAM' END AS CTY_NAM,
       CASE WHEN json_type(j, '$.TRX_AMT') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.TRX_AMT' AS BIGINT) END AS TRX_AMT,
       CASE WHEN json_type(j, '$.TRX_DAT') = 'VARCHAR' THEN j->>'$.TRX_DAT' END AS TRX_DAT,
       CASE WHEN json_type(j, '$.TRX_TIM') = 'VARCHAR' THEN j->>'$.TRX_TIM' END AS TRX_TIM
FROM j"""
