"""Jobs over raw exports: JSON Lines, headerless and header-first CSV, delimited text.

The exports are kept as tables of lines (``line_id``/``line``, or sheets of
``sheet_id``/``line_no``/``line``); each job parses the lines with Spark
expressions, so the same code serves files read with
:func:`trxlens.sources.delimited.read_lines`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trxlens.functions.json_fields import allow_repeated_keys, parse_object, typed_fields
from trxlens.functions.parsing import trx_date
from trxlens.operators.transactions import TRX_DECLARED_DDL, TRX_DECLARED_SCHEMA, TRX_JSON_SCHEMA, cutoff_date
from trxlens.session import cut_lineage, fresh_path
from trxlens.sources import catalog, delimited, json_lines, sheets
from trxlens.sources.tables import read_table

# The column request used by the spreadsheet-export reports.
SHEET_REQUEST = ("city", "Amount", "note", "kind", "label", "id", "city")


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON transaction export read under the five-field schema; unreadable lines kept visible."""
    lines = read_table(spark, data_dir, "trx_json_lines")
    return json_lines.parse_json_lines(lines, TRX_JSON_SCHEMA, "line")


def json_select_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster's employee first names as one array, in element order, never exploded."""
    rosters = read_table(spark, data_dir, "rosters")
    return json_lines.select_path(rosters, ("roster_id",), "employees.firstName", "first_names")


def csv_select_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the spreadsheet exports under its header name, in long form."""
    return sheets.sheet_cells(read_table(spark, data_dir, "sheet_lines"))


def csv_select_columns(spark: SparkSession, data_dir: str, requested=SHEET_REQUEST) -> DataFrame:
    """Requested columns of the spreadsheet exports, matched exactly, in header order."""
    return sheets.sheet_select(read_table(spark, data_dir, "sheet_lines"), requested)


def csv_select_lenient(
    spark: SparkSession, data_dir: str, requested=SHEET_REQUEST, view: str = "csv_matched_columns"
) -> DataFrame:
    """Requested names missing from each export's header (with a warning); the matched columns become session view ``view``."""
    matched, missing = sheets.sheet_select_lenient(read_table(spark, data_dir, "sheet_lines"), requested)
    matched.createOrReplaceTempView(view)
    return missing


def csv_short_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the CSV export that hold at most one field."""
    return delimited.short_lines(read_table(spark, data_dir, "trx_csv_lines"))


def trx_csv_typed_load(spark: SparkSession, data_dir: str, view: str = "trx_csv_typed") -> DataFrame:
    """The CSV export under the declared non-null five-field schema, registered as a session view.

    Lines with a missing, extra, empty or unconvertible field are written to
    a quarantine table in the shared folder instead.
    """
    lines = read_table(spark, data_dir, "trx_csv_lines")
    valid, quarantine = delimited.declared_csv(lines, TRX_DECLARED_SCHEMA)
    quarantine.write.mode("errorifexists").parquet(fresh_path(spark, "quarantine-csv"))
    valid.createOrReplaceTempView(view)
    return spark.table(view)


def trx_json_export_metrics(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 6, 30), days: int = 7
) -> DataFrame:
    """Recent count and total straight from the raw JSON export, unreadable lines set aside.

    The export is parsed once. What is saved of it are the recent rows'
    amounts, one flag per other line and the unreadable lines, which go on
    to a quarantine table with their line ids.
    """
    lines = read_table(spark, data_dir, "trx_json_lines")
    parsed = json_lines.parse_json_lines(lines, TRX_JSON_SCHEMA, "line", keep=("line_id",))
    bad = F.col("corrupt_record").isNotNull()
    recent = ~bad & F.coalesce(trx_date("TRX_DAT") > F.lit(cutoff_date(as_of, days)), F.lit(False))
    kept = cut_lineage(
        parsed.select(
            F.when(bad, F.col("line_id")).alias("line_id"),
            F.col("corrupt_record").alias("line"),
            recent.alias("recent"),
            F.when(recent, F.col("TRX_AMT")).alias("amount"),
        )
    )
    unreadable = kept.where(F.col("line").isNotNull()).select("line_id", "line")
    unreadable.write.mode("errorifexists").parquet(fresh_path(spark, "quarantine-json"))
    return kept.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count("line").alias("lines_quarantined"),
        F.count_if("recent").alias("trx_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("amount_sum"),
    )


def trx_exports_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON, CSV and text exports in one catalog table under the declared schema.

    A line is accepted when all five fields are there, none is empty and the
    amount is a 32-bit integer. The other lines that are not blank go to a
    quarantine table with their source and line id.
    """
    allow_repeated_keys(spark)
    schema, line = TRX_DECLARED_SCHEMA, F.col("line")
    comma = F.split(F.regexp_replace(line, "\r\\z", ""), ",", -1)
    marked = delimited.literal_split(line, delimited.HIVE_SEPARATOR)
    exports = {
        "json": ("trx_json_lines", typed_fields(parse_object("line"), schema)),
        "csv": ("trx_csv_lines", delimited.fields_to_schema(F.when(F.size(comma) == 5, comma), schema, minus_only=True)),
        "text": ("trx_hive_lines", delimited.fields_to_schema(marked, schema, delimited.HIVE_NULL, minus_only=True)),
    }
    parsed = None
    for source, (name, fields) in exports.items():
        lines = read_table(spark, data_dir, name).where(~line.rlike(r"^\s*$"))
        rows = lines.select(F.lit(source).alias("source"), "line_id", "line", *fields)
        parsed = rows if parsed is None else parsed.unionByName(rows)
    complete = F.lit(True)
    for field in schema.fields:
        complete = complete & F.col(field.name).isNotNull() & (F.col(field.name).cast("string") != "")
    parsed = cut_lineage(parsed.select("source", "line_id", *schema.names, F.when(~complete, line).alias("rejected")))
    rejected = parsed.where(F.col("rejected").isNotNull()).select("source", "line_id", F.col("rejected").alias("line"))
    rejected.write.mode("errorifexists").parquet(fresh_path(spark, "quarantine-exports"))
    table = f"{catalog.create_database(spark)}.transactions"
    catalog.create_table(spark, table, f"source STRING, line_id BIGINT, {TRX_DECLARED_DDL}")
    parsed.where(F.col("rejected").isNull()).drop("rejected").write.insertInto(table)
    return spark.table(table)


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the JSON export, nested ones too, with the JSON types found there and their lines."""
    return json_lines.field_inventory(read_table(spark, data_dir, "trx_json_lines"), "line")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the tables registered as views.

JSON_SELECT_NESTED_SQL = "SELECT roster_id, [e.firstName FOR e IN employees] AS first_names FROM rosters"
CSV_SHORT_LINES_SQL = "SELECT line_id, line FROM trx_csv_lines WHERE NOT contains(line, ',')"
_SHEET_HEAD = """
h AS (SELECT sheet_id, sheet_name, string_split(line, ',') AS names FROM sheet_lines WHERE line_no = 1),
d AS (SELECT sheet_id, line_no, string_split(line, ',') AS cells FROM sheet_lines WHERE line_no > 1 AND line <> '')"""
CSV_SELECT_ALL_SQL = f"""
WITH {_SHEET_HEAD},
hc AS (SELECT sheet_id, generate_subscripts(names, 1) AS col_pos, unnest(names) AS col_name FROM h)
SELECT d.sheet_id, d.line_no, hc.col_pos::INT AS col_pos, hc.col_name, coalesce(d.cells[hc.col_pos], '') AS value
FROM d JOIN hc ON d.sheet_id = hc.sheet_id"""
CSV_SELECT_COLUMNS_SQL = f"""
WITH {_SHEET_HEAD},
hc AS (SELECT sheet_id, generate_subscripts(names, 1) AS col_pos, unnest(names) AS col_name FROM h),
pick AS (SELECT sheet_id, col_name, min(col_pos) AS col_pos FROM hc
         WHERE col_name IN ('city', 'Amount', 'note', 'kind', 'label', 'id') GROUP BY sheet_id, col_name)
SELECT d.sheet_id, d.line_no, pick.col_pos::INT AS col_pos, pick.col_name, coalesce(d.cells[pick.col_pos], '') AS value
FROM d JOIN pick ON d.sheet_id = pick.sheet_id"""
CSV_SELECT_LENIENT_SQL = f"""
WITH {_SHEET_HEAD},
req(missing_name) AS (VALUES ('city'), ('Amount'), ('note'), ('kind'), ('label'), ('id'))
SELECT h.sheet_id, h.sheet_name, req.missing_name FROM h CROSS JOIN req
WHERE NOT list_contains(h.names, req.missing_name)"""
TRX_CSV_TYPED_LOAD_SQL = """
WITH s AS (SELECT line_id, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM trx_csv_lines WHERE line <> '')
SELECT line_id, f[1] AS TRX_DAT, f[2] AS TRX_TIM, f[3] AS CLT_COD, TRY_CAST(f[4] AS INT) AS TRX_AMT, f[5] AS CTY_NAM
FROM s
WHERE len(f) = 5 AND NOT list_contains(f, '') AND regexp_matches(f[4], '^-?[0-9]+$') AND TRY_CAST(f[4] AS INT) IS NOT NULL"""

# Typed fields of the JSON export: a field counts only with the JSON type of its column.
_JSON_TYPED = """
WITH l AS (SELECT line_id, line, trim(line, ' ' || chr(9) || chr(13) || chr(10) || chr(12) || chr(11)) AS t
           FROM trx_json_lines WHERE NOT regexp_matches(line, '^\\s*$')),
p AS (SELECT line_id, line, CASE WHEN json_valid(t) AND json_type(t) = 'OBJECT' THEN t::JSON END AS j FROM l)
SELECT line_id, line, j,
  CASE WHEN json_type(j, '$.CLT_COD') = 'VARCHAR' THEN j->>'$.CLT_COD' END AS CLT_COD,
  CASE WHEN json_type(j, '$.CTY_NAM') = 'VARCHAR' THEN j->>'$.CTY_NAM' END AS CTY_NAM,
  CASE WHEN json_type(j, '$.TRX_AMT') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.TRX_AMT' AS BIGINT) END AS TRX_AMT,
  CASE WHEN json_type(j, '$.TRX_DAT') = 'VARCHAR' THEN j->>'$.TRX_DAT' END AS TRX_DAT,
  CASE WHEN json_type(j, '$.TRX_TIM') = 'VARCHAR' THEN j->>'$.TRX_TIM' END AS TRX_TIM
FROM p"""
JSON_SCAN_SQL = f"""
SELECT CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM, CASE WHEN j IS NULL THEN line END AS corrupt_record
FROM ({_JSON_TYPED})"""
TRX_JSON_EXPORT_METRICS_SQL = f"""
WITH t AS ({_JSON_TYPED}),
d AS (SELECT *, CASE WHEN regexp_matches(TRX_DAT, '(?s)^[0-9]{{4}}.[0-9]{{2}}.[0-9]{{2}}')
  THEN try_strptime(substr(TRX_DAT, 1, 4) || substr(TRX_DAT, 6, 2) || substr(TRX_DAT, 9, 2), '%Y%m%d')::DATE END AS trx_date
  FROM t)
SELECT count(*)::BIGINT AS lines_read, count(*) FILTER (WHERE j IS NULL)::BIGINT AS lines_quarantined,
       count(*) FILTER (WHERE j IS NOT NULL AND trx_date > DATE '2024-06-23')::BIGINT AS trx_count,
       coalesce(sum(TRX_AMT) FILTER (WHERE j IS NOT NULL AND trx_date > DATE '2024-06-23'), 0)::BIGINT AS amount_sum
FROM d"""
JSON_INGEST_SQL = f"SELECT line_id, CLT_COD, CTY_NAM, TRX_AMT, TRX_DAT, TRX_TIM FROM ({_JSON_TYPED}) WHERE j IS NOT NULL"
TRX_EXPORTS_CONSOLIDATE_SQL = f"""
WITH j AS (SELECT 'json' AS source, line_id, TRX_DAT, TRX_TIM, CLT_COD, TRY_CAST(TRX_AMT AS INT) AS TRX_AMT, CTY_NAM FROM ({_JSON_TYPED})),
c AS (SELECT line_id, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM trx_csv_lines),
h AS (SELECT line_id, [CASE WHEN x <> '\\N' THEN x END FOR x IN string_split(line, chr(1))] AS f FROM trx_hive_lines),
t AS (SELECT 'csv' AS source, line_id, f FROM c WHERE len(f) = 5 UNION ALL SELECT 'text', line_id, f FROM h WHERE len(f) >= 5),
a AS (SELECT * FROM j UNION ALL
      SELECT source, line_id, f[1], f[2], f[3], CASE WHEN regexp_matches(f[4], '^-?[0-9]+$') THEN TRY_CAST(f[4] AS INT) END, f[5] FROM t)
SELECT * FROM a WHERE TRX_DAT <> '' AND TRX_TIM <> '' AND CLT_COD <> '' AND TRX_AMT IS NOT NULL AND CTY_NAM <> ''"""
