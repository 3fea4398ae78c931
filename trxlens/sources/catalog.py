"""Catalog tables: create, load (append), scan, select, and register files as tables or views.

Everything goes through the session's catalog, so a table created here is
found by name later in the same session. Loads always append, never
overwrite: loading a file twice doubles its rows. Text is converted to the
table's own schema by position (see :mod:`trxlens.sources.delimited` and
:mod:`trxlens.sources.json_lines`), then written with ``insertInto``, which
matches columns by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trxlens.session import fresh_name, fresh_path
from trxlens.sources.delimited import HIVE_NULL, HIVE_SEPARATOR, parse_delimited, parse_quoted_csv, read_lines
from trxlens.sources.json_lines import parse_json_lines, split_readable

LOAD = "load_id"  # partition column of tables that keep their loads apart
FORMATS = ("parquet", "json", "csv", "orc")
CSV_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"'}


def quote_name(name: str) -> str:
    """A possibly database-qualified table name with each part quoted."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def create_database(spark: SparkSession, prefix: str = "trxlens") -> str:
    """A new database whose managed tables live under the shared folder; returns its name."""
    name = fresh_name(prefix)
    location = fresh_path(spark, "db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_name(name)} LOCATION '{location}'")
    return name


def create_table(
    spark: SparkSession, name: str, ddl: str, fmt: str = "parquet", location: str | None = None, by_load: bool = False
) -> DataFrame:
    """Create table ``name`` with columns ``ddl`` unless it exists; a second call changes nothing.

    With ``by_load`` it has a further column ``load_id``, by which it is
    partitioned; each load fills a partition of its own and may be repeated.
    """
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {FORMATS}")
    where = f" LOCATION '{location}'" if location else ""
    # Spark's CSV writer trims blanks by default; stored text must stay exact.
    stored = ", ".join(f"{k} '{v}'" for k, v in CSV_OPTIONS.items())
    options = f" OPTIONS ({stored})" if fmt == "csv" else ""
    parts = f" PARTITIONED BY ({LOAD})" if by_load else ""
    ddl = f"{ddl}, {LOAD} STRING" if by_load else ddl
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({ddl}) USING {fmt}{options}{parts}{where}")
    return spark.table(name)


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_name(name)}").collect()
    return next((r["data_type"] for r in rows if r["col_name"] == "Location"), None)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Name existing files as catalog table ``name`` (an external table; the files stay where they are).

    Registering the same files again is a no-op; a table of that name over
    other files is an error rather than a silent mix-up.
    """
    if spark.catalog.tableExists(name):
        where = _location(spark, name) or ""
        if where.rstrip("/").removeprefix("file:") != path.rstrip("/").removeprefix("file:"):
            raise ValueError(f"table {name} already exists over {where}, not {path}")
        return spark.table(name)
    spark.sql(f"CREATE TABLE {quote_name(name)} USING {fmt} LOCATION '{path}'")
    return spark.table(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """All rows of catalog table ``name``; an unknown name is an error."""
    return spark.table(name)


def table_select(spark: SparkSession, name: str, select_text: str) -> DataFrame:
    """Evaluate a select list, with any trailing clause, against one table.

    The text follows ``FROM <table> SELECT``, so expressions, aliases,
    ``DISTINCT`` and a trailing ``WHERE``, ``GROUP BY``, ``HAVING``,
    ``ORDER BY`` or ``LIMIT`` all pass through to Spark SQL. The table name
    is bound as an identifier parameter; the select text must come from a
    trusted caller.
    """
    return spark.sql(f"FROM IDENTIFIER(:table) SELECT {select_text}", args={"table": name})


def _append(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    target = spark.table(name)
    if LOAD in target.columns:
        rows = rows.withColumn(LOAD, F.lit(fresh_name("load")))
    rows.select(*[F.col(f"`{c}`") for c in target.columns]).write.insertInto(name, overwrite=False)
    return spark.table(name)


def append_once(rows: DataFrame, name: str, load: str) -> None:
    """Put ``rows`` into table ``name`` as load ``load``; doing so again replaces them, so nothing is lost or repeated.

    The table must have been created with ``by_load``: each load is a partition of its own.
    """
    spark = rows.sparkSession
    columns = ", ".join(f"`{c}`" for c in spark.table(name).columns if c != LOAD)
    spark.sql(f"INSERT OVERWRITE TABLE {quote_name(name)} PARTITION ({LOAD} = '{load}') SELECT {columns} FROM {{rows}}", rows=rows)


def load_text(
    spark: SparkSession,
    name: str,
    source: str | DataFrame,
    sep: str = HIVE_SEPARATOR,
    null_text: str | None = HIVE_NULL,
    line_col: str = "value",
) -> DataFrame:
    """Append delimited text (a path, or a DataFrame of lines) to table ``name``, field ``k`` to column ``k``.

    Text-table rules: split on ``sep``; a missing field or ``null_text`` is
    NULL; extra fields are ignored; strings are kept exactly; a field that
    does not convert to its column's type is NULL. Returns the table.
    """
    lines = read_lines(spark, source) if isinstance(source, str) else source
    schema = spark.table(name).schema
    return _append(spark, name, parse_delimited(lines, schema, sep, null_text, line_col))


def load_csv(spark: SparkSession, name: str, source: str | DataFrame, line_col: str = "value") -> DataFrame:
    """Append headerless CSV (a path, or a DataFrame of lines) to table ``name`` under the table's schema."""
    lines = read_lines(spark, source) if isinstance(source, str) else source
    schema = spark.table(name).schema
    return _append(spark, name, parse_quoted_csv(lines, schema, line_col))


def load_json(
    spark: SparkSession, name: str, source: str | DataFrame, line_col: str = "value", keep: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Append JSON Lines (a path, or a DataFrame of lines) to table ``name`` under the table's own schema.

    Returns (the table, the lines that are not one JSON object). Blank lines
    are skipped; keys match exactly; a field of the wrong JSON type is NULL.
    """
    lines = read_lines(spark, source) if isinstance(source, str) else source
    schema = spark.table(name).schema
    parsed = parse_json_lines(lines, schema, line_col, keep)
    good, bad = split_readable(parsed, keep)
    return _append(spark, name, good.drop(*keep)), bad


def create_file_table(spark: SparkSession, name: str, ddl: str, fmt: str, location: str | None = None) -> DataFrame:
    """Create a table stored as JSON or CSV files; see :func:`create_table`."""
    if fmt not in ("json", "csv"):
        raise ValueError("a file table is stored as json or csv")
    return create_table(spark, name, ddl, fmt, location)


def load_file_table(spark: SparkSession, name: str, source: str | DataFrame, fmt: str) -> DataFrame:
    """Append a JSON or CSV file to a table under the table's schema; returns the table."""
    if fmt == "json":
        return load_json(spark, name, source)[0]
    if fmt == "csv":
        return load_csv(spark, name, source)
    raise ValueError("file loads take json or csv")
