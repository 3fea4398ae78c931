"""Command line: run a job from a short verb phrase.

The phrases, with ``trxlens`` in front (``python -m trxlens ...``)::

    select METRIC from PATH where DAYS [KIND]     count | sum | median | session | mean (amount | trade | single)
    create NAME from SCHEMA type FORMAT           FORMAT: hive (a Parquet table) | json | csv
    load PATH table NAME type FORMAT              append a file: hive (\\x01 text) | json | csv
    select COLUMNS from SOURCE type FORMAT        hive: a select list on table SOURCE; json | csv: a file
    table NAME column COLUMN type AGG             avg | sum | mean | max | min | median
    join LEFT RIGHT [exp CONDITION] [type HOW]    no condition is a cross join

Options: ``--as-of YYYY-MM-DD`` pins the date the transaction window ends on
(today by default); ``--rows N`` sets how many result rows are shown;
``--shared-dir PATH`` names a folder every executor can reach, for jobs that
save something on the way, where the site's settings name none; ``--master``
picks a cluster when the command is not run through ``spark-submit``.

Words sit at fixed positions; each phrase maps to one library function that
returns a DataFrame, which :func:`main` shows. The transaction log may be
Parquet (a ``.parquet`` path) or JSON Lines (anything else).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trxlens.operators import relational as rel
from trxlens.operators import stats
from trxlens.operators import transactions as trx
from trxlens.session import build_session
from trxlens.sources import catalog, json_lines

METRICS = ("count", "sum", "median", "session", "mean")
MEAN_KINDS = ("amount", "trade", "single")
TABLE_AGGS = ("avg", "sum", "mean", "max", "min", "median")
_FORMAT_OF = {"hive": "parquet", "json": "json", "csv": "csv"}


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """A transaction log from Parquet (``.parquet``) or from JSON Lines under the five-field schema."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return json_lines.json_scan(spark, path, trx.TRX_JSON_SCHEMA).drop("corrupt_record")


def _transaction_metric(spark: SparkSession, words: Sequence[str], as_of: dt.date) -> DataFrame:
    metric, path, days = words[1], words[3], int(words[5])
    log = read_log(spark, path)
    if metric == "session":
        return trx.top_slots(trx.with_slot(trx.recent_window(log, as_of, days, "drop"), "drop"), 3)
    window_rows = trx.recent_window(log, as_of, days, "drop")
    if metric == "count":
        return trx.trade_count(window_rows)
    if metric == "sum":
        return trx.amount_sum(window_rows)
    if metric == "median":
        return trx.amount_median(window_rows)
    if metric == "mean":
        kind = words[6] if len(words) > 6 else ""
        if kind == "amount":
            return trx.mean_daily_amount(window_rows, days)
        if kind == "trade":
            return trx.mean_daily_count(window_rows, days)
        if kind == "single":
            return trx.mean_per_trade(window_rows)
        raise ValueError(f"mean needs a kind: one of {MEAN_KINDS}")
    raise ValueError(f"unknown transaction metric {metric!r}; one of {METRICS}")


def _select(spark: SparkSession, columns: str, source: str, fmt: str) -> DataFrame:
    if fmt == "hive":
        return catalog.table_select(spark, source, columns)
    names = [c.strip() for c in columns.split(",")]
    if fmt == "json":
        return rel.select_columns(json_lines.read_json_inferred(spark, source), names)
    if fmt == "csv":
        return _csv_select(spark, source, names)
    raise ValueError("select type must be hive, json or csv")


def _csv_select(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Columns of a header-first CSV file as strings, in file order; unknown names warn.

    Every comma splits (quoting off) and an empty cell reads as the empty string.
    """
    df = spark.read.option("header", True).option("quote", "\u0000").option("lineSep", "\n").csv(path)
    df = df.na.fill("")
    if list(names) == ["*"]:
        return df
    return rel.select_matching(df, names)


def dispatch(spark: SparkSession, words: Sequence[str], as_of: dt.date | None = None) -> DataFrame:
    """Run the job that a verb phrase names and return its result."""
    words = list(words)
    as_of = as_of or dt.date.today()
    if len(words) >= 6 and words[4] == "where":
        return _transaction_metric(spark, words, as_of)
    verb = words[0] if words else ""
    if verb == "create" and len(words) == 6:
        return catalog.create_table(spark, words[1], words[3], _FORMAT_OF[words[5]])
    if verb == "load" and len(words) == 6:
        path, name, fmt = words[1], words[3], words[5]
        if fmt == "hive":
            return catalog.load_text(spark, name, path)
        return catalog.load_file_table(spark, name, path, fmt)
    if verb == "select" and len(words) == 6:
        return _select(spark, words[1], words[3], words[5])
    if verb == "table" and len(words) == 6:
        table, column, agg = words[1], words[3], words[5]
        df = catalog.table_scan(spark, table)
        funcs = {
            "avg": stats.table_avg,
            "sum": stats.table_sum,
            "mean": stats.table_mean,
            "max": stats.table_max,
            "min": stats.table_min,
            "median": stats.table_median,
        }
        if agg not in funcs:
            raise ValueError(f"table aggregate must be one of {TABLE_AGGS}")
        return funcs[agg](df, column)
    if verb == "join" and len(words) >= 3:
        # Each side is known in the condition by its table name without the database.
        left = spark.table(words[1]).alias(words[1].split(".")[-1])
        right = spark.table(words[2]).alias(words[2].split(".")[-1])
        options = dict(zip(words[3::2], words[4::2]))
        return rel.join_tables(left, right, options.get("exp"), options.get("type", "inner"))
    raise ValueError(f"unrecognised command: {' '.join(words)}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one verb phrase from the command line and show its result."""
    parser = argparse.ArgumentParser(
        prog="trxlens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter
    )
    parser.add_argument("words", nargs="+")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None)
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--shared-dir", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master, **({"spark.checkpoint.dir": args.shared_dir} if args.shared_dir else {}))
    try:
        dispatch(spark, args.words, args.as_of).show(args.rows, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
