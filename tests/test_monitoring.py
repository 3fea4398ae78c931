"""Monitoring reports and export inventories: hand-built rows, and reference SQL over the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same, duck
from trxlens.plans import file_jobs, monitoring
from trxlens.sources import json_lines, log_store, sheets

LOG_DDL = "CLT_COD string, CTY_NAM string, TRX_AMT bigint, TRX_DAT string, TRX_TIM string, recv_ts timestamp_ntz"
DAY = dt.datetime(2024, 6, 28)


def write_log(spark, folder, rows):
    """Made-up log rows (client, amount, date text, arrival) as table ``trx_log``; returns the data folder."""
    full = [(client, None, amount, date, "10:00:00", arrived) for client, amount, date, arrived in rows]
    spark.createDataFrame(full, LOG_DDL).write.parquet(f"{folder}/trx_log.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job,sql",
    [
        (monitoring.trx_resend_free_summary, monitoring.TRX_RESEND_FREE_SUMMARY_SQL),
        (monitoring.trx_report_backfill, monitoring.TRX_REPORT_BACKFILL_SQL),
        (monitoring.trx_credit_limit_breaches, monitoring.TRX_CREDIT_LIMIT_BREACHES_SQL),
        (monitoring.trx_client_scores, monitoring.TRX_CLIENT_SCORES_SQL),
        (file_jobs.trx_exports_consolidate, file_jobs.TRX_EXPORTS_CONSOLIDATE_SQL),
    ],
)
def test_report_matches_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql)


def test_only_copies_a_day_after_the_first_are_resent(spark, tmp_path):
    hours = [0, 1, 24, 25, 60]
    rows = [("a", 10, "2024-06-28", DAY + dt.timedelta(hours=h)) for h in hours] + [("a", None, "2024-06-28", DAY)]
    row = monitoring.trx_resend_free_summary(spark, write_log(spark, tmp_path, rows)).first()
    assert (row["trx_count"], row["amount_sum"], row["resent_count"]) == (4, 30, 2)


def test_late_rows_change_no_earlier_report(spark, tmp_path):
    rows = [("a", 10, "2024-06-28", DAY), ("b", 30, "2024-06-28", DAY + dt.timedelta(days=2))]
    found = monitoring.trx_report_backfill(spark, write_log(spark, tmp_path, rows), first=dt.date(2024, 6, 27))
    got = [tuple(r)[1:] for r in found.orderBy("as_of").collect()]
    assert got == [(0, 0, None, 0, 0), (1, 10, 10.0, 1, 30), (1, 10, 10.0, 1, 30), (2, 40, 20.0, 0, 0)]


def test_a_repeated_load_changes_neither_store_nor_report(spark, tmp_path):
    rows = [("a", 1, "2024-06-28", DAY), ("a", 1, "2024-06-28", DAY), ("b", 5, "n/a", DAY)]
    rows += [("c", 2, "2024-06-28", DAY + dt.timedelta(days=1)), ("c", 3, "2024/06/29", DAY + dt.timedelta(days=1))]
    log = spark.read.parquet(f"{write_log(spark, tmp_path, rows)}/trx_log.parquet")
    store, unreadable = f"{tmp_path}/store", f"{tmp_path}/unreadable"
    for loads in (log, log.where("recv_ts < '2024-06-29'")):
        log_store.store_loads(loads, store, unreadable)
        report = log_store.load_report(spark.read.parquet(store), spark.read.parquet(unreadable)).orderBy("load_date")
        day = DAY.date()
        assert [tuple(r) for r in report.collect()] == [
            (day, 3, 1, 2, 1, 1, day),
            (day + dt.timedelta(days=1), 2, 0, 5, 2, 1, day),
        ]


def test_field_inventory_tells_types_as_written(spark):
    # Made-up lines: nesting, numbers in several spellings, a repeated key, and lines that are not one object.
    lines = ['{"a": 1, "b": {"c": [1, 2.0, {"d": null}], "e": []}}', ' {"a": 1e2, "a": "x"}\r', '{"a": 1} {"a": 2}', "[1]", "", '{"a": NaN}', '{"a": true, "b": {}}']
    df = spark.createDataFrame([(x,) for x in [*lines, None]], "line string")
    assert {tuple(r) for r in json_lines.field_inventory(df).collect()} == {
        ("a", "integer", 1), ("a", "string", 1), ("a", "boolean", 1), ("b", "object", 2), ("b.c", "array", 1),
        ("b.c[]", "integer", 1), ("b.c[]", "decimal", 1), ("b.c[]", "object", 1), ("b.c[].d", "null", 1), ("b.e", "array", 1),
    }


def test_profile_of_csv_files(spark, tmp_path):
    # Made-up files: a repeated name, a short line, an empty line, and a file with a header only.
    (tmp_path / "one.csv").write_text("x,x,y\n1,-2,ab\n\n7\n")
    (tmp_path / "two.csv").write_text("y,z\n")
    lines = sheets.read_csv_folder(spark, str(tmp_path))
    assert sorted(r["line"] for r in lines.where("line_no = 1").collect()) == ["x,x,y", "y,z"]
    got = {tuple(r) for r in sheets.column_profile(lines).collect()}
    assert got == {("x", 1, 4, 3, 3, 3, 2), ("y", 2, 2, 1, 0, 1, 2), ("z", 1, 0, 0, 0, 0, 0)}
