"""Reports over one small made-up data folder, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from trxlens.plans import file_jobs
from trxlens.plans import trx_reports as R

D28, D29 = dt.date(2024, 6, 28), dt.date(2024, 6, 29)
TS = dt.datetime(2024, 6, 30, 8)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("made-up")
    log = [
        ("a", "Oslo", 10, "2024-06-28", "00:10:00", TS),
        ("a", " oslo", 30, "2024/06/28", "01:59:59", TS),
        ("b", "Lima", -5, "2024-06-29", "23:00:00", TS),
        ("b", "Nowhere", 200, "2024-06-29", "9:05", TS),
        ("x", None, None, "2024-06-29", "12:00:00", TS + dt.timedelta(hours=1)),
        ("x", "Oslo", 7, "2024-06-23", "12:00:00", TS),
        ("a", "Oslo", 9, "n/a", "12:00:00", TS),
    ]
    tables = {
        "trx_log": (log, "CLT_COD string, CTY_NAM string, TRX_AMT bigint, TRX_DAT string, TRX_TIM string, recv_ts timestamp_ntz"),
        "city_regions": ([("Oslo", "North"), ("Lima", "South")], "city_name string, region_name string"),
        "client_accounts": ([("a", "Retail"), ("b", "retail")], "CLT_COD string, segment string"),
        "amount_bands": ([(1, "low", None, 20), (2, "high", 20, None)], "band_id long, band_name string, lo_amt long, hi_amt long"),
        "trx_json_lines": (
            [(1, '{"TRX_AMT": 4, "TRX_DAT": "2024-06-24"}'), (2, '{"TRX_AMT": 8, "TRX_DAT": "2024-06-23"}'), (3, "{"), (4, " ")],
            "line_id long, line string",
        ),
    }
    for name, (rows, ddl) in tables.items():
        spark.createDataFrame(rows, ddl).write.parquet(f"{root}/{name}.parquet")
    return str(root)


EXPECTED = {
    R.trx_region_recent_amount: {("North", 2, 40), ("South", 1, -5), (None, 2, 200)},
    R.trx_segment_amount_percentiles: {("retail", 4, 6.25, 20.0, 149.0)},
    R.trx_unknown_clients: {("x", 2, TS, TS + dt.timedelta(hours=1))},
    R.trx_bad_rows: {
        ("b", "Nowhere", 200, "2024-06-29", "9:05", TS, False, True),
        ("a", "Oslo", 9, "n/a", "12:00:00", TS, True, False),
    },
    R.trx_daily_median_amount: {(D28, 20.0), (D29, 97.5)},
    R.trx_client_daily_activity: {("a", D28, 2, 40), ("b", D29, 2, 195), ("x", D29, 1, 0)},
    R.trx_city_recent_median: {("Oslo", 2, 20.0), ("Lima", 1, -5.0), (None, 2, 200.0)},
    R.trx_band_daily_counts: {(1, "low", D28, 1, 10), (2, "high", D28, 1, 30), (1, "low", D29, 1, -5), (2, "high", D29, 1, 200)},
    file_jobs.trx_json_export_metrics: {(3, 1, 1, 4)},
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report_rows(spark, folder, job):
    rows = [tuple(r) for r in job(spark, folder).collect()]
    assert len(rows) == len(EXPECTED[job]) and set(rows) == EXPECTED[job]


def test_slots_of_cities_as_written(spark, folder):
    rows = [tuple(r) for r in R.trx_city_slot_counts(spark, folder).collect()]
    assert len(rows) == 4 * 12
    assert {r for r in rows if r[2]} == {("Oslo", 0, 1), (" oslo", 0, 1), ("Lima", 11, 1), (None, 6, 1)}
