"""Statistics, projections, ordering and joins against reference SQL over the same tables."""

from __future__ import annotations

import csv
import re

import pytest

from tests.oracle import assert_same, duck
from trxlens.plans import catalog_jobs as C
from trxlens.plans import file_jobs as FJ
from trxlens.plans import table_jobs as TJ

CASES = [
    (TJ.table_avg, TJ.TABLE_AVG_SQL),
    (TJ.table_sum, TJ.TABLE_SUM_SQL),
    (TJ.table_mean, TJ.TABLE_MEAN_SQL),
    (TJ.table_max, TJ.TABLE_MAX_SQL),
    (TJ.table_min, TJ.TABLE_MIN_SQL),
    (TJ.table_median, TJ.TABLE_MEDIAN_SQL),
    (TJ.table_percentile, TJ.TABLE_PERCENTILE_SQL),
    (TJ.table_quantile_rank, TJ.TABLE_QUANTILE_RANK_SQL),
    (TJ.table_column_profile, TJ.TABLE_COLUMN_PROFILE_SQL),
    (TJ.mean_by_position, TJ.MEAN_BY_POSITION_SQL),
    (TJ.select_by_position, TJ.SELECT_BY_POSITION_SQL),
    (TJ.sort_column, TJ.SORT_COLUMN_SQL),
    (TJ.preview, TJ.PREVIEW_SQL),
    (TJ.join_cross, TJ.JOIN_CROSS_SQL),
    (TJ.join_inner, TJ.JOIN_INNER_SQL),
    (TJ.join_left, TJ.JOIN_LEFT_SQL),
    (TJ.join_right, TJ.JOIN_RIGHT_SQL),
    (TJ.join_full, TJ.JOIN_FULL_SQL),
    (TJ.join_semi, TJ.JOIN_SEMI_SQL),
    (TJ.join_anti, TJ.JOIN_ANTI_SQL),
    (TJ.join_theta, TJ.JOIN_THETA_SQL),
    (FJ.json_select_nested, FJ.JSON_SELECT_NESTED_SQL),
    (FJ.csv_select_all, FJ.CSV_SELECT_ALL_SQL),
    (FJ.csv_select_columns, FJ.CSV_SELECT_COLUMNS_SQL),
    (FJ.csv_select_lenient, FJ.CSV_SELECT_LENIENT_SQL),
    (FJ.csv_short_lines, FJ.CSV_SHORT_LINES_SQL),
    (FJ.trx_csv_typed_load, FJ.TRX_CSV_TYPED_LOAD_SQL),
    (C.catalog_load_text, C.CATALOG_LOAD_TEXT_SQL),
    (C.catalog_load_then_stats, C.CATALOG_LOAD_THEN_STATS_SQL),
    (C.catalog_table_select, C.CATALOG_TABLE_SELECT_SQL),
    (C.table_scan, C.TABLE_SCAN_SQL),
    (C.catalog_load_json_table, C.CATALOG_LOAD_JSON_TABLE_SQL),
    (FJ.json_scan, FJ.JSON_SCAN_SQL),
    (FJ.trx_json_export_metrics, FJ.TRX_JSON_EXPORT_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def _csv_rows_by_python(data_dir: str) -> list[tuple]:
    """The CSV export parsed line by line with Python's csv module, as a brute-force statement of the rules."""
    lines = duck(data_dir).execute("SELECT line FROM trx_csv_lines").fetchall()
    out = []
    for (line,) in lines:
        if line == "":
            continue
        body = line[:-1] if line.endswith("\r") else line
        cells = next(csv.reader([body]))
        cells = (cells + [None] * 5)[:5]
        cells = [c if c not in ("", None) else None for c in cells]
        amount = cells[3]
        value = int(amount) if amount is not None and re.fullmatch(r"[+-]?[0-9]+", amount) else None
        if value is not None and not -(2**31) <= value < 2**31:
            value = None
        out.append((cells[0], cells[1], cells[2], value, cells[4]))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_csv_table_load_matches_python_parse(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = [tuple(r) for r in C.catalog_load_csv_table(spark, data_dir).collect()]
    assert sorted(got, key=repr) == sorted(_csv_rows_by_python(data_dir), key=repr)
