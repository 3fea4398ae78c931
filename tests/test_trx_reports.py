"""Transaction reports against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from trxlens.plans import trx_reports as R

CASES = [
    (R.trx_recent_count, R.TRX_RECENT_COUNT_SQL),
    (R.trx_recent_amount_sum, R.TRX_RECENT_AMOUNT_SUM_SQL),
    (R.trx_recent_amount_median, R.TRX_RECENT_AMOUNT_MEDIAN_SQL),
    (R.trx_recent_mean_daily_amount, R.TRX_RECENT_MEAN_DAILY_AMOUNT_SQL),
    (R.trx_recent_mean_daily_count, R.TRX_RECENT_MEAN_DAILY_COUNT_SQL),
    (R.trx_recent_mean_per_trade, R.TRX_RECENT_MEAN_PER_TRADE_SQL),
    (R.trx_recent_summary, R.TRX_RECENT_SUMMARY_SQL),
    (R.trx_window_sweep, R.TRX_WINDOW_SWEEP_SQL),
    (R.trx_normalize_date, R.TRX_NORMALIZE_DATE_SQL),
    (R.trx_normalize_time, R.TRX_NORMALIZE_TIME_SQL),
    (R.trx_recent_window, R.TRX_RECENT_WINDOW_SQL),
    (R.trx_time_range, R.TRX_TIME_RANGE_SQL),
    (R.trx_daily_amount, R.TRX_DAILY_AMOUNT_SQL),
    (R.trx_daily_count, R.TRX_DAILY_COUNT_SQL),
    (R.trx_daily_median_amount, R.TRX_DAILY_MEDIAN_AMOUNT_SQL),
    (R.trx_slot_counts, R.TRX_SLOT_COUNTS_SQL),
    (R.trx_recent_busiest_slots, R.TRX_RECENT_BUSIEST_SLOTS_SQL),
    (R.trx_city_slot_counts, R.TRX_CITY_SLOT_COUNTS_SQL),
    (R.trx_client_top_slots, R.TRX_CLIENT_TOP_SLOTS_SQL),
    (R.trx_client_recent_stats, R.TRX_CLIENT_RECENT_STATS_SQL),
    (R.trx_bad_rows, R.TRX_BAD_ROWS_SQL),
    (R.trx_region_recent_amount, R.TRX_REGION_RECENT_AMOUNT_SQL),
    (R.trx_segment_amount_percentiles, R.TRX_SEGMENT_AMOUNT_PERCENTILES_SQL),
    (R.trx_amount_band_counts, R.TRX_AMOUNT_BAND_COUNTS_SQL),
    (R.trx_unknown_clients, R.TRX_UNKNOWN_CLIENTS_SQL),
    (R.trx_client_daily_activity, R.TRX_CLIENT_DAILY_ACTIVITY_SQL),
    (R.trx_city_recent_median, R.TRX_CITY_RECENT_MEDIAN_SQL),
    (R.trx_refund_share, R.TRX_REFUND_SHARE_SQL),
    (R.trx_band_daily_counts, R.TRX_BAND_DAILY_COUNTS_SQL),
    (R.trx_client_slot_shift, R.TRX_CLIENT_SLOT_SHIFT_SQL),
    (R.trx_client_dormancy, R.TRX_CLIENT_DORMANCY_SQL),
    (R.trx_city_spelling_report, R.TRX_CITY_SPELLING_REPORT_SQL),
    (R.trx_client_velocity, R.TRX_CLIENT_VELOCITY_SQL),
    (R.trx_duplicate_candidates, R.TRX_DUPLICATE_CANDIDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_report_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_approximate_quantiles_keep_their_rank_error(spark, request, folder):
    from trxlens.plans import table_jobs as TJ

    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    checks = [
        (R.trx_recent_amount_median_approx(spark, data_dir).first()[0], 0.5,
         R._W + " SELECT TRX_AMT AS x FROM w WHERE TRX_AMT IS NOT NULL"),
        (TJ.table_percentile_approx(spark, data_dir).first()[0], 0.9,
         "SELECT TRX_AMT AS x FROM trx_log WHERE TRX_AMT IS NOT NULL"),
    ]
    for value, p, values_sql in checks:
        n, below, at, present = con.execute(
            f"SELECT count(*), count(*) FILTER (WHERE x < {value}), count(*) FILTER (WHERE x <= {value}), "
            f"count(*) FILTER (WHERE x = {value}) FROM ({values_sql})"
        ).fetchone()
        assert present > 0
        assert below <= p * n + 0.01 * n and at >= p * n - 0.01 * n
