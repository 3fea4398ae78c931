"""Physical plans and cross-metric laws of the reports on the sf0.01 tables."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from trxlens.functions.parsing import time_key
from trxlens.plans import table_jobs as TJ
from trxlens.plans import trx_reports as R


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_busiest_slots_reads_two_columns_once_with_a_pushed_filter(spark, sf001):
    text = plan_text(R.trx_recent_busiest_slots(spark, sf001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "GreaterThanOrEqual(TRX_DAT,2024)" in text
    assert "ReadSchema: struct<TRX_DAT:string,TRX_TIM:string>" in text
    assert "Join" not in text


@pytest.mark.parametrize(
    "job",
    [R.trx_recent_count, R.trx_recent_busiest_slots, R.trx_client_top_slots, R.trx_region_recent_amount,
     R.trx_recent_amount_median, R.trx_segment_amount_percentiles, TJ.sort_column, TJ.join_theta],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


@pytest.mark.parametrize("job", [TJ.join_full, TJ.join_right])
def test_outer_joins_keep_the_skewed_side_splittable(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "FullOuter" not in text and "RightOuter" not in text


def test_window_laws(spark, sf001):
    count = R.trx_recent_count(spark, sf001).first()[0]
    total = R.trx_recent_amount_sum(spark, sf001).first()[0]
    slots_total = R.trx_slot_counts(spark, sf001).agg(F.sum("trx_count")).first()[0]
    dated_times = R.trx_recent_window(spark, sf001).where(time_key("TRX_TIM").isNotNull()).count()
    assert slots_total == dated_times <= count
    assert R.trx_daily_count(spark, sf001).agg(F.sum("trx_count")).first()[0] == count
    assert R.trx_daily_amount(spark, sf001).agg(F.sum("amount_sum")).first()[0] == total
    assert R.trx_recent_mean_daily_amount(spark, sf001).first()[0] * 7 == pytest.approx(total)
    summary = R.trx_recent_summary(spark, sf001).first()
    assert (summary["trx_count"], summary["amount_sum"]) == (count, total)


def test_median_definitions_agree(spark, sf001):
    median = TJ.table_median(spark, sf001).first()[0]
    assert TJ.table_percentile(spark, sf001, q=50).first()[0] == pytest.approx(median)
    assert TJ.table_quantile_rank(spark, sf001, p="0.5").first()[0] == pytest.approx(median)


def test_repartitioning_changes_nothing(spark, sf001):
    base = sorted(map(tuple, R.trx_client_recent_stats(spark, sf001).collect()))
    log = R._log(spark, sf001).repartition(13, "CTY_NAM")
    again = sorted(map(tuple, R.trx.client_recent_stats(R.trx.recent_window(log, R.AS_OF, R.DAYS, "drop")).collect()))
    assert base == again


def test_lenient_selection_also_gives_the_matched_columns(spark, sf0001):
    from trxlens.plans import file_jobs

    with pytest.warns(UserWarning, match="missing from some headers"):
        file_jobs.csv_select_lenient(spark, sf0001, view="made_for_test")
    exact = file_jobs.csv_select_columns(spark, sf0001)
    assert spark.table("made_for_test").exceptAll(exact).isEmpty() and spark.table("made_for_test").count() == exact.count() > 0
