"""The transaction operators on a log whose time is a timestamp column (the shared events table)."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trxlens.operators import transactions as trx

# Figures for the events table, as_of 2024-01-30, 7 days, value as the amount.
EXPECTED = {
    "sf0.001": (207, 10077.96, 36.03, [(1, 8, 28), (2, 0, 22), (3, 1, 20)]),
    "sf0.01": (2331, 113708.77, 34.24, [(1, 2, 216), (2, 7, 207), (3, 5, 206)]),
}


@pytest.mark.parametrize("sf", sorted(EXPECTED))
def test_events_as_transactions(spark, sf):
    events = spark.read.parquet(os.path.join(data_root(), sf, "events.parquet"))
    log = events.select("ts", F.col("value").cast("decimal(18,2)").alias("amount"))
    w = trx.recent_window(log, dt.date(2024, 1, 30), 7, date_col="ts")
    count, total, median, top = EXPECTED[sf]
    assert trx.trade_count(w).first()[0] == count
    assert float(trx.amount_sum(w, "amount").first()[0]) == pytest.approx(total, abs=1e-9)
    assert trx.amount_median(w, "amount").first()[0] == pytest.approx(median)
    slots = trx.top_slots(trx.with_slot(w, time_col="ts"), 3).orderBy("rank").collect()
    assert [tuple(r) for r in slots] == top
