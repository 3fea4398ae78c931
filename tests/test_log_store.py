"""A log stored by transaction date: every row kept, windows pruned to their partitions."""

from __future__ import annotations

import io
import os
import tempfile
from contextlib import redirect_stdout

from trxlens.operators import transactions as trx
from trxlens.plans import trx_reports as R
from trxlens.sources.log_store import read_stored_log, store_log
from trxlens.sources.tables import read_table


def test_stored_log_prunes_the_window(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="trxlens-store-"), "log")
    log = read_table(spark, sf001, "trx_log")
    store_log(log, path)
    stored = read_stored_log(spark, path)
    assert stored.count() == log.count()
    window = trx.recent_window(stored, R.AS_OF, R.DAYS, on_bad="drop", date_col="trx_date")
    assert trx.trade_count(window).first()[0] == R.trx_recent_count(spark, sf001).first()[0]
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        trx.trade_count(window).explain("formatted")
    assert "PartitionFilters: [isnotnull(trx_date" in buffer.getvalue()
    stored_summary = trx.recent_summary(stored, R.AS_OF, R.DAYS, date_col="trx_date").first()
    assert tuple(stored_summary) == tuple(R.trx_recent_summary(spark, sf001).first())


def test_stored_log_keeps_unreadable_rows_and_daily_counts(spark, sf001):
    path = os.path.join(tempfile.mkdtemp(prefix="trxlens-store-"), "log")
    log = read_table(spark, sf001, "trx_log")
    store_log(log, path)
    stored = read_stored_log(spark, path)
    assert stored.count() == log.count()
    assert stored.where("trx_date IS NULL").count() == trx.normalize_date(log, on_bad="keep").where("trx_date IS NULL").count()
    daily = trx.daily_count(trx.recent_window(stored, R.AS_OF, R.DAYS, on_bad="drop", date_col="trx_date"))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, R.trx_daily_count(spark, sf001).collect()))
