"""Client counts, the clustered store and version comparison: reference SQL and small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.oracle import assert_same, duck, duck_rows, spark_rows
from trxlens.operators import audience, ordered_rows
from trxlens.operators.baselines import unusual_amounts
from trxlens.plans import client_reports
from trxlens.sources import clustered_store, log_versions

LOG = "CLT_COD string, CTY_NAM string, TRX_AMT long, TRX_DAT string, TRX_TIM string, recv_ts timestamp_ntz"
NOON = dt.datetime(2024, 3, 5, 12)


def log_of(spark, rows):
    """Made-up log rows of (client, date text, arrival)."""
    return spark.createDataFrame([(client, None, 1, date, "10:00:00", at) for client, date, at in rows], LOG)


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_cube_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(client_reports.trx_client_cube(spark, data_dir), duck(data_dir), client_reports.TRX_CLIENT_CUBE_SQL)


def test_active_clients_lie_within_five_percent(spark, sf001):
    found = {r[:2]: r[2] for r in spark_rows(client_reports.trx_active_clients(spark, sf001))[1]}
    exact = {r[:2]: r[2] for r in duck_rows(duck(sf001), client_reports.TRX_ACTIVE_CLIENTS_EXACT_SQL)[1]}
    assert found.keys() == exact.keys() and len(found) == 546
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_many_clients_are_estimated_and_counted(spark):
    log = log_of(spark, [("none", "n/a", NOON)]).unionByName(
        spark.range(40_000).selectExpr("cast(id % 30000 as string) CLT_COD", "null CTY_NAM", "1L TRX_AMT", "date_format(date_add(date'2024-03-01', int(id % 3)), 'yyyy/MM/dd') TRX_DAT", "'' TRX_TIM", "timestamp_ntz'2024-03-05' recv_ts")
    )
    day = dt.date(2024, 3, 3)
    (estimate,) = [r.client_count for r in audience.active_clients(audience.daily_sketches(log), day, day, [3]).collect()]
    assert abs(estimate - 30_000) < 1500
    assert audience.exact_active_clients(log, day, 3).first()[0] == 30_000
    assert audience.exact_active_clients(log, dt.date(2024, 3, 1), 3).first()[0] < 30_000


def test_clustered_answers_match_sql_and_open_few_files(spark, sf001):
    found = client_reports.trx_clustered_store(spark, sf001)
    rows = found.collect()
    assert all(r.files_read <= r.files_total / 2 for r in rows)
    answers = spark.createDataFrame([tuple(r)[:3] for r in rows], "filter_no int, row_count long, amount_sum long")
    assert_same(answers, duck(sf001), client_reports.TRX_CLUSTERED_STORE_ANSWERS_SQL)


def test_clustered_store_keeps_every_row(spark, tmp_path):
    log = log_of(spark, [(c, d, NOON) for c in ("a", "b", "a") for d in ("2024-03-05", "n/a", None, "2024/03/06")])
    clustered_store.store_clustered(log, f"{tmp_path}/s", fewest_files=4)
    assert clustered_store.read_clustered(spark, f"{tmp_path}/s").drop("trx_date").exceptAll(log).isEmpty()
    assert clustered_store.read_clustered(spark, f"{tmp_path}/s").count() == 12
    assert clustered_store.read_clustered(spark, f"{tmp_path}/s", "a", (dt.date(2024, 3, 6),) * 2).count() == 2
    assert clustered_store.read_clustered(spark, f"{tmp_path}/s", days=(dt.date(2023, 1, 1),) * 2).count() == 0


def test_only_changed_days_are_compared(spark, tmp_path):
    day = lambda n: NOON + dt.timedelta(days=n)
    old = [("a", "x", day(0)), ("b", None, day(0)), ("a", "x", day(1)), ("a", "x", day(1)), ("c", "x", day(2))]
    new = [("b", None, day(0)), ("a", "x", day(0)), ("a", "x", day(1)), ("d", "x", day(3))]
    for name, rows in (("old", old), ("new", new)):
        log_versions.store_version(log_of(spark, rows), f"{tmp_path}/{name}")
    days = log_versions.changed_days(spark, f"{tmp_path}/old", f"{tmp_path}/new")
    assert sorted(days) == [day(n).date() for n in (1, 2, 3)]
    for first, second, expected in (("old", "new", {("a", 2, 1), ("c", 1, 0), ("d", 0, 1)}), ("new", "old", {("a", 1, 2), ("c", 0, 1), ("d", 1, 0)})):
        found = log_versions.version_diff(spark, f"{tmp_path}/{first}", f"{tmp_path}/{second}")
        assert {(r.CLT_COD, r.old_count, r.new_count) for r in found.collect()} == expected
    assert log_versions.version_diff(spark, f"{tmp_path}/old", f"{tmp_path}/old").count() == 0


def stacked(rows):
    """Refunds of (client, amount, time) rows, each with the purchase on top of its stack."""
    open_, found = {}, []
    for client, at, amount in sorted(rows, key=lambda r: (r[1], r[2] < 0)):
        stack = open_.setdefault((client, abs(amount)), [])
        if amount > 0:
            stack.append(at)
        elif amount < 0:
            found.append((client, -amount, at, stack.pop() if stack else None))
    return sorted(found, key=repr)


def test_refunds_take_back_the_latest_purchase_left(spark, tmp_path):
    draw = random.Random(6)
    # One client with long stacks that reach over many ranges, others with few rows, repeats and equal times.
    rows = [("busy", NOON + dt.timedelta(minutes=draw.randrange(4000)), draw.choice((5, 5, -5) if i < 900 else (5, -5, -5))) for i in range(1800)]
    rows += [(draw.choice("abcd"), NOON + dt.timedelta(minutes=draw.randrange(20)), draw.choice((5, -5, 7, -7, 0))) for _ in range(200)]
    full = [(c, None, a, f"{t:%Y-%m-%d}", f"{t:%H.%M.%S}", NOON) for c, t, a in rows] + [("a", None, -5, "n/a", "10:00:00", NOON), ("a", None, None, "2024-03-05", "10:00:00", NOON)]
    spark.createDataFrame(full, LOG).write.parquet(f"{tmp_path}/trx_log.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = sorted((tuple(r) for r in client_reports.trx_refund_match(spark, str(tmp_path)).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == stacked(rows)


def test_larger_tables_are_matched_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ordered_rows, "ROWS_PER_TASK", 100)
    draw = random.Random(7)
    rows = [(draw.choice(("busy", "busy", "a", "b")), i, draw.random() < 0.5) for i in range(4000)]
    frame = spark.createDataFrame(rows, "client string, at int, purchase boolean")
    ranged = ordered_rows.in_ranges(frame, ["client"], ["at"])
    assert max(r["count"] for r in ranged.groupBy(ordered_rows.RANGE).count().collect()) < 250
    found = ordered_rows.match_latest(frame, ["client"], ["at"], "purchase", "at", "bought").collect()
    open_, expected = {}, set()
    for client, at, purchase in rows:
        stack = open_.setdefault(client, [])
        if purchase:
            stack.append(at)
        else:
            expected.add((client, at, stack.pop() if stack else None))
    assert len(found) == len(expected) and {(r.client, r.at, r.bought) for r in found} == expected


@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_unusual_amounts_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(client_reports.trx_unusual_amounts(spark, data_dir), duck(data_dir), client_reports.TRX_UNUSUAL_AMOUNTS_SQL)


def test_unusual_amounts_look_back_thirty_days(spark):
    day = dt.date(2024, 5, 31)
    ago = lambda n: day - dt.timedelta(n)
    # Made-up rows: "a" has five amounts with median 10, "b" only four in time, "c" a median of 0, "d" an even count with median 3.5.
    rows = [("a", x, ago(n)) for x, n in ((10, 1), (10, 30), (2, 5), (900, 5), (11, 29), (5000, 31), (None, 2))]
    rows += [("a", 201, day), ("a", 201, day), ("a", 200, day), ("a", None, day), ("a", 1, ago(-1)), ("a", 999, None)]
    rows += [("b", 1, ago(n)) for n in (1, 2, 3, 4, 31)] + [("b", 10**6, day)]
    rows += [("c", x, ago(1)) for x in (-5, 0, 0, 0, 7)] + [("c", 10**6, day)]
    rows += [("d", x, ago(1)) for x in (-9, 1, 3, 4, 8, 10**15)] + [("d", 70, day), ("d", 71, day), ("d", 4 * 10**18, day)]
    log = spark.createDataFrame(rows, "CLT_COD string, TRX_AMT long, trx_date date")
    found = sorted(tuple(r) for r in unusual_amounts(log).where("trx_date = date'2024-05-31'").collect())
    assert found == [("a", 201, day, 10.0, 5), ("a", 201, day, 10.0, 5), ("d", 71, day, 3.5, 6), ("d", 4 * 10**18, day, 3.5, 6)]
    assert unusual_amounts(log.limit(0)).count() == 0
