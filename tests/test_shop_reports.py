"""Event and order reports against reference SQL, and looking back across ranges on small rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tests.oracle import assert_same, duck
from trxlens.operators import events, intervals, ordered_rows
from trxlens.plans import shop_reports

NOON = dt.datetime(2024, 1, 5, 12)
EVENTS = "event_id long, user_id long, ts timestamp_ntz, event_type string"


@pytest.mark.parametrize(
    "job,sql",
    [
        (shop_reports.event_previous_other, shop_reports.EVENT_PREVIOUS_OTHER_SQL),
        (shop_reports.event_visits, shop_reports.EVENT_VISITS_SQL),
        (shop_reports.event_funnel, shop_reports.EVENT_FUNNEL_SQL),
        (shop_reports.orders_open_over_time, shop_reports.ORDERS_OPEN_OVER_TIME_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["odd_dir", "sf001"])
def test_report_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


@pytest.fixture
def many_ranges(spark):
    """Ranges of a few rows each, so that keys reach over many of them."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_values_reach_over_ranges(spark, many_ranges):
    draw = random.Random(2)
    rows = [(user, at, draw.choice([None] * 9 + [at])) for user, n in ((1, 5), (2, 300), (3, 1), (4, 40)) for at in range(n)]
    frame = ordered_rows.in_ranges(spark.createDataFrame(rows, "user int, at int, seen int"), ["user"], ["at"])
    assert frame.select("_range").distinct().count() > 10
    for own in (False, True):
        found = ordered_rows.carry_last(frame, ["user"], ["at"], "last", frame["seen"], own)
        for user, at, last in found.select("user", "at", "last").collect():
            expected = [s for u, a, s in rows if u == user and s is not None and (a < at or own and a == at)]
            assert last == (expected[-1] if expected else None)


def test_a_long_stretch_of_one_type_keeps_what_came_before(spark, many_ranges):
    at = lambda i: NOON + dt.timedelta(seconds=i)
    rows = [(1, 7, at(0), "view"), (2, 7, at(0), "click")] + [(10 + i, 7, at(1 + i), "click") for i in range(200)]
    rows += [(500, 7, at(300), "view"), (501, 8, at(300), "view"), (502, None, at(1), "view"), (503, 7, at(2), None)]
    found = {r.event_id: r.prev_id for r in events.previous_other(spark.createDataFrame(rows, EVENTS)).collect()}
    assert found == {1: None, 2: None, 500: 209, 501: None, 502: None, 503: None} | {10 + i: 1 for i in range(200)}


def test_visits_end_after_exactly_the_idle_time(spark):
    minutes = [0, 0, 29, 58, 88, 200]
    rows = [(i, 1, NOON + dt.timedelta(minutes=m), None) for i, m in enumerate(minutes)]
    found = events.visits(spark.createDataFrame(rows, EVENTS)).orderBy("visit_start").collect()
    assert [((r.visit_start - NOON).seconds // 60, (r.visit_end - NOON).seconds // 60, r.event_count) for r in found] == [(0, 58, 4), (88, 88, 1), (200, 200, 1)]


def test_open_spans(spark):
    day = lambda n: NOON + dt.timedelta(days=n)
    spans = [(day(0), day(3)), (day(1), day(3)), (day(3), day(4)), (day(5), day(5)), (None, day(9)), (day(6), None), (day(7), day(6))]
    found = intervals.open_over_time(spark.createDataFrame(spans, "a timestamp_ntz, b timestamp_ntz"), "a", "b")
    assert sorted(map(tuple, found.collect())) == [(day(0), 1, False), (day(1), 2, True), (day(3), 1, False), (day(4), 0, False)]
