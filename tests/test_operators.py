"""Operators on small hand-built rows, including odd ones: bad dates, ties, NULL keys, empty windows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from trxlens.operators import relational as rel
from trxlens.operators import stats
from trxlens.operators import transactions as trx
from trxlens.operators.quantiles import QuantileSpec, exact_quantiles, ranged_pairs

TRX_DDL = "TRX_DAT string, TRX_TIM string, CLT_COD string, TRX_AMT bigint, CTY_NAM string"
# Made-up transactions around one week: boundaries of the window, of slots, a repeat, other separators.
WEEK = [
    ("2024-01-23", "23:59:59", "c1", 1000, "North"),
    ("2024-01-24", "00:00:00", "c1", 10, "North"),
    ("2024-01-24", "01:59:59", "c2", 20, "South"),
    ("2024-01-24", "02:00:00", "c2", 30, "South"),
    ("2024-01-26", "09:15:00", "c3", 40, "North"),
    ("2024-01-26", "09:15:00", "c3", 40, "North"),
    ("2024/01/30", "08.00.00", "c1", -15, "East"),
    ("2024-01-30", "23:59:59", "c2", 100, "East"),
    ("2024-02-01", "12:00:00", "c3", 60, "South"),
]
AS_OF = dt.date(2024, 1, 30)


@pytest.fixture(scope="module")
def week(spark):
    return spark.createDataFrame(WEEK, TRX_DDL)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0][0]


def test_window_metrics(week):
    w = trx.recent_window(week, AS_OF, 7)
    assert one(trx.trade_count(w)) == 8
    assert one(trx.amount_sum(w)) == 285
    assert one(trx.amount_median(w)) == 35.0
    assert one(trx.mean_daily_amount(w, 7)) == pytest.approx(285 / 7)
    assert one(trx.mean_daily_count(w, 7)) == pytest.approx(8 / 7)
    assert one(trx.mean_per_trade(w)) == pytest.approx(35.625)
    daily = {r["trx_date"].isoformat(): r["amount_sum"] for r in trx.daily_amount(w).collect()}
    assert daily == {"2024-01-24": 60, "2024-01-26": 80, "2024-01-30": 85, "2024-02-01": 60}
    counts = {r["trx_date"].isoformat(): r["trx_count"] for r in trx.daily_count(w).collect()}
    assert counts == {"2024-01-24": 3, "2024-01-26": 2, "2024-01-30": 2, "2024-02-01": 1}


def test_slots_and_top_slots(week):
    w = trx.with_slot(trx.recent_window(week, AS_OF, 7))
    slots = [r["trx_count"] for r in trx.slot_counts(w).orderBy("slot").collect()]
    assert slots == [2, 1, 0, 0, 3, 0, 1, 0, 0, 0, 0, 1]
    top = [(r["rank"], r["slot"], r["trx_count"]) for r in trx.top_slots(w, 3).orderBy("rank").collect()]
    assert top == [(1, 4, 3), (2, 0, 2), (3, 1, 1)]


def test_empty_window(week):
    w = trx.recent_window(week, dt.date(2025, 1, 1), 7)
    assert one(trx.trade_count(w)) == 0
    assert one(trx.amount_sum(w)) == 0
    assert one(trx.amount_median(w)) is None
    assert one(trx.mean_daily_amount(w, 7)) == 0.0
    assert one(trx.mean_daily_count(w, 7)) == 0.0
    assert one(trx.mean_per_trade(w)) is None
    assert trx.daily_amount(w).count() == 0
    ws = trx.with_slot(w)
    assert [r["trx_count"] for r in trx.slot_counts(ws).collect()] == [0] * 12
    assert [r["slot"] for r in trx.top_slots(ws, 3).orderBy("rank").collect()] == [0, 1, 2]


def test_summary_and_sweep_agree_with_single_metrics(week):
    s = trx.recent_summary(week, AS_OF, 7).first()
    assert (s["trx_count"], s["amount_sum"], s["amount_median"]) == (8, 285, 35.0)
    assert s["mean_daily_amount"] * 7 == pytest.approx(s["amount_sum"])
    sweep = {r["days"]: r for r in trx.window_sweep(week, AS_OF, [1, 7, 30]).collect()}
    assert sweep[7]["trx_count"] == 8 and sweep[7]["amount_median"] == 35.0
    assert sweep[1]["trx_count"] <= sweep[7]["trx_count"] <= sweep[30]["trx_count"] == 9


@pytest.mark.parametrize("bad", ["x", "2024-13-45", None, "2024-02-30", "20240105", "24-01-05"])
def test_bad_dates_raise_or_drop(spark, week, bad):
    rows = spark.createDataFrame(WEEK + [(bad, "10:00:00", "c9", 5, "West")], TRX_DDL)
    with pytest.raises(Exception):
        trx.trade_count(trx.recent_window(rows, AS_OF, 7)).collect()
    assert one(trx.trade_count(trx.recent_window(rows, AS_OF, 7, on_bad="drop"))) == 8


def test_date_and_time_readers(spark):
    # Made-up date and time texts covering every layout rule.
    rows = spark.createDataFrame(
        [
            ("2024-02-29", "23:59:59"),
            ("2023-02-29", "24:00:00"),
            ("2024.06.30 00:00:00", "09-05-01"),
            ("2000-02-29", "9:05"),
            ("1900-02-29", "12:60:00"),
            ("2024-04-31", "00.00.00"),
            ("2024-12-31", ""),
            (None, None),
        ],
        "TRX_DAT string, TRX_TIM string",
    )
    got = trx.normalize_time(trx.normalize_date(rows, "keep"), "keep").collect()
    dates = [r["trx_date"] for r in got]
    keys = [r["time_key"] for r in got]
    assert dates == [
        dt.date(2024, 2, 29), None, dt.date(2024, 6, 30), dt.date(2000, 2, 29), None, None, dt.date(2024, 12, 31), None
    ]
    assert keys == [235959, None, 90501, None, None, 0, None, None]


def test_time_range_is_half_open(week):
    kept = trx.time_range(week, 20000, 90000, on_bad="drop").select("TRX_TIM").collect()
    assert sorted(r[0] for r in kept) == ["02:00:00", "08.00.00"]


def test_client_stats_and_top_slots_per_client(week):
    w = trx.recent_window(week, AS_OF, 7)
    got = {r["CLT_COD"]: (r["trx_count"], r["amount_sum"], r["amount_median"]) for r in trx.client_recent_stats(w).collect()}
    assert got == {"c1": (2, -5, -2.5), "c2": (3, 150, 30.0), "c3": (3, 140, 40.0)}
    top = trx.top_slots_by(trx.with_slot(w), ["CLT_COD"], 3).where("CLT_COD = 'c3'").orderBy("rank").collect()
    assert [(r["slot"], r["trx_count"]) for r in top] == [(4, 2), (6, 1), (0, 0)]


# ---------------------------------------------------------------------------
# Quantiles: the two exact definitions.


@pytest.mark.parametrize(
    "values,expected_linear,expected_rank",
    [
        ([10, 20, 30, 40], [10, 17.5, 25, 32.5, 37, 40], [10, 15, 25, 35, 40, 40]),
        ([10, 20, 30, 40, 50], [10, 20, 30, 40, 46, 50], [10, 20, 30, 40, 50, 50]),
    ],
)
def test_quantile_definitions(spark, values, expected_linear, expected_rank):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x int")
    ps = ["0", "0.25", "0.5", "0.75", "0.9", "1"]
    for p, lin, rk in zip(ps, expected_linear, expected_rank):
        assert one(stats.table_percentile(df, "x", Decimal(p) * 100)) == pytest.approx(lin)
        assert one(stats.table_quantile_rank(df, "x", p)) == pytest.approx(rk)


def test_rank_quantile_uses_exact_fractions(spark):
    df = spark.createDataFrame([(v,) for v in range(1, 101)], "x int")
    specs = [QuantileSpec(f"q{k}", Decimal(k) / 100, "rank") for k in range(1, 100)]
    row = exact_quantiles(df, "x", specs).first()
    assert [row[f"q{k}"] for k in range(1, 100)] == [k + 0.5 for k in range(1, 100)]


def test_linear_quantiles_match_numpy_per_group(spark):
    rng = random.Random(7)
    # Made-up values: a hot group with many repeats, negatives, and a group of one.
    rows = [("hot", rng.choice([-50, 0, 1, 2, 3, 1000, 99999])) for _ in range(3000)]
    rows += [("wide", rng.randint(-10**6, 10**6)) for _ in range(500)] + [("one", 42), ("nulls", None)]
    df = spark.createDataFrame(rows, "g string, x long")
    ps = ["0", "0.1", "0.25", "0.5", "0.9", "0.999", "1"]
    specs = [QuantileSpec(f"p{i}", Decimal(p), "linear") for i, p in enumerate(ps)]
    got = {r["g"]: r for r in exact_quantiles(df, "x", specs, ["g"]).collect()}
    assert set(got) == {"hot", "wide", "one"}
    for g in got:
        xs = np.array([x for k, x in rows if k == g and x is not None], dtype=float)
        for i, p in enumerate(ps):
            assert got[g][f"p{i}"] == pytest.approx(np.quantile(xs, float(p)), rel=1e-12, abs=1e-9)
        assert got[g]["n"] == len(xs)


def test_median_of_empty_column_is_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    assert one(stats.table_median(df, "x")) is None
    profile = stats.column_profile(df, "x").first()
    assert profile["value_count"] == 0 and profile["sum_value"] is None and profile["median_value"] is None


def test_percentile_approx_rank_error(spark):
    values = [random.Random(3).randint(-1000, 100000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    got = one(stats.table_percentile_approx(df, "x", 0.9, 0.01))
    n = len(values)
    below = sum(v < got for v in values)
    at_or_below = sum(v <= got for v in values)
    assert got in values
    assert below <= 0.9 * n + 0.01 * n and at_or_below >= 0.9 * n - 0.01 * n


def test_string_and_date_extremes(spark):
    df = spark.createDataFrame([("b", dt.date(2024, 1, 2)), ("B", dt.date(2023, 5, 1)), ("é", None)], "s string, d date")
    assert one(stats.table_max(df, "s")) == "é" and one(stats.table_min(df, "s")) == "B"
    assert one(stats.table_min(df, "d")) == dt.date(2023, 5, 1)


# ---------------------------------------------------------------------------
# Joins, projections, ordering.


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k int, l string")
    right = spark.createDataFrame([(2, "x"), (2, "y"), (3, "z"), (None, "w")], "rk int, r string")
    return left, right


@pytest.mark.parametrize("how,rows", [("inner", 4), ("left", 6), ("right", 6), ("full", 8), ("semi", 2), ("anti", 2)])
def test_equi_join_row_counts(sides, how, rows):
    left, right = sides
    assert rel.equi_join(left, right, "k", "rk", how).count() == rows


def test_cross_and_theta_joins(sides):
    left, right = sides
    assert rel.cross_join(left, right).count() == 16
    assert rel.theta_join(left, right, "k < rk").count() == 5
    assert rel.join_tables(left, right).count() == 16


def test_semi_and_anti_split_the_left_side(sides):
    left, right = sides
    semi = rel.equi_join(left, right, "k", "rk", "semi")
    anti = rel.equi_join(left, right, "k", "rk", "anti")
    assert sorted(semi.unionAll(anti).collect(), key=repr) == sorted(left.collect(), key=repr)


def test_selections(spark, sides):
    left, _ = sides
    assert rel.select_by_position(left, 1).columns == ["l"]
    with pytest.raises(IndexError):
        rel.select_by_position(left, 2)
    with pytest.raises(ValueError):
        rel.select_top_level(left, ["l", "nope"])
    with pytest.warns(UserWarning, match="NOPE"):
        assert rel.select_matching(left, ["l", "NOPE", "k", "l"]).columns == ["k", "l"]


def test_sort_column_matches_sorted_list(spark):
    values = [5, None, -3, 5, 0, None, 12, -3, 7] * 40
    df = spark.createDataFrame([(v,) for v in values], "x int")
    got = [(r["pos"], r["x"]) for r in rel.sort_column(df, "x").orderBy("pos").collect()]
    expected = sorted(values, key=lambda v: (v is not None, v if v is not None else 0))
    assert got == list(enumerate(expected, start=1))


def test_preview_is_ordered_and_capped(spark):
    df = spark.createDataFrame([(i % 7, str(i)) for i in range(50)], "a int, b string")
    rows = rel.preview(df, 20, ["a", "b"]).collect()
    assert [r["row_no"] for r in rows] == list(range(1, 21))
    assert [(r["a"], r["b"]) for r in rows] == sorted((i % 7, str(i)) for i in range(50))[:20]


def test_band_join_finds_every_band(spark):
    # Made-up bands with open ends, covering every integer once.
    bands = spark.createDataFrame(
        [(1, None, 0), (2, 0, 1), (3, 1, 1000), (4, 1000, 2**40), (5, 2**40, None)], "band_id int, lo_amt long, hi_amt long"
    )
    values = [-(2**62), -7, 0, 1, 999, 1000, 123456789, 2**40 - 1, 2**40, 2**62, None]
    left = spark.createDataFrame([(v,) for v in values], "x long")
    got = sorted((r["x"], r["band_id"]) for r in rel.band_join(left, "x", bands).collect())
    expected = [(-(2**62), 1), (-7, 1), (0, 2), (1, 3), (999, 3), (1000, 4), (2**40 - 1, 4), (2**40, 5), (2**62, 5),
                (123456789, 4)]
    assert got == sorted(expected)


def test_band_join_keeps_values_beyond_the_last_bucket(spark):
    # Made-up bands over values far outside 64 bits.
    text = spark.createDataFrame([(1, None, "0"), (2, "0", f"{10**25}"), (3, f"{10**25}", None)], "band_id int, lo string, hi string")
    bands = text.selectExpr("band_id", "cast(lo as decimal(38,0)) as lo_amt", "cast(hi as decimal(38,0)) as hi_amt")
    left = spark.createDataFrame([(f"{v}",) for v in (-(10**30), 5, 10**22, 10**25, 10**30)], "x string").selectExpr("cast(x as decimal(38,0)) as x")
    got = {int(r["x"]): r["band_id"] for r in rel.band_join(left, "x", bands).collect()}
    assert got == {-(10**30): 1, 5: 2, 10**22: 2, 10**25: 3, 10**30: 3}


@pytest.mark.parametrize("how", ["inner", "left", "right", "full", "semi", "anti"])
def test_salted_joins_match_plain_joins(spark, how):
    # Made-up keys: one key holds most rows, with repeats, NULL keys on both sides and unmatched keys.
    left = spark.createDataFrame(
        [("hot", i % 5) for i in range(400)] + [("a", 1), ("a", 1), ("b", 2), (None, 3), ("z", 9)], "k string, v int"
    )
    right = spark.createDataFrame([("hot", "H"), ("a", "A1"), ("a", "A2"), ("c", "C"), (None, "N")], "rk string, w string")
    plain = rel.equi_join(left, right, "k", "rk", how)
    salted = rel.equi_join(left, right, "k", "rk", how, hot_key_support=0.2, salts=7)
    assert "hot" in rel.hot_keys(left, "k", 0.2)
    assert sorted(salted.collect(), key=repr) == sorted(plain.collect(), key=repr)


def test_linear_quantiles_of_doubles_match_numpy(spark):
    rng = random.Random(11)
    # Made-up floating values crowded into a narrow range, plus wide outliers and repeats.
    values = [1.0 + rng.random() * 1e-6 for _ in range(2000)] + [rng.uniform(-1e9, 1e9) for _ in range(50)] + [2.5] * 300
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ps = ["0", "0.01", "0.5", "0.77", "0.99", "1"]
    specs = [QuantileSpec(f"p{i}", Decimal(p), "linear") for i, p in enumerate(ps)]
    row = exact_quantiles(df, "x", specs).first()
    for i, p in enumerate(ps):
        assert row[f"p{i}"] == pytest.approx(np.quantile(np.array(values), float(p)), rel=1e-12)


def test_sort_column_with_a_value_repeated_past_a_chunk(spark):
    values = [7] * 10000 + [None] * 5000 + [3, 9, 9]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    rows = rel.sort_column(df, "x").collect()
    got = sorted((r["pos"], r["x"]) for r in rows)
    assert got == list(enumerate([None] * 5000 + [3] + [7] * 10000 + [9, 9], start=1))


def test_max_in_sliding_window_matches_brute_force(spark):
    rng = random.Random(5)
    # Made-up event times: a busy key spread over many slices, bursts across slice edges, a lone key.
    rows = [("hot", rng.randint(0, 50_000)) for _ in range(3000)]
    rows += [("edge", t) for t in (3599, 3600, 3601, 7199, 7200, 10799)] + [("one", 42)]
    df = spark.createDataFrame(rows, "k string, t long")
    got = {r["k"]: r["max_in_window"] for r in trx.max_in_sliding_window(df, "k", "t", 3600).collect()}
    expected = {}
    for key in {k for k, _ in rows}:
        times = sorted(t for k, t in rows if k == key)
        expected[key] = max(sum(1 for u in times if s <= u < s + 3600) for s in times)
    assert got == expected


def test_staging_scope_removes_only_its_own_folders(spark, week):
    import os

    from trxlens.session import cut_lineage, staging_scope

    kept = cut_lineage(week.select("CLT_COD"))
    with staging_scope(spark) as made:
        median = trx.amount_median(trx.recent_window(week, AS_OF, 7)).first()[0]
    assert median == 35.0 and len(made) == 1
    assert not os.path.exists(made[0].removeprefix("file:"))
    assert kept.count() == len(WEEK)


def test_extreme_64_bit_values(spark):
    values = [-(2**63), 2**63 - 1, 0, -1, 1]
    df = spark.createDataFrame([(v,) for v in values], "x long")
    assert one(stats.table_median(df, "x")) == 0.0
    assert one(stats.table_quantile_rank(df, "x", "0")) == float(-(2**63))
    got = sorted((r["pos"], r["x"]) for r in rel.sort_column(df, "x").collect())
    assert [x for _, x in got] == sorted(values)


def test_decimal_amounts_keep_their_cents(spark):
    # Made-up amounts in currency units with cents.
    rows = spark.createDataFrame(
        [("2024-01-29", "10:00:00", "c1", Decimal("10.25"), "A"), ("2024-01-30", "11:00:00", "c1", Decimal("0.50"), "A")],
        "TRX_DAT string, TRX_TIM string, CLT_COD string, TRX_AMT decimal(18,2), CTY_NAM string",
    )
    summary = trx.recent_summary(rows, AS_OF, 7).first()
    assert summary["amount_sum"] == Decimal("10.75") and summary["amount_median"] == pytest.approx(5.375)
    sweep = trx.window_sweep(rows, AS_OF, [1, 7]).orderBy("days").collect()
    assert [r["amount_sum"] for r in sweep] == [Decimal("0.50"), Decimal("10.75")]
    stats_row = trx.client_recent_stats(trx.recent_window(rows, AS_OF, 7)).first()
    assert stats_row["amount_sum"] == Decimal("10.75")
    assert {r["amount_sum"] for r in trx.daily_amount(trx.recent_window(rows, AS_OF, 7)).collect()} == {
        Decimal("10.25"), Decimal("0.50")
    }


def test_profile_of_a_decimal_column(spark):
    df = spark.createDataFrame([(Decimal("1.25"),), (Decimal("2.50"),), (None,), (Decimal("-0.75"),)], "x decimal(10,2)")
    row = stats.column_profile(df, "x").first()
    assert (row["value_count"], row["sum_value"], row["min_value"], row["max_value"]) == (
        3, Decimal("3.00"), Decimal("-0.75"), Decimal("2.50")
    )
    assert row["avg_value"] == pytest.approx(1.0) and row["median_value"] == pytest.approx(1.25)


def test_dormancy_boundary(spark, tmp_path):
    from trxlens.plans import trx_reports as R

    folder = str(tmp_path)
    # Made-up clients: one last seen exactly on the cutoff day, one a day later, one never seen.
    log = [("c1", "A", 1, "2024-05-31", "10:00:00", dt.datetime(2024, 6, 1)),
           ("c2", "A", 1, "2024-06-01", "10:00:00", dt.datetime(2024, 6, 2))]
    spark.createDataFrame(log, "CLT_COD string, CTY_NAM string, TRX_AMT long, TRX_DAT string, TRX_TIM string, "
                               "recv_ts timestamp_ntz").write.parquet(f"{folder}/trx_log.parquet")
    spark.createDataFrame([("c1",), ("c2",), ("c3",)], "CLT_COD string").write.parquet(f"{folder}/client_accounts.parquet")
    got = sorted((r[0], r[2]) for r in R.trx_client_dormancy(spark, folder, dt.date(2024, 6, 30), 30).collect())
    assert got == [("c1", 30), ("c3", None)]


def test_slot_shift_between_windows(spark, tmp_path):
    from trxlens.plans import trx_reports as R

    folder = str(tmp_path)
    ts = dt.datetime(2024, 6, 30)
    # Made-up rows: c1 busiest at 10h last week and at 20h this week; c2 only this week; a future-dated row counts.
    rows = [("c1", "2024-06-18", "10:00:00"), ("c1", "2024-06-19", "10:30:00"), ("c1", "2024-06-25", "20:00:00"),
            ("c1", "2024-07-05", "20:15:00"), ("c1", "2024-06-26", "10:00:00"), ("c2", "2024-06-30", "03:00:00")]
    spark.createDataFrame([(c, "A", 1, d, t, ts) for c, d, t in rows],
                          "CLT_COD string, CTY_NAM string, TRX_AMT long, TRX_DAT string, TRX_TIM string, "
                          "recv_ts timestamp_ntz").write.parquet(f"{folder}/trx_log.parquet")
    got = sorted(tuple(r) for r in R.trx_client_slot_shift(spark, folder).collect())
    assert got == [("c1", 10, 5, True), ("c2", 1, None, False)]


def test_duplicate_candidates_group_nulls_together(spark, tmp_path):
    from trxlens.plans import trx_reports as R

    folder = str(tmp_path)
    t0, t1 = dt.datetime(2024, 6, 1, 10), dt.datetime(2024, 6, 2, 10, 0, 0, 500000)
    # Made-up rows: a re-sent pair a day apart, a pair with a NULL city, and a single row.
    rows = [("c1", "A", 5, "2024-06-01", "09:00:00", t0), ("c1", "A", 5, "2024-06-01", "09:00:00", t1),
            ("c2", None, 7, "2024-06-01", "09:00:00", t0), ("c2", None, 7, "2024-06-01", "09:00:00", t0),
            ("c3", "B", 9, "2024-06-01", "09:00:00", t0)]
    spark.createDataFrame(rows, "CLT_COD string, CTY_NAM string, TRX_AMT long, TRX_DAT string, TRX_TIM string, "
                                "recv_ts timestamp_ntz").write.parquet(f"{folder}/trx_log.parquet")
    got = {r["CLT_COD"]: (r["copies"], r["spread_seconds"]) for r in R.trx_duplicate_candidates(spark, folder).collect()}
    assert got == {"c1": (2, 86400.5), "c2": (2, 0.0)}


def test_refund_share_and_city_spellings(spark, tmp_path):
    from trxlens.plans import trx_reports as R

    folder = str(tmp_path)
    ts = dt.datetime(2024, 6, 30)
    # Made-up rows: refunds in two segments, a client without account, city texts with case and blanks.
    rows = [("c1", "  Oslo", -5, "2024-06-29"), ("c1", "oslo", 10, "2024-06-29"), ("c2", "OSLO ", -3, "2024-06-30"),
            ("c9", "Nowhere", -1, "2024-06-30"), ("c9", None, 2, "2024-06-30")]
    spark.createDataFrame([(c, y, a, d, "10:00:00", ts) for c, y, a, d in rows],
                          "CLT_COD string, CTY_NAM string, TRX_AMT long, TRX_DAT string, TRX_TIM string, "
                          "recv_ts timestamp_ntz").write.parquet(f"{folder}/trx_log.parquet")
    spark.createDataFrame([("c1", "Retail"), ("c2", "business")], "CLT_COD string, segment string").write.parquet(
        f"{folder}/client_accounts.parquet"
    )
    spark.createDataFrame([(1, "Oslo", "North", 1000)], "city_id long, city_name string, region_name string, population long"
                          ).write.parquet(f"{folder}/city_regions.parquet")
    refunds = {r["segment"]: tuple(r)[1:] for r in R.trx_refund_share(spark, folder).collect()}
    assert refunds == {"retail": (2, 1, -5, 0.5), "business": (1, 1, -3, 1.0), None: (2, 1, -1, 0.5)}
    spellings = sorted(map(tuple, R.trx_city_spelling_report(spark, folder).collect()), key=repr)
    assert spellings == sorted([("Oslo", "  Oslo", 1), ("Oslo", "oslo", 1), ("Oslo", "OSLO ", 1),
                                (None, "Nowhere", 1), (None, None, 1)], key=repr)


@pytest.mark.parametrize("kind", ["seconds", "ids", "doubles", "long tail"])
def test_ranges_of_any_values_hold_similar_shares(spark, kind):
    rows = spark.range(40_000)
    value = {
        "seconds": F.lit(1_700_000_000) + F.col("id") * 60,
        "ids": F.lit(9_000_000_000_000) + F.col("id"),
        "doubles": F.lit(0.5) + F.col("id") / 1e9,
        "long tail": F.pow(F.lit(1.0005), F.col("id")),
    }[kind]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # these ranges are small enough for one task
    try:
        pairs = ranged_pairs(rows.select(value.alias("x"), F.lit(1).alias("_w")), "x")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranges = pairs.groupBy("_b").agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).orderBy("_b").collect()
    assert len(ranges) == 8 and max(r["n"] for r in ranges) < 2 * 40_000 / 8
    assert all(a["hi"] < b["lo"] for a, b in zip(ranges, ranges[1:]))


def test_sort_column_of_texts(spark):
    df = spark.createDataFrame([("b",), (None,), ("a",), ("b",)], "s string")
    assert sorted(map(tuple, rel.sort_column(df, "s").collect())) == [(1, None), (2, "a"), (3, "b"), (4, "b")]
