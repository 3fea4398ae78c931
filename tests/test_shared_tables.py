"""Statistics and joins on the shared order tables, against published figures for sf0.01."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from trxlens.operators import relational as rel
from trxlens.operators import stats


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(data_root(), "sf0.01")
    return {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("orders", "customer", "nation", "region")}


def test_order_price_statistics(tables):
    orders = tables["orders"]
    cents = orders.select(F.col("o_totalprice").cast("decimal(18,2)").alias("p"))
    assert float(stats.table_sum(cents, "p").first()[0]) == pytest.approx(3758439620.06, abs=1e-6)
    assert stats.table_avg(cents, "p").first()[0] == pytest.approx(250562.641337, abs=1e-6)
    assert stats.table_min(orders, "o_totalprice").first()[0] == pytest.approx(1013.70)
    assert stats.table_max(orders, "o_totalprice").first()[0] == pytest.approx(499978.59)
    assert stats.table_median(orders, "o_totalprice").first()[0] == pytest.approx(251485.485)
    assert stats.table_percentile(orders, "o_totalprice", 25).first()[0] == pytest.approx(125475.5)
    assert stats.table_quantile_rank(orders, "o_totalprice", "0.25").first()[0] == pytest.approx(125444.74)


@pytest.mark.parametrize(
    "how,rows", [("inner", 295), ("left", 398), ("right", 1493), ("full", 1596), ("semi", 199), ("anti", 103)]
)
def test_filtered_customer_order_joins(tables, how, rows):
    building = tables["customer"].where(F.col("c_mktsegment") == "BUILDING")
    large = tables["orders"].where(F.col("o_totalprice") > 450000)
    joined = rel.equi_join(building, large, "c_custkey", "o_custkey", how, hot_key_support=0.01)
    assert joined.count() == rows


def test_nation_region_pairs(tables):
    nation, region = tables["nation"], tables["region"]
    assert rel.cross_join(nation, region).count() == 125
    assert rel.theta_join(nation, region, "n_regionkey < r_regionkey").count() == 50
