"""Reports on a shop's events and orders.

Each function takes the session and the folder that holds the tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trxlens.operators import events, intervals
from trxlens.sources.tables import read_table


def event_previous_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every event, what its user last did of another kind, and when."""
    return events.previous_other(read_table(spark, data_dir, "events"))


def event_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events in visits that end after 30 idle minutes."""
    return events.visits(read_table(spark, data_dir, "events"))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that followed a view and then a click of the same user within a day."""
    return events.funnel(read_table(spark, data_dir, "events"))


def orders_open_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders were open (ordered, and not all shipped) from each moment on, and when they were most."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")
    shipped = read_table(spark, data_dir, "lineitem").groupBy("l_orderkey").agg(F.max("l_shipdate").alias("shipped"))
    return intervals.open_over_time(orders.join(shipped, F.col("o_orderkey") == F.col("l_orderkey")), "o_orderdate", "shipped")


# Reference SQL (DuckDB dialect) over the tables registered as views.
EVENT_PREVIOUS_OTHER_SQL = """
SELECT event_id, user_id, ts, event_type, p.event_id AS prev_id, p.ts AS prev_ts, p.event_type AS prev_type
FROM (SELECT e.*, (
    SELECT max({'ts': o.ts, 'event_id': o.event_id, 'event_type': o.event_type}) FROM events o
    WHERE o.user_id = e.user_id AND o.ts < e.ts AND o.event_type <> e.event_type) AS p FROM events e)"""
EVENT_VISITS_SQL = """
WITH e AS (SELECT user_id, ts, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT *, sum(CASE WHEN before IS NULL OR ts - before >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
      OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM e)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*)::BIGINT AS event_count FROM v GROUP BY user_id, visit"""
EVENT_FUNNEL_SQL = """
WITH c AS (SELECT p.*, (SELECT max(ts) FROM events c WHERE c.user_id = p.user_id AND c.event_type = 'click' AND c.ts < p.ts) AS clicked_at
           FROM events p WHERE event_type = 'purchase'),
v AS (SELECT c.*, (SELECT max(ts) FROM events v WHERE v.user_id = c.user_id AND v.event_type = 'view' AND v.ts < c.clicked_at) AS viewed_at FROM c)
SELECT event_id, user_id, viewed_at, clicked_at, ts AS purchased_at FROM v WHERE ts <= viewed_at + INTERVAL 24 HOUR"""
ORDERS_OPEN_OVER_TIME_SQL = """
WITH s AS (SELECT o_orderkey, o_orderdate AS opened, max(l_shipdate) AS closed FROM orders JOIN lineitem ON o_orderkey = l_orderkey
           GROUP BY o_orderkey, o_orderdate HAVING max(l_shipdate) > o_orderdate),
m AS (SELECT moment, sum(step) AS step FROM (SELECT opened AS moment, 1 AS step FROM s UNION ALL SELECT closed, -1 FROM s)
      GROUP BY moment HAVING sum(step) <> 0),
c AS (SELECT moment AS changed_at, (sum(step) OVER (ORDER BY moment))::BIGINT AS open_count FROM m)
SELECT changed_at, open_count, open_count = max(open_count) OVER () AS is_peak FROM c"""
