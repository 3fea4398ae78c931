"""Users' events in order: what came before, visits, and steps that lead to a purchase.

Events need ``event_id``, ``user_id``, ``ts`` and ``event_type``. All three
operators first reduce events to a user's moments (its distinct times), so that
events of the same time never count as one before the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trxlens.operators.ordered_rows import carry_last, in_ranges
from trxlens.session import cut_lineage

_KEYS, _ORDER = ["user_id"], ["ts"]


def _known(events: DataFrame, *columns: str) -> Column:
    found = F.lit(True)
    for c in columns:
        found = found & F.col(c).isNotNull()
    return found


def previous_other(events: DataFrame) -> DataFrame:
    """Every event with its user's latest earlier event of another type (an as-of join of the events with themselves).

    Adds ``prev_id``, ``prev_ts`` and ``prev_type``. Earlier means a strictly
    smaller ``ts``; of several at that time, the largest ``event_id`` counts,
    then the last type. Events without user, time or type keep NULLs there and
    are never another's previous event. A user's stretch of one type may be any
    length: what stood before the stretch is carried along it.
    """
    rows = events.select("event_id", "user_id", "ts", "event_type")
    usable = _known(rows, "user_id", "ts", "event_type")
    per_type = rows.where(usable).groupBy("user_id", "ts", "event_type").agg(F.max("event_id").alias("event_id"))
    event = F.struct("event_id", "ts", "event_type")
    place = F.row_number().over(Window.partitionBy("user_id", "ts").orderBy(F.desc("event_id"), F.desc("event_type")))
    # The two best events of different types: one of them differs from any given type, unless there is only one.
    best = per_type.withColumn("_place", place).where(F.col("_place") <= 2)
    moments = best.groupBy("user_id", "ts").agg(F.max(F.when(F.col("_place") == 1, event)).alias("one"), F.max(F.when(F.col("_place") == 2, event)).alias("two"))
    ranged = in_ranges(moments, _KEYS, _ORDER)
    ranged = cut_lineage(carry_last(ranged, _KEYS, _ORDER, "near", F.struct("one", "two")))
    # A stretch of moments with one and the same type goes on; before it lies an event of another type, if any.
    goes_on = F.col("two").isNull() & F.col("near.two").isNull() & F.coalesce(F.col("near.one.event_type") == F.col("one.event_type"), F.lit(False))
    ranged = carry_last(ranged, _KEYS, _ORDER, "far", F.when(~goes_on, F.struct("near")))
    found = ranged.select("user_id", "ts", "near", F.col("far.near").alias("far"))
    differs = lambda moment: F.when(F.col(f"{moment}.one.event_type") != F.col("event_type"), F.col(f"{moment}.one")).otherwise(F.col(f"{moment}.two"))
    previous = F.when(usable, F.coalesce(differs("near"), differs("far")))
    joined = rows.join(found, ["user_id", "ts"], "left").withColumn("_p", previous)
    return joined.select("event_id", "user_id", "ts", "event_type", F.col("_p.event_id").alias("prev_id"), F.col("_p.ts").alias("prev_ts"), F.col("_p.event_type").alias("prev_type"))


def visits(events: DataFrame, idle: str = "30 minutes") -> DataFrame:
    """Each user's events grouped into visits that end once nothing happens for ``idle``.

    Returns ``user_id, visit_start, visit_end, event_count``. An event exactly
    ``idle`` after the one before it starts a new visit. Events without user or time are left out.
    """
    moments = events.where(_known(events, "user_id", "ts")).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    ranged = cut_lineage(carry_last(in_ranges(moments, _KEYS, _ORDER), _KEYS, _ORDER, "before", F.col("ts")))
    starts = F.col("before").isNull() | (F.col("before") + F.expr(f"INTERVAL {idle}") <= F.col("ts"))
    placed = carry_last(ranged, _KEYS, _ORDER, "visit_start", F.when(starts, F.col("ts")), own=True)
    return placed.groupBy("user_id", "visit_start").agg(F.max("ts").alias("visit_end"), F.sum("n").alias("event_count"))


def funnel(events: DataFrame, within: str = "24 hours", steps: tuple[str, str, str] = ("view", "click", "purchase")) -> DataFrame:
    """Purchases that followed a view and then a click of the same user, all ``within`` that time.

    For each purchase the latest click before it and the latest view before
    that click count, which is the closest such chain. Returns ``event_id,
    user_id, viewed_at, clicked_at, purchased_at``, a row per purchase row that
    counts. ``steps`` names the three event types.
    """
    view, click, purchase = steps
    rows = events.where(_known(events, "user_id", "ts") & F.col("event_type").isin(*steps))
    has = lambda step: F.coalesce(F.bool_or(F.col("event_type") == step), F.lit(False))
    moments = rows.groupBy("user_id", "ts").agg(has(view).alias("view"), has(click).alias("click"), has(purchase).alias("purchase"))
    ranged = cut_lineage(carry_last(in_ranges(moments, _KEYS, _ORDER), _KEYS, _ORDER, "viewed_at", F.when(F.col("view"), F.col("ts"))))
    clicked = F.when(F.col("click"), F.struct(F.col("ts").alias("clicked_at"), "viewed_at"))
    found = carry_last(ranged, _KEYS, _ORDER, "chain", clicked)
    chains = found.where(F.col("purchase") & (F.col("chain.viewed_at") + F.expr(f"INTERVAL {within}") >= F.col("ts")))
    bought = rows.where(F.col("event_type") == purchase).select("event_id", "user_id", "ts")
    return bought.join(chains.select("user_id", "ts", "chain"), ["user_id", "ts"]).select(
        "event_id", "user_id", "chain.viewed_at", "chain.clicked_at", F.col("ts").alias("purchased_at")
    )
