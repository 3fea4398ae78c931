"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from trxlens.session import cut_lineage

_HOT = 1000


def star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same components with one link per member: each to the least member of its component."""
    nodes, ends = np.unique(np.concatenate((a, b)), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        for side in (label[x], label[y], x, y):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == label).all():
            own = np.flatnonzero(label != np.arange(len(nodes)))
            return nodes[own], nodes[label[own]]
        label = new


def join_per_key(rows: DataFrame, lookup: DataFrame, key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``lookup``, which has one row per ``key`` and the number of its ``rows`` in ``held``.

    ``total`` is at least the number of rows. Keys that hold more than a
    thousandth of it, so fewer than 1,000, are broadcast and their rows stay
    where they are; only the rows of other keys are dealt out by key.
    """
    hot = lookup.where(F.col("held") > total / _HOT)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti")
    return rows.join(F.broadcast(hot), key).union(rest.join(lookup, key)).drop("held")


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``, both long); a component is named by its least node.

    Each pass links the larger neighbours of every node to its least neighbour,
    then the smaller ones, until nothing changes; passes grow with the
    logarithm of a component's size. Minima are combined before the shuffle, and
    those of nodes with very many links are brought to the links.
    """
    edges = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = (edges.count(), None)
    while True:
        upward = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
        least = edges.union(upward).groupBy("a").agg(F.least("a", F.min("b")).alias("m"), F.count_if(F.col("b") > F.col("a")).alias("held"))
        larger = cut_lineage(join_per_key(upward, least, "a", state[0]).select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("held"))
        smaller = join_per_key(larger, least, "a", state[0]).where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(smaller.union(least.select("a", F.col("m").alias("b"))).distinct())
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
