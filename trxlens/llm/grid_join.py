"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors whose cosine is at least ``t`` lie at most ``sqrt(2 - 2t)`` apart.
Vectors are sorted by the grid cells of that width that they fall in along the
leading principal axes. Two intervals of that order are joined by halving them
until they are short; a pair of intervals whose bounding boxes lie further
apart than the limit is skipped with all that it holds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from trxlens.llm.arrow_rows import map_batches
from trxlens.llm.components import connected_components, join_per_key, star_edges
from trxlens.session import cut_lineage

_AXES = 8
_SHORT = 1024
_AXES_SAMPLE = 10_000
_STRIP = 100_000
_SLACK = 1e-6  # the boxes' rounding; pairs are decided by the exact cosine


def _units(column: pa.Array) -> np.ndarray:
    """Unit vectors in double precision, shorter ones filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    width = int(lengths.max(initial=0))
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps the squares of tiny and huge components finite
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Leading axes of at most 10,000 vectors, taken by hash; they decide how much is skipped, never what is found."""
    rows = vectors.orderBy(F.xxhash64("embedding"), "embedding").limit(_AXES_SAMPLE).select("embedding").toArrow()
    units = np.zeros((rows.num_rows, width))
    own = _units(rows["embedding"].combine_chunks())
    units[:, : own.shape[1]] = own
    values, axes = np.linalg.eigh(np.cov(units, rowvar=False, bias=True).reshape(width, width))
    return axes[:, np.argsort(values)[::-1][:_AXES]]


def _apart(a: np.ndarray, b: np.ndarray) -> float:
    """Distance of two bounding boxes, each given as least and greatest coordinates."""
    gap = np.maximum(0, np.maximum(a[0] - b[1], b[0] - a[1]))
    return math.sqrt(float(gap @ gap))


def _box(points: np.ndarray) -> np.ndarray:
    return np.array([points.min(axis=0), points.max(axis=0)])


def join_intervals(a: np.ndarray, b: np.ndarray, at_a: np.ndarray, at_b: np.ndarray, limit: float, first: int = 0, second: int = 0) -> Iterator[tuple[int, int, int, int]]:
    """Pairs of short intervals (start and end in ``a``, in ``b``) that may hold near pairs.

    ``at_a`` and ``at_b`` are coordinates along the leading axes, in grid order.
    """
    if _apart(_box(at_a), _box(at_b)) > limit + _SLACK:
        return
    if max(len(at_a), len(at_b)) <= _SHORT:
        yield first, first + len(at_a), second, second + len(at_b)
    elif len(at_a) >= len(at_b):
        half = len(at_a) // 2
        yield from join_intervals(a, b, at_a[:half], at_b, limit, first, second)
        yield from join_intervals(a, b, at_a[half:], at_b, limit, first + half, second)
    else:
        half = len(at_b) // 2
        yield from join_intervals(a, b, at_a, at_b[:half], limit, first, second)
        yield from join_intervals(a, b, at_a, at_b[half:], limit, first, second + half)


def _ordered_strips(spark: SparkSession, distinct: DataFrame, axes: np.ndarray, limit: float, n: int) -> DataFrame:
    """``distinct`` in grid order, with its place in that order, cut into strips of neighbours."""
    width = axes.shape[0]

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            vectors = batch.column("embedding")
            units = _units(vectors)
            grid = np.floor((np.pad(units, ((0, 0), (0, width - units.shape[1]))) @ axes) / limit).astype(np.int32)
            yield {"embedding": vectors, "copies": batch.column("copies"), "cell": list(grid), "tie": batch.column("tie")}

    placed = map_batches(distinct.withColumn("tie", F.xxhash64("embedding")), cells, "embedding array<float>, copies long, cell array<int>, tie long")
    strips = min(2048, max(6, -(-n // _STRIP)))
    order = ["cell", "tie"]
    ordered = cut_lineage(placed.repartitionByRange(4 * strips, *order).sortWithinPartitions(*order).select("embedding", "copies", F.spark_partition_id().alias("part")))
    parts = ordered.agg(F.max("part")).first()[0] + 1
    numbered = ordered.select("embedding", "copies", (F.col("part") * strips / parts).cast("int").alias("strip"), F.monotonically_increasing_id().alias("node"))
    return cut_lineage(numbered)


def near_links(distinct: DataFrame, least_cosine: float) -> tuple[DataFrame, DataFrame]:
    """Link counts per distinct vector (``embedding, node, links``) and links (``a, b``) that connect what near pairs connect.

    ``distinct``: ``embedding`` (finite, not zero) and ``copies``, the rows it stands for.
    """
    spark = distinct.sparkSession
    n, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    limit = math.sqrt(max(0.0, 2 - 2 * least_cosine))
    axes = principal_axes(distinct, width) if n > 1 else np.eye(width)[:, :_AXES]
    strips = _ordered_strips(spark, distinct, axes, limit, n) if n else distinct.selectExpr("embedding", "copies", "0 as strip", "0L as node")

    def coordinates(vectors: pa.Array) -> np.ndarray:
        units = _units(vectors)
        return np.pad(units, ((0, 0), (0, width - units.shape[1]))) @ axes

    def boxes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            at, strip = coordinates(batch.column("embedding")), batch.column("strip").to_numpy()
            for x in np.unique(strip):
                low, high = _box(at[strip == x])
                yield {"strip": [x], "low": [low], "high": [high]}

    sides = [f(F.col(c)[i]) for c, f in (("low", F.min), ("high", F.max)) for i in range(axes.shape[1])]
    found = map_batches(strips, boxes, "strip int, low array<double>, high array<double>").groupBy("strip").agg(*sides).collect()  # 2048 rows at most
    box = {r[0]: np.array(r[1:]).reshape(2, -1) for r in found}
    near = [(i, j) for i in box for j in box if i <= j and _apart(box[i], box[j]) <= limit + _SLACK]
    pairs = spark.createDataFrame([(k, s, side) for k, (i, j) in enumerate(near) for side, s in {j: (1, j), i: (0, i)}.values()], "pair int, strip int, side int")

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        side = table["side"].to_numpy()
        a = table.filter(pa.array(side == 0))
        b = table.filter(pa.array(side == 1)) if (side == 1).any() else a
        same = b is a
        ua, ub = (_units(t["embedding"].combine_chunks()) for t in (a, b))
        if ua.shape[1] != ub.shape[1]:
            ua, ub = (np.pad(u, ((0, 0), (0, width - u.shape[1]))) for u in (ua, ub))
        na, nb = a["node"].to_numpy(), b["node"].to_numpy()
        wa, wb = a["copies"].to_numpy(), b["copies"].to_numpy()
        la, lb = np.zeros(len(na), np.int64), np.zeros(len(nb), np.int64)
        long_a, long_b = (np.diff(t["embedding"].combine_chunks().offsets.to_numpy()) for t in (a, b))
        plain = len({*long_a, *long_b}) == 1
        pa_, pb = (np.pad(u, ((0, 0), (0, width - u.shape[1]))) @ axes for u in (ua, ub))
        links = [(na[:0], na[:0])]
        for i, i_end, j, j_end in join_intervals(ua, ub, pa_, pb, limit):
            if same and i > j:
                continue  # the mirrored interval covers it
            hit = ua[i:i_end] @ ub[j:j_end].T >= least_cosine
            if not plain:
                hit &= long_a[i:i_end, None] == long_b[None, j:j_end]
            if same and i == j:
                np.fill_diagonal(hit, False)
            x, y = np.nonzero(hit)
            if not len(x):
                continue
            la[i:i_end] += np.bincount(x, wb[j + y], i_end - i).astype(np.int64)
            if not (same and i == j):
                lb[j:j_end] += np.bincount(y, wa[i + x], j_end - j).astype(np.int64)
            links.append(star_edges(na[i + x], nb[j + y]))
        x, y = star_edges(*(np.concatenate(v) for v in zip(*links)))
        nodes = np.concatenate((na, nb))
        counts = np.concatenate((la, lb))
        kept = counts > 0
        return pa.table({
            "node": np.concatenate((nodes[kept], x)), "links": np.concatenate((counts[kept], np.zeros(len(x), np.int64))),
            "to": pa.array(np.concatenate((nodes[kept], y)), pa.int64()),
        })

    joined = strips.join(F.broadcast(pairs), "strip").groupBy("pair").applyInArrow(join, "node long, links long, to long")
    joined = cut_lineage(joined)
    counts = joined.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    per_vector = strips.join(counts, "node", "left").select("embedding", "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return per_vector, joined.where("node <> to").select(F.col("node").alias("a"), F.col("to").alias("b"))


def near_vector_groups(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``): its links and the least id that links lead to.

    Vectors are linked when their cosine, in double precision, is at least
    ``least_cosine``. A vector that is NULL, empty or zero, or holds a NULL or
    non-finite component, links with nothing; neither do vectors of different
    lengths. Equal vectors are compared once. Returns ``vec_id, n_links,
    component_id, kept``; one row of each component is kept, unless several
    share its least id.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # false for NaN, which sorts above infinity
    usable = F.coalesce(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    distinct = cut_lineage(rows.where("embedding is not null").groupBy("embedding").agg(F.count("*").alias("copies"), F.min("vec_id").alias("least")))
    per_vector, links = near_links(distinct.select("embedding", "copies"), least_cosine)
    components = connected_components(links)
    grouped = per_vector.join(components, "node", "left").join(distinct, "embedding")
    grouped = cut_lineage(grouped.select("embedding", "links", "least", "copies", F.coalesce("component", "node").alias("component")))
    n, total = grouped.agg(F.count("*"), F.coalesce(F.sum("copies"), F.lit(0))).first()
    ids = grouped.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("held"))
    named = join_per_key(grouped, ids, "component", n).select("embedding", "links", "component_id", F.col("copies").alias("held"))
    found = join_per_key(rows.where("embedding is not null"), named, "embedding", total)
    found = found.select("vec_id", F.col("links").alias("n_links"), "component_id")
    alone = rows.where("embedding is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
