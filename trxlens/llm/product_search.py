"""Exact search for the largest inner products, in buckets of vectors of similar length.

Candidates are sorted from the longest to the shortest vector and taken in
buckets. What a query has found so far sets how large the cosine to a vector
of the bucket must at least be. Where that is more than 1, the query skips the
bucket. Where it is high, few vectors can have it, and a look at the query's
largest coordinates rules out most of the others. Where it is low, only the
vectors too short to reach the score are left out. The products of the rest decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from trxlens.llm.arrow_rows import map_batches
from trxlens.session import cut_lineage

_BUCKET = 2048
_QUERIES_AT_ONCE = 2048
_COORDINATES = 3
_STEEP = 0.9  # from this cosine on, coordinates rule out more than lengths
_SLACK = 1e-9
# Queries of one pass over the candidates hold about this many components, 64 MB in memory.
_PASS_VALUES = 8_000_000


def _matrix(column: pa.Array, width: int, scale: float) -> np.ndarray:
    """Scaled and rounded down components, shorter vectors filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    return out


def _products(a: np.ndarray, b: np.ndarray, bound: float) -> np.ndarray:
    """Inner products of whole numbers; exact while no product of lengths reaches 2**62, rounded to doubles beyond."""
    if 2.0**53 <= bound < 2.0**62:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return a @ b.T


class _Best:
    """The ``k`` best candidates found so far for each of some queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, least: np.ndarray | None = None):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.length = np.sqrt((vectors * vectors).sum(axis=1))
        self.unit = vectors / np.maximum(self.length, 1e-300)[:, None]
        self.focus = np.argsort(-np.abs(vectors), axis=1)[:, :_COORDINATES]
        self.least = np.full(len(ids), -(2**63), np.int64) if least is None else least.copy()
        self.found = np.zeros((3, 0), np.int64)  # query, candidate, score

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Look at one bucket."""
        length = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        ids, vectors, length = ids[order], vectors[order], length[order]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(self.least > 0, self.least / (self.length * length[0]), -1.0)
            shortest = np.where(self.least > 0, self.least / self.length, 0.0)
        reach = len(ids) - np.searchsorted(length[::-1], shortest * (1 - _SLACK))  # how many are long enough
        live = cosine <= 1 + _SLACK
        hits = [self.found]
        flat = np.flatnonzero(live & (cosine < _STEEP))
        for at in range(0, len(flat), _QUERIES_AT_ONCE):
            asked = flat[at : at + _QUERIES_AT_ONCE]
            hits.append(self._verified(asked, ids, vectors[: reach[asked].max()], length[0]))
        steep = np.flatnonzero(live & (cosine >= _STEEP))
        if len(steep):
            units = (vectors / np.maximum(length, 1e-300)[:, None]).T.copy()
            for q in steep:
                near = np.flatnonzero(self._possible(q, min(1.0, cosine[q]), units[:, : reach[q]]))
                hits.append(self._verified(np.array([q]), ids[near], vectors[near], length[0]))
        self._keep(np.concatenate(hits, axis=1))

    def _possible(self, q: int, cosine: float, units: np.ndarray) -> np.ndarray:
        """Which unit vectors could have that cosine to the query, by its largest coordinates."""
        angle, possible = np.arccos(cosine), np.ones(units.shape[1], bool)
        for f in self.focus[q]:
            own = np.arccos(np.clip(self.unit[q, f], -1, 1))
            possible &= units[f] >= np.cos(min(np.pi, own + angle)) - 1e-7
            possible &= units[f] <= np.cos(max(0.0, own - angle)) + 1e-7
        return possible

    def _verified(self, asked: np.ndarray, ids: np.ndarray, vectors: np.ndarray, longest: float) -> np.ndarray:
        products = _products(self.vectors[asked], vectors, float(self.length[asked].max() * longest))
        q, c = np.nonzero(products >= self.least[asked][:, None])
        score = products[q, c]
        if score.dtype != np.int64:
            score = np.clip(score, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
        other = ids[c] != self.ids[asked[q]]
        return np.stack((asked[q], ids[c], score))[:, other]

    def _keep(self, found: np.ndarray) -> None:
        query, candidate, score = found = found[:, np.lexsort((found[1], ~found[2], found[0]))]
        first = np.searchsorted(query, np.arange(len(self.ids)))
        rank = np.arange(len(query)) - first[query]
        full = rank == self.k - 1
        self.least[query[full]] = np.maximum(self.least[query[full]], score[full])
        self.found = found[:, rank < self.k]


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """The ``k`` candidates with the largest inner product for every query, both given as ``vec_id, embedding``.

    Each component becomes a whole number, ``floor(scale * x)``, which makes
    products exact. A vector that is NULL or holds a NULL or non-finite
    component takes no part, nor does a row without ``vec_id``; shorter vectors
    count as filled up with zeros. Candidates with the query's own id are left
    out. Of query rows that share an id, the least vector is asked; repeated
    candidates each count. Ties go to the smaller id. Returns ``query_id, rank, vec_id, score``.

    The candidates are sorted by length once. Queries are taken in blocks of
    bounded size, each in one pass over the candidates.
    """
    spark = candidates.sparkSession
    finite = lambda x: x.isNotNull() & (F.abs(x) < float("inf"))  # false for NaN, which sorts above infinity
    usable = lambda df: df.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding")).where(F.col("vec_id").isNotNull() & F.forall("embedding", finite))
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    order = [F.desc("length"), F.xxhash64("vec_id")]
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    sorted_rows = cut_lineage(usable(candidates).withColumn("length", length).repartitionByRange(tasks, *order).sortWithinPartitions(*order))
    asked = cut_lineage(usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding")))
    width = max(df.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()[0] for df in (sorted_rows, asked))
    longest = sorted_rows.orderBy(*order).limit(_BUCKET).select("vec_id", "embedding").toArrow().combine_chunks()
    unpack = lambda rows: (rows["vec_id"].to_numpy(), _matrix(rows["embedding"].combine_chunks() if isinstance(rows, pa.Table) else rows["embedding"], width, scale))

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for at in range(0, batch.num_rows, _QUERIES_AT_ONCE):
                part = batch.slice(at, _QUERIES_AT_ONCE)
                best = _Best(*unpack(part), k)
                best.add(*unpack(longest))
                yield {"vec_id": part["vec_id"], "embedding": part["embedding"], "least": best.least}

    blocks = -(-asked.count() * max(width, 1) // _PASS_VALUES)
    results = []
    if longest.num_rows:
        # The k-th best of the longest vectors is a score that every query reaches.
        asked = map_batches(asked, first_scores, "vec_id long, embedding array<float>, least long")
        asked = cut_lineage(asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1)))))
        for block in range(blocks):
            results.append(_one_pass(sorted_rows, asked.where(F.col("block") == block), k, unpack))
    found = results[0] if results else spark.createDataFrame([], "query_id long, vec_id long, score long")
    for other in results[1:]:
        found = found.union(other)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _one_pass(candidates: DataFrame, asked: DataFrame, k: int, unpack) -> DataFrame:
    """The best candidates of every task for one block of queries."""
    context = candidates.sparkSession.sparkContext
    block = context.broadcast(asked.select("vec_id", "embedding", "least").toArrow())  # _PASS_VALUES components

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = block.value
        best = _Best(*unpack(rows), k, rows["least"].to_numpy())
        for batch in batches:
            for at in range(0, batch.num_rows, _BUCKET):
                best.add(*unpack(batch.slice(at, _BUCKET)))
        query, candidate, score = best.found
        yield {"query_id": best.ids[query], "vec_id": candidate, "score": score}

    found = cut_lineage(map_batches(candidates.select("vec_id", "embedding"), search, "query_id long, vec_id long, score long"))
    block.destroy()
    return found
