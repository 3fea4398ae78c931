"""Ranked text search by MaxScore with bounds for pairs of terms.

Documents are scored in blocks. Each block gets an index: for every term asked
for, the documents that hold it with the term's share of their score (its
impact), and for pairs of terms that are asked together, the largest joint
impact in any document. A query's terms are ordered from the commonest to the
rarest. The leading ones that together cannot lift a document into the best
``k`` only complete the scores of documents found through the others. A pair
whose terms rarely stand together has a lower bound than its terms have apart,
so more terms are skipped than with a bound for each term alone.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from trxlens.llm.arrow_rows import map_batches, slices
from trxlens.session import cut_lineage

_QUERIES_AT_ONCE = 5_000
_BLOCK = 1 << 16  # documents of one index
_POSTINGS = 4_000_000  # or so many of their terms
# Letters in lower case, digits and all bytes of other characters; the rest separates terms.
_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters above U+007F, with A-Z in lower case."""
    return text.translate(_TERMS).split()


class _Queries:
    """Distinct terms of some queries, numbered, with the corpus statistics that weigh them."""

    def __init__(self, texts: list[bytes]):
        found = [dict.fromkeys(terms(t)) for t in texts]
        self.number = {t: i for i, t in enumerate(dict.fromkeys(itertools.chain(*found)))}
        self.terms = [[self.number[t] for t in q] for q in found]

    def weigh(self, documents: int, words: int, holding: np.ndarray) -> None:
        self.documents, self.words = documents, words
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding], np.int64)
        # Commonest first; neighbours in that order are the pairs.
        self.terms = [sorted(q, key=lambda t: (self.weight[t], t)) for q in self.terms]
        self.pairs = {pair for q in self.terms for pair in zip(q[::2], q[1::2])}


class _Index:
    """Impacts of the asked terms in one block of documents."""

    def __init__(self, queries: _Queries, lengths: list[int], document: list[int], term: list[int], times: list[int]):
        half = 50 * queries.documents
        norm = np.array([50 + half * n // queries.words for n in lengths], np.int64)
        document, term, times = (np.array(x, np.int64) for x in (document, term, times))
        impact = queries.weight[term] * (1_000_000_000 * times // (1000 * times + 20 * norm[document]))
        order = np.argsort(term, kind="stable")
        cuts = np.searchsorted(term[order], np.arange(len(queries.weight) + 1))
        self.size, document, impact = len(lengths), document[order], impact[order]
        self.lists = {t: (document[a:b], impact[a:b]) for t, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b}
        self.most = {t: int(i.max()) for t, (_, i) in self.lists.items()}
        self.joint = {}
        dense = np.zeros(self.size, np.int64)
        for first, pairs in itertools.groupby(sorted(queries.pairs), key=lambda p: p[0]):
            if first in self.lists:
                own, impact = self.lists[first]
                dense[own] = impact
                for pair in pairs:
                    if pair[1] in self.lists:
                        at, more = self.lists[pair[1]]
                        both = dense[at]
                        self.joint[pair] = max(self.most[first], self.most[pair[1]], int(np.where(both > 0, both + more, 0).max()))
                dense[own] = 0

    def bounds(self, asked: list[int]) -> list[int]:
        """The most that the first 0, 1, 2, ... of the terms can add to any document."""
        found = [0]
        for i, t in enumerate(asked):
            alone = found[-1] + self.most.get(t, 0)
            pair = (asked[i - 1], t)
            found.append(min(alone, found[-2] + self.joint[pair]) if i % 2 and pair in self.joint else alone)
        return found

    def search(self, asked: list[int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more, with their scores."""
        bounds = self.bounds(asked)
        if bounds[-1] < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        optional = sum(b < least for b in bounds) - 1  # bounds never fall
        score = np.zeros(self.size, np.int64)
        for t in asked[optional:]:
            if t in self.lists:
                document, impact = self.lists[t]
                score[document] += impact
        found = np.flatnonzero(score)
        score = score[found]
        for i in range(optional - 1, -2, -1):
            able = score + bounds[i + 1] >= least
            found, score = found[able], score[able]
            if i >= 0 and asked[i] in self.lists and len(found):
                document, impact = self.lists[asked[i]]
                at = np.minimum(np.searchsorted(document, found), len(document) - 1)
                score = score + np.where(document[at] == found, impact[at], 0)
        return found, score


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (``doc_id, text``) for every query (``item_id, text``).

    A term's weight and its impact follow BM25 in whole numbers: of N documents
    with terms and L terms in all, a term held by df documents weighs
    ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``, and ``tf`` occurrences in a
    document of n terms add ``w * ((10**9 * tf) div (1000 * tf + 20 * m))`` with
    ``m = 50 + (50 * n * N) div L``. Each term of a query counts once. Only scores above 0 are ranked, ties by
    ``doc_id``. NULL and empty texts have no terms. Repeated documents are
    ranked each; documents without an id count in N, L and df but are not
    ranked. Each query row is a query of its own. Returns ``item_id, rank, doc_id, score``.

    Queries are taken in blocks of 5,000, each in two passes over the documents.
    """
    spark = documents.sparkSession
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    items = queries.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).toLocalIterator()
    results = []
    for block in itertools.batched(items, _QUERIES_AT_ONCE):
        results.append(_rank_block(spark, rows, _Queries([bytes(r.text) for r in block]), k))
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        results[-1] = results[-1].join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")
    if not results:
        return queries.limit(0).select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    found = results[0]
    for other in results[1:]:
        found = found.union(other)
    return found


def _rank_block(spark: SparkSession, rows: DataFrame, queries: _Queries, k: int) -> DataFrame:
    """``item`` (the query's place in its block), ``rank``, ``doc_id`` and ``score``."""
    asked, n = set(queries.number), len(queries.number)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        holding, documents, words = Counter(), 0, 0
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                found = terms(text)
                documents, words = documents + bool(found), words + len(found)
                holding.update(asked & set(found))
        yield {"term": [n, n + 1, *(queries.number[t] for t in holding)], "times": [documents, words, *holding.values()]}

    counted = map_batches(rows.select("text"), count, "term int, times long").groupBy("term").agg(F.sum("times")).collect()  # a row per term asked for
    totals = np.zeros(n + 2, np.int64)
    for term, times in counted:
        totals[term] = times
    queries.weigh(int(totals[n]), int(totals[n + 1]), totals[:n])
    shared = spark.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        queries = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64), 1)] * len(queries.terms)  # ids, scores, the score to reach
        number = queries.number.get
        names, lengths, document, term, times = [], [], [], [], []

        def close() -> None:
            index, ids = _Index(queries, lengths, document, term, times), np.array(names, np.int64)
            for i, asked in enumerate(queries.terms):
                own, scores, least = best[i]
                found, score = index.search(asked, least)
                if len(found):
                    own, scores = np.concatenate((own, ids[found])), np.concatenate((scores, score))
                    order = np.lexsort((own, -scores))[:k]
                    own, scores = own[order], scores[order]
                    best[i] = own, scores, int(scores[-1]) if len(own) == k else 1
            for held in (names, lengths, document, term, times):
                held.clear()

        for batch in slices(batches, "text"):
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                found = terms(text)
                held = Counter(map(number, found))
                held.pop(None, None)
                if held and name is not None:
                    document.extend([len(names)] * len(held))
                    term.extend(held)
                    times.extend(held.values())
                    names.append(name)
                    lengths.append(len(found))
                    if len(names) >= _BLOCK or len(term) >= _POSTINGS:
                        close()
        if names:
            close()
        items = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        if len(items):
            yield {"item": items, "doc_id": np.concatenate([b[0] for b in best]), "score": np.concatenate([b[1] for b in best])}

    found = cut_lineage(map_batches(rows, search, "item int, doc_id long, score long"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
    return ranked.where(F.col("rank") <= k)
