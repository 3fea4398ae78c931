"""Toxicity by logistic regression over hashed words, stems, word pairs and pairs with a gap.

Training follows the regularised leader with a learning rate per coordinate
(FTRL-proximal). Its L1 term leaves most weights at exactly zero, so the model
is a short sorted table that travels with the tasks. Toxic documents are rare
and usually hold several telling words, so the plain fit asks for more than one;
scores on documents left out of training set that right.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from trxlens.llm.arrow_rows import id_remainder, map_batches, score_texts, slices
from trxlens.llm.quality import fit_logistic
from trxlens.session import cut_lineage

_WORD = re.compile(r"\w+")
_STEMS = (4, 5, 6)
_FEWEST = 5  # documents that must hold a feature before it gets a weight
_PAIR, _GAP, _MIX = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xFF51AFD7ED558CCD))


def features(text: str) -> np.ndarray:
    """Hashes (32 bits) of the text's words, neighbouring pairs, pairs with one word between, and stems; repeats included.

    Stems are a word's first letters, by which its inflected and compound forms count as one.
    """
    found = _WORD.findall(text.lower())
    one = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    pairs = (one[:-1] * _PAIR) ^ one[1:]
    gaps = (one[:-2] * _GAP) ^ one[2:]
    stems = {w[:k] for w in set(found) for k in _STEMS if len(w) > k}
    short = np.fromiter(map(xxhash.xxh64_intdigest, stems), np.uint64, len(stems)) ^ _GAP
    return (np.concatenate((one, pairs, gaps, short)) * _MIX >> np.uint64(32)).astype(np.uint32)


@dataclass
class ToxicityModel:
    keys: np.ndarray  # sorted feature hashes
    weights: np.ndarray
    bias: float

    def margin(self, found: np.ndarray) -> float:
        """Log odds of label 1 given a text's features; each counts once however often it occurs."""
        if not len(self.keys):
            return self.bias
        at = np.minimum(np.searchsorted(self.keys, found), len(self.keys) - 1)
        return float(self.bias + self.weights[np.unique(at[self.keys[at] == found])].sum())

    def score(self, text: str) -> float:
        """Probability of label 1."""
        return float(1 / (1 + np.exp(-np.clip(self.margin(features(text)), -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, alpha: float = 1.0, beta: float = 1.0, l1: float = 4.0, l2: float = 1.0, rounds: int = 8, fewest: int = _FEWEST) -> ToxicityModel:
    """FTRL-proximal over documents' distinct features; features of under ``fewest`` documents are left out."""
    keys, counts = np.unique(np.concatenate(rows), return_counts=True) if rows else (np.zeros(0, np.uint32), np.zeros(0, int))
    keys = keys[counts >= fewest]
    held = []
    for row in rows:
        at = np.minimum(np.searchsorted(keys, row), max(len(keys) - 1, 0))
        held.append(np.append(at[keys[at] == row], len(keys)) if len(keys) else np.array([0]))
    z, n = np.zeros(len(keys) + 1), np.zeros(len(keys) + 1)
    least = np.append(np.full(len(keys), l1), 0.0)  # the bias, last, is not drawn to zero

    def weight(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - least[at], 0)
        return -pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(held)):
            at = held[i]
            w = weight(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
    w = weight(slice(None))
    kept = np.flatnonzero(w[:-1])
    return ToxicityModel(keys[kept], w[kept], float(w[-1]))


def fit_calibrated(rows: list[np.ndarray], labels: np.ndarray, folds: int = 3) -> ToxicityModel:
    """The model of all rows, its log odds scaled and shifted to suit documents it has not seen.

    Scale and shift come from scoring each of ``folds`` parts with a model of
    the others. With fewer documents of a label than parts, they are left out.
    """
    model = fit(rows, labels)
    if min((labels == 0).sum(), (labels == 1).sum()) < folds:
        return model
    part, unseen = np.arange(len(rows)) % folds, np.zeros((len(rows), 1))
    for k in range(folds):
        others = fit([rows[i] for i in np.flatnonzero(part != k)], labels[part != k])
        unseen[part == k, 0] = [others.margin(rows[i]) for i in np.flatnonzero(part == k)]
    line = fit_logistic(unseen, labels)
    slope = line.weights[0] / line.scale[0]
    if not slope > 0:
        return model
    bias = slope * (model.bias - line.mean[0]) + line.weights[1]
    known = np.log(labels.sum() / (labels == 0).sum())  # without any evidence, a text is no likelier toxic than the labels are
    return ToxicityModel(model.keys, slope * model.weights, float(min(bias, known)))


def train(documents: DataFrame, labels: DataFrame, usable: Column, most: int = 6000) -> ToxicityModel:
    """Learn from at most ``most`` labelled documents, chosen by a hash of the id, of those that are ``usable``.

    Features are counted in Spark; only those in enough documents to get a weight leave it, however long the texts are.
    """
    marked = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = marked.where(usable).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def run(batches):
        for batch in slices(batches, "text"):
            found = [np.unique(features(t)).tobytes() for t in batch.column("text").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "found": found, "toxic": batch.column("toxic")}

    hashed = "doc_id long, found binary, toxic int"
    held = cut_lineage(map_batches(rows.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), run, hashed))

    def count(batches):
        for batch in batches:
            keys, documents = np.unique(np.concatenate([np.frombuffer(x, np.uint32) for x in batch.column("found").to_pylist()]), return_counts=True)
            yield {"key": keys, "documents": documents}

    counted = map_batches(held.select("found"), count, "key long, documents long").groupBy("key").agg(F.sum("documents").alias("documents"))
    common = np.sort(counted.where(F.col("documents") >= _FEWEST).select("key").toArrow()["key"].to_numpy()).astype(np.uint32)

    def keep(batches):
        for batch in batches:
            found = [np.intersect1d(np.frombuffer(x, np.uint32), common, assume_unique=True).tobytes() for x in batch.column("found").to_pylist()]
            yield {"doc_id": batch.column("doc_id"), "found": found, "toxic": batch.column("toxic")}

    table = map_batches(held, keep, hashed).toArrow().sort_by("doc_id")
    return fit_calibrated([np.frombuffer(x, np.uint32) for x in table["found"].to_pylist()], table["toxic"].to_numpy())


def _score(documents: DataFrame, labels: DataFrame, row: Column) -> DataFrame:
    model = train(documents, labels, id_remainder(5) != 0)
    return score_texts(documents, row, lambda texts: {"score": [model.score(t) for t in texts]}, "score double")


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The toxicity of every text of ``documents`` (``doc_id``, ``text``), learned from ``labels`` (``doc_id``, ``toxic``).

    Documents whose id has a CRC-32 remainder of 0 modulo 5 are held out. A
    document labelled more than once is toxic if one label says so. A NULL text
    is empty and scores like any text without known words. Without labels all
    documents score 0.5. Returns ``doc_id, held_out, score, predicted``.
    """
    row = F.struct("doc_id", F.coalesce(id_remainder(5) == 0, F.lit(False)).alias("held_out"))
    return _score(documents, labels, row).select("row.*", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(documents: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows that score below ``least``, with all their columns; nothing goes where there are no labels."""
    if labels.where("toxic is not null").isEmpty():
        return documents
    return _score(documents, labels, F.struct("*")).where(F.col("score") < least).select("row.*")
