"""Near duplicates by SimHash fingerprints, compared through tables of distances to reference fingerprints.

Two fingerprints at most ``d`` bits apart differ by at most ``d`` in their
distance to any third one. A table of distances to reference fingerprints
therefore discards most pairs without looking at them, and the survivors are
verified. Fingerprints that could be near each other meet because, of
``d + s`` blocks of bits, at least ``s`` are the same in both. More fingerprints
take more shared blocks, so that few meet by chance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from trxlens.llm.arrow_rows import document_rows, map_batches, slices
from trxlens.llm.components import connected_components, join_per_key, star_edges
from trxlens.session import cut_lineage

_BITS = 64
_REFERENCES = np.random.default_rng(7).integers(0, 1 << 63, 12, dtype=np.uint64) * np.uint64(2)
_SMALL_CELL = 48
_BY_CHANCE = 200


def fingerprint(text: bytes, words: int, seed: int = 42) -> int:
    """The fingerprint of a UTF-8 text: each bit as in most hashes of its shingles of ``words`` words.

    Words are what ASCII white space separates, with A-Z in lower case. A
    shorter text is one shingle; without words the fingerprint is 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    n = max(1, len(found) - words + 1)
    starts = [0, *ends[: n - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    stops = (ends[-n:] - 1).tolist()
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, stops)], "<u8")
    ones = np.zeros(_BITS, np.int64)
    for at in range(0, n, 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, bits``: the fingerprint of every text as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in slices(batches, "text"):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            yield {"doc_id": batch.column("doc_id"), "bits": np.array([fingerprint(t, words) for t in texts], np.uint64).view(np.int64)}

    return map_batches(document_rows(documents, "doc_id", "text"), run, "doc_id long, bits long")


def _near_in_small_cells(bits: np.ndarray, cell: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Near pairs within runs of equal ``cell``, for many short runs at once."""
    table = np.bitwise_count(bits[:, None] ^ _REFERENCES).astype(np.int8)
    left = np.arange(len(bits))
    for step in itertools.count(1):
        left = left[: np.searchsorted(left, len(bits) - step)]
        left = left[cell[left] == cell[left + step]]
        if not len(left):
            return
        near = left[(np.abs(table[left] - table[left + step]) <= most).all(axis=1)]
        near = near[np.bitwise_count(bits[near] ^ bits[near + step]) <= most]
        yield bits[near], bits[near + step]


def near_in_cell(bits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what chains of near pairs within one large cell join.

    References are taken from the cell itself: each member not yet near one
    becomes the next, and links to all that it is near. Pairs of members that
    this has joined already need no comparison; the others are discarded by
    the references' distances where possible, and verified where not.
    """
    free, references, a, b = np.ones(len(bits), bool), [], [], []
    while free.any():
        own = int(np.argmax(free))
        distance = np.bitwise_count(bits ^ bits[own]).astype(np.int8)
        near = distance <= most
        a.append(bits[near])
        b.append(np.full(int(near.sum()), bits[own]))
        free &= ~near
        if len(references) < 64:
            references.append(distance)
    stars = star_edges(np.concatenate(a), np.concatenate(b))
    order = np.argsort(stars[0])
    at = np.minimum(np.searchsorted(stars[0], bits, sorter=order), max(len(order) - 1, 0))
    group = np.where(stars[0][order[at]] == bits, stars[1][order[at]], bits) if len(order) else bits
    if (group == group[0]).all():
        return stars
    table = np.array(references).T
    more = [stars]
    for name in np.unique(group)[1:]:
        inner, outer = np.flatnonzero(group == name), np.flatnonzero(group < name)
        for i in inner:
            kept = outer[(np.abs(table[outer] - table[i]) <= most).all(axis=1)]
            kept = kept[np.bitwise_count(bits[kept] ^ bits[i]) <= most]
            more.append((np.full(len(kept), bits[i]), bits[kept]))
    return star_edges(*(np.concatenate(x) for x in zip(*more)))


def shared_blocks(n: int, most: int) -> int:
    """The fewest blocks, at least two, whose bits at most 200 of ``n`` random fingerprints have in common."""
    return next(s for s in itertools.count(2) if s >= _BITS - most or n <= _BY_CHANCE * 2 ** (_BITS * s / (most + s)))


def near_links(distinct: DataFrame, most: int, shared: int = 2) -> DataFrame:
    """``a, b``: links that connect all of ``distinct`` (``bits``) that chains of near pairs connect.

    Fingerprints are compared where ``shared`` of ``most + shared`` blocks agree; any number gives the same groups.
    """
    blocks = most + shared
    edges = [round(i * _BITS / blocks) for i in range(blocks + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in itertools.pairwise(edges)]
    signed = [int(np.array(sum(own), np.uint64).view(np.int64)) for own in itertools.combinations(masks, shared)]
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("i"), F.col("bits").bitwiseAND(F.lit(m)).alias("same")) for i, m in enumerate(signed)]))
    cells = distinct.select("bits", keys.alias("cell")).select("bits", F.xxhash64("cell.i", "cell.same").alias("cell"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rest_bits, rest_cell = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                rest_bits = np.concatenate((rest_bits, batch.column("bits").to_numpy().view(np.uint64)))
                rest_cell = np.concatenate((rest_cell, batch.column("cell").to_numpy()))
                cut = int(np.searchsorted(rest_cell, rest_cell[-1])) if len(rest_cell) else 0  # the last cell may go on
            else:
                cut = len(rest_cell)
            bits, cell, rest_bits, rest_cell = rest_bits[:cut], rest_cell[:cut], rest_bits[cut:], rest_cell[cut:]
            if not len(bits):
                continue
            _, starts, sizes = np.unique(cell, return_index=True, return_counts=True)
            found = [near_in_cell(bits[s : s + n], most) for s, n in zip(starts[sizes > _SMALL_CELL], sizes[sizes > _SMALL_CELL])]
            small = np.repeat((sizes > 1) & (sizes <= _SMALL_CELL), sizes)
            found += _near_in_small_cells(bits[small], cell[small], most)
            if found:
                a, b = star_edges(*(np.concatenate(x) for x in zip(*found)))
                yield {"a": a.view(np.int64), "b": b.view(np.int64)}

    return map_batches(cells.repartition("cell").sortWithinPartitions("cell"), run, "a long, b long")


def near_duplicate_groups(documents: DataFrame, words: int = 4, most: int = 4) -> DataFrame:
    """Per row of ``documents`` (``doc_id``, ``text``): its fingerprint and the least id that near links lead to.

    Fingerprints that differ in at most ``most`` bits are linked. A NULL text is
    empty; texts without words share fingerprint 0 and are linked like others.
    Equal fingerprints are folded before anything is compared, so a group of
    copies costs one comparison. ``component_id`` is NULL only where no member
    of the component has an id. Returns ``doc_id, fingerprint`` (16 hex digits),
    ``component_id``.
    """
    printed = cut_lineage(fingerprints(documents, words))
    distinct = cut_lineage(printed.groupBy("bits").agg(F.min("doc_id").alias("least"), F.count("*").alias("held")))
    n, rows = distinct.agg(F.count("*"), F.coalesce(F.sum("held"), F.lit(0))).first()
    components = connected_components(near_links(distinct, most, shared_blocks(n, most)))
    grouped = distinct.join(components, distinct["bits"] == components["node"], "left")
    named = cut_lineage(grouped.select("bits", "least", F.col("held").alias("copies"), F.coalesce("component", "bits").alias("component")))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("held"))
    by_bits = join_per_key(named, ids, "component", n).select("bits", "component_id", F.col("copies").alias("held"))
    digits = F.lower(F.lpad(F.hex("bits"), 16, "0"))
    return join_per_key(printed, by_bits, "bits", rows).select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_copies(documents: DataFrame, words: int = 4, most: int = 4) -> DataFrame:
    """One document of each near-duplicate group, the one with the least id, with all its columns.

    Rows that share an id are one document here; rows without an id stay.
    """
    gone = near_duplicate_groups(documents, words, most).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)
