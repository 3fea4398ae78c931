"""Exact and near duplicates against brute-force versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trxlens.llm.components import connected_components, join_per_key
from trxlens.llm.content_sort import drop_exact_copies, exact_groups
from trxlens.llm.simhash import drop_near_copies, fingerprint, near_duplicate_groups, near_in_cell, near_links, shared_blocks

# Made-up rows: copies up to white space, empty and NULL texts, a repeated id, a NULL id, and a clashing column name.
ROWS = [(5, "a  b", "x"), (3, "a\tb", "y"), (9, "a b", "z"), (2, " a b", None), (4, None, "x"), (8, "", "x"), (7, "A b", "x"),
        (6, "twice", "x"), (6, "twice", "y"), (None, "twice", "z"), (None, "alone", "q"), (1, " a b", "x"), (10, "long " * 50_000, "x")]
SCHEMA = "doc_id long, text string, sha string"


def components(n: int, linked) -> list[int]:
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_exact_groups_equal_a_dictionary(spark):
    rows = ROWS + [(100 + i, "many copies", "x") for i in range(300)]
    groups = {}
    for doc_id, text, _ in rows:
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", text or ""), []).append(doc_id)
    expected, kept = [], 0
    for text, ids in groups.items():
        keep = min(x for x in ids if x is not None) if any(x is not None for x in ids) else None
        expected += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    found = exact_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found), key=key) == sorted(expected, key=key)
    assert sum(r.kept for r in found) == len(groups) and all(r.doc_id == r.keep_id for r in found if r.kept)


def test_dropping_exact_copies_keeps_whole_rows(spark):
    frame = spark.createDataFrame(ROWS, SCHEMA)
    kept = drop_exact_copies(frame)
    assert kept.columns == frame.columns and {tuple(r) for r in kept.collect()} <= set(ROWS) and kept.count() == 8
    assert exact_groups(frame.limit(0)).count() == 0


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    links += [(20_000, i) for i in range(1000, 5000)] + [(i, i + 1) for i in range(6000, 9000, 2)]  # a large hub beside many small groups
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = {**{i: 0 for i in range(61)}, **{i: 100 for i in range(100, 160)}, 20_000: 1000, **{i: 1000 for i in range(1000, 5000)}}
    assert found == expected | {i: i - i % 2 for i in range(6000, 9000)}


def test_frequent_keys_join_like_others(spark):
    rows = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(5000)] + [(None, -1)], "k long, v long")
    lookup = rows.groupBy("k").agg(F.count("*").alias("held"), F.max("v").alias("top"))
    found = join_per_key(rows, lookup, "k", 5001)
    assert found.columns == ["k", "v", "top"]
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.join(lookup, "k").drop("held").collect()))


def test_more_shared_blocks_for_more_fingerprints(spark):
    assert [shared_blocks(n, 4) for n in (0, 10**6, 10**8, 10**10, 10**11)] == [2, 2, 2, 3, 4]
    rng = np.random.default_rng(5)
    bits = rng.integers(0, 1 << 62, 30, dtype=np.int64).repeat(12)
    for _ in range(3):
        bits ^= np.int64(1) << rng.integers(0, 62, len(bits))
    frame = spark.createDataFrame([(int(x),) for x in np.unique(bits)], "bits long")
    groups = [{tuple(r) for r in connected_components(near_links(frame, 4, shared)).collect()} for shared in (2, 3, 4)]
    assert groups[0] and groups[0] == groups[1] == groups[2]


@pytest.mark.parametrize("text", ["", " \n ", "One", "a b c", "a b c d", "A\x0bb C\td e É f g a b c d", "x " * 40_000])
def test_fingerprint_equals_bitwise_majority(text):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    assert fingerprint(text.encode(), 4) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_large_cells_join_what_all_pairs_join():
    rng = np.random.default_rng(3)
    for spread in (3, 5, 9):
        centres = rng.integers(0, 1 << 62, 6, dtype=np.uint64)
        bits = np.unique([c ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 40, spread).astype(np.uint64)) for c in centres for _ in range(60)])
        a, b = near_in_cell(bits, 4)
        at = {int(x): i for i, x in enumerate(bits)}
        links = {(at[int(x)], at[int(y)]) for x, y in zip(a, b)}
        want = components(len(bits), lambda i, j: int(bits[i] ^ bits[j]).bit_count() <= 4)
        assert components(len(bits), lambda i, j: (i, j) in links or (j, i) in links) == want


def test_near_groups_equal_all_pairs(spark):
    rng = random.Random(2)
    base = [[rng.choice("abcdefghijklmnop") * rng.randint(1, 5) for _ in range(400)] for _ in range(12)]
    texts = [None, "", "  ", "one"]
    for words in base:
        for _ in range(8):
            changed = list(words)
            for _ in range(rng.randint(0, 6)):
                changed[rng.randrange(400)] = "new"
            texts.append(" ".join(changed))
    rows = [(7 * i % 1009, t, "x") for i, t in enumerate(texts)]
    prints = [fingerprint((t or "").encode(), 4) for _, t, _ in rows]
    label = components(len(rows), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    least = {}
    for (doc_id, _, _), x in zip(rows, label):
        least[x] = min(doc_id, least.get(x, doc_id))
    frame = spark.createDataFrame(rows, "doc_id long, text string, bits string")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_groups(frame).collect()}
    assert found == {r[0]: (f"{p:016x}", least[x]) for r, p, x in zip(rows, prints, label)}
    assert 12 <= len(set(least.values())) < 60
    kept = drop_near_copies(frame)
    assert kept.columns == frame.columns and {r.doc_id for r in kept.collect()} == set(least.values())
    assert near_duplicate_groups(frame.limit(0)).count() == 0
