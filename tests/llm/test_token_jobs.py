"""Token ids, the wavelet store and sequence packing, against plain versions on small rows."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from trxlens.llm import packing
from trxlens.llm.token_ids import default_tokenizer, encoder
from trxlens.llm.token_store import stored_documents, write_token_store
from trxlens.llm.wavelet import CHUNK, WaveletShard, write_shard

# Made-up texts with the white space, marks and scripts that could break word-wise encoding.
TEXTS = ["", " ", "a", "a  b", " a b ", "a \nb\n\n c", "it's we'll 'tis don't's", "<|endoftext|> end", "x y \u0085 z", "\x1c a \x1f b",
         "l'été, déjà-vu ª²³ ١٢", "日本 語 текст ", "a\tb \t c", "12 3a 4.5 $%% *** de***", "word " * 3000,
         "a <|endoftext|> end", "a b<|endoftext|><|endoftext|>  c d <|endoftext|", "one two <|endoftext|>"]


@pytest.fixture(scope="module")
def plain() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer())


def whole_ids(plain: Tokenizer, text: str | None) -> np.ndarray:
    return np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")


def test_end_mark_inside_a_text_is_one_id():
    assert np.frombuffer(encoder(default_tokenizer()).encode("a <|endoftext|> end"), "<u4").tolist().count(50256) == 1


def test_wordwise_ids_equal_whole_text_ids(plain):
    rng = random.Random(5)
    mixed = ["".join(rng.choice([" ", "  ", "\n", "a", "Bc", "'s", ".", "é", "9", " ", "…"]) for _ in range(30)) for _ in range(500)]
    for text in TEXTS + mixed:
        assert encoder(default_tokenizer()).encode(text) == whole_ids(plain, text)[:-1].tobytes(), repr(text)


@pytest.mark.parametrize("n", [0, 1, 1000, CHUNK, 2 * CHUNK + 17])
def test_wavelet_lookups_equal_a_plain_array(tmp_path, n):
    rng = np.random.default_rng(n)
    ids = rng.zipf(1.3, n).clip(0, 50_000).astype(np.uint32)
    write_shard(f"{tmp_path}/x.wvm", ids, pa.table({"doc_id": [1], "n_tokens": [n]}))
    shard = WaveletShard(f"{tmp_path}/x.wvm")
    assert (shard.tokens() == ids).all() and shard.documents().to_pylist() == [{"doc_id": 1, "n_tokens": n}]
    for i in rng.integers(0, n, 20) if n else []:
        token, places = int(ids[i]), np.flatnonzero(ids == ids[i])
        assert shard.access(int(i)) == token and shard.count(token) == len(places)
        assert shard.count(token, int(i)) == np.searchsorted(places, i)
        assert shard.locate(token, len(places) // 2) == places[len(places) // 2]
    assert shard.count(60_000) == 0 and shard.count(1 << 20) == 0
    with pytest.raises(IndexError):
        shard.locate(60_000, 0)


def odd_documents(spark):
    """Texts above with an unused column, a NULL text, a repeated id and a NULL id."""
    rows = [(3 * i, t, "x") for i, t in enumerate(TEXTS)] + [(7, None, None), (6, "twice", "y"), (None, "no id", "z")]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, start string")


def test_token_store_round_trip(spark, plain):
    rows, documents = odd_documents(spark)
    manifest = write_token_store(documents, default_tokenizer(), shard_tokens=50)
    assert manifest.count() > 2
    start, expected = 0, []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = whole_ids(plain, text)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, stored_documents(manifest).collect()), key=lambda r: r[1]) == expected
    assert stored_documents(write_token_store(documents.limit(0), default_tokenizer())).count() == 0


def test_packing_places_every_piece_once(spark, plain):
    rows, documents = odd_documents(spark)
    packed = packing.pack_documents(documents, default_tokenizer(), capacity=64).collect()
    sequences = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(held)))
        assert [offset for offset, _ in sorted(held)] == [0, *ends[:-1]] and ends[-1] <= 64
    ids = {(d, len(w := whole_ids(plain, t))): w for d, t, _ in rows}
    total = 0
    for (doc_id, n), whole in ids.items():
        own = sorted((r for r in packed if r.doc_id == doc_id), key=lambda r: r.start)
        if doc_id == 6:  # shared by two documents
            continue
        assert [r.piece for r in own] == list(range(len(own))) and sum(r.length for r in own) == n
        assert all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(whole[r.start : r.start + r.length].tobytes()) for r in own)
        total += n
    assert packing.pack_documents(documents.limit(0), default_tokenizer()).count() == 0


def fewest(items: list[int], capacity: int) -> int:
    """The least number of sequences, by trying every assignment."""
    best = len(items)

    def place(i: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for at, room in enumerate(rooms):
            if room >= items[i] and room not in rooms[:at]:
                place(i + 1, [*rooms[:at], room - items[i], *rooms[at + 1 :]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_fixed_sets_never_cost_a_sequence():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.choice([10, 17, 30])
        items = sorted((rng.randint(1, capacity) for _ in range(rng.randint(1, 9))), reverse=True)
        counts = {x: items.count(x) for x in items}
        fixed = packing.dominating_sets(counts, capacity)
        left = [x for x, n in counts.items() for _ in range(n)]
        assert sum(n for n, _ in fixed) + fewest(left, capacity) == fewest(items, capacity), items
        plan = packing.plan_sequences({x: items.count(x) for x in items}, capacity)
        assert sorted((x for n, held in plan for x, k in held for _ in range(n * k)), reverse=True) == items
        assert all(sum(x * k for x, k in held) <= capacity for _, held in plan)
