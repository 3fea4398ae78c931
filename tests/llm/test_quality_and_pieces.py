"""Quality on held-out labels, and the streamed segmentation against trying all of them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from trxlens.llm import quality, sentence_pieces
from trxlens.sources.tables import read_table

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_quality_on_held_out_rows(spark, sf001):
    documents, labels = (read_table(spark, sf001, t) for t in ("documents", "labels"))
    rows = quality.score_quality(documents, labels).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r for r in rows if r.quality == q] for q in (1, 0))
    assert sum(r.predicted for r in good) / len(good) > 0.95 and sum(r.predicted for r in bad) / len(bad) < 0.3


def test_quality_of_odd_rows(spark):
    rows = [(i, "Fine words, well put." if i % 2 else "$$% ## $$$", "en", f"s{i % 3}", 20, "x") for i in range(200)]
    rows += [(900, None, None, None, None, "x"), (None, "Good text.", "en", "s1", -5, "x"), (3, "word " * 100_000, "en", "s1", 500_000, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)] + [(5, None), (None, 0)], "doc_id long, quality int")
    found = quality.score_quality(frame, labels).collect()
    assert len(found) == len(rows) and all(r.predicted == r.doc_id % 2 for r in found if r.doc_id is not None and r.doc_id < 200 and r.doc_id != 3)
    assert {r.score for r in quality.score_quality(frame, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(frame.limit(0), labels).count() == 0


def test_confident_rows_teach_the_other_view():
    rng = np.random.default_rng(0)
    truth = rng.integers(0, 2, 2000)
    views = tuple(truth[:, None] * 3.0 + rng.normal(size=(2000, 2)) for _ in range(2))
    labels = np.where(np.arange(2000) < 24, truth, -1)
    found = quality.co_train(views, labels).scores(*views)
    assert all(((x > 0.5) == truth).mean() > 0.95 for x in found)


def test_unlabelled_rows_elsewhere_count_like_those_at_hand():
    rng = np.random.default_rng(0)
    truth = rng.integers(0, 2, 30_000)
    views = tuple(truth[:, None] * 3.0 + rng.normal(size=(30_000, 2)) for _ in range(2))
    labels = np.where(np.arange(30_000) < 24, truth, -1)
    seen = []

    def elsewhere(sums):
        parts = [(tuple(x[i : i + 9000] for x in views), np.arange(i, min(i + 9000, 30_000)) * 0.618034 % 1) for i in range(24, 30_000, 9000)]
        seen.append(sum(len(draws) for _, draws in parts))
        return sum(sums(*part) for part in parts)

    whole, parted = quality.co_train(views, labels), quality.co_train(tuple(x[:24] for x in views), labels[:24], elsewhere)
    assert min(seen) > 29_900 and all(np.allclose(a, b, atol=0.02) for a, b in zip(whole.scores(*views), parted.scores(*views)))


def test_sources_of_unlabelled_documents_alone_get_weight(spark):
    # Made-up documents: every label is from one source; of the others, one is good and one is bad throughout.
    rows = [(i, "Fine words, well put." if i % 2 else "$$% ## $$$", "en", "s" if i < 200 else f"new{i % 2}", 20) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    found = quality.score_quality(frame, labels, most=100).where("doc_id >= 200").collect()
    assert all((r.metadata_score > 0.5) == (r.doc_id % 2 == 1) for r in found)


@pytest.fixture(scope="module")
def codec() -> sentence_pieces.PieceCodec:
    return sentence_pieces.PieceCodec(MODEL)


def cost(codec, ids) -> float:
    known = {i: s for i, s in codec.pieces.values()}
    return sum(known.get(i, codec.byte_cost) for i in ids)


def test_stream_finds_the_best_segmentation(codec):
    rng = random.Random(3)
    for _ in range(200):
        text = "".join(rng.choice("abcdenrstt  é日▁\n") for _ in range(rng.randint(1, 250)))
        marked = text.replace("▁", "\0").replace(" ", "▁")

        best = [0.0]
        for end in range(1, len(text) + 1):
            ways = [best[s] + codec.pieces[marked[s:end]][1] for s in range(max(0, end - codec.longest), end) if marked[s:end] in codec.pieces]
            best.append(max([best[end - 1] + codec.byte_cost * len(text[end - 1].encode()), *ways]))
        streamed = list(codec.stream(text))
        assert cost(codec, [i for part in streamed for i in part]) == pytest.approx(best[-1])
        assert len(text) < 5 * codec.longest or len(streamed) > 1
        assert cost(codec, np.frombuffer(codec.encode(text), "<u4").tolist()) == pytest.approx(best[-1])
        assert codec.decode(codec.encode(text)) == text


def test_documents_come_back_exactly(spark):
    texts = [None, "", " ", "  two  spaces ", "tab\tline\n\r\n", "▁ mark", "\0 zero", "日本語 emoji 🙂", "<s> <0x41> </s>", "x" * 30_000, "word " * 40_000]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 2), (0, "b", 3)], "doc_id long, text string, n_ids int")
    found = sentence_pieces.encode_documents(frame, MODEL).collect()
    assert len(found) == len(texts) + 2 and all(r.exact for r in found)
    assert {r.doc_id: r.n_chars for r in found if r.doc_id}[9] == 30_000
    assert sentence_pieces.encode_documents(frame.limit(0), MODEL).count() == 0


def test_documents_keep_their_ids_and_decoded_text(spark, codec):
    texts = {1: "two  words and \u65e5\u672c", 2: None, 3: "word " * 3000}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = sentence_pieces.encode_documents(frame, MODEL).collect()
    assert {r.doc_id: r.decoded for r in found} == {i: t or "" for i, t in texts.items()}
    for r in found:
        ids = np.array(r.ids, "<u4").tobytes()
        assert ids == codec.encode(r.decoded) and (len(r.ids), zlib.crc32(ids)) == (r.n_ids, r.ids_crc32)
