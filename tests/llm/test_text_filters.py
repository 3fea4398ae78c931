"""Language and toxicity: the lattice against listing all segmentations, and accuracy on held-out rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trxlens.llm import language, toxicity
from trxlens.sources.tables import read_table

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def all_segmentations(model: language.LanguageModel, word: str, column: int) -> float:
    ids = language.piece_ids(VOCABULARY)

    def total(rest: str) -> float:
        found = 0.0 if rest else 1.0
        for k in range(1, min(len(rest), 6) + 1):
            at = ids.get(rest[:k], len(model.pieces) - (2 if k == 1 else 1))
            found += model.pieces[at, column] * total(rest[k:]) if model.pieces[at, column] else 0
        return found

    return math.log(total("▁" + word))


def test_forward_sums_all_segmentations():
    found = ["the", "there", "ça", "schön", "x", "ω", "letters"]
    model = language.fit(found, np.array([[5, 1], [4, 1], [0, 3], [1, 4], [1, 1], [0, 0], [2, 1]], float), ["a", "b"], VOCABULARY)
    assert np.allclose(model.pieces.sum(axis=0), 1)
    for word, row in zip(found, model.log_probabilities(found)):
        assert np.allclose(row, [all_segmentations(model, word, i) for i in range(2)], atol=1e-4)


def test_language_accuracy_on_held_out_rows(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    rows = language.identify_languages(documents, VOCABULARY).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200 and sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_every_language_keeps_words_of_its_own(spark):
    # Made-up texts: one language with many common words, two without spaces whose runs never repeat.
    rows = [(i, " ".join(f"{a}{b}" for a in "bcdfgklm" for b in ("an", "er", "ist", "und")), "de") for i in range(60)]
    draw = random.Random(2)
    for lang, letters in (("zh", "的一是不了人我在有他这中大来上国"), ("ja", "のにはをたがでてとしれさある一人")):
        rows += [(1000 * len(letters) + 100 * (lang == "ja") + i, "".join(draw.choices(letters, k=20)), lang) for i in range(60)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(frame, F.col("doc_id") % 4 != 2, VOCABULARY)
    held_out = [r for r in rows if r[0] % 4 == 2]
    sums = [model.log_probabilities(language.words(text)).sum(axis=0) for _, text, _ in held_out]
    assert [model.languages[x.argmax()] for x in sums] == [lang for *_, lang in held_out]
    assert language.words("使用Python編程 ok") == ["使用", "python", "編程", "ok"]


def test_long_runs_are_summed_whole():
    model = language.fit(["the", "there", "letter", "ça"], np.array([[5, 1], [4, 1], [2, 1], [0, 3]], float), ["a", "b"], VOCABULARY)
    long = ["the" * 9, "thereletter" * 3, "letter" * 40]
    for word, row in zip(long, model.log_probabilities(long)):
        ids, sums = model.lattice([word]), [np.ones(2, np.longdouble)]
        for end in range(1, ids.shape[1] + 1):
            sums.append(sum(sums[end - k] * model.pieces[ids[0, end - k, k - 1]] for k in range(1, min(end, 6) + 1)))
        assert np.allclose(row, np.log(sums[-1]).astype(float), rtol=1e-5)
    assert language.words("½ ② ³ 12 a½b") == ["a", "b"]


def test_without_labels_all_documents_stay(spark):
    frame = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    with pytest.warns(UserWarning, match="no document has a language"):
        assert language.drop_unidentified(frame, VOCABULARY).count() == 2


def test_copies_of_a_text_teach_once(spark):
    rows = [(f"page number {chr(97 + i % 26)}{chr(97 + i // 26)} of the book", "en") for i in range(100)] + [("ein hund und eine katze", "de")]
    copied = spark.createDataFrame(rows + [("the same page again", "en")] * 3000, "text string, lang string")
    once = spark.createDataFrame([*rows, ("the same page again", "en")], "text string, lang string")
    models = [language.train(x, F.lit(True), VOCABULARY) for x in (copied, once)]
    assert np.allclose(models[0].pieces, models[1].pieces)


def test_words_that_languages_share_do_not_drop_a_text(spark):
    rows = [(i, text, lang) for i in range(40) for lang in ("da", "nb", "sv") for text in ("han kan se det",)]
    frame = spark.createDataFrame([*rows, (900, "han", None), (901, "12", None)], "doc_id long, text string, lang string")
    assert language.drop_unidentified(frame, VOCABULARY).count() == len(rows) + 1


def test_language_of_odd_rows(spark):
    rows = [(i, t, lang, "x") for i in range(40) for t, lang in (("the cat and the dog", "en"), ("der hund und die katze", "de"))]
    rows += [(900, None, "en", "x"), (901, "12 --", "de", "x"), (902, "hund " * 60_000, None, "x"), (None, "the dog", "en", "x"), (903, "z" * 5000, None, "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = {r.doc_id: r for r in language.identify_languages(frame, VOCABULARY).where("doc_id is null or doc_id >= 900").collect()}
    assert [found[i].lang_pred for i in (900, 901, 902, None)] == ["und", "und", "de", "en"] and found[900].score == 0
    kept = language.drop_unidentified(frame, VOCABULARY)
    assert kept.columns == frame.columns and kept.count() == len(rows) - 2
    assert language.identify_languages(frame.limit(0), VOCABULARY).count() == 0
    unlabelled = frame.withColumn("lang", frame.lang.substr(9, 1)).where("false")
    assert language.drop_unidentified(unlabelled, VOCABULARY).count() == 0


def test_toxicity_on_held_out_rows(spark, sf001):
    documents, labels = read_table(spark, sf001.replace("sf0.01", "sf0.1"), "documents"), read_table(spark, sf001.replace("sf0.01", "sf0.1"), "labels")
    rows = toxicity.score_toxicity(documents, labels).join(labels, "doc_id").where("held_out").collect()
    toxic = [r for r in rows if r.toxic]
    caught = sum(r.predicted for r in toxic) / len(toxic)
    wrong = sum(r.predicted for r in rows if not r.toxic) / (len(rows) - len(toxic))
    assert caught > 0.85 and wrong < 0.02, (caught, wrong)


def test_toxicity_of_odd_rows(spark):
    # Made-up words stand for insults.
    rows = [(i, f"plain words number {i} " + ("zorgle you" if i % 3 == 0 else "thank you"), "x") for i in range(300)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "you zorgle " + "calm " * 50_000, "x"), (None, "zorgle", "x")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(1, None), (None, 1), (3, 1)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(frame, labels).collect()}
    assert all(found[i].predicted == (i % 3 == 0) for i in range(300)) and found[900].score == found[901].score
    assert found[902].predicted == found[None].predicted == 1 and len(found) == len(rows)
    kept = toxicity.drop_toxic(frame, labels)
    assert kept.columns == frame.columns and kept.count() == 202
    assert toxicity.drop_toxic(frame, labels.limit(0)).count() == len(rows)
    assert {r.score for r in toxicity.score_toxicity(frame, labels.limit(0)).collect()} == {0.5}


def test_calibration_catches_more_documents_with_one_telling_word():
    # Made-up features: 0-9 are telling, toxic documents hold one to three of them; the rest is noise that all share.
    draw = np.random.default_rng(1)
    labels = (np.arange(900) % 10 == 0).astype(int)
    rows = [np.unique(np.concatenate((draw.integers(10, 400, 30), draw.permutation(10)[: y * (1 + i // 10 % 3)]))).astype(np.uint32) for i, y in enumerate(labels)]
    plain, calibrated = toxicity.fit(rows, labels), toxicity.fit_calibrated(rows, labels)
    clean = [draw.integers(10, 400, 30).astype(np.uint32) for _ in range(300)]
    toxic = [np.append(x, i % 10).astype(np.uint32) for i, x in enumerate(clean)]
    assert sum(calibrated.margin(x) > 0 for x in toxic) > sum(plain.margin(x) > 0 for x in toxic)
    assert not any(calibrated.margin(x) > 0 for x in clean) and calibrated.bias <= math.log(90 / 810) + 1e-9
    assert toxicity.fit_calibrated(rows[:12], labels[:12]).bias == toxicity.fit(rows[:12], labels[:12]).bias  # too few to calibrate


def test_weights_equal_a_plain_leader():
    """The textbook update, one coordinate at a time."""
    draw = np.random.default_rng(4)
    rows = [np.unique(draw.integers(0, 40, 12)).astype(np.uint32) for _ in range(60)]
    labels = np.array([int(3 in r or 7 in r) for r in rows])
    alpha, beta, l1, l2 = 1.0, 1.0, 4.0, 1.0
    z, n = {}, {}

    def weight(i):
        pull = z.get(i, 0.0)
        limit = 0.0 if i == "bias" else l1
        return 0.0 if abs(pull) <= limit else -(pull - math.copysign(limit, pull)) / ((beta + math.sqrt(n.get(i, 0.0))) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(8):
        for k in order.permutation(len(rows)):
            own = {i: weight(i) for i in (*map(int, rows[k]), "bias")}
            g = 1 / (1 + math.exp(-sum(own.values()))) - labels[k]
            for i, w in own.items():
                step = (math.sqrt(n.get(i, 0.0) + g * g) - math.sqrt(n.get(i, 0.0))) / alpha
                z[i], n[i] = z.get(i, 0.0) + g - step * w, n.get(i, 0.0) + g * g
    model = toxicity.fit(rows, labels, fewest=1)
    assert {int(k): w for k, w in zip(model.keys, model.weights)} == pytest.approx({i: weight(i) for i in z if i != "bias" and weight(i)})
    assert model.bias == pytest.approx(weight("bias")) and {3, 7} <= {*model.keys} and len(model.keys) < 40
