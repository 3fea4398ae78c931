"""Vector and text search against a full comparison on small rows, and periodic runs against a plain scan."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from trxlens.llm import lexical_search, product_search
from trxlens.llm.periodic_runs import find_runs, periodic_runs, run_report


def best_products(queries, candidates, k):
    scaled = {}
    for i, (name, v, *_) in enumerate(candidates):
        if name is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            scaled[i] = [math.floor(256 * float(np.float32(x))) for x in v]
    out = set()
    for name, v, *_ in queries:
        if v is None or not all(x is not None and math.isfinite(x) for x in v):
            continue
        q = [math.floor(256 * float(np.float32(x))) for x in v]
        scores = sorted((-sum(a * b for a, b in zip(q, w)), candidates[i][0]) for i, w in scaled.items() if candidates[i][0] != name)
        out |= {(name, r, c, -s) for r, (s, c) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("pass_values", [8_000_000, 60])
def test_products_equal_all_pairs(spark, monkeypatch, pass_values):
    monkeypatch.setattr(product_search, "_BUCKET", 32)
    monkeypatch.setattr(product_search, "_PASS_VALUES", pass_values)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 8))
    vectors = [(centres[i % 20] * rng.lognormal(sigma=0.6) + rng.normal(scale=0.05, size=8)).tolist() for i in range(300)]
    vectors += [centres[3].tolist()] * 30 + [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] * 8, [1.0, 2.0], [9e5, -9e5] * 4]
    rows = [(7 * i % 1009, v, "x") for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    asked = [r for r in rows if r[0] % 10 == 0]
    found = product_search.top_products(frame.where("vec_id % 10 = 0"), frame, 5)
    assert {tuple(r) for r in found.collect()} == best_products(asked, rows, 5)


def test_products_of_few_or_unnamed_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 1.0]), (1, [0.5, -1.0]), (None, [9.0, 9.0]), (1, [0.5, -1.0])], "vec_id long, embedding array<float>")
    found = product_search.top_products(frame, frame)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, -32768), (0, 2, 1, -32768), (1, 1, 0, -32768)]
    assert product_search.top_products(frame.limit(0), frame).count() == product_search.top_products(frame, frame.limit(0)).count() == 0


def best_documents(documents, queries, k):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(name, Counter(split(text))) for name, text in documents]
    n, words = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    out = []
    for name, text in queries:
        weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in held) + 1))) for t in set(split(text))}
        scores = []
        for doc, c in held:
            m = 50 + 50 * sum(c.values()) * n // max(words, 1)
            score = sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items() if t in c)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(name, r, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_ranking_equals_scoring_all_documents(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_BLOCK", 40)
    monkeypatch.setattr(lexical_search, "_QUERIES_AT_ONCE", 7)
    draw = random.Random(3)
    words = [f"w{i}" for i in range(120)] + ["Über", "ÜBER", "A1", "a1", "日本"]
    text = lambda n: draw.choice(" -\n").join(draw.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    documents = [(i, text(draw.randrange(0, 60))) for i in range(400)]
    documents += [(900, None), (901, " \x7f"), (902, "w3 " * 5000), (903, "w90 w91"), (904, "w90 w91"), (904, "w90 w91"), (None, "w90")]
    queries = [(i, text(12)) for i in range(20)] + [(50, None), (51, "nowhere"), (52, "w90 W90 w91")]
    rows = spark.createDataFrame([(*d, "x") for d in documents], "doc_id long, text string, rank string").repartition(3)
    found = lexical_search.rank_documents(rows, spark.createDataFrame(queries, "item_id long, text string"), 10)
    assert sorted(map(tuple, found.collect())) == best_documents(documents, queries, 10)


def test_ranking_of_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(rows, asked.limit(0)).count() == lexical_search.rank_documents(rows.limit(0), asked).count() == 0


def test_pairs_lower_the_bound():
    queries = lexical_search._Queries([b"a b"])
    queries.weigh(10, 40, np.array([5, 5]))
    apart = lexical_search._Index(queries, [4] * 10, list(range(10)), [0, 1] * 5, [1] * 10)
    assert apart.bounds(queries.terms[0])[-1] == max(apart.most.values()) < sum(apart.most.values())


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_runs_equal_a_plain_scan():
    rng = np.random.default_rng(1)
    for _ in range(300):
        texts = []
        for n in rng.integers(0, 70, rng.integers(0, 6)):
            text, a = rng.integers(0, rng.integers(1, 5), n), int(rng.integers(0, n + 1))
            period = 1 + int(rng.integers(0, (n - a) // 3 + 1))
            texts.append(np.array([text[i if i < a else a + (i - a) % period] for i in range(n)], np.int32))
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(int)
        expected = [(s + bounds[i], n, q) for i, t in enumerate(texts) for s, n, q in plain_runs(list(t))]
        assert [tuple(r) for r in find_runs(np.concatenate([*texts, np.zeros(0, np.int32)]), bounds)] == expected


def test_one_word_a_million_times():
    assert find_runs(np.zeros(1_000_000, np.int32), np.array([0, 1_000_000])).tolist() == [[0, 1_000_000, 1]]


def test_runs_of_odd_rows(spark):
    loop = "x " + "a b\tc " * 5 + "a y"
    rows = [(1, loop, 9), (1, loop, 9), (2, None, 9), (3, "", 9), (4, " \n ", 9), (None, "ü " * 6, 9), (5, "a\u00a0b a", 9)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(((r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(frame).collect()))
    assert found == [
        (0, 6, [(0, 6, 1)], "ü"), (1, 18, [(1, 16, 3)], "x a b c y"), (1, 18, [(1, 16, 3)], "x a b c y"),
        (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 2, [], "a\u00a0b a"),
    ]
    report = {r.doc_id: tuple(r)[1:] for r in run_report(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert report[1] == (1, 1, 16, 3, 5333, digest("1,16,3\n"), digest("x a b c y"))
    assert report[2] == (0, None, None, None, None, digest(""), digest(""))
    assert run_report(frame.limit(0)).count() == 0
