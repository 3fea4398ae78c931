"""Vector groups against all pairs on small rows."""

from __future__ import annotations

import numpy as np

from tests.llm.test_copies import components
from trxlens.llm import grid_join


def expected(rows, t=0.9):
    units = []
    for _, v, *_ in rows:
        ok = v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
        u = np.array(v, np.float32).astype(float) if ok else None
        units.append(u / np.linalg.norm(u) if ok else None)
    linked = lambda i, j: units[i] is not None and units[j] is not None and len(units[i]) == len(units[j]) and units[i] @ units[j] >= t
    label = components(len(rows), linked)
    least = {}
    for row, x in zip(rows, label):
        least[x] = min(row[0], least.get(x, row[0]))
    return {r[0]: (sum(linked(i, j) for j in range(len(rows)) if j != i), least[x], r[0] == least[x]) for i, (r, x) in enumerate(zip(rows, label))}


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "_SHORT", 16)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(25, 12))
    vectors = [(centres[i % 25] + rng.normal(scale=0.32, size=12)).tolist() for i in range(260)] + [centres[0].tolist()] * 40
    odd = [None, [], [0.0] * 12, [1.0, None] + [0.0] * 10, [float("nan")] + [1.0] * 11, [float("inf")] * 12, [1.0, 0.0], [2.0, 0.0], [1.0] + [0.0] * 11]
    rows = [(1000 - 3 * i, v, "x") for i, v in enumerate(vectors + odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in grid_join.near_vector_groups(frame).collect()}
    assert found == expected(rows)


def test_few_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, None)], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in grid_join.near_vector_groups(frame).collect()} == {(1, 0, 1, True), (2, 0, 2, True)}
    assert grid_join.near_vector_groups(frame.limit(0)).count() == 0


def test_distant_intervals_are_skipped():
    at = np.repeat([[0.0], [5.0]], 4096, axis=0)
    pairs = list(grid_join.join_intervals(at, at, at, at, 1.0))
    assert len(pairs) == 2 * 4 * 4
