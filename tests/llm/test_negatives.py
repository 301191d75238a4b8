"""Mined negatives against scoring every row, on random vectors with copies, clusters, ties and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathcredit.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id int, block string"  # the last two clash with inner names


def _rows(seed: int, n: int, spread: float) -> list[tuple]:
    """Made-up vectors: some near copies and exact copies, the others ``spread`` around a few centres."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, 8))
    rows = []
    for i in range(n):
        v = centres[i % 5] + spread * rng.normal(size=8)
        if i % 9 == 0 and i:
            v = np.array(rows[i // 2][1]) + (rng.normal(size=8) * 0.01 if i % 2 else 0)
        rows.append((i, [float(np.float32(x)) for x in v], int(rng.integers(0, 4))))
    rows += [(n, [math.nan] * 8, 1), (n + 1, None, 1), (n + 2, [1.0] * 8, None), (n + 3, [1.0] * 7 + [None], 2), (n + 4, [math.inf] * 8, 2)]
    rows += [(n + 5, [0.0] * 8, 1), (n + 6, [1.0, 2.0], 1), (n + 7, [1.0, 3.0], 1), (n + 8, [2.0, 1.5], 3), rows[5], rows[10], (10, rows[11][1], 9)]
    return rows


def _scored_all(rows: list[tuple], is_anchor) -> set[tuple]:
    """Every anchor against every row."""
    kept = {}
    for i, v, label in rows:
        if v is None or label is None or any(x is None or not math.isfinite(x) for x in v):
            continue
        row = (str(label), [math.floor(256 * x) for x in v])
        kept[i] = min(kept.get(i, row), row)
    out = set()
    for a, (label, v) in kept.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other == label) for i, (other, w) in kept.items() if i != a and len(w) == len(v))
        for p, i in [(-s, i) for s, i, same in scores if same][:5]:
            fits = [(-s, j) for s, j, same in scores if not same and 30 * p <= -100 * s <= 90 * p][:10]
            out |= {(a, i, rank, j, p, s) for rank, (s, j) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("seed, n, spread", [(1, 400, 1.0), (2, 700, 0.05)])
def test_negatives_equal_scoring_every_row(spark, monkeypatch, seed, n, spread):
    monkeypatch.setattr(negatives, "LEAST_ROWS_PER_BLOCK", 100)
    monkeypatch.setattr(negatives, "ANCHORS_PER_PART", 20)
    rows = _rows(seed, n, spread)
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).withColumn("vector", negatives.quantised(F.col("embedding")))
    found = negatives.hard_negatives(df, F.col("vec_id") % 10 < 2)
    want = _scored_all(rows, lambda i: i % 10 < 2)
    assert len(want) > 500
    assert {tuple(r) for r in found.collect()} == want
    assert found.count() == len(want)
    assert negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(df, F.lit(False)).count() == 0


def test_nodes_cover_their_rows_and_are_skipped():
    rng = np.random.default_rng(3)
    vectors = np.floor(np.repeat(rng.normal(size=(40, 6)) * 300, 100, axis=0) + rng.normal(size=(4000, 6)) * 3)
    tree = negatives.cover_tree(np.arange(4000), [random.choice("ab") for _ in range(4000)], vectors)
    assert sorted(tree.ids) == list(range(4000)) and len(tree.radii) > 40
    q = vectors[7]
    least, most = negatives._bounds(tree, q, np.arange(len(tree.radii)))

    def below(node: int) -> list[int]:
        return [*range(tree.first[node], tree.last[node]), *(r for c in tree.children[node] for r in below(c))]

    for node in range(len(tree.radii)):
        scores = tree.vectors[below(node)].astype(float) @ q
        assert least[node] <= scores.min() and scores.max() <= most[node]
    assert np.count_nonzero(most < np.sort(vectors @ q)[-50]) > len(tree.radii) / 2
