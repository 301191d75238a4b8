"""Losses against a plain count of every word and pair, whatever is counted first."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pathcredit.llm import scoring

SCHEMA = "doc_id long, text string, n long, wanted string"  # the last two clash with inner names


def _texts() -> list[tuple]:
    """Made-up texts with frequent and rare words, a copy, a repeated row and odd rows."""
    rng = random.Random(8)
    words = ["the", "OF", "é", *(f"w{i}" for i in range(400))]
    rows = [(i, " ".join(words[min(int(rng.expovariate(0.02)), 402)] for _ in range(rng.randint(1, 90)))) for i in range(120)]
    return [*rows, (500, rows[3][1]), rows[7], (501, None), (502, " \n"), (None, "the the of w1"), (503, "alone")]


def _by_counting(rows, wanted, vocabulary) -> list[tuple]:
    docs = [(i, re.findall(r"[^\x20\x09-\x0d]+", (t or "").lower())) for i, t in rows]
    grams = [(i, Counter((w,) for w in ws) + Counter(zip(ws, ws[1:])), len(ws)) for i, ws in docs]
    every, target = Counter(), Counter()
    for i, own, _ in grams:
        every.update(own)
        target.update(own if i in wanted else {})
    total, total_wanted = (sum(n for g, n in c.items() if len(g) == 1) for c in (every, target))
    out = []
    for i, own, n in grams:
        sums = [0.0, 0.0]
        for g, times in own.items():
            context, context_wanted = (total, total_wanted) if len(g) == 1 else (every[g[:1]], target[g[:1]])
            unseen, mass = (1, vocabulary) if len(g) == 1 else (20 / vocabulary, 20)
            p = (every[g] - times + unseen) / (context + mass)
            relative = (target[g] - times * (i in wanted) + 1) / (context_wanted * p + 1)
            sums = [sums[0] - times * math.log(p * relative), sums[1] - times * math.log(p)]
        out.append((i, n, *(s / (2 * n - 1) if n else None for s in sums)))
    return out


@pytest.mark.parametrize("share", [1e-4, 0.02, 2.0])
def test_losses_equal_plain_counts(spark, monkeypatch, share):
    monkeypatch.setattr(scoring, "FREQUENT", share)  # from all words counted first to none
    rows, wanted = _texts(), set(range(0, 120, 3))
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(3)
    targets = spark.createDataFrame([(i,) for i in wanted], "doc_id long")
    vocabulary = len({w for _, t in rows for w in (t or "").lower().split()})
    got = sorted(map(tuple, scoring.score(docs, targets).collect()), key=repr)
    want = sorted(_by_counting(rows, wanted, vocabulary), key=repr)
    assert [g[:2] for g in sorted(got, key=str)] == [w[:2] for w in sorted(want, key=str)]
    by_key = {(g[0], g[1]): g for g in got}
    for w in want:
        assert by_key[w[:2]][2:4] == (pytest.approx(w[2:], rel=1e-5) if w[1] else (None, None))


def test_the_size_of_a_large_vocabulary_is_estimated(spark):
    docs = spark.range(60_000).selectExpr("id", "concat('w', id, ' and w', id % 50)", "false")
    assert scoring._frequent(docs).vocabulary == pytest.approx(60_001, rel=0.1)
