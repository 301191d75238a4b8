"""Collocations against counting every phrase, on made-up prose with set phrases, odd separators and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from pathcredit.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase int, hash string"  # the last two clash with inner names


def _texts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    vocabulary = ["The", "of", "é", "ÄB", "x y", *("".join(rng.choices("abcdef", k=rng.randint(1, 4))) for _ in range(80))]
    sets = ["New York city", "ad hoc", "in  spite\tof", "ice cream", "a b a b a", "x x x x"]
    rows = []
    for i in range(300):
        words = [rng.choice(sets) if rng.random() < 0.1 else vocabulary[min(int(rng.expovariate(0.08)), 84)] for _ in range(rng.randint(0, 80))]
        rows.append((i, "".join(w + rng.choice([" "] * 12 + ["  ", "\t", ", ", ".", "\n", "\x0b"]) for w in words), rng.choice(["en", "en", "de", None])))
    return rows + [(1, None, "en"), (2, "", "fr"), (3, "one", "fr"), (4, " , ", None), rows[0], (5, "only two only two " * 10, "tiny"), (6, "ice cream. " * 400, "en")]


def _counted_all(rows: list[tuple], k: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        kept = []
        for p, a in f.items():
            if len(p) == 1 or a < 10:
                continue
            if any(len(q) == 3 and p in (q[:2], q[1:]) and len(p) == 2 and b >= 10 and 100 * b >= 50 * a for q, b in f.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:c]] * f[p[c:]]), c, f[p[:c]], f[p[c:]]) for c in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(kept)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("k", [5, 30, 2000])
def test_collocations_equal_counting_every_phrase(spark, k):
    rows = _texts(4)
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA).repartition(4)
    found = phrases.collocations(docs, k=k)
    want = _counted_all(rows, k)
    assert len(want) > 2 * k or k == 2000
    assert sorted(tuple(r) for r in found.collect()) == want


def test_a_long_text_is_cut_between_pieces(spark):
    text = "red fox, blue whale! " * 500_000  # over two chunks
    row = phrases.collocations(spark.createDataFrame([(1, text, "en", 1, "x")], SCHEMA)).collect()
    assert {(r["phrase"], r["a"], r["n"], r["score"]) for r in row} == {(p, 500_000, 2_000_000, 1_000_000) for p in ("red fox", "blue whale")}
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
