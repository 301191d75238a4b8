"""Buckets of hashes stay small however much text there is, and their number changes no result."""

from __future__ import annotations

import random

from pathcredit.llm import exchange, passages, repeats


def test_more_text_gets_more_buckets_and_the_same_results(spark, monkeypatch):
    rng = random.Random(3)

    def prose(n: int) -> str:
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))

    shared = prose(120)
    rows = [(i, f"{prose(rng.randint(0, 80))} {shared if i % 3 == 0 else prose(20)} {prose(9)}") for i in range(60)] + [(99, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    size = sum(len(t or "") for _, t in rows)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert exchange.bucket_count(docs, "text") == partitions
    assert exchange.bucket_count(docs.filter("doc_id < 0"), "text") == partitions
    before = [sorted(map(tuple, f(docs).collect())) for f in (passages.repeated_passages, repeats.unique_bytes)]
    assert sum(r[3] > 0 for r in before[0]) == 19  # all but the first document with the shared passage
    monkeypatch.setattr(exchange, "BYTES_PER_BUCKET", 1000)
    assert exchange.bucket_count(docs, "text") == -(-size // 1000) > partitions
    assert before == [sorted(map(tuple, f(docs).collect())) for f in (passages.repeated_passages, repeats.unique_bytes)]
