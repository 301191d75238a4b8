"""Conversations that are longer than the blocks in which their windows are chosen."""

from __future__ import annotations

from pathcredit.llm import chat


def test_long_conversations_keep_every_turn_once(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 8)
    # Made-up turns: one conversation with a system turn, one of very short turns, and one that is a single block.
    rows = [(1, i, ["user", "assistant"][i % 2] if i else "system", f"say {i} " * (i % 7)) for i in range(61)]
    rows += [(2, i, ["user", "assistant"][i % 2], "x") for i in range(40)] + [(3, i, "user", "x") for i in range(8)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, budget=60)
    found = chat.read_windows(windows).orderBy("conv_id", "window").collect()
    for conv in (1, 2, 3):
        mine = [r for r in found if r["conv_id"] == conv]
        assert [r["window"] for r in mine] == list(range(len(mine)))
        assert [tuple(t) for r in mine for t in r["turns"]] == [(role, text) for c, _, role, text in rows if c == conv]
        assert [t for r in mine for t in r["masked"]] == [text for c, _, role, text in rows if c == conv and role == "assistant"]
    assert len([r for r in found if r["conv_id"] == 2]) == 5  # a block's eight turns cost 40, with context at most 50
    assert len([r for r in found if r["conv_id"] == 3]) == 1
    assert max(r["n_tokens"] for r in windows.collect()) <= 60
