"""Removal of word passages that an earlier document already holds.

Non-overlapping blocks of each document serve as reference blocks.  Every
rolling window of the same length probes them, so any repeated passage of at
least two blocks less one word is hit wherever it starts.  Hits are extended:
all longer windows around them are compared exactly, which yields the maximal
repeats, and a window's words go if a document with a smaller id holds it too.

Defined results: a null or empty text has no words; rows with one id are one
document and never remove each other's words; a row without an id is left
whole and removes nothing; an empty table gives an empty result.  Only the id
and text columns are read, so other columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.llm.exchange import PLACES, bucket_count, groups_of, identified, matches, positions_of, send, with_answers
from pathcredit.llm.words import covered, sequence_hashes, sequence_starts, texts, word_hashes, words

WINDOW = 13


def _share_block(hashes: np.ndarray, ids: np.ndarray, positions: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Within a chunk: places whose hash occurs twice, and one place per hash to send, a reference block if there is one."""
    order, first, counts = groups_of(hashes)
    settled, sent = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    settled[order] = np.repeat(counts > 1, counts)
    is_block = (positions[order] % block == 0).astype(np.int8)
    if len(first):
        best = np.maximum.reduceat(is_block, first)
        # The first place of each hash that is as good as its best one.
        good = np.flatnonzero(is_block == np.repeat(best, counts))
        group = np.repeat(np.arange(len(first)), counts)[good]
        sent[order[good[np.concatenate([[True], group[1:] != group[:-1]])]]] = True
    return settled, sent


def _hit_blocks(hashes: np.ndarray, ids: np.ndarray, positions: np.ndarray, block: int) -> np.ndarray:
    """Places whose hash occurs elsewhere and is a reference block somewhere."""
    order, first, counts = groups_of(hashes)
    hit = np.zeros(len(hashes), bool)
    if len(first):
        blocks = np.maximum.reduceat((positions[order] % block == 0).astype(np.int8), first)
        hit[order] = np.repeat((counts > 1) & (blocks > 0), counts)
    return hit


def _smallest(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest document id of each place's hash."""
    order, first, counts = groups_of(hashes)
    out = np.zeros(len(hashes), np.int64)
    if len(first):
        out[order] = np.repeat(np.minimum.reduceat(ids[order], first), counts)
    return out


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """One row per document: doc_id, text (the kept words with single spaces), n_words and n_removed."""
    block = (window + 1) // 2
    known = identified(docs, doc_id, text)
    buckets = bucket_count(docs, text)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy() for i in (0, 1))
            for rows in texts(batch.column(2)):
                found = words(rows)
                at = sequence_starts(found, block)
                hashes = sequence_hashes(word_hashes(rows, found), block)[at]
                own = np.searchsorted(found.offsets, at, side="right") - 1
                part = slice(rows.first_row, rows.first_row + len(rows))
                # The upper half deals out, the lower half is sent; chance hits cost time, not correctness.
                yield from send(
                    ids[part], versions[part], own, at - found.offsets[own], hashes.astype(np.uint32), hashes >> np.uint64(32), buckets,
                    lambda h, i, p: _share_block(h, i, p, block),
                )

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, parts = (batch.column(i) for i in (0, 1, 3))
            ids, versions = ids.to_numpy(), versions.to_numpy()
            for rows in texts(batch.column(2)):
                found = words(rows)
                hits = np.zeros(len(found.start) + window, np.int64)
                for r in range(len(rows)):
                    hits[found.offsets[r] + positions_of(parts[rows.first_row + r].as_py())] = 1
                before = np.concatenate([[0], np.cumsum(hits)])
                at = sequence_starts(found, window)
                at = at[before[at + window - block + 1] > before[at]]
                plain = word_hashes(rows, found)
                hashes, deal = sequence_hashes(plain, window)[at], sequence_hashes(plain, window, seed=1)[at]
                own = np.searchsorted(found.offsets, at, side="right") - 1
                part = slice(rows.first_row, rows.first_row + len(rows))

                def later(h: np.ndarray, i: np.ndarray, p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                    over = i > _smallest(h, i)
                    return over, ~over

                yield from send(ids[part], versions[part], own, at - found.offsets[own], hashes, deal, buckets, later)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, parts = batch.column(0), batch.column(2)
            for rows in texts(batch.column(1)):
                out = []
                for r in range(len(rows)):
                    content = rows.bytes_of(r).split()
                    starts = positions_of(parts[rows.first_row + r].as_py())
                    gone = covered(starts, window, len(content)) if len(starts) else np.zeros(len(content), bool)
                    kept = [w for w, g in zip(content, gone.tolist(), strict=True) if not g] if len(starts) else content
                    out.append((b" ".join(kept).decode(), len(content), int(gone.sum())))
                columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.string(), pa.int64(), pa.int64()), strict=True)]
                yield pa.RecordBatch.from_arrays([ids.slice(rows.first_row, len(rows)), *columns], names=["doc_id", "text", "n_words", "n_removed"])

    named = known.filter(F.col("doc_id").isNotNull())
    hits = matches(named.mapInArrow(probe, PLACES), buckets, np.uint32, lambda h, i, p: _hit_blocks(h, i, p, block))
    around = named.join(hits, ["doc_id", "version"]).select("doc_id", "version", "text", "parts").mapInArrow(extend, PLACES)
    repeats = matches(around, buckets, np.uint64, lambda h, i, p: i > _smallest(h, i))
    return with_answers(known, repeats).mapInArrow(remove, "doc_id long, text string, n_words long, n_removed long")
