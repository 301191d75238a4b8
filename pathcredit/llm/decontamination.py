"""Benchmark decontamination: finds short test items inside long documents.

Items are partitioned by their number of word shingles.  For each size class,
documents are read in overlapping windows a little longer than the class's
items, so that even in a very long document a contained item makes up a good
part of some window and MinHash signatures meet.  Candidates are then verified
by exact containment of the item's shingles in the whole document.

The items are a stated query set.  They go to the tasks in blocks of bounded
size, and each block is compared with all documents in one pass without a
shuffle.

An item of fewer words than a shingle is one shingle of its own length, found
where these words follow each other.

Defined results: a null or empty text contains nothing, and an item without words is never found; repeated documents are each
reported, repeated items with one id count as one, without its texts that are shorter
than a shingle if it has longer ones; empty tables give empty
results.  :func:`remove_contaminated` passes all columns through unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.llm.words import Texts, sequence_hashes, sequence_starts, spread, texts, word_hashes, words

SHINGLE = 5
MIN_CONTAINMENT = 0.8
HASHES = 48  # an item in a window four times its size is missed once in a million
BLOCK_SHINGLES = 2_000_000  # item shingles that one pass over the documents looks for
_FACTORS = np.random.RandomState(7).randint(1 << 20, 1 << 32, HASHES, np.int64).astype(np.uint32) | np.uint32(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _shingles(rows: Texts, length: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, and where those of each row start."""
    rows = Texts(rows.first_row, _LOWER[rows.data], rows.offsets)
    found = words(rows)
    hashes = sequence_hashes(word_hashes(rows, found), length)[sequence_starts(found, length)]
    counts = np.maximum(np.diff(found.offsets) - length + 1, 0)
    return hashes, np.concatenate([[0], np.cumsum(counts)])


def _minhash_input(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


def _blocks(at: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts each row's range into blocks of ``step``: every block's row and first element, and where each row's blocks start."""
    counts = -(-np.diff(at) // step)
    row = np.repeat(np.arange(len(counts)), counts)
    first = np.repeat(at[:-1], counts) + step * spread(np.zeros(len(counts), np.int64), counts)
    return row, first, np.concatenate([[0], np.cumsum(counts)])


@dataclass
class SizeClass:
    """Items with at most ``size`` and more than half as many shingles, and their signatures."""

    size: int
    keys: np.ndarray  # hash function and minimum, in order
    owners: np.ndarray  # the item of each key
    maybe: np.ndarray  # bit map of the minima's upper bits, to pass over most windows at once


@dataclass
class ItemIndex:
    """One block of items: their distinct shingles and signatures."""

    ids: list
    shingles: list[np.ndarray]
    classes: list[SizeClass]
    short: dict[int, tuple[np.ndarray, np.ndarray]]  # by number of words: hashes in order, and their items

    @staticmethod
    def of(ids: list, item_texts: list[str | None]) -> ItemIndex:
        by_id: dict = {}
        short: dict[int, set] = {}
        for rows in texts(pa.array(item_texts, pa.string())):
            hashes, at = _shingles(rows)
            for i in range(len(rows)):
                by_id.setdefault(ids[rows.first_row + i], []).append(hashes[at[i] : at[i + 1]])
            for n in range(SHINGLE - 1, 0, -1):
                hashes, at = _shingles(rows, n)
                only = np.flatnonzero(np.diff(at) == 1)  # exactly n words
                short.setdefault(n, set()).update((int(hashes[at[i]]), ids[rows.first_row + i]) for i in only)
        found = {k: np.unique(np.concatenate(v)) for k, v in by_id.items()}
        found = {k: v for k, v in found.items() if len(v)}
        index = ItemIndex(list(found), list(found.values()), [], {})
        sizes = np.array([1 << max(3, math.ceil(math.log2(len(s)))) for s in index.shingles], np.int64)
        for size in np.unique(sizes):
            items = np.flatnonzero(sizes == size)
            minima = np.array([[(_minhash_input(index.shingles[i]) * f).min() for i in items] for f in _FACTORS], np.uint64)
            keys = (minima + (np.arange(HASHES, dtype=np.uint64) << np.uint64(32))[:, None]).ravel()
            order = np.argsort(keys, kind="stable")
            maybe = np.zeros(1 << 22, bool)
            maybe[minima.ravel() >> np.uint64(10)] = True
            index.classes.append(SizeClass(int(size), keys[order], np.tile(items, HASHES)[order], maybe))
        for n, pairs in short.items():
            alone = sorted(((h, i) for h, i in pairs if i not in found), key=lambda p: (p[0], str(p[1])))
            if alone:
                owners = np.arange(len(index.ids), len(index.ids) + len(alone))
                index.ids.extend(i for _, i in alone)
                index.short[n] = np.array([h for h, _ in alone], np.uint64), owners
        return index

    def short_items(self, rows: Texts) -> Iterator[tuple[int, int]]:
        """Row and item of every item that is shorter than a shingle."""
        for n, (known, owners) in self.short.items():
            hashes, at = _shingles(rows, n)
            low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, side="right")
            row = np.repeat(np.repeat(np.arange(len(rows)), np.diff(at)), high - low)
            yield from np.unique(np.stack([row, owners[spread(low, high - low)]], axis=1), axis=0).tolist()

    def candidates(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Distinct pairs of row and item whose signatures meet in some window."""
        pairs = [np.zeros((0, 2), np.int64)]
        if not len(hashes) or not self.classes:
            return pairs[0]
        step = self.classes[0].size // 2
        _, first, block_at = _blocks(at, step)
        # Blocks of larger classes are runs of the smallest class's blocks.
        runs = [_blocks(block_at, c.size // 2 // step)[:2] for c in self.classes]
        values = _minhash_input(hashes)
        for f, factor in enumerate(_FACTORS):
            smallest = np.minimum.reduceat(values * factor, first)
            for c, (row, run) in zip(self.classes, runs, strict=True):
                lows = np.minimum.reduceat(smallest, run)
                window = lows.copy()
                for k in range(1, 4):
                    np.minimum(window[:-k], lows[k:], out=window[:-k], where=row[k:] == row[:-k])
                near = np.flatnonzero(c.maybe[window >> np.uint32(10)])
                keys = window[near].astype(np.uint64) + np.uint64(f << 32)
                low, high = np.searchsorted(c.keys, keys), np.searchsorted(c.keys, keys, side="right")
                hits = high - low
                pairs.append(np.stack([np.repeat(row[near], hits), c.owners[spread(low, hits)]], axis=1))
        return np.unique(np.concatenate(pairs), axis=0)

    def contained(self, rows: Texts) -> Iterator[tuple[int, int, float]]:
        """Row, item and containment of every item found in some text."""
        hashes, at = _shingles(rows)
        last, own = -1, hashes
        for row, item in self.candidates(hashes, at):
            if row != last:
                last, own = row, hashes[at[row] : at[row + 1]]
            share = float(np.isin(self.shingles[item], own).mean())
            if share >= MIN_CONTAINMENT:
                yield rows.first_row + int(row), int(item), share
        for row, item in self.short_items(rows):
            yield rows.first_row + row, item, 1.0


def _indexes(items: DataFrame, item_id: str, text: str) -> Iterator[ItemIndex]:
    """The items, a block of bounded size at a time."""
    rows = items.select(F.col(item_id).alias("id"), F.col(text).alias("text"))
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / 4 / BLOCK_SHINGLES))
    for b in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).collect()
        yield ItemIndex.of([r["id"] for r in part], [r["text"] for r in part])


def find_contained(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """Pairs of doc_id and item_id with the share of the item's shingles that the document holds."""
    columns = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = items.schema[item_id].dataType.simpleString()
    schema = f"doc_id {docs.schema[doc_id].dataType.simpleString()}, item_id {kind}, containment double"

    def against(index: ItemIndex) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = shared.value
            for batch in batches:
                found = [hit for rows in texts(batch.column(1)) for hit in own.contained(rows)]
                docs_hit = batch.column(0).take(pa.array([r for r, _, _ in found], pa.int64()))
                ids = pa.array([own.ids[i] for _, i, _ in found])
                share = pa.array([s for _, _, s in found], pa.float64())
                if found:
                    yield pa.RecordBatch.from_arrays([docs_hit, ids, share], names=["doc_id", "item_id", "containment"])

        return columns.mapInArrow(search, schema)

    return reduce(DataFrame.unionAll, [against(x) for x in _indexes(items, item_id, item_text)])


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no item, with their columns unchanged."""
    for index in _indexes(items, item_id, item_text):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        place = docs.columns.index(text)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                keep[[row for rows in texts(batch.column(place)) for row, _, _ in shared.value.contained(rows)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
