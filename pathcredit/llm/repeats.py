"""Removal of byte strings that occur more than once in a corpus.

Every window of ``length`` bytes is represented by its anchor, the least hash
among the short strings inside it; equal windows have equal anchors.  The
windows of one anchor form a run, a string of less than twice ``length``.  Only
runs whose anchor occurs elsewhere can hold repeats, and only these are
compared: all runs with one anchor form a collection, laid out in columns
around the anchor.

A collection's order is built column by column, from the last to the first.
Each round inserts one symbol in front of every string, which regroups the
order as a step of the Burrows-Wheeler transform does, and carries the common
prefix lengths of neighbours along.  A string whose common prefix with a
neighbour reaches ``length`` starts a repeated window.  Spark's sorted shuffle
files are the sequential input; a task holds one batch of collections.

Defined results: a null or empty text has no bytes; repeated rows repeat each
other; a row without an id is left whole and repeats nothing; an empty table
gives an empty result.  Only the id and text columns are read, so other columns
cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.llm.exchange import MATCHES, PLACES, bucket_count, by_document, groups_of, identified, matches, positions_of, send, with_answers
from pathcredit.llm.words import Texts, byte_prefix, mixed, span_hashes, spans, spread, texts

LENGTH = 400
GRAM = 24  # bytes whose hash can be an anchor
BATCH_BYTES = 8 << 20  # run bytes that are ordered together; a larger collection is a batch of its own
SLICE = 1 << 19  # window starts, and bytes, that are looked at together
_PLACE_BITS = 30
_RUNS = "anchor long, doc_id long, version long, first long, last long, lead long, settled boolean, content binary"
_RUN_COLUMNS = [part.split()[0] for part in _RUNS.split(", ")]


def _runs_between(rows: Texts, low: int, high: int, length: int) -> tuple[np.ndarray, ...]:
    """As :func:`anchored_runs`, for the windows that start in [low, high).

    Sliding minima come from running minima within blocks as wide as a
    window, forwards and backwards.
    """
    width = length - GRAM + 1
    prefix = byte_prefix(rows.data[low : high + length - 1])
    at = np.arange(len(prefix) - GRAM)
    hashes = span_hashes(prefix, at, at + GRAM)
    # The place breaks ties, so the first of equal hashes is the anchor.
    keys = (hashes >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS)) | at.astype(np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    begin = np.maximum(rows.offsets[:-1], low)
    starts = spread(begin, np.maximum(np.minimum(rows.offsets[1:] - length + 1, high) - begin, 0)) - low
    least = np.minimum(backward[starts], forward[starts + width - 1])
    anchor = (least & np.uint64((1 << _PLACE_BITS) - 1)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return starts[first] + low, starts[last] + low, anchor[first] + low, hashes[anchor[first]]


def anchored_runs(rows: Texts, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first and last window start, anchor place, anchor hash.

    Works on a slice of the windows at a time, so memory does not grow with the longest text.
    """
    n = max(len(rows.data) - length + 1, 0)
    parts = [_runs_between(rows, low, min(low + SLICE, n), length) for low in range(0, n, SLICE)]
    parts.append((np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),))
    first, last, anchor, hashes = map(np.concatenate, zip(*parts, strict=True))
    new = np.ones(len(first), bool)  # a run that a slice's end cut in two is one again
    new[1:] = (anchor[1:] != anchor[:-1]) | (first[1:] != last[:-1] + 1)
    at = np.flatnonzero(new)
    return first[at], last[np.append(at[1:], len(first))[: len(at)] - 1], anchor[at], hashes[at]


def _content_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end), whose starts rise, a slice of the data at a time."""
    out = np.zeros(len(start), np.uint64)
    for low in range(0, len(data), SLICE):
        part = slice(*np.searchsorted(start, (low, low + SLICE)))
        if part.stop > part.start:
            out[part] = span_hashes(byte_prefix(data[low : end[part].max()]), start[part] - low, end[part] - low)
    return out


def repeated_starts(contents: list[bytes], leads: np.ndarray, collection: np.ndarray, length: int) -> np.ndarray:
    """Pairs of string and offset from which ``length`` bytes also start in another string of the collection.

    ``leads`` is each string's anchor offset; equal windows lie in the same
    columns around it.
    """
    sizes = np.array([len(c) for c in contents])
    left, right = int(leads.max()), int((sizes - leads).max())
    columns = np.full((left + right, len(contents)), 256, np.int16)  # 256: no symbol here
    data = np.frombuffer(b"".join(contents), np.uint8)
    owner = np.repeat(np.arange(len(contents)), sizes)
    columns[spread(left - leads, sizes), owner] = data
    order = np.argsort(collection, kind="stable")
    common = np.zeros(len(order) + 1, np.int64)  # with the string before; one more for the end
    found = []
    for c in range(left + right - 1, -1, -1):
        symbols = columns[c, order].astype(np.int64)
        keys = collection[order] * 512 + symbols
        moved = np.argsort(keys, kind="stable")
        keys = keys[moved]
        together = np.concatenate([[False], (keys[1:] == keys[:-1]) & (symbols[moved[1:]] < 256)])
        shared = common[moved]
        apart = np.flatnonzero(together[1:] & (moved[1:] != moved[:-1] + 1)) + 1
        if len(apart):
            # The least common prefix between two strings that become neighbours.
            bounds = np.stack([moved[apart - 1] + 1, moved[apart] + 1], axis=1).ravel()
            shared[apart] = np.minimum.reduceat(common, bounds)[::2]
        common[:-1] = np.where(together, shared + 1, 0)
        order = order[moved]
        repeated = np.flatnonzero((common[:-1] >= length) | (common[1:] >= length))
        if len(repeated):
            strings = order[repeated]
            found.append(np.stack([strings, c - left + leads[strings]], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def _often(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose hash occurs more than once, and the first place of each hash."""
    order, first, counts = groups_of(hashes)
    often, one = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    often[order] = np.repeat(counts > 1, counts)
    one[order[first]] = True
    return often, one


def _repeated_spans(runs: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of repeated window starts, as packed pairs per run, for whole collections of runs."""
    ids, versions, first, last, lead, settled = (runs.column(i).to_numpy() for i in range(1, 7))
    rows = [np.flatnonzero(settled)]
    pairs = [np.stack([first, last], axis=1)[rows[0]]]
    given = np.flatnonzero(runs.column(7).is_valid().to_numpy())
    _, collection, counts = np.unique(runs.column(0).to_numpy()[given], return_inverse=True, return_counts=True)
    several = counts[collection] > 1
    given, collection = given[several], collection[several]
    if len(given):
        found = repeated_starts(runs.column(7).take(pa.array(given)).to_pylist(), lead[given], collection, length)
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        own, at = given[found[:, 0]], found[:, 1] + first[given[found[:, 0]]]
        new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)])) if len(own) else own
        rows.append(own[new])
        pairs.append(np.stack([at[new], at[np.append(new[1:], len(at)) - 1]], axis=1) if len(own) else pairs[0][:0])
    every = np.concatenate(rows)
    content = [p.tobytes() for p in np.concatenate(pairs).astype(np.uint32)]
    columns = [pa.array(ids[every]), pa.array(versions[every]), pa.array(content, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "version", "positions"])


def unique_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """One row per document: doc_id, kept (the remaining bytes), n_bytes, n_removed and n_spans."""
    known = identified(docs, doc_id, text)
    buckets = bucket_count(docs, text)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions = (batch.column(i).to_numpy() for i in (0, 1))
            for rows in texts(batch.column(2)):
                first, _, anchor, hashes = anchored_runs(rows, length)
                own = np.searchsorted(rows.offsets, first, side="right") - 1
                part = slice(rows.first_row, rows.first_row + len(rows))
                deal = hashes >> np.uint64(17)
                yield from send(ids[part], versions[part], own, anchor - rows.offsets[own], hashes, deal, buckets, lambda h, i, p: _often(h))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, versions, parts = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(3)
            for rows in texts(batch.column(2)):
                first, last, anchor, hashes = anchored_runs(rows, length)
                wanted = np.zeros(len(rows.data) + 1, bool)
                for r in range(len(rows)):
                    wanted[rows.offsets[r] + positions_of(parts[rows.first_row + r].as_py())] = True
                first, last, anchor, hashes = (x[wanted[anchor]] for x in (first, last, anchor, hashes))
                # Equal runs of one chunk repeat each other; the first of them stands for all.
                often, one = _often(_content_hashes(rows.data, first, last + length))
                own = np.searchsorted(rows.offsets, first, side="right") - 1
                at, doc = rows.offsets[own], own + rows.first_row
                content = [rows.data[a : b + length].tobytes() if given else None for a, b, given in zip(first, last, one, strict=True)]
                # Only runs with content must meet under their anchor; the others are dealt out evenly.
                keys = np.where(one, hashes, mixed(hashes + first.astype(np.uint64)))
                columns = [keys.view(np.int64), ids[doc], versions[doc], first - at, last - at, anchor - first, often]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(content, pa.binary())], names=_RUN_COLUMNS)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < BATCH_BYTES or batch.column(0)[0] == batch.column(0)[-1]:
                continue
            table = pa.Table.from_batches(held)
            keys = table.column(0).to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last collection may go on in the next batch
            yield _repeated_spans(table.slice(0, whole), length)
            held = table.slice(whole).to_batches()
            size = sum(b.nbytes for b in held)
        if held:
            yield _repeated_spans(pa.Table.from_batches(held), length)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in texts(batch.column(1)):
                out = []
                for r in range(len(rows)):
                    data = rows.data[rows.offsets[r] : rows.offsets[r + 1]]
                    found = np.frombuffer(b"".join(batch.column(2)[rows.first_row + r].as_py() or []), np.uint32).reshape(-1, 2).astype(np.int64)
                    steps = np.zeros(len(data) + 1, np.int64)
                    np.add.at(steps, found[:, 0], 1)
                    np.add.at(steps, found[:, 1] + length, -1)
                    gone = np.cumsum(steps)[:-1] > 0
                    out.append((data[~gone].tobytes(), len(data), int(gone.sum()), len(spans(gone)[0])))
                columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                ids = batch.column(0).slice(rows.first_row, len(rows))
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    named = known.filter(F.col("doc_id").isNotNull())
    hits = matches(named.mapInArrow(anchors, PLACES), buckets, np.uint64, lambda h, i, p: _often(h)[0])
    candidates = named.join(hits, ["doc_id", "version"]).select("doc_id", "version", "text", "parts").mapInArrow(runs, _RUNS)
    collections = candidates.repartition(F.col("anchor")).sortWithinPartitions("anchor")
    repeats = by_document(collections.mapInArrow(compare, MATCHES))
    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return with_answers(known, repeats).mapInArrow(remove, schema)
