"""Finding places in texts that share a hash, without one row per place.

Tasks send the places of a few megabytes of text as packed arrays, one row for
each bucket of hashes.  Each bucket is then settled on its own and answers
with the places that match, packed again by group of documents.  Places that already match within their own chunk
are settled there: of a sequence that many documents share, each chunk sends
only one place, so no bucket grows with the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLACES = "bucket long, ids binary, versions binary, counts binary, positions binary, hashes binary"
MATCHES = "doc_id long, version long, positions binary"
BYTES_PER_BUCKET = 32 * 2**20

# From hashes, document ids and positions to the places that are settled, and those to send.
Local = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
Final = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def packed(values: np.ndarray) -> bytes:
    """The values' lowest bytes, then the next ones and so on, which compresses well for small or rising values."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _steps(positions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rising positions of several documents as steps, which are smaller; each document starts anew at ``first``."""
    steps = np.diff(positions, prepend=0)
    steps[first] = positions[first]
    return steps.astype(np.uint32)


def _from_steps(steps: np.ndarray, counts: np.ndarray) -> np.ndarray:
    sums = np.cumsum(steps, dtype=np.int64)
    first = np.cumsum(counts, dtype=np.int64) - counts
    return (sums - np.repeat(sums[first] - steps[first], counts)).astype(np.uint32)


def groups_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order by hash that keeps ties in place, where each hash starts in it, and how often it occurs."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(ranked) else np.zeros(0, np.int64)
    return order, first, np.diff(np.append(first, len(ranked)))


def _row(bucket: int, ids: np.ndarray, versions: np.ndarray, docs: np.ndarray, positions: np.ndarray, hashes: bytes) -> tuple:
    """One row of ``PLACES``; ``docs`` rises, and so do the positions of each document."""
    first = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    own, counts = docs[first], np.diff(np.append(first, len(docs))).astype(np.uint32)
    return bucket, packed(ids[own]), packed(versions[own]), packed(counts), packed(_steps(positions, first)), hashes


def _table(rows: list[tuple]) -> pa.Table:
    names = ["bucket", "ids", "versions", "counts", "positions", "hashes"]
    columns = zip(*rows) if rows else [()] * 6
    return pa.table([pa.array(c, k) for c, k in zip(columns, [pa.int64()] + [pa.binary()] * 5, strict=True)], names=names)


def _places(rows: list[dict]) -> tuple[np.ndarray, ...]:
    """Document ids, versions, and each place's document and position, of packed rows."""
    ids, versions, counts, steps = (
        np.concatenate([np.zeros(0, k), *(unpacked(r[c], k) for r in rows)])
        for c, k in (("ids", np.int64), ("versions", np.int64), ("counts", np.uint32), ("positions", np.uint32))
    )
    return ids, versions, np.repeat(np.arange(len(ids)), counts), _from_steps(steps, counts)


def send(
    ids: np.ndarray, versions: np.ndarray, rows: np.ndarray, positions: np.ndarray, hashes: np.ndarray, deal: np.ndarray, buckets: int, local: Local
) -> Iterator[pa.RecordBatch]:
    """Rows of ``PLACES`` for one chunk; ``rows`` tells each place's document and must rise."""
    if not len(rows):
        return
    settled, sent = local(hashes, ids[rows], positions)
    out: list[tuple] = []

    def add(bucket: int, places: np.ndarray, with_hashes: bool) -> None:
        content = packed(hashes[places]) if with_hashes else b""
        out.append(_row(bucket, ids, versions, rows[places], positions[places], content))

    places = np.flatnonzero(settled)
    if len(places):
        add(int(ids[rows[places[0]]]) % buckets, places, False)
    places = np.flatnonzero(sent)
    target = (deal[places] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(target, kind="stable")
    for part in np.split(order, np.flatnonzero(np.diff(target[order])) + 1) if len(order) else []:
        add(int(target[part[0]]), places[part], True)
    yield from _table(out).to_batches()


def matches(places: DataFrame, buckets: int, kind: type, final: Final) -> DataFrame:
    """Settles every bucket: one row per document that has matches, with their packed positions."""

    def settle(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out: list[tuple] = []

        def answer(ids: np.ndarray, versions: np.ndarray, docs: np.ndarray, positions: np.ndarray) -> None:
            group = ids[docs] % buckets
            order = np.argsort(group, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
                out.append(_row(int(group[part[0]]), ids, versions, docs[part], positions[part], b""))

        answer(*_places([r for r in rows if not r["hashes"]]))
        open_rows = [r for r in rows if r["hashes"]]
        ids, versions, docs, positions = _places(open_rows)
        hit = final(np.concatenate([np.zeros(0, kind), *(unpacked(r["hashes"], kind) for r in open_rows)]), ids[docs], positions)
        answer(ids, versions, docs[hit], positions[hit])
        return _table(out)

    def gather(table: pa.Table) -> pa.Table:
        ids, versions, docs, positions = _places(table.to_pylist())
        ids, versions = ids[docs], versions[docs]
        order = np.lexsort((versions, ids))
        ids, versions, positions = ids[order], versions[order], positions[order]
        first = np.flatnonzero(np.concatenate([[True], (ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1])])) if len(ids) else order
        parts = [[p.tobytes()] for p in np.split(positions, first[1:])] if len(ids) else []
        return pa.table({"doc_id": ids[first], "version": versions[first], "parts": pa.array(parts, pa.list_(pa.binary()))})

    answers = places.groupBy("bucket").applyInArrow(settle, PLACES)
    return answers.groupBy("bucket").applyInArrow(gather, "doc_id long, version long, parts array<binary>")


def by_document(found: DataFrame) -> DataFrame:
    """One row per document: all its matching positions, in packed parts."""
    return found.groupBy("doc_id", "version").agg(F.collect_list("positions").alias("parts"))


def positions_of(parts: list[bytes] | None) -> np.ndarray:
    return np.unique(np.frombuffer(b"".join(parts or []), np.uint32)).astype(np.int64)


def bucket_count(docs: DataFrame, text: str) -> int:
    """One bucket per shuffle partition, or more where buckets would stand for over ``BYTES_PER_BUCKET`` of text.

    A task holds one bucket at a time, so its memory does not grow with the input.
    """
    total = docs.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BYTES_PER_BUCKET))


def identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, version and text; the version tells rows with one id and different texts apart."""
    whole = F.coalesce(F.col(text), F.lit(""))
    # A plain column where possible: a needless alias would keep Spark from sharing shuffles of this table.
    number = F.col("doc_id") if dict(docs.dtypes)[doc_id] == "bigint" and doc_id == "doc_id" else F.col(doc_id).cast("long").alias("doc_id")
    return docs.select(number, F.crc32(whole.cast("binary")).alias("version"), whole.alias("text"))


def with_answers(known: DataFrame, answers: DataFrame) -> DataFrame:
    """doc_id, text and parts (null if there are none) of every identified document.

    Rows without an id join nothing.  The others are shuffled exactly as for an
    inner join with them, so a plan that has both shuffles the texts once.
    """
    named, nameless = known.filter(F.col("doc_id").isNotNull()), known.filter(F.col("doc_id").isNull())
    joined = named.join(answers, ["doc_id", "version"], "left").select("doc_id", "text", "parts")
    return joined.unionAll(nameless.select("doc_id", "text", F.lit(None).cast("array<binary>").alias("parts")))
