"""Near-duplicate documents by SimHash fingerprints.

Equal fingerprints are one class.  Classes within a few bits of each other are
found by the generalised pigeonhole principle: the 64 bits are divided into
parts, each with a threshold of its own, such that two fingerprints within the
wanted distance must agree up to the threshold in some part.  Correlated bits
share a part, and the thresholds come from a dynamic program over estimated
costs.  Fingerprints meet under keys made from a part's bits with up to the
threshold's number of set bits cleared, and every meeting is verified on all
bits.

Links only need to keep the classes of a component connected, so a crowded key
yields a spanning forest, never all its pairs.  Keys with very many
fingerprints are cut into blocks, and every pair of blocks is compared.

Defined results: a null or empty text, or one without words, has fingerprint
zero and is linked like any other; rows with one id are one document of each
fingerprint they have; a row without an id keeps its fingerprint but has no
component; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.lineage import stored
from pathcredit.llm.components import components
from pathcredit.llm.words import mixed

SHINGLE, DISTANCE = 4, 4
SAMPLE = 2048  # fingerprints that the costs are estimated from; results never depend on it
BLOCK = 20_000  # fingerprints of one key that are compared in one go
KEY_COST = 20.0  # what one more key per fingerprint costs, in comparisons


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Bits set in more than half of the shingles' XXH64 hashes (seed 42), as an unsigned number."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    if len(words) > shingle:
        starts, ends = starts[: len(words) - shingle + 1], ends[shingle - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    hashes = np.array([xxh64_intdigest(line[a:b], 42) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        counts += _bits(hashes[at : at + (1 << 16)]).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 bits, lowest first, per value."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """doc_id and its fingerprint as a long with the same 64 bits."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(compute, "doc_id long, fingerprint long")


@dataclass(frozen=True)
class Part:
    """Some of the 64 bits, and in how many of them fingerprints may differ to meet."""

    bits: tuple[int, ...]
    threshold: int

    @property
    def mask(self) -> int:
        return sum(1 << b for b in self.bits)


def _grouped(closeness: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deals the bits out to parts of even size, each grown by the bit that goes best with it."""
    left, out = list(range(64)), []
    for i in range(parts):
        own = [left.pop(0)]
        while len(own) < 64 // parts + (i < 64 % parts):
            best = max(left, key=lambda b: closeness[b, own].sum())
            left.remove(best)
            own.append(best)
        out.append(tuple(sorted(own)))
    return out


def plan_parts(sample: np.ndarray, total: int, distance: int = DISTANCE) -> list[Part]:
    """The cheapest division: for each number of parts, thresholds by dynamic programming.

    Thresholds of ``m`` parts add up to ``distance - m + 1``; -1 leaves a part
    out.  A part's cost is its keys and the pairs expected to meet under them.
    """
    bits = _bits(sample)
    with np.errstate(all="ignore"):
        closeness = np.nan_to_num(np.abs(np.corrcoef(bits.T))) if len(sample) > 1 else np.zeros((64, 64))
    a, b = np.triu_indices(len(sample), 1)
    best: tuple[float, list[Part]] | None = None
    for m in range(1, distance + 2):
        groups = _grouped(closeness, m)
        table: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}  # by the sum of thresholds + 1 so far
        for group in groups:
            mask = np.uint64(Part(group, 0).mask)
            ones = float(bits[:, group].sum(axis=1).mean()) if len(sample) else 0.0
            values = sample & mask
            only_a, only_b = np.bitwise_count(values[a] & ~values[b]), np.bitwise_count(values[b] & ~values[a])
            apart = np.maximum(only_a, only_b)
            costs = [0.0]
            for t in range(distance + 1):
                keys = sum(comb(round(ones), k) for k in range(t + 1))
                share = (np.count_nonzero(apart <= t) + keys * 2.0 ** -len(group)) / max(1, len(a))
                costs.append(total * keys * KEY_COST + share * total * total / 2)
            longer: dict[int, tuple[float, list[int]]] = {}
            for used, (cost, chosen) in table.items():
                for t, more in enumerate(costs[: distance + 2 - used]):
                    if used + t not in longer or cost + more < longer[used + t][0]:
                        longer[used + t] = cost + more, [*chosen, t - 1]
            table = longer
        cost, thresholds = table[distance + 1]
        if best is None or cost < best[0]:
            best = cost, [Part(g, t) for g, t in zip(groups, thresholds, strict=True) if t >= 0]
    return best[1]


def _keys(values: np.ndarray, part: Part) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys: the part's bits, with every choice of up to ``threshold`` set bits cleared."""
    rows, keys, last = np.arange(len(values)), values & np.uint64(part.mask), np.full(len(values), -1)
    out = [(rows, keys)]
    for _ in range(part.threshold):
        cleared = [(rows[k], keys[k] ^ np.uint64(1 << b), np.full(len(k), b)) for b in part.bits if len(k := np.flatnonzero((last < b) & (keys >> np.uint64(b) & np.uint64(1) > 0)))]
        if not cleared:
            break
        rows, keys, last = (np.concatenate(c) for c in zip(*cleared))
        out.append((rows, keys))
    rows, keys = (np.concatenate(c) for c in zip(*out))
    return rows, mixed(keys ^ np.uint64(part.mask * 0x9E3779B97F4A7C15 % (1 << 64)))


def _forest(values: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all values that chains of near ones connect, each value at most once as a target."""
    open_, stack = np.arange(1, len(values)), [0]
    while len(open_):
        if not stack:
            stack, open_ = [int(open_[0])], open_[1:]
        node = stack.pop()
        near = np.bitwise_count(values[open_] ^ values[node]) <= distance
        if near.any():
            yield node, open_[near]
            stack += open_[near].tolist()
            open_ = open_[~near]


def _linked(keys: np.ndarray, values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with one key that are near, for rows in key order; crowded keys give a spanning forest."""
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(first, len(keys)))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for at, n in zip(first[sizes > 8], sizes[sizes > 8], strict=True):
        for node, near in _forest(values[at : at + n], distance):
            left.append(np.full(len(near), at + node))
            right.append(at + near)
    rows = np.flatnonzero(np.repeat(sizes <= 8, sizes))
    for step in range(1, 8):
        rows = rows[rows + step < len(keys)]
        rows = rows[keys[rows] == keys[rows + step]]
        near = rows[np.bitwise_count(values[rows] ^ values[rows + step]) <= distance]
        left.append(near)
        right.append(near + step)
    return np.concatenate(left), np.concatenate(right)


def near_links(values: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links between distinct fingerprints within ``distance`` bits; ``values`` has them once each, with their node."""
    total = values.count()
    sample = values.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toPandas()["fingerprint"].to_numpy(np.int64)
    parts = plan_parts(sample.view(np.uint64), total, distance)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for part in parts:
                rows, keys = _keys(own, part)
                chosen = batch.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *chosen.columns], names=["key", "fingerprint", "node"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = table.column("key").to_numpy()
            whole = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            yield from linked(table.slice(0, whole))
            held = table.slice(whole)
        if held is not None:
            yield from linked(held)

    def linked(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if len(table) > 1:
            keys, values, nodes = (table.column(c).to_numpy() for c in ("key", "fingerprint", "node"))
            a, b = _linked(keys, values.view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], names=["a", "b"])

    keyed = values.select("fingerprint", "node").mapInArrow(deal, "key long, fingerprint long, node long")
    crowded = stored(keyed.groupBy("key").count().filter(F.col("count") > BLOCK))
    if not crowded.isEmpty():
        n = F.ceil(F.col("count") / BLOCK).cast("long")
        own = F.pmod(F.xxhash64("fingerprint"), n)
        pairs = F.transform(F.sequence(F.lit(0).cast("long"), n - 1), lambda x: F.xxhash64("key", F.greatest(x, own), F.least(x, own)))
        keys = F.when(F.col("count").isNull(), F.array("key")).otherwise(pairs)
        keyed = keyed.join(crowded, "key", "left").select(F.explode(keys).alias("key"), "fingerprint", "node")
    return keyed.repartition(F.col("key")).sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint and component_id, the smallest doc_id that links lead to."""
    prints = stored(fingerprints(docs, doc_id, text, shingle))
    named = prints.filter(F.col("doc_id").isNotNull())
    classes = stored(named.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    found = components(near_links(classes, distance))
    labels = classes.join(found, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    out = prints.join(labels, "fingerprint", "left")
    return out.select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """The document with the smallest id of every component, with its columns unchanged; rows without an id stay."""
    found = near_duplicates(docs, doc_id, text, shingle, distance)
    first = found.filter("doc_id = component_id").groupBy("doc_id").agg(F.count("*").alias("_rows"))
    first = stored(first)
    # The kept ids grow with the documents, so both sides are shuffled at every size.
    kept = docs.join(first.select(F.col("doc_id").alias(doc_id)).hint("merge"), doc_id, "left_semi")
    if first.filter("_rows > 1").count():
        kept = kept.dropDuplicates([doc_id])
    return kept.unionByName(docs.filter(F.col(doc_id).isNull()))
