"""Best-fit packing of documents into training sequences of fixed length.

The plan is made over the histogram of piece lengths, never over documents:
best-fit decreasing places whole ranges of equal pieces into whole ranges of
sequences with equal room, so the driver holds a table no larger than a few
times the number of distinct lengths.  Pieces then take the planned places by
their rank within their length.

Defined results: a null or empty text is a document of one token, the end
mark; repeated rows are packed each on its own; an empty table gives no
pieces.  Only the id and text columns are read, so other columns cannot clash.
"""

from __future__ import annotations

import bisect
import math
import re
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids binary"
ROWS_PER_GROUP = 50_000  # pieces that one ranking group holds on average


class Encoder:
    """Token ids of texts as little-endian unsigned 32-bit integers, as the byte-level BPE file at ``path`` gives them.

    The tokenizer splits before a single space between other characters,
    whatever stands around it, so the ids of each part are remembered.  Texts
    with other white space beside a space, or with the text of a special
    token, go through the tokenizer whole.
    """

    SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    MAX_KNOWN = 1_000_000
    _UNUSUAL = re.compile(r" \s|\s |^ | $")

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        # Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False)
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
        self.parts = tiktoken.Encoding("parts", pat_str=self.SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        return array("I", self.parts.encode_ordinary(part)).tobytes()

    def encode(self, text: str) -> bytes:
        if self._UNUSUAL.search(text) or self.special.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        first, *parts = text.split(" ")
        ids = list(map(self.known.get, parts))
        if None in ids:
            for i, found in enumerate(ids):
                if found is None:
                    ids[i] = self._part(" " + parts[i])
                    if len(self.known) < self.MAX_KNOWN:
                        self.known[parts[i]] = ids[i]
        return self._part(first) + b"".join(ids)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """One encoder per worker process, kept from task to task."""
    return Encoder(path)


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length and ids.

    A document is its token ids and an end mark.  Only documents longer than
    ``length`` are cut; all their pieces but the first have full length.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for doc, content in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encode(content or "") + end
                    n = len(ids) // 4
                    first = n % length or length
                    edges = [0, *range(first, n + 1, length)]
                    rows += [(doc, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
                names = ["doc_id", "piece", "start", "length", "ids"]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(cut, PIECES)


def plan_sequences(counts: Mapping[int, int], length: int) -> pd.DataFrame:
    """Best-fit decreasing over a histogram of piece lengths.

    Each row gives ``n`` pieces of one ``length``, from ``rank`` on, the same
    ``offset`` in the sequences from ``sequence`` on.
    """
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: ranges of sequences (first, number)
    sizes: list[int] = []  # its keys in order
    used, rows = 0, []

    def open_range(free: int, first: int, n: int) -> None:
        if free not in room:
            room[free] = []
            bisect.insort(sizes, free)
        room[free].append((first, n))

    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect.bisect_left(sizes, size)
            if at == len(sizes):
                n = math.ceil(left / (length // size))
                open_range(length, used, n)
                used += n
                continue
            free = sizes[at]
            first, n = room[free].pop()
            if not room[free]:
                del room[free], sizes[at]
            take = min(left, n)
            rows.append((size, rank, take, first, length - free))
            if take < n:
                open_range(free, first + take, n - take)
            if free > size:
                open_range(free - size, first, take)
            rank, left = rank + take, left - take
    return pd.DataFrame(rows, columns=["length", "rank", "n", "sequence", "offset"])


def place(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces.

    ``pieces`` is read more than once and must not change between reads: pass
    a written table.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, length)
    by_length = {k: g[["rank", "sequence", "offset"]].to_numpy().T for k, g in plan.groupby("length")}

    @F.pandas_udf("sequence_id long, offset long")
    def slot(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((2, len(size)), np.int64)
        sizes, ranks = size.to_numpy(), rank.to_numpy()
        order = np.argsort(sizes, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1) if len(order) else []:
            first, sequence, offset = by_length[sizes[rows[0]]]
            k = np.searchsorted(first, ranks[rows], side="right") - 1
            out[:, rows] = sequence[k] + ranks[rows] - first[k], offset[k]
        return pd.DataFrame({"sequence_id": out[0], "offset": out[1]})

    groups = max(1, sum(counts.values()) // ROWS_PER_GROUP)
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = dealt.groupBy("length", "_group").count()
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(within) - 1).join(sizes, ["length", "_group"])
    placed = ranked.withColumn("_slot", slot(F.col("length"), F.col("_rank") + F.col("_before")))
    return placed.select(*pieces.columns, "_slot.sequence_id", "_slot.offset")
