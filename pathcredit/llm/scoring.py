"""Cross-entropy difference: how much more a text looks like wanted text than like the corpus.

A background model is trained on all documents and a target model on the wanted
ones.  They are matched: one vocabulary, every word and word pair of the corpus, and the
same smoothing.  Each word has a loss by itself and one after the word before it; a document's score is
its mean loss under the target model less that under the background model, so
low scores resemble the target.  No document is judged by its own words: its own occurrences are taken off
the counts it is scored by.

The background model gives what it has not seen a share of its mass.  The target model follows the
background, and departs from it as far as the wanted documents hold a word or pair
more or less often than expected.

All counts are exact and cover the corpus, so they grow with it.  Words are dealt into buckets of limited size, and
each occurrence goes to its word's bucket once, together with the word that follows.  There all its
counts are known, and the losses return summed by document.  Words and pairs that hold a noticeable
share of the corpus, of which there cannot be many, are counted first and sent to every task instead; what follows a
very frequent word is dealt by pair.

Defined results: a null or empty text has no tokens and null losses; repeated
rows are counted and scored each; an empty table, or one without wanted
documents, still gives a row per document.  Texts of any length count whole.  Only the named columns are read,
so other columns cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.joins import broadcast_bounded
from pathcredit.functions.lineage import stored
from pathcredit.llm.exchange import packed, unpacked
from pathcredit.llm.words import Texts, sequence_hashes, texts, word_hashes, words

CHUNK_BYTES = 2 << 20
FREQUENT = 1e-4  # share of all tokens from which a word or pair is surely counted first; at most 2 / FREQUENT are
SMOOTHING = 20.0  # unseen words' worth of mass after each word
SHRINKAGE = 1.0  # expected occurrences that the target model adds to both sides of a comparison
WORDS_PER_BUCKET = 1_000_000
LISTED = 1024  # words with the smallest hashes, whose spacing tells the size of the vocabulary

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_TOTAL, _LISTED, _WORD, _PAIR = range(4)
_COUNTS = "kind int, key long, n long, wanted long"
_SENT = "bucket long, chunk long, documents binary, words binary, runs binary, places binary, pairs binary"
_SUMS = "chunk long, documents binary, sums binary"
_SCORES = "doc_id long, n_tokens long, target_loss double, background_loss double, difference double"
_DOCUMENT = np.dtype([("id", "i8"), ("valid", "?"), ("n", "i8"), ("target", "f8"), ("background", "f8")])
_SUM = np.dtype([("place", "u4"), ("target", "f4"), ("background", "f4")])
_PAIR_BYTES = 5


@dataclass
class Words:
    """The words of some texts, with the pair that each makes with the next word of its text."""

    hashes: np.ndarray
    pairs: np.ndarray
    followed: np.ndarray  # whether there is a next word
    row: np.ndarray


def _words(rows: Texts) -> Words:
    rows = Texts(rows.first_row, _LOWER[rows.data], rows.offsets)
    found = words(rows)
    hashes, row = word_hashes(rows, found), found.row
    pairs = np.zeros(len(hashes), np.uint64)
    pairs[:-1] = sequence_hashes(hashes, 2)
    return Words(hashes, pairs, np.append(row[1:] == row[:-1], False)[: len(row)], row)


@dataclass
class Counts:
    """Occurrences in the corpus and in the wanted documents, of keys in order."""

    keys: np.ndarray
    n: np.ndarray
    wanted: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        if not len(self.keys):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.keys, hashes), len(self.keys) - 1)
        return np.where(self.keys[at] == hashes, at, -1)


@dataclass
class Frequent:
    words: Counts
    pairs: Counts
    total: int
    wanted: int
    vocabulary: int


def _own(document: np.ndarray, key: np.ndarray) -> np.ndarray:
    """How often each document holds each key, for every occurrence."""
    if not len(key):
        return np.zeros(0, np.int64)
    _, at, n = np.unique(document.astype(np.int64) * (int(key.max()) + 1) + key, return_inverse=True, return_counts=True)
    return n[at]


def _losses(n, wanted, own, is_wanted, context, context_wanted, unseen: float, mass: float) -> tuple[np.ndarray, np.ndarray]:
    """Target and background losses of occurrences by the counts of all other documents."""
    background = (n - own + unseen) / (context + mass)
    relative = (wanted - own * is_wanted + SHRINKAGE) / (context_wanted * background + SHRINKAGE)
    return -np.log(background) - np.log(relative), -np.log(background)


def _word_losses(known: Frequent, n, wanted, own, is_wanted):
    return _losses(n, wanted, own, is_wanted, known.total, known.wanted, 1.0, known.vocabulary)


def _pair_losses(known: Frequent, n, wanted, own, is_wanted, first, first_wanted):
    return _losses(n, wanted, own, is_wanted, first, first_wanted, SMOOTHING / known.vocabulary, SMOOTHING)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, Words]]:
    """Ids, whether each document is wanted, and the words, some texts at a time."""
    for batch in batches:
        wanted = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
        for rows in texts(batch.column(1), CHUNK_BYTES):
            part = slice(rows.first_row, rows.first_row + len(rows))
            yield batch.column(0).slice(part.start, len(rows)), wanted[part], _words(rows)


def _counted(kind: int, keys: np.ndarray, wanted: np.ndarray, least: float = 0) -> pa.RecordBatch:
    found, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    own = np.bincount(at, wanted, len(found)).astype(np.int64)
    kept = n >= least
    columns = [np.full(int(kept.sum()), kind, np.int32), found[kept].view(np.int64), n[kept], own[kept]]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["kind", "key", "n", "wanted"])


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals, the words with the smallest hashes, and words and pairs that are frequent in some chunk.

    What holds a share of the corpus holds at least half of it in chunks where its share is at least half as high.
    """
    for _, is_wanted, found in _chunks(batches):
        wanted, least = is_wanted[found.row], FREQUENT / 2 * len(found.row)
        yield _counted(_TOTAL, np.zeros(len(found.row), np.uint64), wanted)
        listed = np.unique(found.hashes >> np.uint64(1))[:LISTED]  # without the top bit they sort as signed numbers
        yield _counted(_LISTED, listed, np.zeros(len(listed)))
        yield _counted(_WORD, found.hashes, wanted, least)
        yield _counted(_PAIR, found.pairs[found.followed], wanted[found.followed], least)


def _table(rows: DataFrame, kind: int) -> Counts:
    found = rows.filter(F.col("kind") == kind).select("key", "n", "wanted").toPandas()
    keys = found["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return Counts(keys[order], found["n"].to_numpy(np.int64)[order], found["wanted"].to_numpy(np.int64)[order])


def _vocabulary(survey: DataFrame) -> int:
    """The number of different words: exact for a small vocabulary, else within about 3%."""
    least = [r["key"] for r in survey.filter(F.col("kind") == _LISTED).orderBy("key").limit(LISTED).select("key").collect()]
    return max(len(least), 1) if len(least) < LISTED else round((LISTED - 1) / (least[-1] / 2**63))


def _frequent(docs: DataFrame) -> Frequent:
    """Exact counts of all words and pairs that hold a noticeable share of the corpus."""
    summed = [F.sum("n").alias("n"), F.sum("wanted").alias("wanted")]
    survey = stored(docs.mapInArrow(_survey, _COUNTS).groupBy("kind", "key").agg(*summed))
    total, wanted = (int(x or 0) for x in survey.filter(F.col("kind") == _TOTAL).agg(F.sum("n"), F.sum("wanted")).first())
    candidates = survey.filter((F.col("kind") >= _WORD) & (F.col("n") >= FREQUENT / 2 * total))
    shared = docs.sparkSession.sparkContext.broadcast((_table(candidates, _WORD), _table(candidates, _PAIR)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, is_wanted, found in _chunks(batches):
            for kind, keys in ((_WORD, found.hashes), (_PAIR, np.where(found.followed, found.pairs, 0))):
                known = shared.value[kind - _WORD].find(keys) >= 0
                yield _counted(kind, keys[known], is_wanted[found.row[known]])

    exact = stored(docs.mapInArrow(count, _COUNTS).groupBy("kind", "key").agg(*summed))
    return Frequent(_table(exact, _WORD), _table(exact, _PAIR), total, wanted, _vocabulary(survey))


def _record(columns: dict, schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: columns[name] for name, _ in schema}, pa.schema(schema))


_SENT_TYPES = [(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in _SENT.split(", ")]
_SUMS_TYPES = [(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in _SUMS.split(", ")]


def _send(known: Frequent, buckets: int, number: int, ids: pa.Array, is_wanted: np.ndarray, found: Words) -> pa.RecordBatch:
    """A chunk's documents with the losses that frequent counts settle, and the other words for each bucket."""
    documents = np.zeros(len(ids), _DOCUMENT)
    documents["id"], documents["valid"] = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False)
    documents["n"] = np.bincount(found.row, minlength=len(ids))
    word, pair = known.words.find(found.hashes), np.where(found.followed, known.pairs.find(found.pairs), -1)

    def settle(places: np.ndarray, key: np.ndarray, counts: Counts, losses, *context) -> None:
        row = found.row[places]
        for name, sums in zip(("target", "background"), losses(known, counts.n[key], counts.wanted[key], _own(row, key), is_wanted[row], *context)):
            documents[name] += np.bincount(row, sums, len(ids))

    places = np.flatnonzero(word >= 0)
    settle(places, word[places], known.words, _word_losses)
    places = np.flatnonzero((pair >= 0) & (word >= 0))
    settle(places, pair[places], known.pairs, _pair_losses, known.words.n[word[places]], known.words.wanted[word[places]])

    left = np.flatnonzero((word < 0) | (found.followed & (pair < 0)))
    deal = np.where(word[left] >= 0, found.pairs[left], found.hashes[left])
    target = ((deal >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
    left = left[np.lexsort((found.hashes[left], target))]
    target = np.sort(target)
    out = {name: [] for name, _ in _SENT_TYPES}

    def add(**columns) -> None:
        for name in out:
            out[name].append(columns.get(name))

    add(bucket=number % buckets, chunk=number, documents=documents.tobytes())
    short = np.maximum(found.pairs >> np.uint64(64 - 8 * _PAIR_BYTES), np.uint64(1)) * found.followed  # 0: no next word
    for part in np.split(left, np.flatnonzero(np.diff(target)) + 1) if len(left) else []:
        own = found.hashes[part]
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        add(
            chunk=number,
            words=packed(own[first]),
            runs=packed(np.diff(np.append(first, len(own))).astype(np.uint32)),
            places=packed((found.row[part] * 2 + is_wanted[found.row[part]]).astype(np.uint32)),
            pairs=packed(short[part].astype(np.uint64))[: _PAIR_BYTES * len(part)],
        )
    out["bucket"][1:] = np.unique(target).tolist()  # in the order of the parts
    return _record(out, _SENT_TYPES)


def _settle(known: Frequent, table: pa.Table) -> pa.Table:
    """Losses of one bucket's words, summed by document and chunk; the chunks' documents pass through."""
    rows = table.to_pylist()
    out = [{"chunk": r["chunk"], "documents": r["documents"], "sums": None} for r in rows if r["documents"] is not None]
    rows = [r for r in rows if r["documents"] is None]
    if rows:
        word = np.concatenate([np.repeat(unpacked(r["words"], np.uint64), unpacked(r["runs"], np.uint32)) for r in rows])
        place = [unpacked(r["places"], np.uint32).astype(np.int64) for r in rows]
        size = [len(p) for p in place]
        second = np.concatenate([unpacked(r["pairs"] + bytes((8 - _PAIR_BYTES) * n), np.uint64) for r, n in zip(rows, size)]).astype(np.int64)
        place, row = np.concatenate(place), np.repeat(np.arange(len(rows)), size)
        is_wanted = place & 1
        _, document = np.unique(row << 32 | place >> 1, return_inverse=True)
        names, word = np.unique(word, return_inverse=True)
        n, wanted = np.bincount(word), np.bincount(word, is_wanted)
        frequent = known.words.find(names)
        n = np.where(frequent >= 0, known.words.n[frequent], n) if len(known.words.n) else n
        wanted = np.where(frequent >= 0, known.words.wanted[frequent], wanted) if len(known.words.n) else wanted
        sums = np.zeros((2, len(word)))
        at = np.flatnonzero(frequent[word] < 0)
        sums[:, at] += _word_losses(known, n[word[at]], wanted[word[at]], _own(document[at], word[at]), is_wanted[at])
        at = np.flatnonzero(second)
        _, pair = np.unique(word[at] << 8 * _PAIR_BYTES | second[at], return_inverse=True)
        both, both_wanted = np.bincount(pair), np.bincount(pair, is_wanted[at])
        sums[:, at] += _pair_losses(known, both[pair], both_wanted[pair], _own(document[at], pair), is_wanted[at], n[word[at]], wanted[word[at]])
        found, first = np.unique(document, return_index=True)
        answers = np.zeros(len(found), _SUM)
        answers["place"] = place[first] >> 1
        answers["target"], answers["background"] = (np.bincount(document, s) for s in sums)
        for i, part in enumerate(np.split(answers, np.searchsorted(row[first], np.arange(1, len(rows))))):
            out.append({"chunk": rows[i]["chunk"], "documents": None, "sums": part.tobytes()})
    return pa.Table.from_pylist(out, pa.schema(_SUMS_TYPES))


def _mean(table: pa.Table) -> pa.Table:
    """One chunk's documents with the mean of all their losses."""
    documents = np.concatenate([np.frombuffer(d, _DOCUMENT) for d in table["documents"].to_pylist() if d is not None])
    sums = np.concatenate([np.zeros(0, _SUM), *(np.frombuffer(s, _SUM) for s in table["sums"].to_pylist() if s is not None)])
    n = documents["n"]
    means = [
        (documents[name] + np.bincount(sums["place"], sums[name], len(documents))) / np.maximum(2 * n - 1, 1) for name in ("target", "background")
    ]
    columns = [pa.array(m, mask=n == 0) for m in (*means, means[0] - means[1])]
    return pa.table([pa.array(documents["id"], mask=~documents["valid"]), pa.array(n), *columns], names=[c.split()[0] for c in _SCORES.split(", ")])


def score(docs: DataFrame, targets: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_tokens, target_loss, background_loss (means per word and pair) and their difference.

    ``targets`` lists the ids of the wanted documents in its first column.
    """
    is_target = targets.select(F.col(targets.columns[0]).cast("long").alias("doc_id")).distinct().withColumn("wanted", F.lit(True))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    marked = rows.join(broadcast_bounded(is_target), "doc_id", "left").select("doc_id", "text", F.coalesce("wanted", F.lit(False)))
    known = _frequent(marked)
    buckets = max(docs.sparkSession.sparkContext.defaultParallelism, -(-known.total // WORDS_PER_BUCKET))
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for i, chunk in enumerate(_chunks(batches)):
            yield _send(shared.value, buckets, first + i, *chunk)

    sent = marked.mapInArrow(send, _SENT)
    sums = sent.groupBy("bucket").applyInArrow(lambda table: _settle(shared.value, table), _SUMS)
    return sums.groupBy("chunk").applyInArrow(_mean, _SCORES)
