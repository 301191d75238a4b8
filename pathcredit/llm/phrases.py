"""Phrases whose words belong together, the best of each language.

A phrase of two or three words scores by how often its parts occur together:
with ``a`` occurrences, cut into a first part that occurs ``l`` times and a rest that
occurs ``r`` times, it scores 1,000,000 a^2 / (l r), rounded down, at its weakest cut.  A pair that mostly
occurs within one longer phrase is left out.

Phrases are grown best first.  No phrase that begins with the pair x y scores above
1,000,000 f(x y) / f(x), so after all pairs are counted, only pairs whose bound
reaches a threshold are grown by a third word, and so are the pairs that reach it themselves, on both
sides, to see whether they are left out.  A language is settled once enough phrases at or
above its threshold survive, which includes all ties; the others go on with a lower threshold, at last zero.

Tasks count a few megabytes of text at a time and send each phrase once with its
count.  What they may leave out, such as pairs with a rare word, they learn from bit sets of fixed
size, which let some needless phrases pass but never hold one back.

Defined results: a null text is empty, and a null language is ``und``.  Repeated
rows count each.  Texts of any length are cut between pieces, which no phrase crosses.
An empty table has no phrases.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathcredit.functions.lineage import stored
from pathcredit.llm.words import Texts, mixed, sequence_hashes, spread, texts, word_hashes, words

UNKNOWN = "und"
SCALE = 1_000_000  # the highest score, of words that never occur apart
COUNTS = "lang string, phrase string, hash long, n long"
BITS = 26  # a bit set has 2^26 bits, eight megabytes
CHUNK_BYTES = 1 << 19  # text that a task counts at a time
STEPS_PER_OCTAVE = 4  # thresholds are tried at these steps of the score

_CELLS = 1 << 12  # numbers of 64 bits that one row of a bit set holds
_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
# Lower case for A-Z, one line feed for every character that ends a piece.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(_BREAKS)] = 10


def _parts(rows: Texts) -> Iterator[Texts]:
    """The rows with plain characters; a very long row comes in parts that end where a piece ends."""
    data = _PLAIN[rows.data]
    if len(data) <= CHUNK_BYTES:
        yield Texts(rows.first_row, data, rows.offsets)
        return
    ends = np.flatnonzero(data == 10) + 1  # only a single row is longer than a chunk
    start = 0
    while start < len(data):
        at = np.searchsorted(ends, start + CHUNK_BYTES)
        end = int(ends[at]) if at < len(ends) else len(data)
        yield Texts(rows.first_row, data[start:end], np.array([0, end - start]))
        start = end


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
    content = data[spread(start, end - start)]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(content)).cast(pa.string())


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - BITS)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def _bit_set(spark: SparkSession, hashes: DataFrame):
    """A broadcast bit set of the column ``hash``; its size does not depend on the number of rows."""
    slot = F.shiftrightunsigned("hash", 64 - BITS)
    cells = hashes.select(F.shiftright(slot, 6).alias("cell"), slot.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
    filled = cells.groupBy("cell").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))

    def packed(table: pa.Table) -> pa.Table:
        cell = table["cell"].to_numpy()
        bits = np.zeros(_CELLS, np.int64)
        bits[cell % _CELLS] = table["bits"].to_numpy()
        return pa.table({"part": cell[:1] // _CELLS, "bits": pa.array([bits.tobytes()][: len(cell)], pa.binary())})

    parts = filled.groupBy(F.floor(F.col("cell") / _CELLS)).applyInArrow(packed, "part long, bits binary")
    bits = np.zeros(1 << (BITS - 6), np.uint64).reshape(-1, _CELLS)
    for part, content in parts.collect():
        bits[part] = np.frombuffer(content, np.uint64)
    return spark.sparkContext.broadcast(bits.ravel())


def _language_hash(name: str) -> int:
    return int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little")


def _count(length: int, wanted: Callable[[np.ndarray], np.ndarray] | None):
    """Counts phrases of ``length`` words; ``wanted`` tells from the words' hashes which of them to send.

    With single words comes, as an empty phrase, the number of all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").to_pylist()
            seeds = np.array([_language_hash(x) for x in names], np.uint64)
            for rows in (part for chunk in texts(batch.column("text"), CHUNK_BYTES) for part in _parts(chunk)):
                yield from counted(rows, names, seeds)

    def counted(rows: Texts, names: list[str], seeds: np.ndarray) -> Iterator[pa.RecordBatch]:
        found = words(rows)
        if len(found.start) < length:
            return
        row = rows.first_row + found.row
        hashes = mixed(word_hashes(rows, found) + seeds[row])
        # A phrase may start where all its words lie in one piece of one row.
        piece = np.cumsum(rows.data == 10, dtype=np.int64)[found.start] + row * (len(rows.data) + 1)
        last = len(hashes) - length + 1
        starts = np.flatnonzero(piece[:last] == piece[length - 1 :])
        if wanted:
            starts = starts[wanted(hashes)[starts]]
        _, first, code = np.unique(hashes, return_index=True, return_inverse=True)
        vocabulary = _strings(rows.data, found.start[first], found.end[first])
        codes = code[starts]
        for i in range(1, length):  # numbers of the phrases' beginnings stay small
            codes = np.unique(codes, return_inverse=True)[1] * len(first) + code[starts + i]
        _, where, n = np.unique(codes, return_index=True, return_counts=True)
        at = starts[where]
        whole = hashes if length == 1 else sequence_hashes(hashes, length)
        languages = pa.array([names[r] for r in row[at]], pa.string())
        phrase = pc.binary_join_element_wise(*[vocabulary.take(pa.array(code[at + i])) for i in range(length)], " ")
        out = [languages, phrase, pa.array(whole[at].view(np.int64)), pa.array(n, pa.int64())]
        yield pa.RecordBatch.from_arrays(out, ["lang", "phrase", "hash", "n"])
        if length == 1:
            totals: dict[str, int] = {}
            for r, total in zip(*np.unique(row, return_counts=True)):
                totals[names[r]] = totals.get(names[r], 0) + int(total)
            yield pa.RecordBatch.from_pydict({"lang": list(totals), "phrase": [""] * len(totals), "hash": [0] * len(totals), "n": list(totals.values())})

    return count


def _frequent(docs: DataFrame, length: int, least: int, wanted=None) -> DataFrame:
    """Phrases of ``length`` words that occur ``least`` times or more."""
    counts = docs.mapInArrow(_count(length, wanted), COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"), F.first("hash").alias("hash"))
    return counts.filter((F.col("n") >= least) | (F.col("phrase") == ""))


def _score(a: Column, left: Column, right: Column) -> Column:
    """Exact: products of counts pass 64 bits, so they are decimals."""
    a, left, right = (x.cast("decimal(38,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * a * a, left * right)


def _with_part(phrases: DataFrame, part: Column, known: DataFrame, **columns: str) -> DataFrame:
    """Adds columns of the known phrase that is ``part`` of each phrase; every frequent phrase has frequent parts."""
    found = known.select("lang", F.col("phrase").alias("_part"), *[F.col(c).alias(name) for name, c in columns.items()])
    return phrases.withColumn("_part", part).join(found.hint("merge"), ["lang", "_part"]).drop("_part")


def _thresholds(pairs: DataFrame, wanted: int) -> DataFrame:
    """``lang, threshold``: the highest step of the score that ``wanted`` pairs of the language reach, else zero."""
    step = F.floor(F.log2(F.col("score") + 1) * STEPS_PER_OCTAVE)
    counts = pairs.groupBy("lang", step.alias("step")).agg(F.count("*").alias("n"), F.min("score").alias("least"))
    reached = F.sum("n").over(Window.partitionBy("lang").orderBy(F.desc("step")))
    enough = F.max(F.when(F.col("reached") >= wanted, F.col("least")))
    return counts.withColumn("reached", reached).groupBy("lang").agg(F.coalesce(enough, F.lit(0)).alias("threshold"))


def collocations(
    docs: DataFrame, text: str = "text", lang: str = "lang", k: int = 2000, least: int = 10, covered_percent: int = 50
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of each language's best ``k`` phrases; ``n`` counts the language's words.

    Phrases that occur fewer than ``least`` times do not count.  A pair is left out if a phrase of three words around it
    occurs at least ``covered_percent`` percent as often.
    """
    spark = docs.sparkSession
    plain = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    singles = stored(_frequent(plain, 1, least))
    totals, singles = singles.filter("phrase = ''").select("lang", F.col("n").alias("total")), singles.filter("phrase != ''")
    common = _bit_set(spark, singles)

    def of_common_words(hashes: np.ndarray) -> np.ndarray:
        known = _has(common.value, hashes)
        return known[:-1] & known[1:]

    pairs = _frequent(plain, 2, least, of_common_words).withColumnRenamed("n", "a")
    pairs = _with_part(pairs, F.substring_index("phrase", " ", 1), singles, l="n")
    pairs = _with_part(pairs, F.substring_index("phrase", " ", -1), singles, r="n")
    bound = F.floor(F.lit(SCALE) * F.col("a") / F.col("l")) + 1  # one more for rounding
    pairs = stored(pairs.withColumn("score", _score(F.col("a"), F.col("l"), F.col("r"))).withColumn("bound", bound))
    frequent_pairs = _bit_set(spark, pairs)

    def settled(left: DataFrame, wanted: int) -> tuple[DataFrame, DataFrame]:
        """Surviving phrases at or above the thresholds, and the languages with too few of them."""
        limits = stored(_thresholds(left, wanted))
        near = left.join(limits.hint("merge"), "lang")
        grown = _bit_set(spark, near.filter("bound >= threshold"))
        contending = _bit_set(spark, near.filter("score >= threshold"))

        def on_frontier(hashes: np.ndarray) -> np.ndarray:
            both = sequence_hashes(hashes, 2)
            first, second = both[:-1], both[1:]
            reached = _has(grown.value, first) | _has(contending.value, second)
            return reached & _has(frequent_pairs.value, first) & _has(frequent_pairs.value, second)

        first_two, last_two = F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2)
        threes = _frequent(plain, 3, least, on_frontier).filter("phrase != ''").withColumnRenamed("n", "a")
        threes = _with_part(threes, first_two, left, l2="a", l1="l", left_score="score")
        threes = stored(_with_part(threes, last_two, left, r1="a", r2="r"))
        early, late = _score(F.col("a"), F.col("l1"), F.col("r1")), _score(F.col("a"), F.col("l2"), F.col("r2"))
        cut = F.when(early <= late, F.struct(F.col("l1").alias("l"), F.col("r1").alias("r"), early.alias("score"))).otherwise(
            F.struct(F.col("l2").alias("l"), F.col("r2").alias("r"), late.alias("score"))
        )
        longer = threes.select("lang", "phrase", "a", cut.alias("cut")).select("lang", "phrase", "a", "cut.*")
        around = threes.select("lang", F.explode(F.array(F.struct(first_two.alias("phrase"), F.col("l2").alias("of")), F.struct(last_two.alias("phrase"), F.col("r1").alias("of")))).alias("pair"), "a")
        covered = around.filter(100 * F.col("a") >= covered_percent * F.col("pair.of")).select("lang", "pair.phrase").distinct()
        alone = left.select(*longer.columns).join(covered.hint("merge"), ["lang", "phrase"], "left_anti")
        survivors = stored(alone.unionByName(longer).join(limits.hint("merge"), "lang").filter("score >= threshold"))
        enough = survivors.groupBy("lang").agg(F.count("*").alias("n")).filter(F.col("n") >= k)
        open_languages = limits.filter("threshold > 0").join(enough, "lang", "left_anti").select("lang")
        return survivors.join(open_languages, "lang", "left_anti"), open_languages

    best, unsettled = settled(pairs, wanted := 2 * k)
    while not unsettled.isEmpty():
        wanted *= 4
        more, unsettled = settled(stored(pairs.join(unsettled, "lang", "left_semi")), wanted)
        best = best.unionByName(more)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
