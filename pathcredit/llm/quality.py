"""Document quality rules: a threshold table compiled into one projection.

Each rule bounds one ratio of a text's measures.  The measures and the verdict
are plain column expressions in a single pass over the rows: no shuffle, no
user functions.

Defined results: a null or empty text has no words and is rejected by the base
rule; repeated rows are judged alike, each on its own; an empty table gives an
empty result; other columns pass through :func:`keep_good` unchanged, whatever
their names.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]+"

# Frequent function words of English, French, Spanish and German.
STOP_WORDS = (
    "the of and to in that is for it with as on are this an at be by he was from or not have "
    "le la les de des du et un une en que qui pour par dans est sur au pas ne se il elle ce avec son "
    "el los las y del una con su para es al lo como por "
    "der die das den dem und von zu mit ist im ein eine nicht auf sich des auch als"
).split()


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose ``measure`` / ``per`` lies outside [low, high]."""

    measure: str
    per: str
    low: float | None = None
    high: float | None = None


THRESHOLDS: tuple[Rule, ...] = (
    Rule("word_chars", "n_words", low=3.0, high=10.0),
    Rule("n_symbols", "n_words", high=0.1),
    Rule("n_stop_words", "n_words", low=0.05),
    Rule("n_dup_lines", "n_lines", high=0.5),
)
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a window of ``window`` words found at least twice in the array.

    Windows are sorted by hash, those with an equal neighbour are kept, and
    the words from each kept start to the next (at most ``window``) are added up.
    """

    def starts_of(w: Column) -> Column:
        return F.sort_array(
            F.transform(
                F.slice(w, 1, F.greatest(F.size(w) - (window - 1), F.lit(0))),
                lambda x, i: F.struct(F.xxhash64(x, *[F.get(w, i + k) for k in range(1, window)]).alias("h"), i.alias("i")),
            )
        )

    def repeated(s: Column) -> Column:
        same = F.filter(s, lambda x, i: (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def total(p: Column) -> Column:
        steps = F.transform(p, lambda x, k: F.least(F.coalesce(F.get(p, k + 1) - x, F.lit(window)), F.lit(window)))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda a, x: a + x)

    return _bound(words, lambda w: _bound(starts_of(w), lambda s: _bound(repeated(s), total)))


def measures(text: Column) -> Column:
    """A struct of the counts that the rules read, for one text."""
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, WHITE_SPACE), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]"))

    def counted(w: Column) -> Column:
        return _bound(
            lines,
            lambda ln: F.struct(
                F.size(w).cast("bigint").alias("n_words"),
                F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
                F.regexp_count(whole, F.lit("[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
                (F.size(ln) - F.size(F.array_distinct(ln))).cast("bigint").alias("n_dup_lines"),
                repeated_words(w).alias("n_repeat_words"),
                F.size(F.filter(w, lambda x: F.rtrim(F.lower(x), F.lit(".,;:")).isin(STOP_WORDS))).cast("bigint").alias("n_stop_words"),
                F.size(ln).cast("bigint").alias("n_lines"),
            ),
        )

    return _bound(words, counted)


def passes(m: Column, rules: Sequence[Rule] = THRESHOLDS) -> Column:
    """True if every rule holds; a ratio over zero passes."""
    ok = F.lit(True)
    for r in rules:
        ratio = m[r.measure] / F.nullif(m[r.per], F.lit(0))
        if r.low is not None:
            ok &= F.coalesce(ratio >= r.low, F.lit(True))
        if r.high is not None:
            ok &= F.coalesce(ratio <= r.high, F.lit(True))
    return ok


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = THRESHOLDS, name: str = "quality_measures") -> DataFrame:
    """Adds a struct column ``name``: the measures, ``base_failed`` and ``kept``."""
    m = measures(docs[text])

    def verdict(x: Column) -> Column:
        failed = (x["n_words"] < MIN_WORDS) | (100 * x["n_repeat_words"] > MAX_REPEATED_PERCENT * x["n_words"])
        return x.withField("base_failed", failed).withField("kept", ~failed & passes(x, rules))

    return docs.withColumn(name, _bound(m, verdict))


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = THRESHOLDS) -> DataFrame:
    """The documents that no rule rejects, with their columns unchanged."""
    name = "_quality"
    while name in docs.columns:
        name += "_"
    return judge(docs, text, rules, name).filter(F.col(name)["kept"]).drop(name)
