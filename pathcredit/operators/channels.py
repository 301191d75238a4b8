"""Labelling touches with channel and sub-channel.

Every route ends in a small label table built from side files only
(placement -> pairs, keyword -> pairs, (keyword, placement) -> pairs), which
is broadcast after a size check; the touches are never shuffled to be
labelled.  ``how='left'`` labels unmatched touches ``Other``; ``how='inner'``
drops them.  A key with several distinct cleaned pairs gives one row per pair.

After labelling, :func:`dedupe_touches` keeps one row per
(user, channel, sub-channel, time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.columns import CLICK, OTHER, is_search_keyword, kind_rank
from pathcredit.functions.joins import broadcast_bounded
from pathcredit.sources.hierarchy import clean_keyword_hierarchy, clean_placement_hierarchy

PAID_SEARCH = "Paid_Search"


def placement_labels(hierarchy: DataFrame) -> DataFrame:
    """Distinct cleaned ``(placement_id, channel, sub_channel)`` rows."""
    return clean_placement_hierarchy(hierarchy).select("placement_id", "channel", "sub_channel").distinct()


def placement_site_labels(hierarchy: DataFrame) -> DataFrame:
    """Distinct cleaned ``(placement_id, site_id, channel, sub_channel)`` rows."""
    return clean_placement_hierarchy(hierarchy).select("placement_id", "site_id", "channel", "sub_channel").distinct()


def _left_label(df: DataFrame, labels: DataFrame, keys: list[str], how: str, default=(OTHER, OTHER)) -> DataFrame:
    """Label by ``keys``; unmatched rows get ``default`` (left) or are dropped (inner).

    A matched key is recognised by a marker column, so a hierarchy row with a
    null label is not mistaken for a missing one.
    """
    small = broadcast_bounded(labels.withColumn("_matched", F.lit(True)))
    if how == "inner":
        return df.join(small, keys, "inner").drop("_matched")
    m = F.coalesce(F.col("_matched"), F.lit(False))
    return (
        df.join(small, keys, "left")
        .withColumn("channel", F.when(m, F.col("channel")).otherwise(F.lit(default[0])))
        .withColumn("sub_channel", F.when(m, F.col("sub_channel")).otherwise(F.lit(default[1])))
        .drop("_matched")
    )


def map_by_placement(touches: DataFrame, hierarchy: DataFrame, how: str = "left") -> DataFrame:
    """Channel and sub-channel by placement alone (campaign is not in the key)."""
    return _left_label(touches, placement_labels(hierarchy), ["placement_id"], how)


def keyword_match_values(keywords: DataFrame, match_col: str) -> DataFrame:
    """Distinct ``(keyword_id, match_value)`` of the keyword feed for the chosen match column."""
    value = F.col("keyword_id") if match_col == "keyword_id" else F.col(match_col)
    return keywords.select("keyword_id", value.alias("match_value")).distinct()


def keyword_labels(keywords: DataFrame, keyword_hierarchy: DataFrame, match_col: str) -> DataFrame:
    """Distinct ``(keyword_id, channel, sub_channel)``: keyword -> match value -> keyword hierarchy."""
    kh = clean_keyword_hierarchy(keyword_hierarchy).select("match_value", "channel", "sub_channel")
    return keyword_match_values(keywords, match_col).join(kh, "match_value", "inner").select(
        "keyword_id", "channel", "sub_channel"
    ).distinct()


def keyword_placement_labels(keywords: DataFrame, keyword_hierarchy: DataFrame, match_col: str) -> DataFrame:
    """Distinct ``(keyword_id, placement_id, channel, sub_channel)`` matching on value and placement."""
    kh = clean_keyword_hierarchy(keyword_hierarchy).select("match_value", "placement_id", "channel", "sub_channel")
    return keyword_match_values(keywords, match_col).join(kh, "match_value", "inner").select(
        "keyword_id", "placement_id", "channel", "sub_channel"
    ).distinct()


def split_search(touches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(search clicks, everything else); a null keyword counts as not search."""
    search = (F.col("kind") == F.lit(CLICK)) & is_search_keyword("keyword_id")
    return touches.filter(search), touches.filter(~search)


def _known_keywords(df: DataFrame, keywords: DataFrame) -> DataFrame:
    return df.join(broadcast_bounded(keywords.select("keyword_id").distinct()), "keyword_id", "left_semi")


def map_by_keyword(
    touches: DataFrame,
    hierarchy: DataFrame,
    keywords: DataFrame,
    keyword_hierarchy: DataFrame,
    match_col: str = "search_campaign",
    how: str = "left",
) -> DataFrame:
    """Search clicks by keyword route, everything else by placement.

    An unmatched search click is ``Other`` (left) or dropped (inner); it never
    falls back to its placement.
    """
    search, rest = split_search(touches)
    s = _left_label(search, keyword_labels(keywords, keyword_hierarchy, match_col), ["keyword_id"], how)
    r = map_by_placement(rest, hierarchy, how)
    return s.unionByName(r)


def map_by_keyword_placement(
    touches: DataFrame,
    hierarchy: DataFrame,
    keywords: DataFrame,
    keyword_hierarchy: DataFrame,
    match_col: str = "search_campaign",
    how: str = "left",
    drop_unknown_keywords: bool = True,
) -> DataFrame:
    """As :func:`map_by_keyword`, but a search click must match on placement too.

    Search clicks whose keyword is not in the keyword feed are dropped, or unmatched on request.
    """
    search, rest = split_search(touches)
    if drop_unknown_keywords:
        search = _known_keywords(search, keywords)
    labels = keyword_placement_labels(keywords, keyword_hierarchy, match_col)
    s = _left_label(search, labels, ["keyword_id", "placement_id"], how)
    r = map_by_placement(rest, hierarchy, how)
    return s.unionByName(r)


def map_by_placement_site(
    touches: DataFrame,
    hierarchy: DataFrame,
    keywords: DataFrame,
    keyword_hierarchy: DataFrame,
    match_col: str = "search_campaign",
    how: str = "left",
    drop_unknown_keywords: bool = True,
) -> DataFrame:
    """Non-search touches by (placement, site); search clicks by keyword with a paid-search default.

    Search clicks need a keyword in the feed (else they are dropped, or unmatched on request); unmatched ones get
    ``Paid_Search`` / ``Other`` with ``how='left'``.
    """
    search, rest = split_search(touches)
    if drop_unknown_keywords:
        search = _known_keywords(search, keywords)
    s = _left_label(
        search, keyword_labels(keywords, keyword_hierarchy, match_col), ["keyword_id"], how, default=(PAID_SEARCH, OTHER)
    )
    r = _left_label(rest, placement_site_labels(hierarchy), ["placement_id", "site_id"], how)
    return s.unionByName(r)


TOUCH_KEYS = ("user_id", "channel", "sub_channel", "event_time")
# Words of 64 bits in the filter of repeated touches: as many rows at most are broadcast, however many touches there are.
FILTER_WORDS = 1 << 20


def _filter_place() -> tuple[Column, Column]:
    """The word and the bit of a touch's keys in the filter of repeated touches."""
    h = F.xxhash64(*TOUCH_KEYS)
    return F.pmod(h, F.lit(FILTER_WORDS)).alias("_word"), F.pmod(F.shiftright(h, 32), F.lit(64)).cast("int")


def repeated_touches(labelled: DataFrame) -> DataFrame:
    """``_word, _bits``: a filter that marks the keys of every touch that has a simultaneous duplicate, and few others.

    Only hashes of the keys are shuffled.
    """
    word, bit = _filter_place()
    hashes = labelled.groupBy(F.xxhash64(*TOUCH_KEYS).alias("_hash"), word, bit.alias("_bit")).agg(F.count("*").alias("_n"))
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bit"))
    return hashes.filter("_n > 1").groupBy("_word").agg(F.bit_or(mask).alias("_bits"))


def dedupe_touches(labelled: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """One row per (user, channel, sub-channel, time): a click beats an impression, then the lower id.

    Ties go to the smallest of the other columns.  ``repeated`` may pass :func:`repeated_touches` computed
    already; touches that it does not mark have no duplicate and stay where they are, neither shuffled nor sorted.
    """
    if repeated is None:
        return _first_of_simultaneous(labelled)
    word, bit = _filter_place()
    marked = labelled.withColumn("_word", word).join(F.broadcast(repeated), "_word", "left")
    shared = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    ordered = [*TOUCH_KEYS, *[c for c in labelled.columns if c not in TOUCH_KEYS]]
    again = _first_of_simultaneous(marked.filter(shared).select(*labelled.columns))
    return marked.filter(~shared).select(*ordered).unionByName(again)


def _first_of_simultaneous(labelled: DataFrame) -> DataFrame:
    """The rows that :func:`dedupe_touches` keeps, by a window over all of ``labelled``.

    Each task orders its rows by a hash of the keys, which seldom ties, instead of by long user ids and labels.
    The time is among the keys, so no user gathers in one task.
    """
    keys = TOUCH_KEYS
    rest = [c for c in labelled.columns if c not in (*keys, "touch_id")]
    simultaneous = Window.partitionBy("_hash", *keys).orderBy(kind_rank("kind"), "touch_id", *rest)
    return (
        labelled.repartition(*keys)
        .withColumn("_hash", F.xxhash64(*keys))
        .withColumn("_nth", F.row_number().over(simultaneous))
        .filter(F.col("_nth") == 1)
        .select(*keys, *[c for c in labelled.columns if c not in keys])
    )


def drop_sub_channels(df: DataFrame, names) -> DataFrame:
    """Rows whose sub-channel is not in ``names`` (exact, case-sensitive); null labels stay."""
    return df.filter(F.coalesce(~F.col("sub_channel").isin(list(names)), F.lit(True)))


def label_by_route(
    rows: DataFrame,
    hierarchy: DataFrame,
    keywords: DataFrame | None = None,
    keyword_hierarchy: DataFrame | None = None,
    mapping: str = "placement",
    match_col: str = "search_campaign",
    how: str = "left",
    drop_unknown_keywords: bool = True,
) -> DataFrame:
    """Channel and sub-channel by the chosen route.

    Routes that need a known keyword drop search clicks without one, unless told to keep them as unmatched.
    """
    if mapping == "placement":
        return map_by_placement(rows, hierarchy, how)
    routes = {
        "keyword": map_by_keyword,
        "keyword_placement": map_by_keyword_placement,
        "placement_site": map_by_placement_site,
    }
    if mapping not in routes:
        raise ValueError(f"unknown mapping {mapping!r}")
    options = {} if mapping == "keyword" else {"drop_unknown_keywords": drop_unknown_keywords}
    return routes[mapping](rows, hierarchy, keywords, keyword_hierarchy, match_col, how, **options)


def label_touches(touches: DataFrame, hierarchy: DataFrame, *args, **options) -> DataFrame:
    """As :func:`label_by_route`, then without simultaneous duplicates."""
    return dedupe_touches(label_by_route(touches, hierarchy, *args, **options))
