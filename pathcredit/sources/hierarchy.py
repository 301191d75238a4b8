"""Hierarchy files: cleaning, validation and the channel lookup.

The placement hierarchy maps placement -> channel -> sub-channel and the
keyword hierarchy maps a search campaign (or ad group, optionally with a
placement) to a sub-channel.  Analysts type the labels by hand, so they are
cleaned before use: ``'`` and ``+`` are removed and space and ``-`` become
``_``; case is kept.  Both files are side files of bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.columns import CLICK, IMPRESSION, clean_label, is_search_keyword
from pathcredit.functions.joins import broadcast_bounded

PLACEMENT_COLUMNS = ("placement_id", "campaign_id", "site_id", "channel", "sub_channel")
KEYWORD_COLUMNS = ("match_value", "placement_id", "channel", "sub_channel")

# Characters that must not remain in a cleaned label.
ILLEGAL_CHARACTERS = ":;&()!|/"


def lower_case_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[c.lower() for c in df.columns])


def clean_placement_hierarchy(h: DataFrame) -> DataFrame:
    """Every placement row with cleaned labels; repeats are kept."""
    h = lower_case_headers(h)
    return h.select(
        "placement_id",
        "campaign_id",
        "site_id",
        clean_label("channel").alias("channel"),
        clean_label("sub_channel").alias("sub_channel"),
    )


def clean_keyword_hierarchy(kh: DataFrame) -> DataFrame:
    """Distinct keyword rows with cleaned labels."""
    kh = lower_case_headers(kh)
    return kh.select(
        "match_value",
        "placement_id",
        clean_label("channel").alias("channel"),
        clean_label("sub_channel").alias("sub_channel"),
    ).distinct()


def clean_hierarchies(h: DataFrame, kh: DataFrame) -> DataFrame:
    """Both files stacked as mapping uses them, with a ``source`` column."""
    p = clean_placement_hierarchy(h).select(
        F.lit("placement").alias("source"),
        "placement_id",
        "campaign_id",
        "site_id",
        F.lit(None).cast("string").alias("match_value"),
        "channel",
        "sub_channel",
    )
    k = clean_keyword_hierarchy(kh).select(
        F.lit("keyword").alias("source"),
        "placement_id",
        F.lit(None).cast("bigint").alias("campaign_id"),
        F.lit(None).cast("bigint").alias("site_id"),
        "match_value",
        "channel",
        "sub_channel",
    )
    return p.unionByName(k)


def hierarchy_violations(h: DataFrame, kh: DataFrame) -> DataFrame:
    """One row per distinct (file, severity, rule, value) violation.

    Errors, which stop a study run: a file lacking an expected column
    (``columns``), a cleaned label still holding an illegal character
    (``illegal_character``), a sub-channel under two channels across both files
    (``two_channels``) and sub-channels equal only when case is ignored
    (``case_clash``).  Warning: a placement or match value on several rows
    (``duplicate_key``).
    """
    spark = h.sparkSession
    h = lower_case_headers(h)
    kh = lower_case_headers(kh)
    rows: list[DataFrame] = []

    def missing(df: DataFrame, expected: tuple[str, ...], file: str) -> list[str]:
        names = [c for c in expected if c not in df.columns]
        return [(file, "error", "columns", n) for n in names]

    missing_rows = missing(h, PLACEMENT_COLUMNS, "placement") + missing(kh, KEYWORD_COLUMNS, "keyword")
    schema = "file string, severity string, rule string, value string"
    if missing_rows:
        # Further checks need the columns; report what is missing only.
        return spark.createDataFrame(missing_rows, schema)

    labels = clean_placement_hierarchy(h).select(F.lit("placement").alias("file"), "channel", "sub_channel").unionByName(
        clean_keyword_hierarchy(kh).select(F.lit("keyword").alias("file"), "channel", "sub_channel")
    )
    pattern = "[" + "".join("\\" + ch for ch in ILLEGAL_CHARACTERS) + "]"
    for label in ("channel", "sub_channel"):
        rows.append(
            labels.filter(F.col(label).rlike(pattern)).select(
                "file", F.lit("error").alias("severity"), F.lit("illegal_character").alias("rule"), F.col(label).alias("value")
            )
        )
    pairs = labels.filter(F.col("sub_channel").isNotNull()).select("channel", "sub_channel").distinct()
    rows.append(
        pairs.groupBy("sub_channel")
        .agg(F.count_distinct("channel").alias("n"))
        .filter(F.col("n") > 1)
        .select(
            F.lit("both").alias("file"),
            F.lit("error").alias("severity"),
            F.lit("two_channels").alias("rule"),
            F.col("sub_channel").alias("value"),
        )
    )
    subs = pairs.select("sub_channel").distinct()
    clash = (
        subs.groupBy(F.lower("sub_channel").alias("k"))
        .agg(F.count("*").alias("n"), F.collect_set("sub_channel").alias("names"))
        .filter(F.col("n") > 1)
        .select(F.explode("names").alias("value"))
    )
    rows.append(
        clash.select(
            F.lit("both").alias("file"), F.lit("error").alias("severity"), F.lit("case_clash").alias("rule"), "value"
        )
    )
    for df, key, file in ((h, "placement_id", "placement"), (kh, "match_value", "keyword")):
        rows.append(
            df.groupBy(key)
            .count()
            .filter(F.col("count") > 1)
            .select(
                F.lit(file).alias("file"),
                F.lit("warning").alias("severity"),
                F.lit("duplicate_key").alias("rule"),
                F.col(key).cast("string").alias("value"),
            )
        )
    return reduce(DataFrame.unionByName, rows).distinct()


class HierarchyError(ValueError):
    """Raised when a hierarchy holds errors; ``violations`` lists them."""

    def __init__(self, violations: list):
        self.violations = violations
        lines = ", ".join(f"{r['file']}/{r['rule']}={r['value']}" for r in violations)
        super().__init__(f"hierarchy errors stop the run: {lines}")


def require_valid_hierarchies(h: DataFrame, kh: DataFrame) -> DataFrame:
    """Raise :class:`HierarchyError` when any error row exists; return all violations."""
    violations = hierarchy_violations(h, kh)
    errors = violations.filter(F.col("severity") == "error").collect()
    if errors:
        raise HierarchyError([r.asDict() for r in errors])
    return violations


def channel_lookup(h: DataFrame, kh: DataFrame, journeys: DataFrame) -> DataFrame:
    """Distinct (channel, sub_channel) pairs of the cleaned hierarchies and of journeys.

    ``in_hierarchy`` marks pairs of a hierarchy file, ``observed`` pairs seen
    in journeys (``Other`` pairs are observed only).
    """
    # A union and one aggregate instead of a full outer join: null labels
    # then match each other, and the journeys side is reduced map-side first.
    known = clean_hierarchies(h, kh).select("channel", "sub_channel", F.lit(True).alias("in_h"), F.lit(False).alias("obs"))
    seen = journeys.select("channel", "sub_channel", F.lit(False).alias("in_h"), F.lit(True).alias("obs"))
    stacked = known.unionByName(seen)
    return stacked.groupBy("channel", "sub_channel").agg(
        F.max("in_h").alias("in_hierarchy"), F.max("obs").alias("observed")
    )


def _keyword_gaps(keywords: DataFrame, kh: DataFrame) -> DataFrame:
    """``keyword_id, campaigns`` of keywords with a search campaign: those that lead nowhere, or none if any leads to a label."""
    matches = lower_case_headers(kh).select(F.col("match_value").alias("search_campaign"), F.lit(True).alias("_known")).distinct()
    campaigns = keywords.filter("search_campaign IS NOT NULL").select("keyword_id", "search_campaign").distinct()
    found = campaigns.join(broadcast_bounded(matches), "search_campaign", "left").groupBy("keyword_id")
    return found.agg(F.collect_set("search_campaign").alias("_all"), F.max("_known").alias("_known")).select(
        "keyword_id", F.when(F.col("_known").isNull(), F.col("_all")).otherwise(F.array()).alias("campaigns")
    )


def hierarchy_gaps(touches: DataFrame, h: DataFrame, keywords: DataFrame, kh: DataFrame) -> DataFrame:
    """What the side files lack, by the touches that get no label for it: ``file, value, impressions, clicks, users``.

    A search click is looked up in the keyword feed, then each of its keyword's
    search campaigns in the keyword hierarchy; everything else by placement.  The
    first lookup that fails names the gap, and a keyword whose several campaigns all
    fail counts under each.  Replayed lines count once.  The touches are read once and only those
    without a label are shuffled, by line and then by user, so no placement gathers in one task.
    """
    search = (F.col("kind") == CLICK) & is_search_keyword("keyword_id")
    placements = lower_case_headers(h).select("placement_id", F.lit(True).alias("_placed")).distinct()
    found = touches.join(broadcast_bounded(placements), "placement_id", "left").join(
        broadcast_bounded(_keyword_gaps(keywords, kh)), "keyword_id", "left"
    )

    def gap(file: str, value: Column) -> Column:
        return F.struct(F.lit(file).alias("file"), value.cast("string").alias("value"))

    unplaced = F.when(F.col("_placed").isNull(), F.array(gap("placement_hierarchy", F.col("placement_id"))))
    unknown = F.when(F.col("campaigns").isNull(), F.array(gap("search_keywords", F.col("keyword_id"))))
    unmatched = F.transform("campaigns", lambda c: gap("keyword_hierarchy", c))
    gaps = found.select("kind", "touch_id", "user_id", F.explode(F.when(search, F.coalesce(unknown, unmatched)).otherwise(unplaced)).alias("gap"))
    lines = gaps.select("gap.*", "kind", "touch_id", "user_id").dropDuplicates(["file", "value", "kind", "touch_id"])
    per_user = lines.groupBy("file", "value", "user_id").agg(
        F.count_if(F.col("kind") == IMPRESSION).alias("impressions"), F.count_if(F.col("kind") == CLICK).alias("clicks")
    )
    return per_user.groupBy("file", "value").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"), F.count("*").alias("users")
    )
