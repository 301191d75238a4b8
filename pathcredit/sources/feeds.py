"""Adapters from other log layouts to the library's touch and activity schemas.

* :func:`split_typed_feed` splits a single typed ad-server feed (one row per
  event with an event type) into impressions and clicks.
* :func:`normalize_typed_conversions` turns a typed conversion feed into
  activity rows.
* :func:`normalize_legacy_touches` maps the older log generation's field names
  and string times onto the current touch schema.
* :func:`keyword_dimension` stacks keyword feeds without exact repeats.

All of them are projections and filters that run inside the scan's stage.
Only rows that name a search are joined, with the search table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.columns import CLICK, IMPRESSION, identified_user, is_search_keyword, iso_week_key, month_key

# Event types of the typed feed.
IMPRESSION_TYPE = 1
CLICK_NO_KEYWORD_TYPE = 2
CLICK_OWN_KEYWORD_TYPE = 3
CLICK_SEARCH_TABLE_TYPE = 8
CLICK_TYPES = (CLICK_NO_KEYWORD_TYPE, CLICK_OWN_KEYWORD_TYPE, CLICK_SEARCH_TABLE_TYPE)
UNKNOWN_KEYWORD = "-99"
NOT_SEARCH_KEYWORD = "0"
# Time format of the older log generation, e.g. 03-15-2025-08:30:00.
LEGACY_TIME_FORMAT = "MM-dd-yyyy-HH:mm:ss"


def keyword_dimension(*feeds: DataFrame) -> DataFrame:
    """Distinct ``keyword_id, search_campaign, search_ad_group`` rows of the stacked feeds.

    Text is compared exactly; nulls equal nulls.
    """
    cols = ["keyword_id", "search_campaign", "search_ad_group"]
    stacked = feeds[0].select(*cols)
    for f in feeds[1:]:
        stacked = stacked.unionByName(f.select(*cols))
    return stacked.distinct()


def _search_lookup(search: DataFrame) -> DataFrame:
    """One row per search; of several, the one with the smallest campaign and keyword."""
    least = F.min(F.struct(F.col("campaign_id").alias("_s_campaign"), F.col("keyword_id").alias("_s_keyword"))).alias("_s")
    return search.groupBy("search_id").agg(least).select("search_id", "_s.*")


def _with_searches(rows: DataFrame, search: DataFrame, event_type: str, search_id: str) -> DataFrame:
    """Adds ``_s_campaign, _s_keyword`` of the search that a type 8 row names; null for every other row.

    Few rows name a search.  The others have no key to join by and would all
    meet in one task, so they stay where they were read.
    """
    names_search = F.coalesce((F.col(event_type) == CLICK_SEARCH_TABLE_TYPE) & F.col(search_id).isNotNull(), F.lit(False))
    lookup = _search_lookup(search).withColumnRenamed("search_id", search_id)
    found = rows.filter(names_search).join(lookup, search_id, "left")
    return found.unionByName(rows.filter(~names_search), allowMissingColumns=True)


def split_typed_feed(feed: DataFrame, search: DataFrame) -> DataFrame:
    """Impressions (type 1) and clicks (types 2, 3, 8) of a typed feed with the keyword of each click type.

    Type 2 clicks get keyword '0'; type 3 keep their own; type 8 take campaign
    and keyword from the search table by ``search_id``.  Impressions get
    keyword '0'.  Rows of other types are dropped; repeats are kept.
    """
    t = F.col("event_type_id")
    rows = _with_searches(feed.filter(t.isin(IMPRESSION_TYPE, *CLICK_TYPES)), search, "event_type_id", "search_id")
    keyword = (
        F.when(t == CLICK_OWN_KEYWORD_TYPE, F.col("keyword_id"))
        .when(t == CLICK_SEARCH_TABLE_TYPE, F.col("_s_keyword"))
        .otherwise(F.lit(NOT_SEARCH_KEYWORD))
    )
    campaign = F.when(t == CLICK_SEARCH_TABLE_TYPE, F.col("_s_campaign")).otherwise(F.col("campaign_id"))
    return rows.select(
        "touch_id",
        F.when(t == IMPRESSION_TYPE, F.lit(IMPRESSION)).otherwise(F.lit(CLICK)).alias("kind"),
        "user_id",
        "event_time",
        "placement_id",
        campaign.alias("campaign_id"),
        keyword.alias("keyword_id"),
    )


def normalize_typed_conversions(conversions: DataFrame, search: DataFrame) -> DataFrame:
    """Activity rows from a typed conversion feed.

    The conversion tag becomes the activity sub-type.  The keyword is the
    winning entity's own keyword (type 3), the search table's keyword by
    ``winner_search_id`` (type 8) or '-99' when either is missing, and ''
    for every other winning type.
    """
    t = F.col("winner_event_type_id")
    rows = _with_searches(conversions, search, "winner_event_type_id", "winner_search_id")

    def known(c: Column) -> Column:
        return F.coalesce(c, F.lit(UNKNOWN_KEYWORD))

    keyword = (
        F.when(t == CLICK_OWN_KEYWORD_TYPE, known(F.col("winner_keyword_id")))
        .when(t == CLICK_SEARCH_TABLE_TYPE, known(F.col("_s_keyword")))
        .otherwise(F.lit(""))
    )
    return rows.select(
        "conversion_id",
        "user_id",
        "event_time",
        "activity_id",
        F.lit(None).cast("string").alias("activity_type"),
        F.col("conversion_tag").alias("activity_sub_type"),
        "event_id",
        F.col("revenue").cast("decimal(18,4)").alias("revenue"),
        "advertiser_id",
        "campaign_id",
        "placement_id",
        "site_id",
        keyword.alias("keyword_id"),
        "os_id",
        "browser_id",
        "spot_id",
    )


def normalize_legacy_touches(legacy: DataFrame, kind: str) -> DataFrame:
    """Older-generation touch rows in the current touch schema.

    ``page_id`` is the placement, ``buy_id`` the campaign, ``browser`` the
    browser id and ``time`` a ``MM-dd-yyyy-HH:mm:ss`` string; a time that does
    not parse becomes null and the row is dropped, as are unidentified users
    and rows without an advertiser.  Impressions get keyword '0'.
    """
    event_time = F.try_to_timestamp(F.col("time"), F.lit(LEGACY_TIME_FORMAT)).cast("timestamp_ntz")
    keyword = F.col("keyword").cast("string") if "keyword" in legacy.columns else F.lit(NOT_SEARCH_KEYWORD)
    rows = legacy.select(
        F.col("touch_id").cast("bigint").alias("touch_id"),
        F.lit(kind).alias("kind"),
        F.col("user_id").cast("string").alias("user_id"),
        event_time.alias("event_time"),
        F.col("advertiser_id").cast("bigint").alias("advertiser_id"),
        F.col("buy_id").cast("bigint").alias("campaign_id"),
        F.col("page_id").cast("bigint").alias("placement_id"),
        F.col("site_id").cast("bigint").alias("site_id"),
        keyword.alias("keyword_id"),
        F.col("os_id").cast("bigint").alias("os_id"),
        F.col("browser").cast("bigint").alias("browser_id"),
        F.col("city_id").cast("bigint").alias("city_id"),
    )
    rows = rows.filter(identified_user("user_id") & F.col("advertiser_id").isNotNull() & F.col("event_time").isNotNull())
    return with_touch_dates(rows)


def with_touch_dates(touches: DataFrame) -> DataFrame:
    """Adds ``date``, ``week`` ('YYYYWW', ISO) and ``month`` ('YYYYMM') of ``event_time``."""
    return (
        touches.withColumn("date", F.to_date("event_time"))
        .withColumn("week", iso_week_key("event_time"))
        .withColumn("month", month_key("event_time"))
    )


def search_click(kind: Column, keyword: Column) -> Column:
    """A click with a paid-search keyword."""
    return (kind == F.lit(CLICK)) & is_search_keyword(keyword)
