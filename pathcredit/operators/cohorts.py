"""Scoping the logs and choosing the study cohort.

Date windows are applied as ranges on ``event_time`` (not on a function of
it), so Spark pushes them into the Parquet scan as row-group filters.  User
``'0'`` (unidentified) and null users are dropped before any shuffle: they
would otherwise form the largest groups of every per-user step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.config import Conditions, Periods
from pathcredit.functions.columns import CLICK, IMPRESSION, identified_user
from pathcredit.functions.joins import broadcast_bounded

TOUCH_COLUMNS = (
    "touch_id",
    "kind",
    "user_id",
    "event_time",
    "advertiser_id",
    "campaign_id",
    "placement_id",
    "site_id",
    "keyword_id",
    "os_id",
    "browser_id",
    "city_id",
)


def _ts(day: dt.date) -> Column:
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def dated_between(start: dt.date, end: dt.date, column: str = "event_time") -> Column:
    """``column``'s date lies in [start, end] (inclusive days), as a pushable range."""
    return (F.col(column) >= _ts(start)) & (F.col(column) < _ts(end + dt.timedelta(days=1)))


def logged_since(start: dt.date, column: str = "log_date") -> Column:
    """Log lines of files dated ``start`` or later, which prunes date partitions.

    A line is never logged before its event but may be logged long after it,
    so there is no upper bound.
    """
    return F.col(column).isNull() | (F.col(column) >= F.lit(start))


def union_touches(impressions: DataFrame, clicks: DataFrame, impression_keyword: str | None = None) -> DataFrame:
    """Clicks and impressions stacked with their ``kind``.

    Impressions get ``impression_keyword`` as keyword (null by default; the
    ingested touch table uses ``'0'``).
    """
    imp = impressions.withColumn("kind", F.lit(IMPRESSION)).withColumn(
        "keyword_id", F.lit(impression_keyword).cast("string")
    )
    clk = clicks.withColumn("kind", F.lit(CLICK))
    cols = [c for c in TOUCH_COLUMNS]
    return imp.select(*cols).unionByName(clk.select(*cols))


def scope_touches(
    impressions: DataFrame,
    clicks: DataFrame,
    periods: Periods,
    advertiser_ids=None,
    campaign_ids=None,
) -> DataFrame:
    """Identified users' touches dated from warm-up start to main end, however late they were logged."""

    def scoped(df: DataFrame) -> DataFrame:
        cond = identified_user("user_id") & dated_between(periods.warm_start, periods.main_end) & logged_since(periods.warm_start)
        if advertiser_ids is not None:
            cond = cond & F.col("advertiser_id").isin(list(advertiser_ids))
        if campaign_ids is not None:
            cond = cond & F.col("campaign_id").isin(list(campaign_ids))
        return df.filter(cond)

    return union_touches(scoped(impressions), scoped(clicks))


def resolve_activity_types(activity: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace a null or empty activity type or sub-type by the category lookup's value."""
    cats = broadcast_bounded(
        categories.select(
            "activity_id",
            F.col("activity_type").alias("_cat_type"),
            F.col("activity_sub_type").alias("_cat_sub_type"),
        )
    )

    def resolved(c: str, fallback: str) -> Column:
        return F.when(F.col(c).isNull() | (F.col(c) == F.lit("")), F.col(fallback)).otherwise(F.col(c))

    return (
        activity.join(cats, "activity_id", "left")
        .withColumn("activity_type", resolved("activity_type", "_cat_type"))
        .withColumn("activity_sub_type", resolved("activity_sub_type", "_cat_sub_type"))
        .drop("_cat_type", "_cat_sub_type")
    )


def select_conversions(
    activity: DataFrame,
    categories: DataFrame,
    periods: Periods,
    conditions: Conditions = Conditions(),
) -> DataFrame:
    """Activities of identified users from warm-up start to main end that meet every condition.

    ``activity_categories`` is unique per ``activity_id`` (a small side file),
    so the lookup is a broadcast join that cannot fan out.  Tag fires repeated
    under one ``conversion_id`` count once.
    """
    a = activity.filter(identified_user("user_id") & dated_between(periods.warm_start, periods.main_end))
    a = a.filter(logged_since(periods.warm_start))
    if conditions.activity_ids is not None:
        a = a.filter(F.col("activity_id").isin(list(conditions.activity_ids)))
    if conditions.ignore_event is not None:
        a = a.filter(F.col("event_id") != F.lit(conditions.ignore_event))
    a = resolve_activity_types(a, categories)
    if conditions.types is not None:
        a = a.filter(F.col("activity_type").isin(list(conditions.types)))
    if conditions.sub_types is not None:
        a = a.filter(F.col("activity_sub_type").isin(list(conditions.sub_types)))
    return a.dropDuplicates(["conversion_id"])


def warmup_converters(conversions: DataFrame, periods: Periods) -> DataFrame:
    """Distinct users with a selected conversion dated in the warm-up."""
    return conversions.filter(dated_between(periods.warm_start, periods.warm_end)).select("user_id").distinct()


def prior_visitors(clicks: DataFrame, activity: DataFrame, periods: Periods) -> DataFrame:
    """Users with a click, or a site visit (event 1 or 2), from ``prior_days`` before warm-up to its end."""
    window = dated_between(periods.prior_start, periods.warm_end)
    c = clicks.filter(identified_user("user_id") & window).select("user_id")
    a = activity.filter(identified_user("user_id") & window & F.col("event_id").isin(1, 2)).select("user_id")
    return c.unionByName(a).distinct()


def exclude_campaigns(df: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Drop rows of the campaigns in the table ``campaigns``; rows with a null campaign stay."""
    return df.join(campaigns.select("campaign_id"), "campaign_id", "left_anti").select(*df.columns)


def business_line_spots(categories: DataFrame, report_names) -> DataFrame:
    return categories.filter(F.col("report_name").isin(list(report_names)))


def filter_business_line_conversions(conversions: DataFrame, categories: DataFrame, report_names) -> DataFrame:
    """Conversions whose (spot, resolved type, resolved sub-type) is a category of the business line.

    A semi join, so a conversion matching several category rows is kept once.
    """
    keys = business_line_spots(categories, report_names).select("spot_id", "activity_type", "activity_sub_type").distinct()
    return conversions.join(broadcast_bounded(keys), ["spot_id", "activity_type", "activity_sub_type"], "left_semi")


def filter_business_line_touches(logs: DataFrame, categories: DataFrame, spots: DataFrame, report_names) -> DataFrame:
    """Log rows whose advertiser owns a tag container of the business line; null advertisers drop."""
    line_spots = business_line_spots(categories, report_names).select("spot_id").distinct()
    advertisers = spots.join(broadcast_bounded(line_spots), "spot_id", "left_semi").select("advertiser_id").distinct()
    return logs.join(broadcast_bounded(advertisers), "advertiser_id", "left_semi")


def outcome_times(events: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Earliest time per user of a table of outcome events: ``user_id, conv_time``.

    A plain aggregate, combined map-side before the shuffle, so a user with
    very many events costs one row per map task.
    """
    return events.groupBy("user_id").agg(F.min(time_col).alias("conv_time"))


def new_visitor_outcomes(clicks: DataFrame, activity: DataFrame, periods: Periods) -> DataFrame:
    """Earliest main-period click or site visit (event 1 or 2) per identified user."""
    window = dated_between(periods.main_start, periods.main_end)
    c = clicks.filter(identified_user("user_id") & window).select("user_id", "event_time")
    a = activity.filter(identified_user("user_id") & window & F.col("event_id").isin(1, 2)).select(
        "user_id", "event_time"
    )
    return outcome_times(c.unionByName(a))


def first_outcomes(conversions: DataFrame, periods: Periods) -> DataFrame:
    """Earliest main-period conversion per user, ties to the lower id: ``user_id, conv_time, conversion_id``."""
    main = conversions.filter(dated_between(periods.main_start, periods.main_end))
    first = F.min(F.struct("event_time", "conversion_id")).alias("_f")
    return main.groupBy("user_id").agg(first).select(
        "user_id", F.col("_f.event_time").alias("conv_time"), F.col("_f.conversion_id").alias("conversion_id")
    )


def impression_cohort(touches: DataFrame, outcomes: DataFrame, excluded_users: DataFrame) -> DataFrame:
    """Impression journeys of a cohort: excluded users dropped from touches and outcomes alike."""
    from pathcredit.operators.journeys import build_journeys

    imps = touches.filter(F.col("kind") == F.lit(IMPRESSION)).join(excluded_users, "user_id", "left_anti")
    return build_journeys(imps, outcomes.join(excluded_users, "user_id", "left_anti"))


def unbooked_campaigns(impressions: DataFrame, clicks: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Campaigns of the ad logs that no placement hierarchy row books (id 0 is never listed)."""
    used = impressions.select("campaign_id").unionByName(clicks.select("campaign_id")).distinct()
    return used.filter("campaign_id != 0").join(hierarchy.select("campaign_id").distinct(), "campaign_id", "left_anti")
