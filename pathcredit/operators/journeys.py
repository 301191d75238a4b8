"""Journeys: each user's touches up to their first conversion.

Per-user facts (first conversion, first and last touch time, last click) are
computed with aggregates, which Spark combines map-side, and are then joined
back to the touches on ``user_id``.  With adaptive execution, a user holding a
large share of all touches (a crawler) is split across tasks in those joins,
so no step sorts or buffers one user's whole history in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.config import Periods
from pathcredit.functions.columns import CLICK, IMPRESSION, iso_week_key, month_key, weekday
from pathcredit.functions.joins import broadcast_bounded
from pathcredit.operators.channels import label_by_route, placement_labels
from pathcredit.operators.cohorts import dated_between

# Field order matters: the earliest conversion is the smallest struct, so time
# comes first and the id breaks ties.
CONVERSION_COLUMNS = (
    "event_time",
    "conversion_id",
    "revenue",
    "placement_id",
    "keyword_id",
    "os_id",
    "browser_id",
    "site_id",
)


FAR_FUTURE = "9999-12-31 00:00:00"


def touched_users(touches: DataFrame) -> DataFrame:
    """Distinct users with a touch (deduplicated map-side before the shuffle)."""
    return touches.select("user_id").distinct()


def first_touch_times(touches: DataFrame) -> DataFrame:
    """``user_id, _first_touch``: each touched user's earliest touch time.

    One aggregate, combined map-side, that serves both as the set of touched
    users and as the converter test (a touch before the conversion).
    """
    return touches.groupBy("user_id").agg(F.min("event_time").alias("_first_touch"))


def first_conversions(
    conversions: DataFrame,
    touches: DataFrame | None,
    warmup_users: DataFrame,
    periods: Periods,
    how: str = "left",
    hierarchy: DataFrame | None = None,
) -> DataFrame:
    """Each touched user's earliest main-period conversion, warm-up converters excluded.

    Ties in time go to the lower ``conversion_id``.  With ``how='inner'``,
    conversions on placements without a hierarchy row are dropped first.
    Without ``touches``, users need not be touched.
    The result has ``user_id, conversion_id, conv_time`` and the conversion's
    revenue, placement, keyword, OS, browser and site.
    """
    c = conversions.filter(dated_between(periods.main_start, periods.main_end))
    c = c.join(warmup_users, "user_id", "left_anti")
    if touches is not None:
        touched = touches if touches.columns == ["user_id", "_first_touch"] else touched_users(touches)
        c = c.join(touched.select("user_id"), "user_id", "left_semi")
    if how == "inner":
        if hierarchy is None:
            raise ValueError("inner mode needs the placement hierarchy")
        mapped = placement_labels(hierarchy).select("placement_id").distinct()
        c = c.join(broadcast_bounded(mapped), "placement_id", "left_semi")
    first = F.min(F.struct(*[F.col(x) for x in CONVERSION_COLUMNS])).alias("_first")
    return c.groupBy("user_id").agg(first).select(
        "user_id",
        F.col("_first.conversion_id").alias("conversion_id"),
        F.col("_first.event_time").alias("conv_time"),
        *[F.col(f"_first.{x}").alias(x) for x in CONVERSION_COLUMNS if x not in ("conversion_id", "event_time")],
    )


def user_revenue(first: DataFrame, conversions: DataFrame, periods: Periods) -> DataFrame:
    """Revenue of the first conversion and the sum over all main-period conversions.

    ``total_revenue`` skips null revenue and is null when none has any;
    refunds (negative revenue) are summed as they are.
    """
    main = conversions.filter(dated_between(periods.main_start, periods.main_end))
    totals = main.groupBy("user_id").agg(
        F.sum("revenue").alias("total_revenue"), F.count_distinct("conversion_id").alias("n_conversions")
    )
    return first.select("user_id", F.col("revenue").alias("first_revenue")).join(totals, "user_id", "left").select(
        "user_id",
        "first_revenue",
        F.col("total_revenue").cast("decimal(28,4)").alias("total_revenue"),
        F.coalesce("n_conversions", F.lit(0)).cast("bigint").alias("n_conversions"),
    )


def converters(touches: DataFrame, first: DataFrame, earliest: DataFrame | None = None) -> DataFrame:
    """Users with a touch strictly before their first conversion: ``user_id, conv_time, conversion_id``.

    Only the per-user earliest touch time is needed, an aggregate with a
    map-side combine, so this never joins the touches themselves.
    ``earliest`` may pass :func:`first_touch_times` computed already.
    """
    earliest = first_touch_times(touches) if earliest is None else earliest
    return (
        first.select("user_id", "conv_time", "conversion_id")
        .join(earliest, "user_id", "inner")
        .filter(F.col("_first_touch") < F.col("conv_time"))
        .drop("_first_touch")
    )


def converter_touches(touches: DataFrame, first: DataFrame) -> DataFrame:
    """Touches strictly before the user's first conversion, with its time and id."""
    f = first.select("user_id", "conv_time", "conversion_id")
    return touches.join(f, "user_id", "inner").filter(F.col("event_time") < F.col("conv_time"))


def build_journeys(
    touches: DataFrame, first: DataFrame, earliest: DataFrame | None = None, converter_table: DataFrame | None = None
) -> DataFrame:
    """Converters' touches before conversion and every touch of everyone else.

    ``first`` needs ``user_id`` and ``conv_time`` (``conversion_id`` is carried
    when present).  A user whose conversion came at or before every touch is a
    non-converter and keeps all touches.  Adds ``converted``, ``conv_time`` and
    ``conversion_id`` (null for non-converters).  ``converter_table`` may pass
    :func:`converters` computed (and persisted) already.
    """
    if "conversion_id" not in first.columns:
        first = first.withColumn("conversion_id", F.lit(None).cast("bigint"))
    conv = converters(touches, first, earliest) if converter_table is None else converter_table
    conv = conv.withColumn("converted", F.lit(True))
    # Unless the caller marks its converter table for a broadcast, this is left to
    # adaptive execution: a crawler's partition of touches is split by skew-join
    # handling.  A size check here would need its own pass over the touches,
    # which costs as much as the shuffle it could save.
    joined = touches.join(conv, "user_id", "left")
    converted = F.coalesce(F.col("converted"), F.lit(False))
    return (
        joined.withColumn("converted", converted)
        .filter(~F.col("converted") | (F.col("event_time") < F.col("conv_time")))
    )


def converter_profile(first: DataFrame, journeys: DataFrame) -> DataFrame:
    """The first conversion of each true converter, with date, weekday (Sunday 0) and hour."""
    conv_users = journeys.filter("converted").select("user_id").distinct()
    return (
        first.join(conv_users, "user_id", "left_semi")
        .withColumn("conv_date", F.to_date("conv_time"))
        .withColumn("conv_weekday", weekday("conv_time"))
        .withColumn("conv_hour", F.hour("conv_time"))
    )


def last_click_recorded(profile: DataFrame, hierarchy: DataFrame, *args, **route) -> DataFrame:
    """The ad that the conversion row itself names, labelled by the route that labels the study's touches.

    It is labelled as a click, ``Other`` when unmapped.  Placement 0 means no
    credited ad and maps to ``Other``; a placement with several distinct pairs
    gives one row per pair.  A search conversion with an unknown keyword stays, as unmatched.
    """
    clicks = profile.withColumn("kind", F.lit(CLICK))
    return label_by_route(clicks, hierarchy, *args, **route, drop_unknown_keywords=False).drop("kind")


def last_click_derived(journeys: DataFrame) -> DataFrame:
    """Per converter, the latest click, or the latest impression when there is no click.

    Ties in time go to the higher ``touch_id``, then the smallest (channel,
    sub_channel).  One aggregate: the smallest struct of (no-click flag,
    time left until a far day, negated id, labels) is the chosen touch.  Times are
    compared as they are written, so a clock change in the session's zone
    does not reorder them.
    """
    c = journeys.filter("converted")
    key = F.struct(
        F.when(F.col("kind") == F.lit(CLICK), F.lit(0)).otherwise(F.lit(1)).alias("_noclick"),
        (F.lit(FAR_FUTURE).cast("timestamp_ntz") - F.col("event_time").cast("timestamp_ntz")).alias("_t"),
        (-F.col("touch_id")).alias("_id"),
        F.col("channel"),
        F.col("sub_channel"),
        F.col("touch_id"),
        F.col("kind"),
    )
    return c.groupBy("user_id").agg(F.min(key).alias("_k"), F.first("conv_time").alias("conv_time")).select(
        "user_id",
        "conv_time",
        F.col("_k.touch_id").alias("touch_id"),
        F.col("_k.kind").alias("kind"),
        F.col("_k.channel").alias("channel"),
        F.col("_k.sub_channel").alias("sub_channel"),
    )


def cap_touches(journeys: DataFrame, n: int = 100) -> DataFrame:
    """At most ``n`` rows per (user, channel, sub-channel, kind): the earliest by (time, id).

    ``row_number() <= n`` is planned with a per-partition group limit before
    the shuffle, so a crawler's group is cut to ``n`` rows on the map side.
    """
    w = Window.partitionBy("user_id", "channel", "sub_channel", "kind").orderBy("event_time", "touch_id")
    return journeys.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def relabel_gateway(journeys: DataFrame, sub_channels) -> DataFrame:
    """A converter's last gateway touches become impressions when an earlier touch exists.

    All rows tied at the converter's latest time qualify; a converter whose
    touches all share one time, and every non-converter, are unchanged.
    """
    conv = journeys.filter("converted")
    rest = journeys.filter(~F.col("converted"))
    span = conv.groupBy("user_id").agg(F.min("event_time").alias("_min_t"), F.max("event_time").alias("_max_t"))
    relabel = (
        (F.col("event_time") == F.col("_max_t"))
        & (F.col("_min_t") < F.col("_max_t"))
        & F.coalesce(F.col("sub_channel").isin(list(sub_channels)), F.lit(False))
    )
    conv = conv.join(span, "user_id", "inner").withColumn(
        "kind", F.when(relabel, F.lit(IMPRESSION)).otherwise(F.col("kind"))
    ).drop("_min_t", "_max_t")
    return conv.unionByName(rest)


def add_calendar(df: DataFrame, prefix: str = "", time_col: str = "event_time") -> DataFrame:
    """Date, weekday (Sunday 0), hour, ISO week key and month key of ``time_col``."""
    t = F.col(time_col)
    return (
        df.withColumn(f"{prefix}date", F.to_date(t))
        .withColumn(f"{prefix}weekday", weekday(t))
        .withColumn(f"{prefix}hour", F.hour(t))
        .withColumn(f"{prefix}week", iso_week_key(t))
        .withColumn(f"{prefix}month", month_key(t))
    )


def keep_warmup_for_converters(journeys: DataFrame, first: DataFrame, periods: Periods) -> DataFrame:
    """Warm-up rows only for users with a first conversion; others keep main-period rows."""
    has_first = first.select("user_id", F.lit(True).alias("_has_first"))
    main = dated_between(periods.main_start, periods.main_end)
    return (
        journeys.join(has_first, "user_id", "left")
        .filter(main | F.coalesce(F.col("_has_first"), F.lit(False)))
        .drop("_has_first")
    )
