"""Reach, volume, conversion and cost reports.

Most reports share the six-level grain of :mod:`pathcredit.functions.levels`.
Distinct-user measures first reduce the touches to distinct
(user, label, period) rows, which Spark deduplicates map-side, so the
grouping-sets expansion multiplies small rows rather than raw touches.
Per-user facts (exclusivity, first touch, number of devices) are aggregates
over ``user_id``, combined map-side before the shuffle, so a crawler-like user
with a large share of all rows costs one partial row per map task.

Volumes are read from the hourly activity cube rather than the touches: the
cube is far smaller and every daily, weekly and monthly volume is a sum over it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.columns import (
    CLICK,
    IMPRESSION,
    clean_label,
    daypart,
    iso_week_key,
    month_key,
    seconds_between,
    weekday,
)
from pathcredit.functions.joins import broadcast_bounded
from pathcredit.functions.levels import LEVEL_KEYS, six_levels
from pathcredit.sources.hierarchy import clean_placement_hierarchy


def touch_periods(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Adds ``month`` ('YYYYMM') and ``week`` ('YYYYWW', ISO) of ``time_col``."""
    return df.withColumn("month", month_key(time_col)).withColumn("week", iso_week_key(time_col))


def _is(kind: str) -> Column:
    return F.col("kind") == F.lit(kind)


# -- audience and reach -------------------------------------------------------


def audience_size(journeys: DataFrame) -> DataFrame:
    """One row: distinct users and converters, touch rows, clicks and impressions.

    Two aggregation steps instead of distinct aggregates: per user first
    (combined map-side), then one global row.
    """
    per_user = journeys.groupBy("user_id").agg(
        F.count("*").alias("_n"),
        F.count_if(_is(CLICK)).alias("_c"),
        F.count_if(_is(IMPRESSION)).alias("_i"),
        F.max(F.col("converted").cast("int")).alias("_conv"),
    )
    return per_user.agg(
        F.count("*").cast("bigint").alias("users"),
        F.coalesce(F.sum("_conv"), F.lit(0)).cast("bigint").alias("converters"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("touches"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("_i"), F.lit(0)).cast("bigint").alias("impressions"),
    )


def _user_label_periods(journeys: DataFrame) -> DataFrame:
    """Distinct (user, channel, sub-channel, month, week) rows of the touches, each user's in one place.

    A user has at most one row per label and week of the study, however many touches.  Periods are
    their first days, which take less room than their names and sort by time.
    """
    day = F.to_date("event_time")
    periods = F.trunc(day, "month").alias("month"), F.trunc(day, "week").alias("week")
    return journeys.select("user_id", "channel", "sub_channel", *periods).distinct().repartition("user_id")


# The order of a user's rows for each level, and the level's keys.  Weeks in order have their months in order
# too, so rows of one month lie together, and levels share two orders.
_BY_LABEL, _BY_TIME = ("channel", "sub_channel", "week", "month"), ("channel", "week", "month", "sub_channel")
_USER_LEVELS = {
    "1_c": (_BY_LABEL, ("channel",)),
    "1_s": (_BY_LABEL, ("channel", "sub_channel")),
    "2_s": (_BY_LABEL, ("channel", "sub_channel", "month")),
    "3_s": (_BY_LABEL, ("channel", "sub_channel", "week")),
    "2_c": (_BY_TIME, ("channel", "month")),
    "3_c": (_BY_TIME, ("channel", "week")),
}


def _opens_group(order: tuple[str, ...], keys: tuple[str, ...]) -> Column:
    """The row is its user's first in ``order`` with these values of ``keys``."""
    user = Window.partitionBy("user_id").orderBy(*order)
    same = reduce(Column.__and__, [F.lag(k).over(user).eqNullSafe(F.col(k)) for k in keys])
    return F.col("user_id").isNotNull() & ((F.row_number().over(user) == 1) | ~same)


def count_users(journeys: DataFrame) -> DataFrame:
    """``users`` and ``uniques`` at the six levels: distinct users, and those of them who met one label over the whole study.

    The first of a user's rows in each group counts, so no level shuffles users.  Users are summed per label, month and
    week before these few rows are raised to the six levels.
    """
    labels = _user_label_periods(journeys).select("*", *[_opens_group(*of).alias(f"_{level}") for level, of in _USER_LEVELS.items()])
    # After the levels, whose order already keeps a user's rows together.
    labels = user_exclusivity(labels)
    counts = []
    for level in _USER_LEVELS:
        first, exclusive = F.col(f"_{level}"), F.col("sub_excl" if level.endswith("s") else "ch_excl")
        counts += [F.count_if(first).alias(f"_u{level}"), F.count_if(first & exclusive).alias(f"_x{level}")]
    summed = labels.groupBy("channel", "sub_channel", "month", "week").agg(*counts)
    summed = summed.withColumn("month", month_key("month")).withColumn("week", iso_week_key("week"))
    measures = [c for c in summed.columns if c.startswith("_")]
    counted = six_levels(summed, *[F.sum(c).alias(c) for c in measures])

    def own(prefix: str, name: str) -> Column:
        return F.coalesce(*[F.when(F.col("level") == level, F.col(f"{prefix}{level}")) for level in _USER_LEVELS]).cast("bigint").alias(name)

    return counted.select(*LEVEL_KEYS, own("_u", "users"), own("_x", "uniques"))


def reach(journeys: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Distinct users per channel and sub-channel at the six levels (touch period).

    ``counts`` may pass :func:`count_users` computed already.
    """
    counts = count_users(journeys) if counts is None else counts
    return counts.select(*LEVEL_KEYS, "users")


def approx_reach(journeys: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As :func:`reach`, with HyperLogLog++ distinct counts of relative error ``rsd``.

    No distinct rows are shuffled: each group keeps a fixed-size sketch.
    """
    base = touch_periods(journeys).select("user_id", "channel", "sub_channel", "month", "week")
    return six_levels(base, F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users"))


def user_exclusivity(labels: DataFrame) -> DataFrame:
    """Adds ``ch_excl`` (the user met one channel) and ``sub_excl`` (one pair) to rows of users' labels.

    min == max with no null among the user's labels.  ``labels`` holds distinct
    rows, so a user's window is bounded by the labels and periods of the study.
    """
    user = Window.partitionBy("user_id")

    def one(c: str) -> Column:
        return F.coalesce((F.min(c).over(user) == F.max(c).over(user)) & (F.count(c).over(user) == F.count("*").over(user)), F.lit(False))

    return labels.withColumn("ch_excl", one("channel")).withColumn("sub_excl", F.col("ch_excl") & one("sub_channel"))


def _pick_by_grain(channel_measure: str, sub_measure: str, name: str) -> Column:
    return F.when(F.col("level").endswith("c"), F.col(channel_measure)).otherwise(F.col(sub_measure)).alias(name)


def exclusive_reach(journeys: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Users who met one channel (``_c`` levels) or one sub-channel (``_s``) over the whole study.

    ``counts`` may pass :func:`count_users` computed already.
    """
    counts = count_users(journeys) if counts is None else counts
    return counts.select(*LEVEL_KEYS, "uniques").filter(F.col("uniques") > 0)


# -- volumes --------------------------------------------------------------------


def activity_cube(journeys: DataFrame, device: str = "os") -> DataFrame:
    """Impressions and clicks by labels, date, weekday, hour, converter flag and device."""
    device_col = {"os": "os_id", "browser": "browser_id"}[device]
    return (
        journeys.select(
            "channel",
            "sub_channel",
            F.to_date("event_time").alias("date"),
            weekday("event_time").alias("weekday"),
            F.hour("event_time").alias("hour"),
            F.when(F.col("converted"), F.lit("C")).otherwise(F.lit("NC")).alias("conv_flag"),
            F.col(device_col).alias("device_id"),
            "kind",
        )
        .groupBy("channel", "sub_channel", "date", "weekday", "hour", "conv_flag", "device_id")
        .agg(
            F.count_if(_is(IMPRESSION)).cast("bigint").alias("impressions"),
            F.count_if(_is(CLICK)).cast("bigint").alias("clicks"),
        )
    )


def event_volumes(cube: DataFrame) -> DataFrame:
    """Clicks and impressions at the six levels, summed from the activity cube."""
    base = touch_periods(cube.withColumn("_t", F.col("date").cast("timestamp_ntz")), "_t")
    return six_levels(
        base.select("channel", "sub_channel", "month", "week", "clicks", "impressions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"),
    )


def sub_channel_volumes(cube: DataFrame) -> DataFrame:
    """Click and impression totals per sub-channel with their ranks, largest first.

    The ranking windows run over one row per (channel, sub-channel), a set
    bounded by the hierarchy.
    """
    totals = cube.groupBy("channel", "sub_channel").agg(
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum("impressions").cast("bigint").alias("impressions")
    )
    by_clicks = Window.orderBy(F.col("clicks").desc(), F.col("channel").asc(), F.col("sub_channel").asc())
    by_imps = Window.orderBy(F.col("impressions").desc(), F.col("channel").asc(), F.col("sub_channel").asc())
    return (
        totals.withColumn("click_rank", F.row_number().over(by_clicks))
        .withColumn("impression_rank", F.row_number().over(by_imps))
        .orderBy(F.col("clicks").desc(), "channel", "sub_channel")
    )


# -- conversions ---------------------------------------------------------------


def last_click_rollup(last_click: DataFrame) -> DataFrame:
    """Recorded last-click conversions at the six levels by conversion period."""
    base = touch_periods(last_click, "conv_time").select("channel", "sub_channel", "month", "week")
    return six_levels(base, F.count("*").cast("bigint").alias("conversions"))


def credit_rollup(credited: DataFrame) -> DataFrame:
    """Attributed conversions (sum of weight) and revenue at the six levels by conversion period."""
    base = credited.select(
        "channel", "sub_channel", F.col("conv_month").alias("month"), F.col("conv_week").alias("week"), "weight", "revenue"
    )
    return six_levels(
        base, F.sum("weight").cast("double").alias("conversions"), F.sum("revenue").cast("double").alias("revenue")
    )


def exclusive_converters(sample: DataFrame) -> DataFrame:
    """Converters with a one-channel (``_c``) or one-sub-channel (``_s``) path, by conversion period."""
    conv = sample.filter("converted")
    pair = F.struct("channel", "sub_channel")
    per_user = conv.groupBy("user_id").agg(
        F.min("channel").alias("channel"),
        F.min("sub_channel").alias("sub_channel"),
        ((F.min("channel") == F.max("channel")) & (F.count("channel") == F.count("*"))).alias("ch_excl"),
        (
            (F.min(pair) == F.max(pair))
            & (F.count("channel") == F.count("*"))
            & (F.count("sub_channel") == F.count("*"))
        ).alias("sub_excl"),
        F.first("conv_time").alias("conv_time"),
    )
    exclusive = per_user.filter(F.col("ch_excl")).withColumn(
        "sub_channel", F.when(F.col("sub_excl"), F.col("sub_channel"))
    )
    base = touch_periods(exclusive, "conv_time").select("channel", "sub_channel", "month", "week", "sub_excl")
    counted = six_levels(
        base, F.count("*").alias("_ce"), F.count_if(F.col("sub_excl")).alias("_se")
    )
    return counted.select(*LEVEL_KEYS, _pick_by_grain("_ce", "_se", "converters").cast("bigint")).filter(
        F.col("converters") > 0
    )


def first_touches(journeys: DataFrame) -> DataFrame:
    """Each converter's first touch: earliest time, then lower id, then smallest labels.

    ``user_id, event_time, touch_id, channel, sub_channel, kind, conv_time``.
    """
    key = F.struct("event_time", "touch_id", "channel", "sub_channel", "kind")
    return (
        journeys.filter("converted")
        .groupBy("user_id")
        .agg(F.min(key).alias("_f"), F.first("conv_time").alias("conv_time"))
        .select(
            "user_id",
            *[F.col(f"_f.{c}").alias(c) for c in ("event_time", "touch_id", "channel", "sub_channel", "kind")],
            "conv_time",
        )
    )


def days_to_convert(journeys: DataFrame) -> DataFrame:
    """Mean days from first touch to conversion by the first touch's labels and period."""
    first = first_touches(journeys).withColumn(
        "_days", seconds_between("conv_time", "event_time") / F.lit(86400.0)
    )
    base = touch_periods(first).select("channel", "sub_channel", "month", "week", "_days")
    return six_levels(
        base, F.avg("_days").cast("double").alias("avg_days"), F.count("*").cast("bigint").alias("converters")
    )


# -- costs ---------------------------------------------------------------------


class MissingRevenueError(ValueError):
    """Costs lack the revenue column that the chosen revenue option needs."""


def prepare_costs(costs: DataFrame, require_revenue: bool = False) -> DataFrame:
    """Parse the analyst cost file: dates (``dd/MM/yyyy``), period keys, cleaned labels, revenue 0 when null.

    An unparseable date becomes null instead of failing the run.
    """
    if "revenue" not in costs.columns:
        if require_revenue:
            raise MissingRevenueError("the cost file needs a revenue column when revenue comes from costs")
        costs = costs.withColumn("revenue", F.lit(None).cast("decimal(18,4)"))
    date = F.try_to_timestamp(F.col("date"), F.lit("dd/MM/yyyy")).cast("date")
    return (
        costs.withColumn("date", date)
        .select(
            "date",
            iso_week_key("date").alias("week"),
            month_key("date").alias("month"),
            clean_label("channel").alias("channel"),
            clean_label("sub_channel").alias("sub_channel"),
            F.col("impressions").cast("bigint").alias("impressions"),
            F.col("clicks").cast("bigint").alias("clicks"),
            F.col("media_cost").cast("decimal(18,4)").alias("media_cost"),
            F.coalesce(F.col("revenue").cast("decimal(18,4)"), F.lit(0).cast("decimal(18,4)")).alias("revenue"),
        )
    )


def cost_rollup(prepared: DataFrame) -> DataFrame:
    """Cost-file clicks, impressions, media cost and revenue at the six levels."""
    return six_levels(
        prepared.select("channel", "sub_channel", "month", "week", "clicks", "impressions", "media_cost", "revenue"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("media_cost").cast("decimal(28,4)").alias("media_cost"),
        F.sum("revenue").cast("decimal(28,4)").alias("revenue"),
    )


SCORECARD_MEASURES = (
    ("users", "bigint"),
    ("uniques", "bigint"),
    ("clicks", "bigint"),
    ("impressions", "bigint"),
    ("lc_conversions", "bigint"),
    ("conversions", "double"),
    ("revenue", "double"),
    ("exclusive_converters", "bigint"),
    ("avg_days", "double"),
    ("cost_clicks", "bigint"),
    ("cost_impressions", "bigint"),
    ("media_cost", "double"),
    ("cost_revenue", "double"),
)


def scorecard(
    reach_df: DataFrame,
    uniques_df: DataFrame,
    volumes_df: DataFrame,
    last_click_df: DataFrame,
    credit_df: DataFrame,
    exclusive_df: DataFrame,
    days_df: DataFrame,
    cost_df: DataFrame,
    revenue_from_costs: bool = False,
) -> DataFrame:
    """Full outer merge of every six-level measure, missing measures 0.

    ``revenue`` is the credited revenue, or the cost file's on request.

    A union by name followed by one aggregate replaces the chain of outer
    joins: null keys match each other and each source contributes at most
    one row per key.
    """
    parts = [
        reach_df.select(*LEVEL_KEYS, "users"),
        uniques_df.select(*LEVEL_KEYS, "uniques"),
        volumes_df.select(*LEVEL_KEYS, "clicks", "impressions"),
        last_click_df.select(*LEVEL_KEYS, F.col("conversions").alias("lc_conversions")),
        credit_df.select(*LEVEL_KEYS, "conversions", "revenue"),
        exclusive_df.select(*LEVEL_KEYS, F.col("converters").alias("exclusive_converters")),
        days_df.select(*LEVEL_KEYS, "avg_days"),
        cost_df.select(
            *LEVEL_KEYS,
            F.col("clicks").alias("cost_clicks"),
            F.col("impressions").alias("cost_impressions"),
            F.col("media_cost").cast("double").alias("media_cost"),
            F.col("revenue").cast("double").alias("cost_revenue"),
        ),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    merged = stacked.groupBy(*LEVEL_KEYS).agg(
        *[F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in SCORECARD_MEASURES]
    )
    if revenue_from_costs:
        merged = merged.withColumn("revenue", F.col("cost_revenue"))
    return merged.select(
        *LEVEL_KEYS,
        F.substring("level", 1, 1).alias("top"),
        F.substring("level", -1, 1).alias("ch_sub_flag"),
        *[m for m, _ in SCORECARD_MEASURES],
    )


def daily_performance(
    credited: DataFrame, cube: DataFrame, prepared_costs: DataFrame, revenue_from_costs: bool = False
) -> DataFrame:
    """Per day at grains ``c`` (channel) and ``s`` (sub-channel): weight, revenue, volumes, cost.

    Credit falls on the conversion date, volumes on the touch date and cost
    on the cost date.  weight and volumes are 0 where their source lacks the
    key; revenue and media cost stay null there.  Revenue is the credited
    revenue, or the cost file's on request.
    """
    credit = credited.select(
        F.col("conv_date").alias("date"),
        "channel",
        "sub_channel",
        F.col("weight").alias("_w"),
        F.col("revenue").cast("double").alias("_r"),
    )
    vol = cube.select("date", "channel", "sub_channel", F.col("clicks").alias("_c"), F.col("impressions").alias("_i"))
    cost = prepared_costs.select(
        "date",
        "channel",
        "sub_channel",
        F.col("media_cost").cast("double").alias("_m"),
        F.col("revenue").cast("double").alias("_r"),
    )
    if revenue_from_costs:
        credit = credit.drop("_r")
    else:
        cost = cost.drop("_r")
    stacked = credit.unionByName(vol, allowMissingColumns=True).unionByName(cost, allowMissingColumns=True)
    grouped = stacked.groupingSets(
        [["date", "channel"], ["date", "channel", "sub_channel"]], "date", "channel", "sub_channel"
    ).agg(
        F.grouping_id().alias("_gid"),
        F.coalesce(F.sum("_w"), F.lit(0.0)).cast("double").alias("weight"),
        F.sum("_r").cast("double").alias("revenue"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("_i"), F.lit(0)).cast("bigint").alias("impressions"),
        F.sum("_m").cast("double").alias("media_cost"),
    )
    return grouped.select(
        F.when(F.col("_gid") == 0, F.lit("s")).otherwise(F.lit("c")).alias("grain"),
        "date",
        "channel",
        "sub_channel",
        "weight",
        "revenue",
        "clicks",
        "impressions",
        "media_cost",
    )


def daypart_activity(journeys: DataFrame, profile: DataFrame, device: str = "os") -> DataFrame:
    """Volumes (from touches) and conversions (from converter profiles) by device, weekday and hour."""
    device_col = {"os": "os_id", "browser": "browser_id"}[device]
    vol = (
        journeys.select(
            F.col(device_col).alias("device_id"),
            weekday("event_time").alias("weekday"),
            F.hour("event_time").alias("hour"),
            "kind",
        )
        .groupBy("device_id", "weekday", "hour")
        .agg(
            F.count_if(_is(IMPRESSION)).cast("bigint").alias("impressions"),
            F.count_if(_is(CLICK)).cast("bigint").alias("clicks"),
        )
        .select(F.lit("volume").alias("row_type"), "*", F.lit(0).cast("bigint").alias("conversions"))
    )
    conv = (
        profile.select(
            F.col(device_col).alias("device_id"),
            F.col("conv_weekday").alias("weekday"),
            F.col("conv_hour").alias("hour"),
        )
        .groupBy("device_id", "weekday", "hour")
        .agg(F.count("*").cast("bigint").alias("conversions"))
        .select(
            F.lit("conversion").alias("row_type"),
            "device_id",
            "weekday",
            "hour",
            F.lit(0).cast("bigint").alias("impressions"),
            F.lit(0).cast("bigint").alias("clicks"),
            "conversions",
        )
    )
    return vol.unionByName(conv).select(
        "row_type",
        "device_id",
        F.col("weekday").cast("int").alias("weekday"),
        F.col("hour").cast("int").alias("hour"),
        daypart("hour").alias("daypart"),
        "impressions",
        "clicks",
        "conversions",
    )


def _dimension_distribution(journeys: DataFrame, id_col: str, lookup: DataFrame, name_col: str) -> DataFrame:
    users = journeys.select(id_col, "channel", "sub_channel", "user_id", "converted").distinct()
    counts = users.groupBy(id_col, "channel", "sub_channel").agg(
        F.count("*").cast("bigint").alias("users"), F.count_if(F.col("converted")).cast("bigint").alias("converters")
    )
    names = broadcast_bounded(lookup.select(id_col, name_col).dropDuplicates([id_col]))
    return counts.join(names, id_col, "left").select(id_col, name_col, "channel", "sub_channel", "users", "converters")


def os_distribution(journeys: DataFrame, os_lookup: DataFrame) -> DataFrame:
    """Distinct users and converters per OS and sub-channel, with the OS name."""
    return _dimension_distribution(journeys, "os_id", os_lookup, "os")


def city_distribution(journeys: DataFrame, city_lookup: DataFrame) -> DataFrame:
    """Distinct users and converters per city and sub-channel, with the city name."""
    return _dimension_distribution(journeys, "city_id", city_lookup, "city")


def multi_device_distribution(journeys: DataFrame, dim: str = "os") -> DataFrame:
    """Users and converter touches per sub-channel by the user's number of distinct OSs (or cities)."""
    id_col = {"os": "os_id", "city": "city_id"}[dim]
    n_values = (
        journeys.select("user_id", id_col)
        .distinct()
        .groupBy("user_id")
        .agg(F.count(id_col).cast("int").alias("n_values"))
    )
    per_label = journeys.groupBy("user_id", "channel", "sub_channel").agg(
        F.count_if(F.col("converted")).alias("_conv_rows")
    )
    return (
        per_label.join(n_values, "user_id", "inner")
        .groupBy("n_values", "channel", "sub_channel")
        .agg(F.count("*").cast("bigint").alias("users"), F.sum("_conv_rows").cast("bigint").alias("conv"))
    )


def cost_template(cube: DataFrame) -> DataFrame:
    """Daily clicks and impressions per sub-channel with zero cost and revenue, dates as ``dd/MM/yyyy``."""
    zero = F.lit(0).cast("decimal(18,4)")
    return (
        cube.groupBy("date", "channel", "sub_channel")
        .agg(F.sum("impressions").cast("bigint").alias("impressions"), F.sum("clicks").cast("bigint").alias("clicks"))
        .select(
            F.date_format("date", "dd/MM/yyyy").alias("date"),
            "channel",
            "sub_channel",
            "impressions",
            "clicks",
            zero.alias("media_cost"),
            zero.alias("revenue"),
        )
    )


# -- delivery and media cost ------------------------------------------------------

SKIPPED_COST_METHODS = ("Flat", "Free")


def _delivery_groups(delivery: DataFrame) -> DataFrame:
    billable = delivery.filter(
        F.col("cost_method").isNotNull()
        & ~F.col("cost_method").isin(*SKIPPED_COST_METHODS)
        & F.col("planned_spend").isNotNull()
    )
    return billable.groupBy("date", "placement_id", "campaign_id", "cost_method", "rate").agg(
        F.sum("conversions").alias("_conversions"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("reconciled_spend").cast("decimal(28,4)").alias("reconciled"),
    )


def _delivered() -> Column:
    """Spend implied by the method; the rate is a group key, so rate x sum equals the sum of products."""
    method, rate = F.col("cost_method"), F.col("rate").cast("decimal(38,4)")
    spend = (
        F.when(method == "CPA", rate * F.col("_conversions").cast("decimal(20,0)"))
        .when(method == "CPC", rate * F.col("clicks").cast("decimal(20,0)"))
        .when(method == "CPM", rate * F.col("impressions").cast("decimal(20,0)") / F.lit(1000))
        .otherwise(F.col("reconciled"))
    )
    return spend.cast("decimal(38,4)")


def delivered_spend(delivery: DataFrame, with_volumes: bool = False) -> DataFrame:
    """Spend implied by each placement's billing method and rate, per day."""
    g = _delivery_groups(delivery).withColumn("delivered", _delivered())
    cols = ["date", "placement_id", "campaign_id", "cost_method", "rate", "delivered", "reconciled"]
    if with_volumes:
        cols += ["impressions", "clicks"]
    return g.select(*cols)


def media_cost(spend: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Daily media cost per channel and sub-channel: reconciled spend, or delivered when that is 0.

    Inner join to the distinct cleaned hierarchy on (campaign, placement); a
    key with several label pairs counts under each.
    """
    labels = broadcast_bounded(
        clean_placement_hierarchy(hierarchy).select("campaign_id", "placement_id", "channel", "sub_channel").distinct()
    )
    cost = F.when(F.col("reconciled") != 0, F.col("reconciled")).otherwise(F.col("delivered"))
    return (
        spend.withColumn("_cost", cost)
        .join(labels, ["campaign_id", "placement_id"], "inner")
        .groupBy("date", "channel", "sub_channel")
        .agg(
            F.sum("impressions").cast("bigint").alias("impressions"),
            F.sum("clicks").cast("bigint").alias("clicks"),
            F.sum("_cost").cast("decimal(38,4)").alias("media_cost"),
        )
    )


def as_cost_file(media: DataFrame) -> DataFrame:
    """Media cost in the analyst cost-file layout (``dd/MM/yyyy`` dates, no revenue)."""
    return media.select(
        F.date_format("date", "dd/MM/yyyy").alias("date"),
        "channel",
        "sub_channel",
        "impressions",
        "clicks",
        F.col("media_cost").cast("decimal(18,4)").alias("media_cost"),
    )
