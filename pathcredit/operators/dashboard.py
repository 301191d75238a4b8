"""Dashboard datasets derived from a finished attribution run.

These are tables only.  Dense grids (weekday x hour, label x position,
label x lag bucket) are generated from bounded lists - seven weekdays, 24
hours, the label vocabulary - and left-joined to the sparse counts, so no
cross join of data is planned.  Frequency reports aggregate per (user, label)
first and then per label, both with map-side combines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.columns import iso_week_key, month_key, seconds_between, weekday
from pathcredit.functions.joins import broadcast_bounded
from pathcredit.functions.ranking import exact_quantiles, label_grid, label_list

WEEKDAYS = list(range(7))
HOURS = list(range(24))
LOOK_HOURS = 168
LOOK_BUCKET_HOURS = 4
LOOK_BUCKETS = list(range(LOOK_HOURS // LOOK_BUCKET_HOURS))
RESPONSE_COLUMNS = ("frequency", "users", "converters", "rate", "cum_users", "cum_converters", "cum_rate")
QUARTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
QUARTILE_NAMES = ("q0", "q25", "q50", "q75", "q100")


def _running(partition: str, order: str) -> Window:
    return Window.partitionBy(partition).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den).cast("double")


def daily_totals(daily: DataFrame) -> DataFrame:
    """All-channel weight, volumes, cost and revenue per day (grain ``c`` rows)."""
    return (
        daily.filter(F.col("grain") == "c")
        .groupBy("date")
        .agg(
            F.coalesce(F.sum("weight"), F.lit(0.0)).cast("double").alias("weight"),
            F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
            F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
            F.sum("media_cost").cast("double").alias("media_cost"),
            F.sum("revenue").cast("double").alias("revenue"),
        )
    )


def weekday_hour_heatmap(cube: DataFrame) -> DataFrame:
    """Channels with impressions x converter flag x weekday x hour, volumes summed, 0 where none."""
    sums = cube.groupBy("channel", "conv_flag", "weekday", "hour").agg(
        F.sum("impressions").alias("_i"), F.sum("clicks").alias("_c")
    )
    with_imps = cube.groupBy("channel").agg(F.sum("impressions").alias("_t")).filter(F.col("_t") > 0)
    grid = label_grid(
        cube.sparkSession,
        [
            ("channel", label_list(with_imps, "channel"), "string"),
            ("conv_flag", ["C", "NC"], "string"),
            ("weekday", WEEKDAYS, "int"),
            ("hour", HOURS, "int"),
        ],
    )
    keys = [grid.channel.eqNullSafe(sums.channel)] + [grid[c] == sums[c] for c in ("conv_flag", "weekday", "hour")]
    return grid.join(sums, keys, "left").select(
        grid.channel,
        grid.conv_flag,
        grid.weekday,
        grid.hour,
        F.coalesce(sums._i, F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(sums._c, F.lit(0)).cast("bigint").alias("clicks"),
    )


def conversion_hour_matrix(profile: DataFrame) -> DataFrame:
    """Converters by weekday and hour of conversion on the full 7 x 24 grid."""
    counts = profile.groupBy(F.col("conv_weekday").alias("weekday"), F.col("conv_hour").alias("hour")).agg(
        F.count("*").alias("_n")
    )
    grid = label_grid(profile.sparkSession, [("weekday", WEEKDAYS, "int"), ("hour", HOURS, "int")])
    return grid.join(counts, ["weekday", "hour"], "left").select(
        "weekday", "hour", F.coalesce("_n", F.lit(0)).cast("bigint").alias("conversions")
    )


def cumulative_path_curve(lengths: DataFrame) -> DataFrame:
    """Rate and running users, conversions and rate by path length, per channel and ``ALL``."""
    run = _running("channel", "length")
    return (
        lengths.select(
            "channel",
            "length",
            "scaled_users",
            "conversions",
            _ratio(F.col("conversions"), F.col("scaled_users")).alias("rate"),
        )
        .withColumn("cum_users", F.sum("scaled_users").over(run).cast("bigint"))
        .withColumn("cum_conversions", F.sum("conversions").over(run).cast("bigint"))
        .withColumn("cum_rate", _ratio(F.col("cum_conversions"), F.col("cum_users")))
    )


def attribution_gain(scorecard: DataFrame) -> DataFrame:
    """Attributed over last-click conversions minus one, per sub-channel (level ``1_s``)."""
    return scorecard.filter(F.col("level") == "1_s").select(
        "channel",
        "sub_channel",
        "conversions",
        "lc_conversions",
        (_ratio(F.col("conversions"), F.col("lc_conversions").cast("double")) - F.lit(1.0)).alias("gain"),
    )


def _response(g: DataFrame) -> DataFrame:
    """Adds rate and running totals to ``label, frequency, users, converters``."""
    run = _running("label", "frequency")
    return (
        g.withColumn("rate", _ratio(F.col("converters"), F.col("users")))
        .withColumn("cum_users", F.sum("users").over(run).cast("bigint"))
        .withColumn("cum_converters", F.sum("converters").over(run).cast("bigint"))
        .withColumn("cum_rate", _ratio(F.col("cum_converters"), F.col("cum_users")))
        .select("label", *RESPONSE_COLUMNS)
    )


def frequency_response(sample: DataFrame, by: str = "channel") -> DataFrame:
    """Users and converters by the number of a user's touches within a label, with running totals."""
    per = sample.groupBy("user_id", F.col(by).alias("label")).agg(
        F.count("*").cast("bigint").alias("frequency"), F.max("converted").alias("_conv")
    )
    g = per.groupBy("label", "frequency").agg(
        F.count("*").cast("bigint").alias("users"), F.count_if(F.col("_conv")).cast("bigint").alias("converters")
    )
    return _response(g)


def _period(period: str) -> Column:
    if period == "day":
        return F.to_date("event_time").cast("string")
    if period == "week":
        return iso_week_key("event_time")
    if period == "month":
        return month_key("event_time")
    raise ValueError("period must be 'day', 'week' or 'month'")


def frequency_response_by_period(sample: DataFrame, by: str = "channel", period: str = "day") -> DataFrame:
    """Frequency response per touch period; converters counted once at their peak period count.

    By channel, the denominators count (user, period) pairs at each count; by
    sub-channel, each user once at their peak count.
    """
    counts = sample.groupBy("user_id", F.col(by).alias("label"), _period(period).alias("_p")).agg(
        F.count("*").cast("bigint").alias("_n"), F.max("converted").alias("_conv")
    )
    peaks = counts.groupBy("user_id", "label").agg(F.max("_n").alias("frequency"), F.max("_conv").alias("_conv"))
    if by == "channel":
        users = counts.groupBy("label", F.col("_n").alias("frequency")).agg(F.count("*").cast("bigint").alias("users"))
    else:
        users = peaks.groupBy("label", "frequency").agg(F.count("*").cast("bigint").alias("users"))
    conv = peaks.filter("_conv").groupBy("label", "frequency").agg(F.count("*").cast("bigint").alias("converters"))
    # Union and aggregate rather than a join, so a null label keeps its converters.
    g = (
        users.unionByName(conv, allowMissingColumns=True)
        .groupBy("label", "frequency")
        .agg(F.sum("users").cast("bigint").alias("users"), F.coalesce(F.sum("converters"), F.lit(0)).cast("bigint").alias("converters"))
        .filter(F.col("users").isNotNull())
    )
    return _response(g)


def frequency_cost(response: DataFrame, scorecard: DataFrame, by: str = "channel") -> DataFrame:
    """Cost per interaction of each label over the whole study, and the cost of each frequency row.

    ``by`` is ``'channel'`` or ``'sub_channel'``, as in ``response``.
    """
    cpi = (
        scorecard.filter(F.col("level") == F.lit("1_c" if by == "channel" else "1_s"))
        .groupBy(F.col(by).alias("_label"))
        .agg(_ratio(F.sum("media_cost"), F.sum(F.col("impressions") + F.col("clicks")).cast("double")).alias("cpi"))
    )
    # One row per label of the scorecard: bounded by the hierarchy's labels.
    return response.join(F.broadcast(cpi), response.label.eqNullSafe(cpi._label), "left").select(
        "label", "frequency", "users", "cpi", (F.col("users") * F.col("frequency") * F.col("cpi")).alias("cost")
    )


SPANS = ("all", "day", "week", "month")


def frequency_responses(sample: DataFrame) -> DataFrame:
    """The frequency response of both grains over the whole study and per day, week and month.

    Touches collapse to one row per user, label and day, and only those rows are expanded to the grains
    and spans, so all eight datasets take one pass.  A user's rows, which the labels and days of the study bound,
    meet in one place first, so the expanded rows are counted where they are.  Rows and running totals are those of
    :func:`frequency_response` and :func:`frequency_response_by_period`.
    """
    days = sample.groupBy("user_id", "channel", "sub_channel", F.to_date("event_time").alias("_day")).agg(
        F.count("*").alias("_n"), F.max("converted").alias("_conv")
    ).repartition("user_id")
    periods = {
        "all": F.lit(""), "day": F.col("_day").cast("string"), "week": iso_week_key("_day"), "month": month_key("_day")
    }
    views = [
        F.struct(F.lit(grain).alias("grain"), F.lit(span).alias("span"), F.col(grain).alias("label"), periods[span].alias("_p"))
        for grain in ("channel", "sub_channel")
        for span in SPANS
    ]
    key = ["grain", "span", "label"]
    counts = (
        days.select("user_id", "_n", "_conv", F.explode(F.array(*views)).alias("_v"))
        .select("user_id", "_n", "_conv", "_v.*")
        .groupBy("user_id", *key, "_p")
        .agg(F.sum("_n").alias("frequency"), F.max("_conv").alias("_conv"))
    )
    peaks = counts.groupBy("user_id", *key).agg(F.max("frequency").alias("frequency"), F.max("_conv").alias("_conv"))
    # By channel every period of a user counts, by sub-channel the user once; converters count once in both.
    by_period = counts.filter("grain = 'channel'").select(*key, "frequency", F.lit(1).alias("users"), F.lit(0).alias("converters"))
    by_user = peaks.select(*key, "frequency", F.when(F.col("grain") == "sub_channel", 1).otherwise(0).alias("users"), F.col("_conv").cast("int").alias("converters"))
    g = by_period.unionByName(by_user).groupBy(*key, "frequency").agg(
        F.sum("users").cast("bigint").alias("users"), F.sum("converters").cast("bigint").alias("converters")
    )
    return _response(g.withColumn("label", F.struct(*key))).select("label.*", *RESPONSE_COLUMNS)


def frequency_datasets(sample: DataFrame, volumes: DataFrame, costs: DataFrame) -> DataFrame:
    """:func:`frequency_responses` with the cost per interaction of each label and the cost of each row.

    ``volumes`` and ``costs`` are the six-level event volumes and cost totals.
    """
    response = frequency_responses(sample)
    spent = _by_label(volumes, F.sum(F.col("clicks") + F.col("impressions")).alias("_touches")).unionByName(
        _by_label(costs, F.sum("media_cost").cast("double").alias("_cost")), allowMissingColumns=True
    )
    cost = F.coalesce(F.max("_cost"), F.lit(0.0))
    cpi = spent.groupBy("_grain", "_label").agg(_ratio(cost, F.max("_touches").cast("double")).alias("cpi"))
    same = (F.col("grain") == F.col("_grain")) & F.col("label").eqNullSafe(F.col("_label"))
    return response.join(broadcast_bounded(cpi), same, "left").select(
        "grain", "span", "label", *RESPONSE_COLUMNS, "cpi", (F.col("users") * F.col("frequency") * F.col("cpi")).alias("cost")
    )


def _by_label(levels: DataFrame, total: Column) -> DataFrame:
    """A measure of the whole study per grain and label, from a six-level table."""
    grain = F.when(F.col("level") == "1_c", F.lit("channel")).when(F.col("level") == "1_s", F.lit("sub_channel"))
    label = F.when(F.col("level") == "1_c", F.col("channel")).otherwise(F.col("sub_channel"))
    return levels.filter(grain.isNotNull()).groupBy(grain.alias("_grain"), label.alias("_label")).agg(total)


def funnel_position(sample: DataFrame, by: str = "channel") -> DataFrame:
    """First, middle and last touch counts per label, each indexed to their mean (= 100).

    A user's first and last touches are the min and max of the touch order,
    aggregates with a map-side combine, so no per-user window is needed.
    """
    from pathcredit.operators.paths import ORDER, path_rows

    rows = path_rows(sample, by)
    key = F.struct(*[F.col(c) for c in ORDER], F.col("label"))
    ends = rows.groupBy("user_id").agg(F.min(key).alias("_f"), F.max(key).alias("_l"), F.count("*").alias("_n"))
    # One union and one aggregate: null labels group together, with no join.
    firsts = ends.filter(F.col("_n") > 1).select(F.col("_f.label").alias("label"), F.lit(1).alias("_first"))
    lasts = ends.select(F.col("_l.label").alias("label"), F.lit(1).alias("_last"))
    every = rows.select("label", F.lit(1).alias("_row"))
    t = (
        every.unionByName(firsts, allowMissingColumns=True)
        .unionByName(lasts, allowMissingColumns=True)
        .groupBy("label")
        .agg(
            F.coalesce(F.sum("_row"), F.lit(0)).alias("total"),
            F.coalesce(F.sum("_first"), F.lit(0)).alias("_first"),
            F.coalesce(F.sum("_last"), F.lit(0)).alias("_last"),
        )
        .withColumn("_mid", F.col("total") - F.col("_first") - F.col("_last"))
    )
    mean = F.col("total").cast("double") / F.lit(3.0)
    return t.select(
        "label",
        (F.col("_first") / mean * 100).alias("first_index"),
        (F.col("_mid") / mean * 100).alias("mid_index"),
        (F.col("_last") / mean * 100).alias("last_index"),
        F.col("total").cast("bigint").alias("total"),
    )


def average_frequency(sample: DataFrame, scorecard: DataFrame) -> DataFrame:
    """Mean touches per reached user per channel (``1_c``) and sub-channel (``1_s``), with scorecard totals."""
    per_ch = sample.groupBy("user_id", "channel").agg(F.count("*").alias("_n"))
    per_sub = sample.groupBy("user_id", "channel", "sub_channel").agg(F.count("*").alias("_n"))
    ch = per_ch.groupBy("channel").agg(F.avg("_n").alias("avg_frequency")).select(
        F.lit("1_c").alias("level"), "channel", F.lit(None).cast("string").alias("sub_channel"), "avg_frequency"
    )
    sub = per_sub.groupBy("channel", "sub_channel").agg(F.avg("_n").alias("avg_frequency")).select(
        F.lit("1_s").alias("level"), "channel", "sub_channel", "avg_frequency"
    )
    freq = ch.unionByName(sub)
    sc = scorecard.filter(F.col("level").isin("1_c", "1_s")).select(
        F.col("level").alias("_lv"),
        F.col("channel").alias("_ch"),
        F.col("sub_channel").alias("_sub"),
        "users",
        "clicks",
        "impressions",
        "conversions",
    )
    cond = [
        freq.level == sc._lv,
        freq.channel.eqNullSafe(sc._ch),
        freq.sub_channel.eqNullSafe(sc._sub),
    ]
    return freq.join(sc, cond, "left").select(
        "level", "channel", "sub_channel", F.col("avg_frequency").cast("double"), "users", "clicks", "impressions", "conversions"
    )


def _touch_days(journeys: DataFrame, by: str) -> DataFrame:
    return journeys.filter("converted").select(
        F.col(by).alias("label"), (seconds_between("conv_time", "event_time") / F.lit(86400.0)).alias("days")
    )


def time_to_convert_quantiles(journeys: DataFrame, by: str = "channel") -> DataFrame:
    """Exact min, quartiles and max of days from each converter touch to its conversion, per label.

    Order statistics are located through one-minute buckets (see
    :func:`pathcredit.functions.ranking.exact_quantiles`).
    """
    days = _touch_days(journeys, by)
    q = exact_quantiles(days, "label", "days", QUARTILES, width=1.0 / 1440, names=QUARTILE_NAMES)
    return q.select("label", *QUARTILE_NAMES, F.col("n").alias("touches"))


def approx_time_to_convert_quantiles(journeys: DataFrame, by: str = "channel", accuracy: int = 10000) -> DataFrame:
    """Quartiles by Greenwald-Khanna sketches (rank error about n / accuracy); min, max and count exact."""
    days = _touch_days(journeys, by)
    approx = F.percentile_approx("days", [0.25, 0.5, 0.75], accuracy)
    return (
        days.groupBy("label")
        .agg(F.min("days").alias("q0"), approx.alias("_q"), F.max("days").alias("q100"), F.count("*").alias("touches"))
        .select(
            "label",
            F.col("q0").cast("double"),
            F.col("_q")[0].cast("double").alias("q25"),
            F.col("_q")[1].cast("double").alias("q50"),
            F.col("_q")[2].cast("double").alias("q75"),
            F.col("q100").cast("double"),
            F.col("touches").cast("bigint"),
        )
    )


def _look_rows(journeys: DataFrame) -> DataFrame:
    hours = seconds_between("conv_time", "event_time") / F.lit(3600.0)
    return (
        journeys.filter("converted")
        .select(
            "channel",
            weekday("conv_time").alias("conv_weekday"),
            F.hour("conv_time").alias("conv_hour"),
            weekday("event_time").alias("touch_weekday"),
            F.hour("event_time").alias("touch_hour"),
            hours.alias("_lag"),
        )
    )


def _profile(journeys: DataFrame, wd: str, hr: str, keys: DataFrame) -> DataFrame:
    rows = _look_rows(journeys)
    channels = label_list(rows, "channel")
    inside = rows.filter((F.col("_lag") >= 0) & (F.col("_lag") < F.lit(float(LOOK_HOURS))))
    counts = inside.groupBy(wd, hr, "channel", F.floor(F.col("_lag") / LOOK_BUCKET_HOURS).cast("int").alias("bucket")).agg(
        F.count("*").alias("_t")
    )
    grid = keys.select(
        F.col(wd).cast("int").alias(wd),
        F.col(hr).cast("int").alias(hr),
        F.explode(F.array(*[F.lit(c) for c in channels]) if channels else F.array().cast("array<string>")).alias("channel"),
    ).select("*", F.explode(F.array(*[F.lit(b) for b in LOOK_BUCKETS])).alias("bucket"))
    cond = [grid[wd] == counts[wd], grid[hr] == counts[hr], grid.channel.eqNullSafe(counts.channel), grid.bucket == counts.bucket]
    dense = grid.join(counts, cond, "left").select(
        grid[wd], grid[hr], grid.channel, grid.bucket, F.coalesce(counts._t, F.lit(0)).cast("bigint").alias("touches")
    )
    # 42 bucket rows per key: the window is bounded by the bucket list.
    total = F.sum("touches").over(Window.partitionBy(wd, hr, "channel")).cast("bigint")
    return dense.withColumn("total", total)


def lookback_profile(journeys: DataFrame) -> DataFrame:
    """For each conversion weekday and hour: touches per channel in 4-hour buckets over the 7 days before."""
    keys = _look_rows(journeys).select("conv_weekday", "conv_hour").distinct()
    return _profile(journeys, "conv_weekday", "conv_hour", keys)


def lookahead_profile(journeys: DataFrame) -> DataFrame:
    """For each touch weekday and hour: converters' touches per channel by 4-hour buckets until conversion."""
    rows = _look_rows(journeys)
    keys = (
        rows.filter((F.col("_lag") >= 0) & (F.col("_lag") < F.lit(float(LOOK_HOURS))))
        .select("touch_weekday", "touch_hour")
        .distinct()
    )
    return _profile(journeys, "touch_weekday", "touch_hour", keys)


def sub_channel_overlap(sample: DataFrame) -> DataFrame:
    """Ordered pairs of distinct sub-channels sharing a user's path (a self-pair when alone).

    Users are first grouped by their set of sub-channels (bounded by the
    vocabulary); pairs are generated once per distinct set with its user and
    converter counts, never per user.
    """
    sets = (
        sample.select("user_id", "sub_channel", "converted")
        .distinct()
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_set(F.struct("sub_channel"))).alias("_s"), F.max("converted").alias("_conv"))
    )
    by_set = sets.groupBy("_s").agg(F.count("*").alias("_u"), F.count_if(F.col("_conv")).alias("_c"))
    pairs = (
        by_set.select("_s", "_u", "_c", F.explode("_s").alias("sub_channel_a"))
        .select("*", F.explode("_s").alias("sub_channel_b"))
        .filter((F.col("sub_channel_a") != F.col("sub_channel_b")) | (F.size("_s") == 1))  # structs, so a null label is a label
    )
    return (
        pairs.groupBy(F.col("sub_channel_a.sub_channel").alias("sub_channel_a"), F.col("sub_channel_b.sub_channel").alias("sub_channel_b"))
        .agg(F.sum("_u").cast("bigint").alias("users"), F.sum("_c").cast("bigint").alias("converters"))
        .withColumn("non_converters", F.col("users") - F.col("converters"))
    )
