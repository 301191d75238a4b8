"""Path analysis: ordered label sequences per user and reports over them.

Touch order everywhere is (event time, click before impression, touch id,
channel, sub-channel).

Finding where a user's label changes needs the previous touch in that order.
Most users have few touches, so a window per user orders them in one shuffle.
Such a window would sort a crawler's whole history in one task, so the touches
of busy users are cut into (user, minute) chunks: each chunk is ordered on its
own, and the last label of the previous non-empty chunk comes from a per-chunk
table whose windows hold one row per chunk.  Positions along the collapsed path
come the same way, from running counts of run starts per chunk, so steps of a
path are found without gathering the path.  Only the reports that return the
path itself gather it.

Reports that need only a user's length, first or last touch or set of labels
use aggregates instead of paths, so they never build an array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.columns import CLICK, IMPRESSION, kind_rank, month_key, seconds_between
from pathcredit.functions.ranking import global_row_number, label_grid, label_list
from pathcredit.operators.reports import first_touches

ORDER = ("event_time", "_kr", "touch_id", "channel", "sub_channel")
PAD = "_"
STEPS = 20
# Users with more touches than this have them ordered in chunks.
BUSY_TOUCHES = 10_000
# Right-closed bucket edges in hours for time to convert.
LAG_EDGES_HOURS = (0, 1, 2, 6, 12, 24, 48, 72, 168, 336, 504, 672, 10000)


def path_rows(sample: DataFrame, by: str = "sub_channel") -> DataFrame:
    """Rows with the order columns and ``label`` (the ``by`` column)."""
    if by not in ("channel", "sub_channel"):
        raise ValueError("by must be 'channel' or 'sub_channel'")
    return sample.select(
        "user_id",
        "converted",
        "event_time",
        kind_rank("kind").alias("_kr"),
        "touch_id",
        "channel",
        "sub_channel",
        "kind",
        F.col(by).alias("label"),
    )


def _order_key(*extra: str) -> Column:
    return F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in extra])


def split_busy_users(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of ordinary users, rows of users with more than ``BUSY_TOUCHES`` rows)."""
    busy = rows.groupBy("user_id").agg(F.count("*").alias("_n")).filter(F.col("_n") > BUSY_TOUCHES).select("user_id")
    busy = F.broadcast(busy)  # at most one user per BUSY_TOUCHES rows
    return rows.join(busy, "user_id", "left_anti"), rows.join(busy, "user_id", "left_semi")


def _starts_run() -> Column:
    return F.col("_opens") | ~F.col("label").eqNullSafe(F.col("_before"))


def _mark_whole_users(rows: DataFrame) -> DataFrame:
    """:func:`mark_run_starts` by one window per user."""
    in_user = Window.partitionBy("user_id").orderBy(*ORDER)
    return (
        rows.withColumn("_before", F.lag("label").over(in_user))
        .withColumn("_opens", F.row_number().over(in_user) == 1)
        .withColumn("_start", _starts_run())
    )


def _mark_in_chunks(rows: DataFrame) -> DataFrame:
    """:func:`mark_run_starts` by windows per (user, minute chunk), with the chunk as ``_chunk``.

    The previous chunk's last label comes from a per-chunk aggregate and a
    window over chunks, whose rows per user are bounded by the minutes of the
    study.
    """
    rows = rows.withColumn("_chunk", F.date_trunc("minute", F.col("event_time")))
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy(*ORDER)
    rows = rows.withColumn("_prev", F.lag("label").over(in_chunk)).withColumn(
        "_first", F.row_number().over(in_chunk) == 1
    )
    chunks = rows.groupBy("user_id", "_chunk").agg(F.max(_order_key("label")).alias("_last"))
    chunk_order = Window.partitionBy("user_id").orderBy("_chunk")
    chunks = chunks.select(
        "user_id", "_chunk", F.lag(F.col("_last.label")).over(chunk_order).alias("_prev_chunk_label"),
        (F.row_number().over(chunk_order) == 1).alias("_first_chunk"),
    )
    joined = rows.join(chunks, ["user_id", "_chunk"], "inner")
    joined = joined.withColumn("_opens", F.col("_first") & F.col("_first_chunk")).withColumn(
        "_before", F.when(F.col("_first"), F.col("_prev_chunk_label")).otherwise(F.col("_prev"))
    )
    return joined.withColumn("_start", _starts_run()).drop("_prev", "_first", "_prev_chunk_label", "_first_chunk")


def mark_run_starts(rows: DataFrame) -> DataFrame:
    """Adds ``_start``: the row's label differs from the previous row's label of the same user.

    The first row of a user always starts a run.  ``_before`` is the previous
    label and ``_opens`` marks a user's first row.
    """
    ordinary, busy = split_busy_users(rows)
    return _mark_whole_users(ordinary).unionByName(_mark_in_chunks(busy).drop("_chunk"))


def path_positions(sample: DataFrame, by: str = "sub_channel") -> DataFrame:
    """The collapsed path in long form: ``user_id, position, label, converted``, position 1 oldest.

    A run start's position is the number of run starts before it in the
    user's touch order plus one.  For busy users, run starts are counted per
    chunk, chunk offsets are running sums over the user's chunks (one row per
    chunk), and starts are numbered inside their chunk.  No user's path is
    gathered.
    """
    ordinary, busy = split_busy_users(path_rows(sample, by))
    in_user = Window.partitionBy("user_id").orderBy(*ORDER)
    numbered = _mark_whole_users(ordinary).filter("_start").withColumn("position", F.row_number().over(in_user))

    starts = _mark_in_chunks(busy).filter("_start")
    per_chunk = starts.groupBy("user_id", "_chunk").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    in_chunk = Window.partitionBy("user_id", "_chunk").orderBy(*ORDER)
    in_chunks = starts.join(offsets.select("user_id", "_chunk", "_off"), ["user_id", "_chunk"], "inner").withColumn(
        "position", (F.col("_off") + F.row_number().over(in_chunk)).cast("int")
    )
    columns = ["user_id", "position", "label", "converted"]
    return numbered.select(*columns).unionByName(in_chunks.select(*columns))


def _spell(positions: DataFrame) -> DataFrame:
    """``user_id, path``: each user's labels in the order of their positions."""
    steps = F.array_sort(F.collect_list(F.struct("position", "label")))
    return positions.groupBy("user_id").agg(steps.alias("_steps")).select(
        "user_id", F.transform("_steps", lambda s: s["label"]).alias("path")
    )


def collapsed_paths(sample: DataFrame, by: str = "sub_channel", positions: DataFrame | None = None) -> DataFrame:
    """One row per user: labels oldest first with consecutive repeats merged, raw length, last touch.

    ``positions`` may pass :func:`path_positions` computed already.
    """
    rows = path_rows(sample, by)
    paths = _spell(path_positions(sample, by) if positions is None else positions)
    stats = rows.groupBy("user_id").agg(
        F.count("*").cast("bigint").alias("length"),
        F.max(_order_key("label")).alias("_last"),
        F.max("converted").alias("converted"),
    )
    return stats.join(paths, "user_id", "inner").select(
        "user_id",
        "path",
        "length",
        F.col("_last.event_time").alias("last_time"),
        F.col("_last.label").alias("last_label"),
        "converted",
    )


def full_paths(sample: DataFrame, by: str = "sub_channel") -> DataFrame:
    """One row per user: every label, newest first, nothing merged."""
    rows = path_rows(sample, by)
    return rows.groupBy("user_id").agg(
        F.reverse(F.array_sort(F.collect_list(_order_key("label")))).alias("_p"),
        F.max("converted").alias("converted"),
    ).select(
        "user_id",
        F.transform("_p", lambda s: s["label"]).alias("path"),
        F.size("_p").cast("bigint").alias("length"),
        "converted",
    )


def scaled(users: Column, converters: Column, population: int, sampled: int, sampled_converters: int) -> Column:
    """Users scaled back to the population: non-converters up-weighted, converters kept."""
    if sampled == sampled_converters:
        return users.cast("bigint")
    # Whole numbers are multiplied first, so that exact halves stay exact.
    scaled_up = (users - converters) * F.lit(population - sampled_converters) / F.lit(sampled - sampled_converters)
    return F.bround(scaled_up + converters, 0).cast("bigint")


def _path_fingerprint() -> Column:
    """The same for all users with one collapsed path: 128 bits over (position, label) rows in any order."""
    step = ("position", F.col("label").isNull(), "label")
    return F.struct(*[F.bit_xor(F.xxhash64(F.lit(seed), *step)).alias(f"h{seed}") for seed in (1, 2)])


def path_performance(
    sample: DataFrame, positions: DataFrame, population: int, sampled: int, sampled_converters: int
) -> DataFrame:
    """Per collapsed path: users, conversions, scaled users, rate, mean length and rank.

    ``positions`` is :func:`path_positions` of the sample.  Users are grouped by a fingerprint
    that Spark combines row by row, and only one user of each distinct path has the path gathered.
    """
    lengths = sample.groupBy("user_id").agg(F.count("*").alias("length"))
    users = positions.groupBy("user_id").agg(_path_fingerprint().alias("_path"), F.max("converted").alias("converted"))
    g = users.join(lengths, "user_id").groupBy("_path").agg(
        F.count("*").cast("bigint").alias("users"),
        F.count_if(F.col("converted")).cast("bigint").alias("conversions"),
        F.avg("length").cast("double").alias("mean_length"),
        F.min("user_id").alias("user_id"),
    )
    spelled = _spell(positions.join(g.select("user_id"), "user_id", "left_semi"))
    g = g.join(spelled, "user_id").drop("user_id", "_path")
    g = g.withColumn("scaled_users", scaled(F.col("users"), F.col("conversions"), population, sampled, sampled_converters))
    g = g.withColumn(
        "rate", F.when(F.col("scaled_users") != 0, F.col("conversions") / F.col("scaled_users")).cast("double")
    )
    ranked = global_row_number(g, [F.col("users").desc(), F.col("conversions").desc(), F.col("path").asc()])
    return ranked.select("path", "users", "conversions", "scaled_users", "rate", "mean_length", "rank")


def path_steps(positions: DataFrame, steps: int = STEPS) -> DataFrame:
    """The first ``steps`` labels of each collapsed path as columns, padded with ``'_'``.

    Built from :func:`path_positions`: only positions up to ``steps`` are
    kept, so each user contributes at most ``steps`` rows to the pivot.
    """
    first = positions.filter(F.col("position") <= steps)
    wide = first.groupBy("user_id").agg(
        F.max("converted").alias("converted"),
        *[F.max(F.when(F.col("position") == k, F.struct(F.col("label").alias("v")))).alias(f"_s{k}") for k in range(1, steps + 1)],
    )
    return wide.select(
        "user_id",
        "converted",
        *[F.when(F.col(f"_s{k}").isNull(), F.lit(PAD)).otherwise(F.col(f"_s{k}.v")).alias(f"step_{k}") for k in range(1, steps + 1)],
    )


def _user_lengths(sample: DataFrame) -> DataFrame:
    return sample.groupBy("user_id").agg(
        F.count("*").cast("bigint").alias("length"),
        F.max("converted").alias("converted"),
        F.max(F.struct("event_time", kind_rank("kind").alias("_kr"), "touch_id")).alias("_last"),
    )


def path_length_report(
    sample: DataFrame, population: int, sampled: int, sampled_converters: int, by: str = "channel"
) -> DataFrame:
    """Users and converters by raw path length, for every user (``ALL``) and per label in the path.

    Built from per-user lengths and distinct (user, label) rows, so no path
    array is needed.
    """
    users = _user_lengths(sample).select("user_id", "length", "converted")
    labels = sample.select("user_id", F.col(by).alias("channel")).distinct()
    per_label = labels.join(users, "user_id", "inner")
    everyone = users.withColumn("channel", F.lit("ALL"))
    both = per_label.unionByName(everyone)
    g = both.groupBy("channel", "length").agg(
        F.count("*").cast("bigint").alias("users"), F.count_if(F.col("converted")).cast("bigint").alias("conversions")
    )
    return g.withColumn(
        "scaled_users", scaled(F.col("users"), F.col("conversions"), population, sampled, sampled_converters)
    )


def path_length_by_month(sample: DataFrame, population: int, sampled: int, sampled_converters: int) -> DataFrame:
    """As :func:`path_length_report` per sub-channel and month of the user's last touch."""
    users = _user_lengths(sample).select(
        "user_id", "length", "converted", month_key(F.col("_last.event_time")).alias("month")
    )
    labels = sample.select("user_id", "sub_channel").distinct()
    both = labels.join(users, "user_id", "inner").unionByName(users.withColumn("sub_channel", F.lit("ALL")))
    g = both.groupBy("month", "sub_channel", "length").agg(
        F.count("*").cast("bigint").alias("users"), F.count_if(F.col("converted")).cast("bigint").alias("conversions")
    )
    return g.withColumn(
        "scaled_users", scaled(F.col("users"), F.col("conversions"), population, sampled, sampled_converters)
    )


def reallocation_matrix(credited: DataFrame, last_click: DataFrame, by: str = "sub_channel") -> DataFrame:
    """Credit by touch label against the conversion's recorded last-click label, zero-filled."""
    lc = last_click.select("user_id", F.col(by).alias("last_click_label"))
    sums = (
        credited.select("user_id", F.col(by).alias("touch_label"), "weight")
        .join(lc, "user_id", "inner")
        .groupBy("touch_label", "last_click_label")
        .agg(F.sum("weight").alias("_w"))
    )
    grid = label_grid(
        credited.sparkSession,
        [
            ("touch_label", label_list(credited, by), "string"),
            ("last_click_label", label_list(last_click, by), "string"),
        ],
    )
    return grid.join(sums, [grid.touch_label.eqNullSafe(sums.touch_label), grid.last_click_label.eqNullSafe(sums.last_click_label)], "left").select(
        grid.touch_label, grid.last_click_label, F.coalesce(sums._w, F.lit(0.0)).cast("double").alias("weight")
    )


def first_touch_lags(journeys: DataFrame, by: str = "sub_channel") -> DataFrame:
    """Mean minutes from first impression to first click, and from each to conversion.

    Converters with both kinds only; first of a kind is the earliest touch,
    ties to the lower id, then the smaller label.
    """
    key = F.struct("event_time", "touch_id", F.col(by).alias("label"))
    per = (
        journeys.filter("converted")
        .groupBy("user_id")
        .agg(
            F.min(F.when(F.col("kind") == IMPRESSION, key)).alias("_i"),
            F.min(F.when(F.col("kind") == CLICK, key)).alias("_c"),
            F.first("conv_time").alias("conv_time"),
        )
        .filter(F.col("_i").isNotNull() & F.col("_c").isNotNull())
    )

    def minutes(later: Column, earlier: Column) -> Column:
        return seconds_between(later, earlier) / F.lit(60.0)

    return (
        per.select(
            F.col("_i.label").alias("imp_label"),
            F.col("_c.label").alias("click_label"),
            minutes(F.col("_c.event_time"), F.col("_i.event_time")).alias("_ic"),
            minutes(F.col("conv_time"), F.col("_c.event_time")).alias("_cc"),
            minutes(F.col("conv_time"), F.col("_i.event_time")).alias("_iv"),
        )
        .groupBy("imp_label", "click_label")
        .agg(
            F.avg("_ic").alias("imp_to_click"),
            F.avg("_cc").alias("click_to_conv"),
            F.avg("_iv").alias("imp_to_conv"),
            F.count("*").cast("bigint").alias("converters"),
        )
    )


def position_frequency(journeys: DataFrame, n: int = 10) -> DataFrame:
    """Sub-channel counts at the last ``n`` positions before conversion (1 = latest), zero-filled.

    ``row_number() <= n`` is planned with a group limit before the shuffle,
    so each map task sends at most ``n`` rows per converter.
    """
    rows = path_rows(journeys.filter("converted"), "sub_channel")
    newest_first = Window.partitionBy("user_id").orderBy(*[F.col(c).desc() for c in ORDER])
    last_n = rows.withColumn("position", F.row_number().over(newest_first)).filter(F.col("position") <= n)
    counts = last_n.groupBy("position", "sub_channel").agg(F.count("*").alias("_t"))
    grid = label_grid(
        journeys.sparkSession,
        [("position", list(range(1, n + 1)), "int"), ("sub_channel", label_list(rows, "sub_channel"), "string")],
    )
    return grid.join(
        counts, [grid.position == counts.position, grid.sub_channel.eqNullSafe(counts.sub_channel)], "left"
    ).select(grid.position, grid.sub_channel, F.coalesce(counts._t, F.lit(0)).cast("bigint").alias("touches"))


def lag_bucket_end(hours: Column) -> Column:
    """Upper edge of the right-closed lag bucket holding ``hours``."""
    expr = F.lit(None).cast("int")
    for lo, hi in reversed(list(zip(LAG_EDGES_HOURS[:-1], LAG_EDGES_HOURS[1:]))):
        expr = F.when((hours > F.lit(lo)) & (hours <= F.lit(hi)), F.lit(hi)).otherwise(expr)
    return expr


def time_to_convert_buckets(journeys: DataFrame) -> DataFrame:
    """Converters by first-touch channel and hours to conversion, with share and running share."""
    first = first_touches(journeys)
    hours = seconds_between("conv_time", "event_time") / F.lit(3600.0)
    g = (
        first.select("channel", lag_bucket_end(hours).alias("bucket_end"))
        .filter(F.col("bucket_end").isNotNull())
        .groupBy("channel", "bucket_end")
        .agg(F.count("*").cast("bigint").alias("converters"))
    )
    # One row per bucket edge of a channel: the windows are bounded by the edge list.
    per_channel = Window.partitionBy("channel")
    running = per_channel.orderBy("bucket_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    share = F.col("converters") / F.sum("converters").over(per_channel)
    return g.withColumn("share", share.cast("double")).withColumn("cum_share", F.sum("share").over(running))
