"""Reach over trailing spans from one sketch per day and label.

A sketch of distinct users can be united with others, so any span's reach
comes from its days' sketches and old logs are never read again.  A user's
touches may be added twice without effect, so late lines simply join the
sketch of the day they belong to.

A sketch holds up to 2^14 users exactly; beyond that, estimates are within 5% of the
users reached in all but about one of ten billion cases.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathcredit.functions.lineage import path_exists, stored

LG_USERS = 14
SPANS = {"7d": 6, "28d": 27, "all": None}  # earlier days that belong to the span
DAILY = "date date, channel string, sub_channel string, users binary"


def daily_sketches(touches: DataFrame) -> DataFrame:
    """``date, channel, sub_channel, users``: a sketch of each day's users per label."""
    return touches.groupBy(F.to_date("event_time").alias("date"), "channel", "sub_channel").agg(
        F.theta_sketch_agg("user_id", LG_USERS).alias("users")
    )


def read_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], DAILY)


def add_touches(touches: DataFrame, path: str) -> None:
    """Adds new log lines' users to the sketch table at ``path``; only their days are rewritten.

    Adding lines again, for example after a stop, changes nothing.
    """
    spark = touches.sparkSession
    new = stored(daily_sketches(touches))
    known = read_sketches(spark, path).join(F.broadcast(new.select("date").distinct()), "date", "left_semi")
    both = known.unionByName(new).groupBy("date", "channel", "sub_channel").agg(F.theta_union_agg("users", LG_USERS).alias("users"))
    stored(both).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def _united(*window: Window) -> Column:
    return F.theta_union_agg("users", LG_USERS).over(*window)


def rolling_reach(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``date, span, level, channel, sub_channel, users, exclusive_users`` for each day from ``start`` to ``end``.

    Windows hold one row per day of a label, or one per label of a day, never users.  Exclusive
    users are the label's users less those of all other labels of its level.
    """
    days = daily.filter(F.col("date").between(F.lit(start), F.lit(end)))
    pairs = days.select("date", F.struct(F.lit("s").alias("level"), "channel", "sub_channel").alias("label"), "users")
    channel = F.struct(F.lit("c").alias("level"), F.col("channel"), F.lit(None).cast("string").alias("sub_channel"))
    labels = pairs.unionByName(days.groupBy("date", channel.alias("label")).agg(F.theta_union_agg("users", LG_USERS).alias("users")))
    every_day = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    grid = labels.select("label").distinct().select("label", every_day)  # a span may hold a label that its last day does not
    day = F.datediff("date", F.lit(start))
    by_day = Window.partitionBy("label").orderBy(day)
    spans = [
        F.struct(F.lit(name).alias("span"), _united(by_day.rangeBetween(Window.unboundedPreceding if before is None else -before, 0)).alias("users"))
        for name, before in SPANS.items()
    ]
    reached = (
        grid.join(labels, ["label", "date"], "left")
        .select("date", "label", F.array(*spans).alias("spans"))
        .select("date", "label", F.explode("spans").alias("s"))
        .select("date", "label", "s.*")
        .filter(F.theta_sketch_estimate("users") > 0)
    )
    beside = Window.partitionBy("date", "span", "label.level").orderBy("label")
    own = reached.withColumn("before", _united(beside.rowsBetween(Window.unboundedPreceding, -1))).withColumn(
        "after", _united(beside.rowsBetween(1, Window.unboundedFollowing))
    )
    alone = F.theta_sketch_estimate(F.theta_difference("users", F.theta_union("before", "after", LG_USERS)))
    users = F.theta_sketch_estimate("users")
    return own.select("date", "span", "label.*", users.alias("users"), F.least(users, alone).alias("exclusive_users"))
