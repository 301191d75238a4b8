"""The six-level report grain, computed in one aggregation.

Every level report has rows at six levels: ``1_c`` and ``1_s`` over the whole
study, ``2_c`` and ``2_s`` per month and ``3_c`` and ``3_s`` per ISO week, with
``_c`` keyed by channel and ``_s`` by channel and sub-channel.  ``_c`` rows
carry a null ``sub_channel`` and level ``1_`` rows a null ``period``.

One ``groupingSets`` aggregation computes all six levels, so the input is
scanned once and Spark splits each aggregate into partial and final steps.
``grouping_id`` (not the nullness of a key) decides the level, so a real null
month still lands at level ``2_``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVEL_KEYS = ["level", "period", "channel", "sub_channel"]

# grouping_id over (channel, sub_channel, month, week): a bit is set when the
# column is aggregated away.
_GID_TO_LEVEL = {7: "1_c", 3: "1_s", 5: "2_c", 1: "2_s", 6: "3_c", 2: "3_s"}

_SETS = [
    ["channel"],
    ["channel", "sub_channel"],
    ["channel", "month"],
    ["channel", "sub_channel", "month"],
    ["channel", "week"],
    ["channel", "sub_channel", "week"],
]


def six_levels(df: DataFrame, *aggs: Column, month: str = "month", week: str = "week") -> DataFrame:
    """Aggregate ``df`` at the six levels.

    ``df`` needs ``channel``, ``sub_channel`` and the period columns named by
    ``month`` and ``week``.  The result has ``level, period, channel,
    sub_channel`` followed by the aggregates.
    """
    base = df.select(
        F.col("channel"),
        F.col("sub_channel"),
        F.col(month).alias("_month"),
        F.col(week).alias("_week"),
        *[c for c in df.columns if c not in ("channel", "sub_channel", month, week)],
    )
    rename = {"month": "_month", "week": "_week"}
    sets = [[F.col(rename.get(c, c)) for c in s] for s in _SETS]
    grouped = base.groupingSets(sets, "channel", "sub_channel", "_month", "_week").agg(
        F.grouping_id().alias("_gid"), *aggs
    )
    level = F.lit(None).cast("string")
    for gid, name in _GID_TO_LEVEL.items():
        level = F.when(F.col("_gid") == F.lit(gid), F.lit(name)).otherwise(level)
    period = (
        F.when(F.col("level").startswith("2"), F.col("_month"))
        .when(F.col("level").startswith("3"), F.col("_week"))
        .otherwise(F.lit(None).cast("string"))
    )
    measures = [c for c in grouped.columns if c not in ("channel", "sub_channel", "_month", "_week", "_gid")]
    return (
        grouped.withColumn("level", level)
        .withColumn("period", period)
        .select("level", "period", "channel", "sub_channel", *measures)
    )
