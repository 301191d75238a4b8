"""Model samples that keep or drop whole users.

Every draw is :func:`pathcredit.functions.columns.user_draw`, a seeded hash of
the user id, so a sample is repeatable and the same user is drawn the same way
on every table.  Only scalar counts reach the driver; exact-size samples pick
their users with a histogram of draws rather than one global sort.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.columns import user_draw

# Draw histogram resolution for exact-size samples.
_DRAW_BUCKETS = 1 << 16


def user_status(journeys: DataFrame) -> DataFrame:
    """Distinct ``(user_id, converted)`` of the journeys."""
    return journeys.select("user_id", "converted").distinct()


def class_counts(journeys: DataFrame) -> tuple[int, int]:
    """(converters, non-converters) as distinct users."""
    row = user_status(journeys).agg(
        F.count_if(F.col("converted")).alias("c"), F.count_if(~F.col("converted")).alias("n")
    ).first()
    return int(row["c"] or 0), int(row["n"] or 0)


def sample_by_ratio(journeys: DataFrame, ratio: float = 20, seed: int = 42) -> DataFrame:
    """Every converter, and each non-converter whose draw is below ratio x C / N.

    All non-converters are kept when that threshold is 1 or more.
    """
    c, n = class_counts(journeys)
    threshold = ratio * c / n if n else 1.0
    if threshold >= 1:
        return journeys
    return journeys.filter(F.col("converted") | (user_draw("user_id", seed) < F.lit(threshold)))


def sample_users(df: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """Rows of users whose draw is below ``fraction``; apply to touches and conversions alike."""
    return df.filter(user_draw("user_id", seed) < F.lit(float(fraction)))


def smallest_draws(users: DataFrame, k: int, seed: int) -> DataFrame:
    """The ``k`` users with the smallest (draw, user_id), exactly, without a global sort.

    Draws are bucketed into a fixed histogram, whose counts (a bounded number of
    rows) go to the driver.  Buckets wholly below the cut are kept by a filter;
    only the one bucket holding the cut is ordered, and it holds about
    ``users / 65536`` users.
    """
    d = users.select("user_id").withColumn("_draw", user_draw("user_id", seed))
    d = d.withColumn("_b", F.floor(F.col("_draw") * F.lit(_DRAW_BUCKETS)).cast("int"))
    if k <= 0:
        return d.limit(0).select("user_id")
    counts = sorted((r["_b"], r["count"]) for r in d.groupBy("_b").count().collect())
    total = 0
    cut, need = None, 0
    for b, cnt in counts:
        if total + cnt >= k:
            cut, need = b, k - total
            break
        total += cnt
    if cut is None:
        return d.select("user_id")
    below = d.filter(F.col("_b") < F.lit(cut)).select("user_id")
    edge = d.filter(F.col("_b") == F.lit(cut)).orderBy("_draw", "user_id").limit(need).select("user_id")
    return below.unionByName(edge)


def sample_exact_ratio(journeys: DataFrame, ratio: float = 20, seed: int = 42) -> DataFrame:
    """Every converter and exactly min(ratio x C, N) non-converters with the smallest draws."""
    c, n = class_counts(journeys)
    k = min(int(math.floor(ratio * c)), n)
    status = user_status(journeys)
    chosen = smallest_draws(status.filter(~F.col("converted")), k, seed)
    keep = status.filter("converted").select("user_id").unionByName(chosen)
    return journeys.join(keep, "user_id", "left_semi")


def sample_by_limit(journeys: DataFrame, max_conv: int = 50000, max_non: int = 500000, seed: int = 42) -> DataFrame:
    """At most ``max_conv`` converters and ``max_non`` non-converters, smallest draws first."""
    status = user_status(journeys)
    conv = smallest_draws(status.filter("converted"), max_conv, seed)
    non = smallest_draws(status.filter(~F.col("converted")), max_non, seed)
    return journeys.join(conv.unionByName(non), "user_id", "left_semi")


def sample_counts(journeys: DataFrame, sample: DataFrame) -> DataFrame:
    """Sampled and total converters and non-converters, as one row."""

    def counts(df: DataFrame, prefix: str) -> DataFrame:
        return user_status(df).agg(
            F.count_if(F.col("converted")).alias(f"{prefix}_converters"),
            F.count_if(~F.col("converted")).alias(f"{prefix}_non_converters"),
            F.count("*").alias(f"{prefix}_users"),
        )

    t = counts(journeys, "total")
    s = counts(sample, "sampled")
    # Two one-row aggregates combined by a union and one more aggregate, without a join.
    both = t.unionByName(s, allowMissingColumns=True)
    return both.agg(*[F.max(c).cast("bigint").alias(c) for c in t.columns + s.columns]).select(
        "total_converters",
        "sampled_converters",
        "total_non_converters",
        "sampled_non_converters",
        "total_users",
        "sampled_users",
    )
