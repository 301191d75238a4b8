"""Model features: touch counts per user and (sub-channel, kind).

Features stay long (one row per user and feature).  The feature vocabulary is
bounded by the hierarchy (two kinds per sub-channel plus ``Other`` and two
pools), so lists of features may reach the driver; users never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.columns import CLICK_SUFFIX, IMPRESSION_SUFFIX, POOL_PREFIX, feature_name
from pathcredit.functions.joins import broadcast_bounded


def touch_counts(sample: DataFrame) -> DataFrame:
    """``user_id, feature, n, conv``: rows per user and feature, with the user's 0/1 label.

    Only non-zero counts appear.  ``conv`` is constant per user, so it is
    carried by the same aggregate instead of a join.
    """
    return (
        sample.withColumn("feature", feature_name("sub_channel", "kind"))
        .groupBy("user_id", "feature")
        .agg(F.count("*").alias("n"), F.max(F.col("converted").cast("int")).alias("conv"))
    )


def feature_list(counts: DataFrame, column: str = "feature") -> list[str]:
    """Sorted distinct non-null features (a bounded vocabulary).

    A touch whose sub-channel label is null has a null feature; it has no
    column in the model and counts as absent there.
    """
    return sorted(r[0] for r in counts.select(column).distinct().collect() if r[0] is not None)


def label_features(counts: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Dense ``user_id, feature, n, conv``: every user against every feature, zeros filled.

    Each user's counts are gathered into a map (at most one entry per feature)
    and the fixed feature list is exploded against it, so no join or cross
    product is planned.
    """
    features = feature_list(counts) if features is None else features
    named = F.when(F.col("feature").isNotNull(), F.struct("feature", "n"))
    per_user = counts.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(named)).alias("_m"), F.max("conv").alias("conv")
    )
    grid = F.array(*[F.lit(f) for f in features]) if features else F.array().cast("array<string>")
    return per_user.select(
        "user_id",
        F.explode(grid).alias("feature"),
        "_m",
        "conv",
    ).select(
        "user_id",
        "feature",
        F.coalesce(F.element_at("_m", F.col("feature")), F.lit(0)).cast("bigint").alias("n"),
        F.col("conv").cast("int").alias("conv"),
    )


def constant_features(counts: DataFrame, users: int | None = None) -> DataFrame:
    """Features whose count takes one value over all users, implied zeros included.

    A feature absent for some user takes the value 0 there and a positive value
    elsewhere, so it is constant only when every user has it with one count.
    """
    if users is None:
        users = counts.select("user_id").distinct().count()
    stats = counts.groupBy("feature").agg(
        F.count("*").alias("_users"), F.min("n").alias("_lo"), F.max("n").alias("_hi")
    )
    return stats.filter((F.col("_users") == F.lit(users)) & (F.col("_lo") == F.col("_hi"))).select(
        "feature", F.col("_lo").cast("bigint").alias("value")
    )


def pool_rare_features(
    counts: DataFrame, click_cutoff: int = 5, imp_cutoff: int = 250, gateway_sub_channels=()
) -> DataFrame:
    """Decide per feature whether it joins the rare pool of its kind.

    A feature is pooled when some converter has it and fewer than the cutoff
    of its kind of users have it; impression features of gateway
    sub-channels are never pooled.  ``model_feature`` is ``subChAggr_1`` /
    ``subChAggr_2`` for pooled features and the feature itself otherwise.
    """
    stats = counts.groupBy("feature").agg(
        F.count("*").cast("bigint").alias("users"), F.sum("conv").cast("bigint").alias("converters")
    )
    is_click = F.col("feature").endswith(CLICK_SUFFIX)
    is_imp = F.col("feature").endswith(IMPRESSION_SUFFIX)
    cutoff = F.when(is_click, F.lit(click_cutoff)).when(is_imp, F.lit(imp_cutoff))
    gateway_imps = [f"{g}{IMPRESSION_SUFFIX}" for g in gateway_sub_channels]
    exempt = F.col("feature").isin(gateway_imps) if gateway_imps else F.lit(False)
    pooled = F.coalesce((F.col("converters") > 0) & (F.col("users") < cutoff) & ~exempt, F.lit(False))
    pool_name = F.when(is_click, F.lit(POOL_PREFIX + CLICK_SUFFIX)).otherwise(F.lit(POOL_PREFIX + IMPRESSION_SUFFIX))
    return stats.withColumn("pooled", pooled).withColumn(
        "model_feature", F.when(F.col("pooled"), pool_name).otherwise(F.col("feature"))
    ).select("feature", "users", "converters", "pooled", "model_feature")


def model_features(counts: DataFrame, pools: DataFrame, cap: int = 100) -> DataFrame:
    """``user_id, model_feature, x, conv``: pooled counts summed per user, then capped at ``cap``."""
    mapping = broadcast_bounded(pools.select("feature", "model_feature"))
    return (
        counts.join(mapping, "feature", "left")
        .withColumn("model_feature", F.coalesce("model_feature", "feature"))
        .groupBy("user_id", "model_feature")
        .agg(F.sum("n").alias("_sum"), F.max("conv").alias("conv"))
        .select(
            "user_id",
            "model_feature",
            F.least(F.col("_sum"), F.lit(cap)).cast("bigint").alias("x"),
            F.col("conv").cast("int").alias("conv"),
        )
        .filter(F.col("x") > 0)
    )
