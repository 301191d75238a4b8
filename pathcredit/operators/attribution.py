"""Sharing each conversion among the touches before it.

For a converter with model features x_j and estimates b_j, the removal
effect of feature j is d_j = s(z) - s(z - c_j) with c_j = b_j x_j,
z = min(sum c, 100) + b0 and s the logistic function.  Shares are
w_j = d_j / sum d.  Per-user sums run over at most one row per model
feature, so their windows are bounded by the feature vocabulary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.columns import CLICK_SUFFIX, IMPRESSION_SUFFIX, feature_name
from pathcredit.functions.joins import broadcast_bounded
from pathcredit.operators.journeys import add_calendar
from pathcredit.operators.model import INTERCEPT, intercept

SCORE_CAP = 100.0


def _sigmoid(t: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-t))


def removal_effect(features: DataFrame, coefficients: DataFrame) -> DataFrame:
    """``user_id, model_feature, x, d, share`` for each converter and feature with x > 0."""
    b = coefficients.filter(F.col("term") != INTERCEPT).select(
        F.col("term").alias("model_feature"), F.col("estimate").alias("_b")
    )
    b0 = intercept(coefficients)
    user = Window.partitionBy("user_id")
    conv = features.filter(F.col("conv") == 1)
    with_c = (
        conv.join(broadcast_bounded(b), "model_feature", "left")
        .withColumn("_b0", F.lit(b0))
        .withColumn("_c", F.coalesce(F.col("_b"), F.lit(0.0)) * F.col("x"))
    )
    z = F.least(F.sum("_c").over(user), F.lit(SCORE_CAP)) + F.col("_b0")
    with_d = with_c.withColumn("_z", z).withColumn("_d", _sigmoid(F.col("_z")) - _sigmoid(F.col("_z") - F.col("_c")))
    sum_d = F.sum("_d").over(user)
    with_d = with_d.withColumn("d", F.when(sum_d == 0, F.col("_c")).otherwise(F.col("_d")))
    total = F.sum("d").over(user)
    share = F.when(total != 0, F.col("d") / total).otherwise(F.lit(0.0))
    return with_d.withColumn("share", F.coalesce(share, F.lit(0.0))).select(
        "user_id", "model_feature", "x", "d", "share"
    )


def feature_sub_channel(model_feature: str | Column) -> Column:
    """The feature name without its '_1' / '_2' suffix (``subChAggr`` for the pools)."""
    c = F.col(model_feature) if isinstance(model_feature, str) else model_feature
    return F.when(
        c.endswith(CLICK_SUFFIX) | c.endswith(IMPRESSION_SUFFIX), F.expr("substring(model_feature, 1, length(model_feature) - 2)")
    ).otherwise(c)


def feature_credit(shares: DataFrame) -> DataFrame:
    """Total share per model feature, and per sub-channel across both kinds."""
    per_feature = shares.groupBy("model_feature").agg(F.sum("share").alias("credit"))
    per_feature = per_feature.withColumn("sub_channel", feature_sub_channel("model_feature"))
    # One row per feature: the window is over the bounded feature vocabulary.
    w = Window.partitionBy("sub_channel")
    return per_feature.withColumn("sub_channel_credit", F.sum("credit").over(w)).select(
        "model_feature", "sub_channel", "credit", "sub_channel_credit"
    )


def touch_model_features(touches: DataFrame, pools: DataFrame) -> DataFrame:
    """Adds ``model_feature``: the touch's feature mapped through the pooling decision."""
    mapping = broadcast_bounded(pools.select("feature", "model_feature"))
    return (
        touches.withColumn("feature", feature_name("sub_channel", "kind"))
        .join(mapping, "feature", "left")
        .withColumn("model_feature", F.coalesce("model_feature", "feature"))
        .drop("feature")
    )


def _feature_weights(converter_touches: DataFrame, shares: DataFrame, rule: str) -> DataFrame:
    """``user_id, model_feature, weight``: the credit of one touch of that feature."""
    n = converter_touches.groupBy("user_id", "model_feature").agg(F.count("*").alias("_n"))
    nw = n.join(shares.select("user_id", "model_feature", "share"), ["user_id", "model_feature"], "left").withColumn(
        "_w", F.coalesce("share", F.lit(0.0))
    )
    if rule == "default":
        denom = F.sum(F.col("_n") * F.col("_w")).over(Window.partitionBy("user_id"))
        weight = F.when(denom != 0, F.col("_w") / denom).otherwise(F.lit(0.0))
    elif rule == "even":
        weight = F.col("_w") / F.col("_n")
    else:
        raise ValueError(f"unknown credit rule {rule!r}")
    return nw.select("user_id", "model_feature", weight.alias("weight"))


def credit_touches(converter_touches: DataFrame, shares: DataFrame, rule: str = "default") -> DataFrame:
    """Each converter touch with its ``weight``.

    ``default``: w_f / sum_k n_k w_k, so a converter's weights total 1.
    ``even``: w_f / n_f, each feature's share split evenly over its touches.
    ``n`` counts the user's touches of a model feature, uncapped.
    """
    weights = _feature_weights(converter_touches, shares, rule)
    return converter_touches.join(weights, ["user_id", "model_feature"], "left").withColumn(
        "weight", F.coalesce("weight", F.lit(0.0))
    )


REVENUE_OPTIONS = ("revenue_per_conv", "first_revenue", "total_revenue", "revenue_in_costs")


def attribute_revenue(
    credited: DataFrame, option: str = "revenue_per_conv", value: float = 0.0, user_revenue: DataFrame | None = None
) -> DataFrame:
    """Adds ``revenue``: weight x a constant, x first or total revenue, or 0 when costs carry revenue."""
    if option not in REVENUE_OPTIONS:
        raise ValueError(f"unknown revenue option {option!r}")
    if option == "revenue_per_conv":
        return credited.withColumn("revenue", F.col("weight") * F.lit(float(value)))
    if option == "revenue_in_costs":
        return credited.withColumn("revenue", F.lit(0.0))
    if user_revenue is None:
        raise ValueError(f"revenue option {option!r} needs the user revenue table")
    rev = user_revenue.select("user_id", F.col(option).cast("double").alias("_rev"))
    return (
        credited.join(rev, "user_id", "left")
        .withColumn("revenue", F.col("weight") * F.coalesce("_rev", F.lit(0.0)))
        .drop("_rev")
    )


def with_calendars(credited: DataFrame) -> DataFrame:
    """Calendar keys of both the touch and the conversion."""
    return add_calendar(add_calendar(credited), prefix="conv_", time_col="conv_time")
