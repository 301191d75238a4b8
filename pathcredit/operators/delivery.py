"""Comparing the logs with what the ad server billed, to find missing log files before a study."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("date", "placement_id")
COUNTS = ("logged_impressions", "delivered_impressions", "logged_clicks", "delivered_clicks")


def reconcile_delivery(impressions: DataFrame, clicks: DataFrame, delivery: DataFrame) -> DataFrame:
    """Logged and billed impressions and clicks per event date and placement, with their gaps.

    Every user's lines count, replayed ones once.  ``source`` tells whether the logs, the delivery data or
    both know the key.  A union and one aggregate, so a key that one side lacks needs no outer join.
    """

    def logged(log: DataFrame, name: str) -> DataFrame:
        lines = log.select("touch_id", F.to_date("event_time").alias("date"), "placement_id").dropDuplicates(["touch_id"])
        return lines.groupBy(*KEY).agg(F.count("*").alias(name), F.lit(True).alias("_logs"))

    billed = delivery.select(
        *KEY, F.col("impressions").alias("delivered_impressions"), F.col("clicks").alias("delivered_clicks"), F.lit(True).alias("_delivery")
    )
    parts = logged(impressions, "logged_impressions").unionByName(logged(clicks, "logged_clicks"), allowMissingColumns=True)
    merged = parts.unionByName(billed, allowMissingColumns=True).groupBy(*KEY).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS], F.max("_logs").alias("_logs"), F.max("_delivery").alias("_delivery")
    )
    source = F.when(F.col("_logs").isNull(), "delivery").when(F.col("_delivery").isNull(), "logs").otherwise("both")
    return merged.select(
        *KEY,
        source.alias("source"),
        "logged_impressions",
        "delivered_impressions",
        (F.col("logged_impressions") - F.col("delivered_impressions")).alias("impression_gap"),
        "logged_clicks",
        "delivered_clicks",
        (F.col("logged_clicks") - F.col("delivered_clicks")).alias("click_gap"),
    )


def missing_log_days(reconciled: DataFrame) -> DataFrame:
    """``date, log, delivered``: days with billed delivery of a kind on which its whole log has no line."""
    days = reconciled.groupBy("date").agg(*[F.sum(c).alias(c) for c in COUNTS])
    kinds = [
        F.struct(F.lit(f"ad_{kind}").alias("log"), F.col(f"delivered_{kind}").alias("delivered"), F.col(f"logged_{kind}").alias("logged"))
        for kind in ("impressions", "clicks")
    ]
    return days.select("date", F.explode(F.array(*kinds)).alias("k")).select("date", "k.*").filter("delivered > 0 AND logged = 0").drop("logged")
