"""Typed feeds: keywords of each click type, and rows without a search stay where they were read."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from pathcredit.sources.feeds import normalize_typed_conversions, split_typed_feed

SEARCHES = [(7, 70, "b"), (7, 71, "a"), (8, 80, None)]
SEARCH_TABLE = "search_id bigint, campaign_id bigint, keyword_id string"


@pytest.fixture
def large_search_table(spark):
    """Joins as they are planned when the search table is too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rows_without_a_search_do_not_meet_in_one_task(spark, large_search_table):
    feed = spark.range(0, 4000, 1, 4).select(
        F.col("id").alias("touch_id"),
        F.when(F.col("id") < 0, F.lit(8)).otherwise(F.lit(1)).alias("event_type_id"),
        F.lit("u").alias("user_id"),
        F.lit("2025-03-15 10:00:00").cast("timestamp_ntz").alias("event_time"),
        F.lit(5).cast("bigint").alias("placement_id"),
        F.lit(6).cast("bigint").alias("campaign_id"),
        F.lit(None).cast("string").alias("keyword_id"),
        F.when(F.col("id") < 0, F.col("id")).alias("search_id"),
    )
    out = split_typed_feed(feed, spark.createDataFrame(SEARCHES, SEARCH_TABLE))
    tasks = Counter(r["_task"] for r in out.withColumn("_task", F.spark_partition_id()).collect())
    assert sorted(tasks.values()) == [1000] * 4


def test_keyword_and_campaign_of_each_click_type(spark):
    rows = [(1, 1, None, 7), (2, 2, "x", 7), (3, 3, "x", 7), (4, 8, "x", 7), (5, 8, "x", 8), (6, 8, "x", 9), (7, 8, "x", None), (8, 4, "x", 7)]
    feed = spark.createDataFrame(rows, "touch_id bigint, event_type_id int, keyword_id string, search_id bigint").select(
        "*",
        F.lit("u").alias("user_id"),
        F.lit("2025-03-15 10:00:00").cast("timestamp_ntz").alias("event_time"),
        F.lit(5).cast("bigint").alias("placement_id"),
        F.lit(6).cast("bigint").alias("campaign_id"),
    )
    out = split_typed_feed(feed, spark.createDataFrame(SEARCHES, SEARCH_TABLE))
    got = {r["touch_id"]: (r["kind"], r["campaign_id"], r["keyword_id"]) for r in out.collect()}
    assert got == {
        1: ("impression", 6, "0"),
        2: ("click", 6, "0"),
        3: ("click", 6, "x"),
        4: ("click", 70, "b"),
        5: ("click", 80, None),
        6: ("click", None, None),
        7: ("click", None, None),
    }


def test_keyword_of_each_winning_type(spark):
    rows = [(1, 3, "x", 7), (2, 3, None, 7), (3, 8, "x", 7), (4, 8, "x", 8), (5, 8, "x", None), (6, None, "x", 7), (7, 0, "x", 7)]
    names = "conversion_id bigint, winner_event_type_id int, winner_keyword_id string, winner_search_id bigint"
    others = ("activity_id", "conversion_tag", "event_id", "revenue", "advertiser_id", "campaign_id", "placement_id", "site_id", "os_id", "browser_id", "spot_id", "user_id", "event_time")
    feed = spark.createDataFrame(rows, names).select("*", *[F.lit(1).alias(c) for c in others])
    out = normalize_typed_conversions(feed, spark.createDataFrame(SEARCHES, SEARCH_TABLE))
    got = {r["conversion_id"]: r["keyword_id"] for r in out.collect()}
    assert got == {1: "x", 2: "-99", 3: "b", 4: "-99", 5: "-99", 6: "", 7: ""}
