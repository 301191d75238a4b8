"""Studies of one job from logs to scorecard: what their options leave alone and what must add up."""

import tempfile

import pytest
from pyspark.sql import functions as F

from pathcredit.functions.levels import LEVEL_KEYS
from pathcredit.operators import journeys, reports
from pathcredit.plans import jobs
from pathcredit.plans.study import study_for
from pathcredit.sources.tables import Tables


def _target(name: str) -> jobs.RunTarget:
    return jobs.RunTarget(tempfile.mkdtemp(prefix=f"{name}-"))


def _levels(df, *measures) -> dict:
    return {tuple(r[k] for k in LEVEL_KEYS): tuple(r[m] for m in measures) for r in df.collect() if any(r[m] for m in measures)}


def _credited_converters(spark, target, scorecard, kept: int) -> None:
    """At each level, last clicks and credit total the converters."""
    totals = scorecard.groupBy("level").agg(F.sum("conversions"), F.sum("exclusive_converters")).collect()
    assert kept > 0 and all(r[1] == pytest.approx(kept, rel=1e-6) and r[2] <= kept for r in totals)


def test_gateway_study(spark, sf001):
    tables, target = Tables(spark, sf001), _target("gateway")
    card = jobs.whole_study_job(tables, jobs.gateway_config(max_converters=20), target)
    plain = study_for(spark, sf001).scorecard
    both = F.col("clicks") + F.col("impressions")
    assert _levels(card.withColumn("touches", both), "users", "uniques", "touches") == _levels(
        plain.withColumn("touches", both), "users", "uniques", "touches"
    )
    counts = target.read(spark, "sample_counts").first()
    assert counts["sampled_converters"] == 20 < counts["total_converters"]
    assert target.read(spark, "converter_profile").count() == 20
    _credited_converters(spark, target, card, 20)
    pinned = target.read(spark, "coefficients").filter("term = 'Brand_Search_2'").first()
    assert pinned["estimate"] == pytest.approx(1e-10)


@pytest.mark.parametrize("route", ["placement_site", "keyword_placement"])
def test_search_route_study(spark, sf001, route):
    tables, target = Tables(spark, sf001), _target("search-route")
    card = jobs.whole_study_job(tables, jobs.search_route_config(route), target)
    built = target.read(spark, "journeys")
    assert built.filter("sub_channel = 'Newsletter'").isEmpty() and card.filter("revenue != cost_revenue").isEmpty()
    converters = built.filter("converted").select("user_id").distinct().count()
    _credited_converters(spark, target, card, converters)
    assert target.read(spark, "daily_performance").agg(F.sum("revenue")).first()[0] > 0
    last_clicks = card.filter("level = '1_c'").agg(F.sum("lc_conversions")).first()[0]
    assert last_clicks >= converters  # a conversion with several labels counts under each


def test_a_cost_file_without_revenue_stops_the_study_early(spark, sf0001):
    tables = Tables(spark, sf0001)
    without = tables.replace(channel_costs=tables["channel_costs"].drop("revenue"))
    with pytest.raises(reports.MissingRevenueError):
        jobs.whole_study_job(without, jobs.search_route_config(), _target("search-route"))


def test_search_conversions_with_unknown_keywords_stay(spark, sf0001):
    tables = Tables(spark, sf0001)
    conversions = spark.createDataFrame([("u", 1, 1, "no such keyword")], "user_id string, placement_id long, site_id long, keyword_id string")
    found = journeys.last_click_recorded(
        conversions, tables["placement_hierarchy"], tables["search_keywords"], tables["keyword_hierarchy"], mapping="placement_site"
    )
    assert [(r["channel"], r["sub_channel"]) for r in found.collect()] == [("Paid_Search", "Other")]
