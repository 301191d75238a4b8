"""Jobs, checks and reruns: hierarchy errors stop a run, reruns add nothing, reports keep their invariants."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pathcredit.config import StudyConfig
from pathcredit.operators import reports
from pathcredit.plans import catalog, jobs
from pathcredit.plans.study import study_for
from pathcredit.sources import hierarchy, ingest
from pathcredit.sources.tables import Tables
from pathcredit.streaming import logs

PH = "placement_id bigint, campaign_id bigint, site_id bigint, channel string, sub_channel string"
KH = "match_value string, placement_id bigint, channel string, sub_channel string"


def test_hierarchy_violations(spark):
    # Made-up hierarchy rows, one per rule.
    ph = spark.createDataFrame(
        [
            (1, 10, 100, "Display", "Direct Buy"),
            (1, 11, 100, "Display", "Direct Buy"),
            (2, 10, 100, "Video/TV", "Pre-roll"),
            (3, 10, 100, "Social", "Direct-Buy"),
            (4, 10, 100, "Paid_Search", "brand_search"),
        ],
        PH,
    )
    kh = spark.createDataFrame([("BR", 5, "Paid_Search", "Brand Search"), ("BR", 6, "Paid_Search", "Brand Search")], KH)
    got = {tuple(r) for r in hierarchy.hierarchy_violations(ph, kh).collect()}
    assert ("placement", "error", "illegal_character", "Video/TV") in got
    assert ("both", "error", "two_channels", "Direct_Buy") in got
    assert ("both", "error", "case_clash", "brand_search") in got
    assert ("both", "error", "case_clash", "Brand_Search") in got
    assert ("placement", "warning", "duplicate_key", "1") in got
    assert ("keyword", "warning", "duplicate_key", "BR") in got
    missing = {tuple(r) for r in hierarchy.hierarchy_violations(ph.drop("site_id"), kh).collect()}
    assert missing == {("placement", "error", "columns", "site_id")}
    with pytest.raises(hierarchy.HierarchyError):
        hierarchy.require_valid_hierarchies(ph, kh)


def test_journey_job_stops_on_hierarchy_errors(spark, sf0001):
    t = Tables(spark, sf0001)
    bad = t["placement_hierarchy"].withColumn("channel", F.lit("Bad|Label"))
    target = jobs.RunTarget(tempfile.mkdtemp(prefix="run-"))
    with pytest.raises(hierarchy.HierarchyError):
        jobs.journey_build_job(spark, t.replace(placement_hierarchy=bad), StudyConfig(), target)


def test_config_validates_dates():
    from pathcredit.config import Periods

    with pytest.raises(ValueError):
        Periods(warm_start="2025-03-10", warm_end="2025-03-01")
    with pytest.raises(ValueError):
        Periods(warm_end="2025-03-20", main_start="2025-03-15")


def test_strict_costs_need_revenue(spark, sf0001):
    costs = Tables(spark, sf0001)["channel_costs"].drop("revenue")
    with pytest.raises(reports.MissingRevenueError):
        reports.prepare_costs(costs, require_revenue=True)
    assert reports.prepare_costs(costs).filter(F.col("revenue") != 0).count() == 0


def test_ingest_rerun_replaces_window(spark, sf0001):
    t = Tables(spark, sf0001)
    path = os.path.join(tempfile.mkdtemp(prefix="touches-"), "table")
    args = (spark, t["ad_impressions"], t["ad_clicks"], dt.date(2025, 1, 1), dt.date(2025, 4, 30), path)
    first = ingest.ingest_touch_logs(*args).count()
    again = ingest.ingest_touch_logs(*args)
    assert again.count() == first == again.select("touch_id").distinct().count()


def test_stream_restart_adds_nothing(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-")
    table, ckpt = f"{work}/table", f"{work}/ckpt"

    def run():
        touches = logs.touch_ingest_stream(
            logs.log_stream(spark, sf0001, "ad_impressions"), logs.log_stream(spark, sf0001, "ad_clicks")
        )
        logs.start_touch_ingest(touches, table, ckpt).awaitTermination()
        return logs.read_touch_ingest(spark, table)

    n = run().count()
    # A second start with the same checkpoint finds no new files and writes nothing.
    assert run().count() == n
    # A fresh checkpoint re-reads every file; the table check keeps each touch once.
    ckpt = f"{work}/ckpt2"
    df = run()
    assert df.count() == n == df.select("touch_id").distinct().count()


def test_stream_volumes_match_batch(spark, sf0001):
    got = catalog.stream_daily_channel_volumes(spark, sf0001)
    touches = (
        Tables(spark, sf0001)["ad_impressions"].select("touch_id", "user_id", "event_time", "placement_id").withColumn("kind", F.lit("impression"))
        .unionByName(Tables(spark, sf0001)["ad_clicks"].select("touch_id", "user_id", "event_time", "placement_id").withColumn("kind", F.lit("click")))
        .filter(F.col("user_id").isNotNull() & (F.col("user_id") != "0"))
        .dropDuplicates(["touch_id"])
    )
    from pathcredit.operators.channels import map_by_placement

    want = (
        map_by_placement(touches, Tables(spark, sf0001)["placement_hierarchy"])
        .groupBy(F.to_date("event_time").alias("date"), "channel", "sub_channel")
        .agg(F.count_if(F.col("kind") == "impression").alias("impressions"), F.count_if(F.col("kind") == "click").alias("clicks"))
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_report_invariants(spark, sf001):
    s = study_for(spark, sf001)
    credited = s.credited_touches
    per_user = credited.groupBy("user_id").agg(F.sum("weight").alias("w"))
    assert per_user.filter(F.abs(F.col("w") - 1) > 1e-9).filter(F.col("w") != 0).count() == 0
    assert credited.filter(F.col("event_time") >= F.col("conv_time")).count() == 0
    converters = per_user.filter(F.col("w") > 0).count()
    for level in ("1_c", "1_s", "2_c", "3_s"):
        total = s.credit_rollup.filter(F.col("level") == level).agg(F.sum("conversions")).first()[0]
        assert total == pytest.approx(converters)
    vol = s.event_volumes
    ch = vol.filter(F.col("level") == "2_c").select("period", "channel", F.col("clicks").alias("c"), F.col("impressions").alias("i"))
    sub = vol.filter(F.col("level") == "2_s").groupBy("period", "channel").agg(F.sum("clicks").alias("c"), F.sum("impressions").alias("i"))
    assert sorted(map(tuple, ch.collect())) == sorted(map(tuple, sub.collect()))
    reach, uniq = s.reach, s.exclusive_reach
    keys = ["level", "period", "channel", "sub_channel"]
    joined = uniq.alias("u").join(reach.alias("r"), [F.col(f"u.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys], "left")
    assert joined.filter(F.col("users").isNull() | (F.col("uniques") > F.col("users"))).count() == 0


def test_scan_pushdown_and_no_python_udfs(spark, sf001):
    plan = catalog.mapped_touches(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(user_id)" in plan
    for name in ("journeys", "scorecard", "collapsed_paths", "time_to_convert_quantiles", "credited_touches"):
        text = getattr(catalog, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in text, name


def test_tab_separated_logs_read_with_null_marker(spark, sf0001):
    from pathcredit.sources.tables import read_logs

    folder = tempfile.mkdtemp(prefix="tsv-")
    clicks = Tables(spark, sf0001)["ad_clicks"]
    clicks.write.option("sep", "\t").option("nullValue", "\\N").csv(f"{folder}/clicks")
    back = read_logs(spark, f"{folder}/clicks", "ad_clicks", fmt="tsv")
    assert back.exceptAll(clicks).count() == 0 and clicks.exceptAll(back).count() == 0
    window = read_logs(spark, f"{folder}/clicks", "ad_clicks", dt.date(2025, 3, 1), dt.date(2025, 3, 31), fmt="tsv")
    march = clicks.filter((F.col("event_time") >= "2025-03-01") & (F.col("event_time") < "2025-04-01"))
    assert window.count() == march.count() > 0


def test_rerun_of_a_run_replaces_its_outputs(spark, sf0001):
    t = Tables(spark, sf0001)
    target = jobs.RunTarget(tempfile.mkdtemp(prefix="run-"), client="acme", run_id="r1")
    other = jobs.RunTarget(target.root, client="acme", run_id="r2")
    config = StudyConfig()
    first = jobs.journey_build_job(spark, t, config, target).count()
    jobs.journey_build_job(spark, t, config, other)
    again = jobs.journey_build_job(spark, t, config, target)
    assert again.count() == first
    assert other.read(spark, "journeys").count() == first
    assert target.read(spark, "reach").count() == other.read(spark, "reach").count()


def test_revenue_from_costs_needs_revenue_column(spark, sf0001):
    t = Tables(spark, sf0001)
    target = jobs.RunTarget(tempfile.mkdtemp(prefix="run-"))
    config = StudyConfig(revenue_option="revenue_in_costs")
    jobs.journey_build_job(spark, t, config, target)
    no_revenue = t.replace(channel_costs=t["channel_costs"].drop("revenue"))
    with pytest.raises(reports.MissingRevenueError):
        jobs.attribution_job(spark, no_revenue, config, target)


def test_new_visitor_scorecard_matches_cohort_reports(spark, sf001):
    sc = catalog.new_visitor_scorecard(spark, sf001)
    rollup = {
        (r["level"], r["period"], r["channel"], r["sub_channel"]): r["conversions"]
        for r in catalog.new_visitor_attribution_job(spark, sf001).collect()
    }
    got = {(r["level"], r["period"], r["channel"], r["sub_channel"]): r for r in sc.collect()}
    for k, v in rollup.items():
        assert got[k]["conversions"] == pytest.approx(v, abs=1e-9)
    assert all(r["lc_conversions"] == 0 for r in got.values())
    cohort = catalog.new_visitor_cohort(spark, sf001)
    users = cohort.groupBy("channel").agg(F.countDistinct("user_id").alias("n")).collect()
    for r in users:
        assert got[("1_c", None, r["channel"], None)]["users"] == r["n"]


def _windows(df):
    """Partition specs of every Window operator in the executed plan, as text."""
    import re

    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)


@pytest.mark.parametrize(
    "name", ["journeys", "collapsed_paths", "path_positions", "capped_touches", "gateway_relabelled_journeys", "days_to_convert"]
)
def test_no_window_without_partitioning(spark, sf001, name):
    for spec in _windows(getattr(catalog, name)(spark, sf001)):
        assert spec.strip(), f"{name}: a window without partitioning"


@pytest.mark.parametrize("name", ["journeys", "gateway_relabelled_journeys", "days_to_convert", "first_touch_lags"])
def test_journey_reports_have_no_per_user_window(spark, sf001, name):
    # Per-user facts are aggregates; path operators window per (user, minute) and over one row per chunk.
    for spec in _windows(getattr(catalog, name)(spark, sf001)):
        keys = [k.split("#")[0].strip() for k in spec.split(",")]
        assert keys != ["user_id"], f"{name}: a window partitioned by user only"
