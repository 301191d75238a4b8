"""Nothing that belongs to a study gets lost: late lines, other days of a month, reruns, changed files and missing columns."""

import datetime as dt
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from pathcredit import Periods
from pathcredit.functions.ranking import global_row_number
from pathcredit.operators import cohorts, dashboard, paths, reports
from pathcredit.plans import catalog, jobs
from pathcredit.sources import hierarchy, ingest
from pathcredit.sources.schemas import SCHEMAS
from pathcredit.sources.tables import MissingColumnError, Tables


def _impression(tid: int, day: dt.date, logged: dt.date) -> tuple:
    # A made-up impression at noon of ``day``.
    return (tid, f"u{tid}", dt.datetime.combine(day, dt.time(12)), logged, 1, 10, 1, 100, 1, 1, 1)


def test_a_line_logged_ten_days_after_the_study_counts(spark):
    end = Periods().main_end
    rows = [_impression(1, end, end), _impression(2, end, end + dt.timedelta(days=10))]
    imps = spark.createDataFrame(rows, SCHEMAS["ad_impressions"])
    clicks = spark.createDataFrame([], SCHEMAS["ad_clicks"])
    assert cohorts.scope_touches(imps, clicks, Periods()).count() == 2


def test_a_window_inside_a_month_keeps_the_other_days(spark):
    days = [dt.date(2025, 2, 1) + dt.timedelta(days=i) for i in range(59)]
    imps = spark.createDataFrame([_impression(i, d, d) for i, d in enumerate(days)], SCHEMAS["ad_impressions"])
    clicks = spark.createDataFrame([], SCHEMAS["ad_clicks"])
    path = tempfile.mkdtemp(prefix="touches-") + "/table"
    ingest.ingest_touch_logs(spark, imps, clicks, days[0], days[-1], path)
    part = ingest.ingest_touch_logs(spark, imps, clicks, dt.date(2025, 2, 15), dt.date(2025, 3, 15), path)
    assert part.count() == 29
    assert sorted(r["touch_id"] for r in ingest.read_touch_table(spark, path).collect()) == list(range(59))


def test_ranks_have_no_gaps_or_repeats(spark):
    ranked = global_row_number(spark.range(300_000).select(F.xxhash64("id").alias("x")), [F.col("x")], partitions=16)
    row = ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(row) == (300_000, 300_000, 1, 300_000)


def test_exact_halves_round_to_even(spark):
    df = spark.createDataFrame([(7, 0)], "u long, c long")
    assert df.select(paths.scaled(F.col("u"), F.col("c"), 29, 14, 0)).first()[0] == 14


def test_a_rerun_without_rows_leaves_none(spark):
    target = jobs.RunTarget(tempfile.mkdtemp(prefix="run-"), client="a b/c", run_id="r1")
    target.write({"t": spark.range(5)})
    target.write({"t": spark.range(0)})
    assert target.read(spark, "t").count() == 0 and target.read(spark, "t").columns == ["id"]


def test_missing_columns_of_files_are_noticed(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="columns-")
    whole = Tables(spark, sf0001)
    for name, column in (("placement_hierarchy", "channel"), ("channel_costs", "revenue"), ("ad_clicks", "user_id")):
        whole[name].drop(column).write.parquet(f"{folder}/{name}.parquet")
    t = Tables(spark, folder)
    with pytest.raises(hierarchy.HierarchyError, match="columns=channel"):
        hierarchy.require_valid_hierarchies(t["placement_hierarchy"], whole["keyword_hierarchy"])
    with pytest.raises(reports.MissingRevenueError):
        reports.prepare_costs(t["channel_costs"], require_revenue=True)
    with pytest.raises(MissingColumnError, match="user_id"):
        t["ad_clicks"]


def test_new_log_files_are_seen_in_the_same_session(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="grown-")
    for name in os.listdir(sf0001):
        if name != "ad_impressions.parquet":
            shutil.copyfile(f"{sf0001}/{name}", f"{folder}/{name}")
    table = f"{folder}/ad_impressions.parquet"
    imps = Tables(spark, sf0001)["ad_impressions"]
    half = F.pmod(F.xxhash64("user_id"), F.lit(2))
    imps.filter(half == 0).write.parquet(table)
    before = catalog.journeys(spark, folder).count()
    imps.filter(half == 1).write.mode("append").parquet(table)
    assert catalog.journeys(spark, folder).count() == catalog.journeys(spark, sf0001).count() > before


def test_a_null_sub_channel_is_a_label_of_its_own(spark):
    sample = spark.createDataFrame([("u", None, True), ("u", "a", True), ("v", None, False)], "user_id string, sub_channel string, converted boolean")
    found = {tuple(r) for r in dashboard.sub_channel_overlap(sample).collect()}
    assert found == {(None, "a", 1, 1, 0), ("a", None, 1, 1, 0), (None, None, 1, 0, 1)}
