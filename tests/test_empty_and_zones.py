"""Log windows and streams without rows, and sessions outside UTC."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pathcredit.operators import journeys
from pathcredit.sources import ingest
from pathcredit.sources.schemas import SCHEMAS
from pathcredit.streaming import logs


def _impression(tid: int, day: dt.date) -> tuple:
    # A made-up impression at noon of ``day``.
    return (tid, f"u{tid}", dt.datetime.combine(day, dt.time(12)), day, 1, 10, 1, 100, 1, 1, 1)


def test_a_month_without_touches_is_emptied(spark):
    days = [dt.date(2025, 2, 10), dt.date(2025, 3, 10)]
    imps = spark.createDataFrame([_impression(i, d) for i, d in enumerate(days)], SCHEMAS["ad_impressions"])
    clicks = spark.createDataFrame([], SCHEMAS["ad_clicks"])
    path = tempfile.mkdtemp(prefix="touches-") + "/table"
    window = (dt.date(2025, 2, 1), dt.date(2025, 3, 31))
    assert ingest.ingest_touch_logs(spark, imps, clicks, *window, path).count() == 2
    again = ingest.ingest_touch_logs(spark, imps.filter("touch_id = 0"), clicks, *window, path)
    assert [r["touch_id"] for r in again.collect()] == [0]


def test_a_first_load_reads_its_touches_once(spark, monkeypatch):
    day = dt.date(2025, 2, 10)
    # Made-up lines: a replay, no user, no advertiser, and a touch whose device and city are unknown.
    lines = [_impression(1, day), _impression(1, day), (2, None, *_impression(2, day)[2:]), (3, "u3", *_impression(3, day)[2:4], None, *_impression(3, day)[5:]), (*_impression(4, day)[:8], None, None, None)]
    imps = spark.createDataFrame(lines, SCHEMAS["ad_impressions"]).repartition(3)
    clicks = spark.createDataFrame([], SCHEMAS["ad_clicks"])
    plans, stored = [], ingest.stored
    monkeypatch.setattr(ingest, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    monkeypatch.setattr(ingest, "empty_months", lambda *_: pytest.fail("looked for emptied months in a new table"))
    path = tempfile.mkdtemp(prefix="touches-") + "/table"
    found = ingest.ingest_touch_logs(spark, imps, clicks, dt.date(2025, 2, 1), dt.date(2025, 2, 28), path)
    assert sorted((r["touch_id"], r["month"], r["os_id"]) for r in found.collect()) == [(1, "202502", 1), (4, "202502", None)]
    assert len(plans) == 1 and "Aggregate" not in plans[0]


def test_empty_logs_make_an_empty_table(spark):
    empty = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("ad_impressions", "ad_clicks")}
    path = tempfile.mkdtemp(prefix="touches-") + "/table"
    found = ingest.ingest_touch_logs(spark, *empty.values(), dt.date(2025, 1, 1), dt.date(2025, 1, 31), path)
    assert found.count() == 0 and found.columns == list(ingest.TOUCH_TABLE_COLUMNS)


def test_streams_over_empty_logs_keep_empty_tables(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="logs-")
    for name in ("ad_impressions", "ad_clicks"):
        spark.createDataFrame([], SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    streams = [logs.log_stream(spark, folder, name) for name in ("ad_impressions", "ad_clicks")]
    hierarchy = spark.createDataFrame([], SCHEMAS["placement_hierarchy"])
    logs.start_daily_channel_volumes(
        logs.daily_channel_volumes_stream(*streams, hierarchy), f"{folder}/volumes", f"{folder}/volumes-progress"
    ).awaitTermination()
    logs.start_touch_ingest(logs.touch_ingest_stream(*streams), f"{folder}/touches", f"{folder}/touches-progress").awaitTermination()
    assert logs.read_daily_channel_volumes(spark, f"{folder}/volumes").count() == 0
    assert logs.read_touch_ingest(spark, f"{folder}/touches").count() == 0


@pytest.fixture
def berlin(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def test_the_latest_click_wins_across_a_clock_change(spark, berlin):
    # In that zone clocks went from 2:00 to 3:00 on 30 March 2025.
    rows = [(1, "u", "2025-03-30 02:30:00", "click"), (2, "u", "2025-03-30 03:10:00", "click")]
    touches = spark.createDataFrame(rows, "touch_id long, user_id string, event_time string, kind string").select(
        "touch_id", "user_id", F.col("event_time").cast("timestamp_ntz").alias("event_time"), "kind",
        F.lit("c").alias("channel"), F.lit("s").alias("sub_channel"), F.lit(True).alias("converted"),
        F.lit("2025-03-31 00:00:00").cast("timestamp_ntz").alias("conv_time"),
    )
    assert journeys.last_click_derived(touches).first()["touch_id"] == 2
