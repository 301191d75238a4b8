"""Daily volumes from log files arriving over several runs: late lines within the allowance count, later ones do not."""

import datetime as dt
import tempfile

from pathcredit.sources.schemas import SCHEMAS
from pathcredit.streaming import logs

HIER = "placement_id bigint, campaign_id bigint, site_id bigint, channel string, sub_channel string"


def _line(tid, day, log_day):
    # A made-up impression on placement 1 at noon of `day`, arriving in the log file of `log_day`.
    t = dt.datetime(2025, 3, day, 12, 0, 0)
    return (tid, f"u{tid}", t, dt.date(2025, 3, log_day), 1, 10, 1, 100, 1, 1, 1)


def test_late_lines_count_until_the_day_closes(spark):
    work = tempfile.mkdtemp(prefix="late-")
    imp_dir, clk_dir = f"{work}/impressions", f"{work}/clicks"
    table, ckpt = f"{work}/table", f"{work}/ckpt"
    hierarchy = spark.createDataFrame([(1, 10, 100, "Display", "Direct Buy")], HIER)
    spark.createDataFrame([], SCHEMAS["ad_clicks"]).write.mode("append").parquet(clk_dir)

    def arrive(rows):
        spark.createDataFrame(rows, SCHEMAS["ad_impressions"]).coalesce(1).write.mode("append").parquet(imp_dir)
        volumes = logs.daily_channel_volumes_stream(
            logs.log_stream(spark, imp_dir, "ad_impressions", pattern="*.parquet"),
            logs.log_stream(spark, clk_dir, "ad_clicks", pattern="*.parquet"),
            hierarchy,
        )
        logs.start_daily_channel_volumes(volumes, table, ckpt).awaitTermination()
        got = logs.read_daily_channel_volumes(spark, table).collect()
        return {r["date"].day: r["impressions"] for r in got}

    # Days 1 to 10, each logged on its own day; the second line of day 3 is a replay.
    first = [_line(i, i, i) for i in range(1, 11)] + [_line(3, 3, 3)]
    assert arrive(first) == {d: 1 for d in range(1, 11)}
    # A line of day 7 arriving four days late, with day 11's own line: it still counts.
    assert arrive([_line(107, 7, 11), _line(11, 11, 11)])[7] == 2
    # A line logged thirteen days after its event does not count; one logged in time does, although its file arrives last.
    after = arrive([_line(20, 20, 20), _line(108, 8, 21)])
    assert after[8] == 1 and after[20] == 1
    assert arrive([_line(109, 8, 9), _line(3, 3, 3)])[8] == 2


def test_months_loaded_in_reverse_keep_every_touch(spark):
    work = tempfile.mkdtemp(prefix="reverse-")
    folder = f"{work}/logs"
    spark.createDataFrame([], SCHEMAS["ad_clicks"]).write.parquet(f"{folder}/ad_clicks.parquet")
    for days in ((25, 28), (1, 4), (1, 2)):  # the last files repeat lines of the ones before
        rows = [_line(d, d, d) for d in range(days[0], days[1] + 1)]
        spark.createDataFrame(rows, SCHEMAS["ad_impressions"]).repartition(3).write.mode("append").parquet(f"{folder}/ad_impressions.parquet")
        touches = logs.touch_ingest_stream(logs.log_stream(spark, folder, "ad_impressions"), logs.log_stream(spark, folder, "ad_clicks"))
        logs.start_touch_ingest(touches, f"{work}/table", f"{work}/ckpt").awaitTermination()
    ids = sorted(r["touch_id"] for r in logs.read_touch_ingest(spark, f"{work}/table").collect())
    assert ids == [1, 2, 3, 4, 25, 26, 27, 28]


def test_only_batches_compared_with_a_table_are_kept(spark, monkeypatch):
    table = f"{tempfile.mkdtemp(prefix='kept-')}/table"
    kept, frame = [], type(spark.range(0))
    persist = frame.persist
    monkeypatch.setattr(frame, "persist", lambda df, *a: kept.append(df) or persist(df, *a))
    # Made-up lines: replays within and between batches, no user, no advertiser, and an unknown placement.
    first = [_line(1, 1, 1), _line(1, 1, 1), (2, None, *_line(2, 1, 1)[2:]), (*_line(3, 1, 1)[:4], None, *_line(3, 1, 1)[5:])]
    second = [_line(1, 1, 1), _line(4, 2, 2), (*_line(5, 2, 2)[:6], None, *_line(5, 2, 2)[7:])]
    clicks = spark.createDataFrame([], SCHEMAS["ad_clicks"])
    for number, rows in enumerate((first, second)):
        touches = logs.touch_ingest_stream(spark.createDataFrame(rows, SCHEMAS["ad_impressions"]), clicks)
        logs._append_new_touches(table)(touches, number)
        assert len(kept) == number
    assert sorted(r["touch_id"] for r in logs.read_touch_ingest(spark, table).collect()) == [1, 4, 5]


def test_replays_are_dropped_before_the_shuffle_without_widening_rows(spark):
    touches = logs.touch_ingest_stream(spark.createDataFrame([_line(1, 1, 1)] * 2, SCHEMAS["ad_impressions"]), spark.createDataFrame([], SCHEMAS["ad_clicks"]))
    rows = logs._new_rows(touches, f"{tempfile.mkdtemp(prefix='new-')}/table", ["touch_id"], "month")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert rows.count() == 1 and "Aggregate" not in plan and plan.count("WindowGroupLimit") == 2
