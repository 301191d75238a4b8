"""Log files loaded in any order, again, changed or after a stop, against loading them all at once."""

import datetime as dt
import random
import tempfile

import pytest

from pathcredit import StudyConfig
from pathcredit.plans import jobs
from pathcredit.sources import incremental
from pathcredit.sources.schemas import SCHEMAS
from pathcredit.sources.tables import Tables

DAYS = [dt.date(2025, 1, 30) + dt.timedelta(i) for i in range(6)]


def _deliver(spark, folder: str, kind: str, day: dt.date, seed: int, lines: int) -> None:
    """Made-up lines of one file: some replayed, late, unidentified or without an advertiser."""
    rng = random.Random(f"{kind} {day} {seed}")
    rows = []
    for i in range(lines):
        at = dt.datetime.combine(day - dt.timedelta(rng.choice([0, 0, 0, 1, 3])), dt.time(rng.randint(0, 23)))
        tid = day.toordinal() * 1000 + i
        rows.append((tid, rng.choice(["u1", "u2", "0", None]), at, day, rng.choice([1, 1, None]), 1, 1, 1, 1, 1, 1) + (("k",) if kind == "click" else ()))
    log = incremental.LOGS[kind]
    df = spark.createDataFrame(rows + rows[:2], SCHEMAS[log]).drop("log_date").coalesce(1)
    df.write.mode("overwrite").parquet(f"{folder}/{log}/log_date={day}")


def _content(spark, table) -> tuple:
    touches = incremental.read_loaded_touches(spark, table)
    ledger = incremental.read_ledger(spark, table)
    return sorted(map(str, touches.collect())), sorted(map(str, ledger.collect()))


def test_any_order_gives_the_same_table(spark):
    folder, table = tempfile.mkdtemp(prefix="logs-"), tempfile.mkdtemp(prefix="touches-") + "/t"
    for day in reversed(DAYS):
        for kind in incremental.LOGS:
            _deliver(spark, folder, kind, day, 1, 8)
        if day.day % 2:
            incremental.load_new_files(spark, folder, table)
    _deliver(spark, folder, "click", DAYS[2], 2, 5)  # delivered again with other lines
    _deliver(spark, folder, "impression", DAYS[0], 2, 0)  # and without any
    ledger = incremental.load_new_files(spark, folder, table)
    incremental.load_new_files(spark, folder, whole := table + "-at-once")
    assert _content(spark, table) == _content(spark, whole)
    rows, touches = ledger.collect(), incremental.read_loaded_touches(spark, table)
    assert len(rows) == 12 and sum(r["touches"] for r in rows) == touches.count() > 0
    assert touches.select("kind", "touch_id").distinct().count() == touches.count()
    assert {r["lines"] for r in rows} == {0, 7, 10} and sum(r["late"] for r in rows) > 0


def test_a_stopped_load_is_repeated(spark, monkeypatch):
    folder, table = tempfile.mkdtemp(prefix="logs-"), tempfile.mkdtemp(prefix="touches-") + "/t"
    _deliver(spark, folder, "click", DAYS[0], 1, 8)
    incremental.load_new_files(spark, folder, table)
    before = _content(spark, table)
    _deliver(spark, folder, "click", DAYS[1], 1, 8)
    with monkeypatch.context() as m:
        m.setattr(incremental, "complete", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.load_new_files(spark, folder, table)
    assert _content(spark, table) == before
    incremental.load_new_files(spark, folder, table)
    incremental.load_new_files(spark, folder, whole := table + "-at-once")
    assert _content(spark, table) == _content(spark, whole) != before


def test_a_month_without_touches_disappears(spark):
    folder, table = tempfile.mkdtemp(prefix="logs-"), tempfile.mkdtemp(prefix="touches-") + "/t"
    _deliver(spark, folder, "click", dt.date(2025, 6, 15), 1, 30)
    incremental.load_new_files(spark, folder, table)
    _deliver(spark, folder, "click", dt.date(2025, 6, 15), 1, 0)
    assert [r["months"] for r in incremental.load_new_files(spark, folder, table).collect()] == [[]]
    assert incremental.read_loaded_touches(spark, table).count() == 0


def test_ledger_of_odd_lines(spark):
    folder, table = tempfile.mkdtemp(prefix="logs-"), tempfile.mkdtemp(prefix="touches-") + "/t"
    feb, march, day = dt.datetime(2025, 2, 28, 9), dt.datetime(2025, 3, 1, 9), dt.date(2025, 3, 1)
    # Made-up lines: a replay, one id in both logs, no user, no advertiser, and an unknown placement of an unknown site.
    lines = [(1, "u1", feb, 1, 1), (1, "u1", feb, 1, 1), (2, "u1", march, 1, 1), (3, None, march, 1, 1), (4, "0", march, 1, 1), (5, "u2", march, None, 1), (6, "u2", march, 1, None)]
    for kind, log in incremental.LOGS.items():
        rows = [(tid, user, at, day, advertiser, 1, place, place, None, None, None) + ((None,) if kind == "click" else ()) for tid, user, at, advertiser, place in lines]
        spark.createDataFrame(rows, SCHEMAS[log]).drop("log_date").repartition(3).write.parquet(f"{folder}/{log}/log_date={day}")
    ledger = incremental.load_new_files(spark, folder, table).collect()
    assert sorted(map(tuple, ledger)) == [(kind, day, 7, 3, 1, ["202502", "202503"]) for kind in ("click", "impression")]
    touches = incremental.read_loaded_touches(spark, table).select("kind", "touch_id").collect()
    assert sorted(map(tuple, touches)) == [(kind, tid) for kind in ("click", "impression") for tid in (1, 2, 6)]


def test_replays_are_dropped_before_the_shuffle_without_widening_rows(spark, monkeypatch):
    folder, table = tempfile.mkdtemp(prefix="logs-"), tempfile.mkdtemp(prefix="touches-") + "/t"
    _deliver(spark, folder, "click", DAYS[0], 1, 8)
    plans, stored = [], incremental.stored
    monkeypatch.setattr(incremental, "stored", lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(df))
    incremental.load_new_files(spark, folder, table)
    assert len(plans) == 1 and "Aggregate" not in plans[0]
    above, _, below = plans[0].partition("Exchange hashpartitioning(touch_id")
    assert "WindowGroupLimit" in above and "WindowGroupLimit" in below


def test_half_a_run_is_never_published(spark, sf0001, monkeypatch):
    tables, target = Tables(spark, sf0001), jobs.RunTarget(tempfile.mkdtemp(prefix="run-"), "acme", "r1")
    assert jobs.published_run(spark, target) is None
    manifest = jobs.publish_run_outputs(spark, tables, StudyConfig(), target)
    assert manifest.filter("rows = 0").count() < manifest.count()
    before = jobs.published_run(spark, target)
    monkeypatch.setattr(jobs, "attribution_job", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        jobs.publish_run_outputs(spark, tables, StudyConfig(), target)
    after = jobs.published_run(spark, target)
    assert after == before and after.read(spark, "scorecard").count() > 0
