"""Reach counts each user once per label and period, and moves users only twice."""

from __future__ import annotations

import datetime as dt
import re

from pathcredit.config import StudyConfig
from pathcredit.operators.reports import exclusive_reach, reach
from pathcredit.plans.study import Study
from pathcredit.sources.tables import Tables


def _journeys(spark):
    touches = [
        ("a", "D", "X", 31), ("a", "D", "X", 32), ("a", "D", "X", 60),  # one sub-channel, in two months of one week
        ("b", "D", "X", 31), ("b", "D", "Y", 31),  # one channel, two sub-channels
        ("c", "D", "X", 31), ("c", "S", "Z", 31),
        ("d", "D", None, 31), ("e", None, None, 31),
        (None, "D", "X", 31),
    ]
    start = dt.datetime(2025, 3, 1)
    rows = [(u, c, s, start + dt.timedelta(days=d - 1)) for u, c, s, d in touches]
    return spark.createDataFrame(rows, "user_id string, channel string, sub_channel string, event_time timestamp_ntz")


def test_users_at_each_level(spark):
    got = {tuple(r)[:4]: r["users"] for r in reach(_journeys(spark)).collect()}
    assert got["1_c", None, "D", None] == 4
    assert got["1_s", None, "D", "X"] == 3
    assert got["2_c", "202503", "D", None] == 4
    assert got["2_c", "202504", "D", None] == 1
    assert got["3_s", "202514", "D", "X"] == 3
    assert got["1_c", None, None, None] == 1


def test_exclusive_users_at_each_level(spark):
    got = {tuple(r)[:4]: r["uniques"] for r in exclusive_reach(_journeys(spark)).collect()}
    assert got["1_c", None, "D", None] == 3
    assert got["1_s", None, "D", "X"] == 1
    assert got["2_s", "202504", "D", "X"] == 1
    assert ("1_s", None, "D", "Y") not in got
    assert ("1_c", None, None, None) not in got


def test_users_are_not_shuffled_per_level(spark):
    for report in (reach, exclusive_reach):
        plan = report(_journeys(spark))._jdf.queryExecution().executedPlan().toString()
        by_user = [x for x in re.findall(r"Exchange hashpartitioning\(([^)]*)", plan) if "user_id" in x]
        assert len(by_user) == 2


def test_a_study_counts_its_users_once_for_both_reports(spark, sf0001):
    study = Study(Tables(spark, sf0001), StudyConfig(), journeys=_journeys(spark))
    for found, report in ((study.reach, reach), (study.exclusive_reach, exclusive_reach)):
        assert "user_id" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, found.collect())) == sorted(map(str, report(_journeys(spark)).collect()))
    study.release()


def test_levels_share_two_orders_of_a_users_rows(spark):
    plan = reach(_journeys(spark))._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Sort \[user_id", plan)) <= 2
