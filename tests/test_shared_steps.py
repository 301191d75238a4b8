"""Steps that many reports share read the logs once and order touches cheaply."""

from __future__ import annotations

import datetime as dt
import tempfile

from pathcredit.config import StudyConfig
from pathcredit.operators.channels import dedupe_touches
from pathcredit.plans import jobs
from pathcredit.plans.study import Study
from pathcredit.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_simultaneous_touches_keep_one_row_without_a_sort_aggregate(spark):
    noon = dt.datetime(2025, 3, 1, 12)
    rows = [
        (3, "impression", "a", noon, "D", None), (9, "click", "a", noon, "D", None), (8, "click", "a", noon, "D", None),
        (1, "impression", "a", noon, "D", "X"), (2, "impression", None, noon, "D", "X"), (2, "impression", None, noon, "D", "X"),
    ]
    touches = spark.createDataFrame(rows, "touch_id long, kind string, user_id string, event_time timestamp_ntz, channel string, sub_channel string")
    found = dedupe_touches(touches)
    assert sorted(r["touch_id"] for r in found.collect()) == [1, 2, 8]
    assert "SortAggregate" not in _plan(found)


def test_first_conversions_do_not_read_the_touches_again(spark, sf0001):
    study = Study(Tables(spark, sf0001), StudyConfig())
    assert "ad_impressions" not in _plan(study.first_conversions)
    assert "ad_impressions" not in _plan(study.converters)
    assert study.converters.join(study.first_conversions, "user_id", "left_anti").isEmpty()
    study.release()


def test_the_journey_job_writes_its_touches_once(spark, sf0001, monkeypatch):
    kept, keep = [], Study._keep
    monkeypatch.setattr(Study, "_keep", lambda study, df: kept.append(df.columns) or keep(study, df))
    found = jobs.journey_build_job(spark, Tables(spark, sf0001), StudyConfig(), jobs.RunTarget(tempfile.mkdtemp(prefix="run-")))
    assert not found.isEmpty()
    assert not [columns for columns in kept if "touch_id" in columns]


def test_a_sample_by_ratio_is_no_copy_of_the_journeys(spark, sf0001):
    study = Study(Tables(spark, sf0001), StudyConfig())
    assert sorted(study.sample.inputFiles()) == sorted(study.journeys.inputFiles())
    study.release()


def test_a_whole_study_writes_its_journeys_once(spark, sf0001, monkeypatch):
    kept, keep = [], Study._keep
    monkeypatch.setattr(Study, "_keep", lambda study, df: kept.append(df.columns) or keep(study, df))
    found = jobs.whole_study_job(Tables(spark, sf0001), StudyConfig(), jobs.RunTarget(tempfile.mkdtemp(prefix="run-")))
    assert not found.isEmpty()
    assert not [columns for columns in kept if "touch_id" in columns and "weight" not in columns]
