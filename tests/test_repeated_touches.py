"""Only touches that may have a simultaneous duplicate are shuffled and sorted; the rows kept are the same."""

from __future__ import annotations

import datetime as dt

from pathcredit.config import StudyConfig
from pathcredit.operators.channels import dedupe_touches, repeated_touches
from pathcredit.plans.study import Study
from pathcredit.sources.tables import Tables


def test_touches_without_a_duplicate_stay_where_they_are(spark):
    noon = dt.datetime(2025, 3, 1, 12)
    rows = [
        (3, "impression", "a", noon, "D", None), (9, "click", "a", noon, "D", None), (8, "click", "a", noon, "D", None),
        (1, "impression", "a", noon, "D", "X"), (2, "impression", None, noon, "D", "X"), (2, "impression", None, noon, "D", "X"),
    ] + [(100 + i, "impression", "b", noon + dt.timedelta(minutes=i), "D", "X") for i in range(500)]
    touches = spark.createDataFrame(rows, "touch_id long, kind string, user_id string, event_time timestamp_ntz, channel string, sub_channel string")
    found = dedupe_touches(touches, repeated_touches(touches))
    assert found.columns == dedupe_touches(touches).columns
    assert sorted(map(str, found.collect())) == sorted(map(str, dedupe_touches(touches).collect()))
    assert sorted(r["touch_id"] for r in found.collect())[:3] == [1, 2, 8]
    assert repeated_touches(touches).count() <= 3


def test_a_study_sorts_only_repeated_touches(spark, sf0001):
    study = Study(Tables(spark, sf0001), StudyConfig())
    plan = study.mapped_touches._jdf.queryExecution().optimizedPlan().toString()
    assert plan.split("\n")[0].startswith("Union")
    plain = dedupe_touches(study.labelled_touches)
    assert study.mapped_touches.exceptAll(plain).isEmpty() and plain.exceptAll(study.mapped_touches).isEmpty()
    study.release()
