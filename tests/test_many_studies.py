"""Studies run together against the same studies run one by one."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from pathcredit import Conditions, Periods, StudyConfig
from pathcredit.plans import many_studies
from pathcredit.plans.study import Study
from pathcredit.sources.schemas import SCHEMAS
from pathcredit.sources.tables import Tables

MEASURES = ("users", "converters", "clicks", "impressions", "lc_conversions")


def _alone(tables, config) -> dict:
    """One study's measures and credited conversions per label."""
    study = Study(tables, config)
    out: dict = {}

    def add(df, name):
        for r in df.collect():
            out.setdefault((r["channel"], r["sub_channel"]), dict.fromkeys((*MEASURES, "conversions"), 0))[name] = r[name]

    by_label = study.journeys.groupBy("channel", "sub_channel")
    add(by_label.agg(F.count_distinct("user_id").alias("users")), "users")
    add(by_label.agg(F.count_distinct(F.when(F.col("converted"), F.col("user_id"))).alias("converters")), "converters")
    for kind in ("click", "impression"):
        add(by_label.agg(F.count_if(F.col("kind") == kind).alias(f"{kind}s")), f"{kind}s")
    add(study.last_click_recorded.groupBy("channel", "sub_channel").agg(F.count("*").alias("lc_conversions")), "lc_conversions")
    add(study.credited_touches.groupBy("channel", "sub_channel").agg(F.sum("weight").alias("conversions")), "conversions")
    study.release()
    return out


def _rows(df, name: str, study: str) -> dict:
    found = {(r["channel"], r["sub_channel"]): r.asDict() for r in df.filter(F.col(name) == study).collect()}
    return {label: {m: r[m] for m in (*MEASURES, "conversions")} for label, r in found.items()}


def test_months_equal_single_studies_and_do_not_depend_on_each_other(spark, sf001):
    tables, root = Tables(spark, sf001), tempfile.mkdtemp(prefix="months-")
    found = many_studies.monthly_studies_job(tables, root, ("202502", "202503"))
    for month, end in (("202502", "2025-02-28"), ("202503", "2025-03-31")):
        start = dt.date.fromisoformat(f"{month[:4]}-{month[4:]}-01")
        periods = Periods(start - dt.timedelta(days=14), start - dt.timedelta(days=1), start, end)
        want = _alone(tables, StudyConfig(periods=periods))
        got = _rows(found, "study_month", month)
        assert got.keys() == want.keys()
        for label, row in want.items():
            assert got[label] == pytest.approx(row, rel=1e-4, abs=1e-6)
    before = sorted(map(str, found.filter("study_month = '202502'").collect()))
    many_studies.monthly_studies_job(tables, root, ("202503",))
    kept = many_studies.read_studies(tables, root, "default", ["202502"])
    assert sorted(map(str, kept.withColumnRenamed("study", "study_month").collect())) == before


def test_business_lines_equal_single_studies(spark, sf001):
    tables, root = Tables(spark, sf001), tempfile.mkdtemp(prefix="lines-")
    found = many_studies.business_line_studies_job(tables, root)
    for line in ("Online Store", "Membership"):
        want = _alone(tables, StudyConfig(business_lines=(line,), conditions=Conditions(sub_types=None)))
        got = _rows(found, "report_name", line)
        assert got.keys() == want.keys()
        for label, row in want.items():
            assert got[label] == pytest.approx(row, rel=1e-4, abs=1e-6)


def _logs(spark, users: dict[str, tuple[int, bool]]) -> Tables:
    """Made-up logs: each user has one impression in the month and, if told so, a later purchase."""
    at = dt.datetime
    imps = [(i, u, at(2025, month, 5), dt.date(2025, month, 5), 1, 1, 1, 1, 1, 1, 1) for i, (u, (month, _)) in enumerate(users.items())]
    acts = [
        (i, u, at(2025, month, 6), dt.date(2025, month, 6), "a", "sale", "purchase", 1, None, 1, 1, 1, 1, "0", 1, 1, 1)
        for i, (u, (month, bought)) in enumerate(users.items()) if bought
    ]
    frames = {"ad_impressions": imps, "ad_clicks": [], "site_activity": acts, "activity_categories": [("a", "sale", "purchase", 1, "x")], "placement_hierarchy": []}
    return Tables(spark, None, {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in frames.items()})


def test_months_without_both_classes(spark):
    tables = _logs(spark, {"a": (2, True), "b": (2, True), "c": (3, False), "d": (4, True), "e": (4, False)})
    found = many_studies.monthly_studies_job(tables, tempfile.mkdtemp(prefix="months-"))
    assert {r["study_month"]: (r["users"], r["converters"], r["conversions"]) for r in found.collect()} == {
        "202502": (2, 2, None), "202503": (1, 0, 0.0), "202504": (2, 1, pytest.approx(1.0)),
    }


def test_one_failing_study_does_not_stop_the_others(spark, monkeypatch):
    tables = _logs(spark, {"a": (2, True), "b": (2, False), "d": (4, True), "e": (4, False)})
    fit = many_studies._credit

    def failing(tables, config, own, target):
        if target.run_id == "202502":
            raise ArithmeticError("no fit")
        return fit(tables, config, own, target)

    monkeypatch.setattr(many_studies, "_credit", failing)
    root = tempfile.mkdtemp(prefix="months-")
    with pytest.raises(many_studies.StudiesFailedError, match="202502: no fit"):
        many_studies.monthly_studies_job(tables, root)
    assert many_studies.read_studies(tables, root, "default", ["202504"]).count() == 1
