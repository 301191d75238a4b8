"""Reach from stored sketches, attribution by removal, and logs against delivery, on cases with known answers."""

import datetime as dt
import random
import tempfile

import pytest

from pathcredit.operators import delivery, markov, reach_sketches

START = dt.date(2025, 3, 1)


def _touches(spark, rows):
    noon = dt.datetime.combine(START, dt.time(12))
    schema = "user_id string, event_time timestamp_ntz, channel string, sub_channel string"
    return spark.createDataFrame([(u, noon + dt.timedelta(day), *label) for u, day, *label in rows], schema)


def _reach(rows, days):
    out = set()
    for day in range(days):
        for span, before in reach_sketches.SPANS.items():
            inside = [r for r in rows if (0 if before is None else day - before) <= r[1] <= day]
            for level in "cs":
                labels = {}
                for user, _, channel, sub in inside:
                    labels.setdefault((channel, None if level == "c" else sub), set()).add(user)
                for label, users in labels.items():
                    others = set().union(*(u for other, u in labels.items() if other != label))
                    out.add((START + dt.timedelta(day), span, level, *label, len(users), len(users - others)))
    return out


def test_rolling_reach_from_touches_in_any_order(spark):
    rng = random.Random(5)
    labels = [("a", "x"), ("a", "y"), ("b", "x"), ("b", None), (None, None)]
    rows = [(f"u{rng.randint(0, 60)}", rng.randint(0, 34), *rng.choice(labels)) for _ in range(250)]
    want = _reach(rows, 40)
    path = tempfile.mkdtemp(prefix="reach-") + "/daily"
    for part in (rows[:100], rows[100:], rows[50:150]):  # late lines, and lines added again
        reach_sketches.add_touches(_touches(spark, part), path)
    found = reach_sketches.rolling_reach(reach_sketches.read_sketches(spark, path), START, START + dt.timedelta(39))
    assert {tuple(r) for r in found.collect()} == want


def _journeys(spark, paths):
    """Made-up journeys: one click per label, a minute apart."""
    rows = [
        (u * 100 + i, f"u{u}", dt.datetime(2025, 3, 1, 0, i), "click", "c", label, converted)
        for u, (path, converted) in enumerate(paths) for i, label in enumerate(path)
    ]
    schema = "touch_id long, user_id string, event_time timestamp_ntz, kind string, channel string, sub_channel string, converted boolean"
    return spark.createDataFrame(rows, schema)


def test_removal_effects_of_a_worked_example(spark):
    found = markov.markov_attribution(_journeys(spark, [("A", True), ("AAB", True), ("B", False)])).collect()
    assert {r["sub_channel"]: (r["removal_effect"], r["conversions"]) for r in found} == {
        "A": pytest.approx((0.75, 1.2)), "B": pytest.approx((0.5, 0.8)),
    }
    assert {tuple(r)[1:] for r in markov.markov_attribution(_journeys(spark, [("AB", False)])).collect()} == {(0.0, 0.0)}


def test_removal_effects_equal_a_chain_without_the_label(spark):
    rng = random.Random(2)
    paths = [([rng.choice(["A", "B", "C", None]) for _ in range(rng.randint(1, 9))], rng.random() < 0.4) for _ in range(80)]

    def chance(removed) -> float:
        steps: dict = {}
        for path, converted in paths:
            whole = [("start",), *[(x, 0) for x in path], ("end", converted, 0)]
            for a, b in zip(whole, whole[1:]):
                steps.setdefault(a, []).append(b)
        reach = dict.fromkeys(steps, 0.0)
        for _ in range(2000):
            reach = {a: sum(b[1] if len(b) == 3 else 0 if b == removed else reach[b] for b in to) / len(to) for a, to in steps.items()}
        return reach[("start",)]

    whole, found = chance(None), markov.markov_attribution(_journeys(spark, paths)).collect()
    assert len(found) == 4 and whole == pytest.approx(sum(c for _, c in paths) / 80)
    for r in found:
        assert r["removal_effect"] == pytest.approx(1 - chance((r["sub_channel"], 0)) / whole, abs=1e-9)


def test_days_without_a_log(spark):
    day = dt.datetime(2025, 3, 1, 23, 59)
    log = "touch_id long, event_time timestamp_ntz, placement_id long"
    imps = spark.createDataFrame([(1, day, 7), (1, day, 7), (2, day, 8)], log)
    billed = spark.createDataFrame([(day.date(), 7, 5, 3), (dt.date(2025, 3, 2), 7, 0, 0)], "date date, placement_id long, impressions long, clicks long")
    found = delivery.reconcile_delivery(imps, spark.createDataFrame([], log), billed)
    assert {tuple(r)[1:6] for r in found.collect()} == {(7, "both", 1, 5, -4), (8, "logs", 1, 0, 1), (7, "delivery", 0, 0, 0)}
    assert [tuple(r) for r in delivery.missing_log_days(found).collect()] == [(day.date(), "ad_clicks", 3)]
