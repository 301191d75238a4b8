"""Credit and dashboard operators on a few made-up rows, with the results worked out by hand."""

import datetime as dt
import tempfile

from pathcredit.config import Periods, StudyConfig
from pathcredit.operators import attribution, dashboard, journeys, paths, reports
from pathcredit.plans import jobs
from pathcredit.sources.tables import Tables

CARD = "level string, channel string, sub_channel string, users long, clicks long, impressions long, conversions double, lc_conversions long, media_cost double"


def found(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def card(spark):
    return spark.createDataFrame(
        [
            ("1_c", "X", None, 4, 10, 30, 6.0, 4, 20.0),
            ("1_c", "Y", None, 2, 0, 0, 1.0, 0, 5.0),
            ("1_s", "X", "a", 3, 5, 5, 3.0, 2, 5.0),
            ("1_s", "X", "b", 2, 5, 25, 3.0, 2, 15.0),
        ],
        CARD,
    )


def touches(spark):
    at = dt.datetime(2025, 4, 1, 12)
    rows = [(1, "X", "a", True), (1, "X", "a", True), (1, "X", "b", True), (2, "X", "a", True), (3, "X", "b", False), (3, "Y", "c", False)]
    return spark.createDataFrame([(str(u), c, s, v, at if v else None) for u, c, s, v in rows], "user_id string, channel string, sub_channel string, converted boolean, conv_time timestamp")


def test_feature_credit(spark):
    shares = spark.createDataFrame([("A_1", 0.5), ("A_1", 0.25), ("A_2", 0.25), ("B_1", 1.0)], "model_feature string, share double")
    assert found(attribution.feature_credit(shares), "model_feature", "sub_channel", "credit", "sub_channel_credit") == {
        ("A_1", "A", 0.75, 1.0),
        ("A_2", "A", 0.25, 1.0),
        ("B_1", "B", 1.0, 1.0),
    }


def test_reallocation_matrix(spark):
    credited = spark.createDataFrame([(1, "a", 0.5), (1, "b", 0.5), (2, "a", 1.0)], "user_id long, sub_channel string, weight double")
    last = spark.createDataFrame([(1, "a"), (2, "c")], "user_id long, sub_channel string")
    assert found(paths.reallocation_matrix(credited, last), "touch_label", "last_click_label", "weight") == {
        ("a", "a", 0.5),
        ("b", "a", 0.5),
        ("a", "c", 1.0),
        ("b", "c", 0.0),
    }


def test_daily_totals_add_up_channels_only(spark):
    day = dt.date(2025, 4, 1)
    rows = [("c", day, 1.5, 2, 3, 4.0, None), ("c", day, 0.5, 1, 1, None, 7.0), ("s", day, 9.0, 9, 9, 9.0, 9.0)]
    daily = spark.createDataFrame(rows, "grain string, date date, weight double, clicks long, impressions long, media_cost double, revenue double")
    assert found(dashboard.daily_totals(daily), "date", "weight", "clicks", "impressions", "media_cost", "revenue") == {(day, 2.0, 3, 4, 4.0, 7.0)}


def test_attribution_gain(spark):
    assert found(dashboard.attribution_gain(card(spark)), "sub_channel", "gain") == {("a", 0.5), ("b", 0.5)}


def test_frequency_cost_by_both_labels(spark):
    response = dashboard.frequency_response(touches(spark), "channel")
    assert found(dashboard.frequency_cost(response, card(spark)), "label", "frequency", "users", "cpi", "cost") == {
        ("X", 3, 1, 0.5, 1.5),
        ("X", 1, 2, 0.5, 1.0),
        ("Y", 1, 1, None, None),
    }
    response = dashboard.frequency_response(touches(spark), "sub_channel")
    assert ("a", 2, 1, 0.5, 1.0) in found(
        dashboard.frequency_cost(response, card(spark), "sub_channel"), "label", "frequency", "users", "cpi", "cost"
    )


def test_average_frequency(spark):
    assert found(dashboard.average_frequency(touches(spark), card(spark)), "level", "channel", "sub_channel", "avg_frequency", "users") == {
        ("1_c", "X", None, 5 / 3, 4),
        ("1_c", "Y", None, 1.0, 2),
        ("1_s", "X", "a", 1.5, 3),
        ("1_s", "X", "b", 1.0, 2),
        ("1_s", "Y", "c", 1.0, None),
    }


def test_exclusive_converters(spark):
    rows = reports.exclusive_converters(touches(spark)).filter("level LIKE '1%'")
    assert found(rows, "level", "channel", "sub_channel", "converters") == {("1_c", "X", None, 2), ("1_s", "X", "a", 1)}


def test_first_conversions_of_booked_placements_only(spark):
    at = dt.datetime(2025, 4, 1)
    columns = "user_id string, event_time timestamp, conversion_id long, revenue double, placement_id long, keyword_id string, os_id long, browser_id long, site_id long"
    conversions = spark.createDataFrame([("u", at, 1, 1.0, 7, "0", 1, 1, 1), ("u", at + dt.timedelta(1), 2, 1.0, 8, "0", 1, 1, 1)], columns)
    users = spark.createDataFrame([("u",)], "user_id string")
    booked = spark.createDataFrame([(8, 1, 1, "X", "a")], "placement_id long, campaign_id long, site_id long, channel string, sub_channel string")
    for how, first in (("left", 1), ("inner", 2)):
        got = journeys.first_conversions(conversions, users, users.limit(0), Periods(), how, booked)
        assert found(got, "user_id", "conversion_id") == {("u", first)}


def test_dashboard_bundle_holds_both_grains_and_all_periods(spark, sf0001):
    tables, config, target = Tables(spark, sf0001), StudyConfig(credit_rule="even"), jobs.RunTarget(tempfile.mkdtemp(prefix="run-"))
    jobs.journey_build_job(spark, tables, config, target)
    jobs.attribution_job(spark, tables, config, target)
    saved = found(jobs.dashboard_datasets_job(spark, tables, config, target), "table", "rows")
    assert {t for t, _ in saved} == set(jobs.DASHBOARD_TABLES) and all(n > 0 for _, n in saved)
    periods = target.read(spark, "frequency_response_by_period")
    assert found(periods, "grain", "period") == {(g, p) for g in ("channel", "sub_channel") for p in ("day", "week", "month")}
