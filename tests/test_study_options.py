"""Study options: each one changes what the study's journeys or reports hold, and nothing else."""

import pytest
from pyspark.sql import functions as F

from pathcredit.config import StudyConfig
from pathcredit.functions.levels import LEVEL_KEYS
from pathcredit.operators import sampling
from pathcredit.plans.study import Study
from pathcredit.sources.tables import Tables


@pytest.fixture(scope="module")
def study(spark, sf0001):
    made = []

    def build(**options) -> Study:
        made.append(Study(Tables(spark, sf0001), StudyConfig(credit_rule="even", **options)))
        return made[-1]

    yield build
    for s in made:
        s.release()


@pytest.fixture(scope="module")
def plain(study):
    return study()


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=repr)


JOURNEY = ("touch_id", "user_id", "kind", "sub_channel", "converted")


def test_dropped_sub_channels_leave_every_report(study, plain):
    dropped = plain.journeys.groupBy("sub_channel").count().orderBy(F.desc("count")).first()["sub_channel"]
    found = study(dropped_sub_channels=(dropped,))
    assert rows(found.journeys, *JOURNEY) == [r for r in rows(plain.journeys, *JOURNEY) if r[3] != dropped]
    assert found.event_volumes.filter(F.col("sub_channel") == dropped).count() == 0


def test_touch_cap(study, plain):
    found = study(max_touches=1)
    most = found.journeys.groupBy("user_id", "channel", "sub_channel", "kind").count().agg(F.max("count")).first()[0]
    assert most == 1 < plain.journeys.count() - found.journeys.count()


def test_relabelled_touches_move_clicks_to_impressions(study, plain):
    names = tuple(r[0] for r in plain.journeys.select("sub_channel").distinct().collect() if r[0])
    found = study(relabelled_sub_channels=names)
    before, after = ({r[0]: r[2] for r in rows(s.journeys, *JOURNEY)} for s in (plain, found))
    changed = {t for t in before if before[t] != after[t]}
    assert before.keys() == after.keys() and changed
    assert {before[t] for t in changed} == {"click"} and {after[t] for t in changed} == {"impression"}


def test_sample_modes(study, plain):
    converters, others = sampling.class_counts(plain.journeys)
    assert sampling.class_counts(study(sample_mode="all").sample) == (converters, others)
    assert sampling.class_counts(study(sample_mode="exact_ratio", sample_ratio=2).sample) == (converters, min(others, 2 * converters))
    limited = study(sample_mode="limit", max_converters=3, max_non_converters=5)
    assert sampling.class_counts(limited.sample) == (3, 5)
    # Tables about converters describe the kept ones only.
    assert limited.converter_profile.count() == 3 < plain.converter_profile.count()


def test_business_line_and_share_of_users(study, plain, spark, sf0001):
    line = Tables(spark, sf0001)["activity_categories"].select("report_name").orderBy("report_name").first()[0]
    for found in (study(business_lines=(line,)), study(user_fraction=0.5)):
        assert 0 < found.journeys.select("user_id").distinct().count() < plain.audience


def test_revenue_comes_from_the_cost_file(study):
    found = study(revenue_option="revenue_in_costs")
    card = found.scorecard
    assert card.filter("revenue > 0").count() and card.filter("revenue != cost_revenue").count() == 0
    daily = found.daily_performance.filter("grain = 'c'").agg(F.sum("revenue")).first()[0]
    assert daily == pytest.approx(float(found.prepared_costs.agg(F.sum("revenue")).first()[0]))


@pytest.mark.parametrize("mapping", ["keyword", "keyword_placement", "placement_site"])
def test_recorded_last_click_follows_the_route(study, plain, mapping):
    found = study(mapping=mapping)
    labels = rows(found.last_click_recorded, "user_id", "channel", "sub_channel")
    assert labels and labels != rows(plain.last_click_recorded, "user_id", "channel", "sub_channel")
    assert set(LEVEL_KEYS) <= set(found.last_click_rollup.columns)


@pytest.mark.parametrize("bad", [{"sample_mode": "some"}, {"user_fraction": 0}, {"max_touches": 0}])
def test_unknown_options_are_refused(bad):
    with pytest.raises(ValueError):
        StudyConfig(**bad)
