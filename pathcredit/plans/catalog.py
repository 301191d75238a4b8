"""Ready-made queries over a data folder, with the default study settings.

Each function takes ``(spark, data_dir)``, reads the tables of ``data_dir``
(``<name>.parquet`` per table) and returns a lazy DataFrame with the columns
documented on the function.  Functions of one study share a cached
:class:`~pathcredit.plans.study.Study`, so its journeys and model are built
once per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.config import StudyConfig
from pathcredit.functions.columns import user_draw
from pathcredit.operators import (
    attribution,
    channels,
    cohorts,
    dashboard,
    features,
    journeys as journey_ops,
    paths,
    reports,
    sampling,
)
from pathcredit.plans.study import Study, cached_study, study_for
from pathcredit.sources import hierarchy
from pathcredit.sources.tables import Tables

TOUCH_OUT = ("touch_id", "user_id", "event_time", "kind", "channel", "sub_channel")
JOURNEY_OUT = TOUCH_OUT + ("converted", "conv_time")

# Default options of the variant queries.
DROPPED_SUB_CHANNELS = ("Newsletter",)
GATEWAY_SUB_CHANNELS = ("Brand_Search",)
TOUCH_CAP = 100
BUSINESS_LINES = ("Online Store",)
USER_FRACTION = 0.1
MAX_CONVERTERS = 50_000
MAX_NON_CONVERTERS = 500_000


def _journey_rows(df: DataFrame) -> DataFrame:
    return df.select(*JOURNEY_OUT)


# -- cohort, labels and journeys -------------------------------------------


def mapped_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identified users' touches in the study window, labelled by placement, simultaneous duplicates removed."""
    return study_for(spark, data_dir).mapped_touches.select(
        "touch_id",
        "user_id",
        "event_time",
        "kind",
        "placement_id",
        "channel",
        "sub_channel",
        "keyword_id",
        "os_id",
        "browser_id",
        "city_id",
    )


def selected_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site activities that count as conversions (default: sub-type 'purchase')."""
    return study_for(spark, data_dir).conversions.select(
        "conversion_id",
        "user_id",
        "event_time",
        "activity_id",
        "activity_type",
        "activity_sub_type",
        "event_id",
        "revenue",
        "placement_id",
        "keyword_id",
        "os_id",
        "browser_id",
    )


def warmup_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who converted in the warm-up and are excluded from the study."""
    return study_for(spark, data_dir).warmup_converters


def first_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each touched user's earliest main-period conversion."""
    return study_for(spark, data_dir).first_conversions.select(
        "user_id", "conversion_id", "conv_time", "revenue", "placement_id", "keyword_id", "os_id", "browser_id"
    )


def user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-conversion revenue and total main-period revenue per converting user."""
    return study_for(spark, data_dir).user_revenue


def converter_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches strictly before each user's first conversion."""
    return study_for(spark, data_dir).converter_touches.select(
        *TOUCH_OUT, "placement_id", "conv_time", "conversion_id"
    )


def journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's journey: converters up to their first conversion, everyone else whole."""
    return study_for(spark, data_dir).journeys.select(
        *TOUCH_OUT,
        "placement_id",
        "os_id",
        "browser_id",
        "city_id",
        "converted",
        "conv_time",
        "conversion_id",
    )


def converter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """First conversion of each true converter with its calendar, device and browser."""
    return study_for(spark, data_dir).converter_profile.select(
        "user_id",
        "conversion_id",
        "conv_time",
        "conv_date",
        "conv_weekday",
        "conv_hour",
        "os_id",
        "browser_id",
        "placement_id",
        "keyword_id",
        "revenue",
    )


def last_click_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-click baseline from each converter's path."""
    from pathcredit.operators.journeys import last_click_derived as op

    return op(study_for(spark, data_dir).journeys)


def last_click_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-click baseline from the placement credited on the conversion row."""
    return study_for(spark, data_dir).last_click_recorded.select(
        "user_id", "conversion_id", "conv_time", "placement_id", "channel", "sub_channel"
    )


# -- alternative channel routes ----------------------------------------------


def _routed(spark: SparkSession, data_dir: str, mapping: str) -> DataFrame:
    return study_for(spark, data_dir, StudyConfig(mapping=mapping)).mapped_touches


def keyword_channel_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search clicks labelled through keyword -> search campaign -> keyword hierarchy; the rest by placement."""
    return _routed(spark, data_dir, "keyword").select(
        "touch_id", "user_id", "event_time", "kind", "placement_id", "keyword_id", "channel", "sub_channel"
    )


def keyword_placement_channel_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """As keyword routing, with search clicks matched on search campaign and placement."""
    return _routed(spark, data_dir, "keyword_placement").select(
        "touch_id", "user_id", "event_time", "kind", "placement_id", "keyword_id", "channel", "sub_channel"
    )


def placement_site_channel_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches labelled by (placement, site); search clicks by keyword with a paid-search default."""
    return _routed(spark, data_dir, "placement_site").select(
        "touch_id", "user_id", "event_time", "kind", "placement_id", "site_id", "channel", "sub_channel"
    )


# -- journey variants -----------------------------------------------------------


def journeys_without_sub_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys less the listed sub-channels (default ``Newsletter``); converter status unchanged."""
    j = study_for(spark, data_dir).journeys
    return _journey_rows(channels.drop_sub_channels(j, DROPPED_SUB_CHANNELS))


def gateway_relabelled_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys whose converters' final gateway touches (default ``Brand_Search``) count as impressions."""
    j = study_for(spark, data_dir).journeys
    return _journey_rows(journey_ops.relabel_gateway(j, GATEWAY_SUB_CHANNELS))


def capped_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys with at most 100 earliest touches per user, label and kind."""
    return _journey_rows(journey_ops.cap_touches(study_for(spark, data_dir).journeys, TOUCH_CAP))


def prior_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with a click or a site visit in the 90 days before warm-up through its end."""
    s = study_for(spark, data_dir)
    return cohorts.prior_visitors(s.clicks(), s.activity(), s.periods)


COHORT_OUT = ("touch_id", "user_id", "event_time", "channel", "sub_channel", "converted", "conv_time")


def new_visitor_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression journeys of first-time visitors; the outcome is a main-period click or visit."""
    return study_for(spark, data_dir).new_visitor_cohort.select(*COHORT_OUT)


def new_converter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impression journeys of users new to the brand; the outcome is their first selected conversion."""
    return study_for(spark, data_dir).new_converter_cohort.select(*COHORT_OUT)


def _variant(spark: SparkSession, data_dir: str, name: str, **tables: DataFrame) -> Study:
    def build() -> Study:
        base = Tables(spark, data_dir)
        return Study(base.replace(**{k: v(base) for k, v in tables.items()}))

    return cached_study(spark, data_dir, name, build)


def business_line_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys of one business line: conversions by report name, touches by advertiser tag containers."""
    return _journey_rows(study_for(spark, data_dir, StudyConfig(business_lines=BUSINESS_LINES)).journeys)


def campaign_excluded_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys rebuilt without the campaigns that the placement hierarchy does not book.

    The excluded list is every campaign of the ad logs with no hierarchy row
    (id 0, "no campaign", is never excluded); rows with a null campaign stay.
    """
    base = Tables(spark, data_dir)
    excluded = cohorts.unbooked_campaigns(base["ad_impressions"], base["ad_clicks"], base["placement_hierarchy"])

    def drop(name):
        return lambda t: cohorts.exclude_campaigns(t[name], excluded)

    s = _variant(
        spark,
        data_dir,
        f"campaign_excluded:{','.join(map(str, excluded))}",
        ad_impressions=drop("ad_impressions"),
        ad_clicks=drop("ad_clicks"),
        site_activity=drop("site_activity"),
    )
    return _journey_rows(s.journeys)


def converter_only_warmup_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys keeping warm-up touches only for users with a main-period first conversion."""
    s = study_for(spark, data_dir)
    return _journey_rows(journey_ops.keep_warmup_for_converters(s.journeys, s.first_conversions, s.periods))


# -- samples -------------------------------------------------------------------------


def ratio_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every converter and a seeded share of non-converters (ratio 20, seed 42), whole users."""
    return _journey_rows(study_for(spark, data_dir).sample)


def user_fraction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journeys built from the logs of a seeded 10% of users (draws below the fraction)."""
    return _journey_rows(study_for(spark, data_dir, StudyConfig(user_fraction=USER_FRACTION)).journeys)


def exact_ratio_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every converter and exactly min(20 x converters, non-converters) non-converters."""
    c = StudyConfig()
    return _journey_rows(sampling.sample_exact_ratio(study_for(spark, data_dir).journeys, c.sample_ratio, c.sample_seed))


def limit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 50,000 converters and 500,000 non-converters, smallest draws first."""
    j = study_for(spark, data_dir).journeys
    return _journey_rows(sampling.sample_by_limit(j, MAX_CONVERTERS, MAX_NON_CONVERTERS, StudyConfig().sample_seed))


def sample_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled and total converters, non-converters and users."""
    s = study_for(spark, data_dir)
    return sampling.sample_counts(s.journeys, s.sample)


# -- features, model and credit --------------------------------------------------------


def feature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sampled user and feature (sub-channel with '_1' click or '_2' impression)."""
    return study_for(spark, data_dir).feature_counts.select("user_id", "feature", "n")


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sampled user against every feature of the sample, zeros filled, with the 0/1 label."""
    return features.label_features(study_for(spark, data_dir).feature_counts)


def constant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features with one value over all sampled users (implied zeros included)."""
    s = study_for(spark, data_dir)
    return features.constant_features(s.feature_counts, s.sample_totals[0])


def rare_feature_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: users, converters and whether it joins the rare pool of its kind."""
    return study_for(spark, data_dir).pools


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled, summed and capped counts per sampled user and model feature, with the label."""
    return study_for(spark, data_dir).model_features


def fit_conversion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the bounded logistic model with the deviance on every row."""
    return study_for(spark, data_dir).coefficients


def removal_effect_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per converter and model feature: removal effect and its share of the conversion."""
    return study_for(spark, data_dir).shares


def feature_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total share per model feature and per sub-channel."""
    return attribution.feature_credit(study_for(spark, data_dir).shares)


CREDIT_OUT = (
    "touch_id",
    "user_id",
    "event_time",
    "kind",
    "channel",
    "sub_channel",
    "model_feature",
    "weight",
    "revenue",
    "conv_time",
)
CALENDAR_OUT = (
    "date",
    "weekday",
    "hour",
    "week",
    "month",
    "conv_date",
    "conv_weekday",
    "conv_hour",
    "conv_week",
    "conv_month",
)


def credited_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converter touches of the sample with weight (default rule), revenue and calendar keys."""
    return study_for(spark, data_dir).credited_touches.select(*CREDIT_OUT, *CALENDAR_OUT)


def credited_touches_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converter touches credited by the even rule: a feature's share split over its touches."""
    return study_for(spark, data_dir).credited(rule="even").select(*CREDIT_OUT)


# -- reports ------------------------------------------------------------------------------


def audience_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and converters, touch rows, clicks and impressions of the journeys."""
    return reports.audience_size(study_for(spark, data_dir).journeys)


def reach_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per channel and sub-channel at six levels of the touch period."""
    return study_for(spark, data_dir).reach


def approx_reach_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach at six levels with HyperLogLog++ user counts."""
    return reports.approx_reach(study_for(spark, data_dir).journeys)


def exclusive_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users reached by one channel or one sub-channel only, at six levels."""
    return study_for(spark, data_dir).exclusive_reach


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks by labels, date, weekday, hour, converter flag and OS."""
    return study_for(spark, data_dir).cube


def event_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and impressions at six levels."""
    return study_for(spark, data_dir).event_volumes


def sub_channel_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click and impression totals per sub-channel with ranks."""
    return reports.sub_channel_volumes(study_for(spark, data_dir).cube)


def last_click_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded last-click conversions at six levels by conversion period."""
    return study_for(spark, data_dir).last_click_rollup


def credit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed conversions and revenue at six levels by conversion period."""
    return study_for(spark, data_dir).credit_rollup


def exclusive_converters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converters with a one-channel or one-sub-channel path at six levels."""
    return study_for(spark, data_dir).exclusive_converters


def days_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean days from first touch to conversion by the first touch's labels and period."""
    return study_for(spark, data_dir).days_to_convert


def prepared_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analyst cost file parsed and cleaned."""
    return study_for(spark, data_dir).prepared_costs


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost-file volumes, media cost and revenue at six levels."""
    return study_for(spark, data_dir).cost_rollup


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every six-level measure in one table."""
    return study_for(spark, data_dir).scorecard


def daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and channel or sub-channel: weight, revenue, volumes and media cost."""
    return study_for(spark, data_dir).daily_performance


def daypart_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes and conversions by OS, weekday, hour and daypart."""
    s = study_for(spark, data_dir)
    return reports.daypart_activity(s.journeys, s.converter_profile)


def os_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and converters per OS and sub-channel."""
    s = study_for(spark, data_dir)
    return reports.os_distribution(s.journeys, s.tables["os_lookup"])


def city_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users and converters per city and sub-channel."""
    s = study_for(spark, data_dir)
    return reports.city_distribution(s.journeys, s.tables["city_lookup"])


def multi_device_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and converter touches per sub-channel by the user's number of OSs."""
    return reports.multi_device_distribution(study_for(spark, data_dir).journeys, "os")


def delivered_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend implied by each placement's billing method and rate per day."""
    return reports.delivered_spend(Tables(spark, data_dir)["placement_delivery"])


def cost_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volumes per sub-channel with zero cost and revenue to fill in."""
    return reports.cost_template(study_for(spark, data_dir).cube)


# -- paths ------------------------------------------------------------------------------------


def collapsed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled users' sub-channel paths with consecutive repeats merged."""
    return study_for(spark, data_dir).collapsed_paths("sub_channel")


def full_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled users' full sub-channel sequences, newest first."""
    return paths.full_paths(study_for(spark, data_dir).sample, "sub_channel")


def path_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, conversions, scaled users, rate and mean length per collapsed path, ranked."""
    return study_for(spark, data_dir).path_performance


def path_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 steps of each collapsed path as padded columns."""
    return paths.path_steps(study_for(spark, data_dir).path_positions)


def path_length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled users and conversions by raw path length, overall and per channel in the path."""
    return study_for(spark, data_dir).path_lengths("channel")


def path_length_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path length report per sub-channel and month of the last touch."""
    s = study_for(spark, data_dir)
    return paths.path_length_by_month(s.sample, *s.scale)


def reallocation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit by touch sub-channel against the recorded last-click sub-channel, zero-filled."""
    s = study_for(spark, data_dir)
    return paths.reallocation_matrix(s.credited_touches, s.last_click_recorded, "sub_channel")


def first_touch_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes between first impression, first click and conversion by their labels."""
    return paths.first_touch_lags(study_for(spark, data_dir).journeys, "sub_channel")


def position_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-channel counts at each of the last ten positions before conversion."""
    return paths.position_frequency(study_for(spark, data_dir).journeys, 10)


def time_to_convert_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converters by first-touch channel and hours to conversion with shares."""
    return paths.time_to_convert_buckets(study_for(spark, data_dir).journeys)


# -- dashboard -------------------------------------------------------------------------------------


def daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-channel attributed conversions, volumes, cost and revenue per day."""
    return dashboard.daily_totals(study_for(spark, data_dir).daily_performance)


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense channel x converter flag x weekday x hour volumes."""
    return dashboard.weekday_hour_heatmap(study_for(spark, data_dir).cube)


def conversion_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converters by weekday and hour of conversion, 168 rows."""
    return dashboard.conversion_hour_matrix(study_for(spark, data_dir).converter_profile)


def cumulative_path_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate and running totals by path length per channel and overall."""
    return dashboard.cumulative_path_curve(study_for(spark, data_dir).path_lengths("channel"))


def attribution_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed against last-click conversions per sub-channel."""
    return dashboard.attribution_gain(study_for(spark, data_dir).scorecard)


def frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, converters and rate by touches within a channel, with running totals."""
    return dashboard.frequency_response(study_for(spark, data_dir).sample, "channel")


def frequency_response_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily frequency response per channel, converters at their peak day."""
    return dashboard.frequency_response_by_period(study_for(spark, data_dir).sample, "channel", "day")


def frequency_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per interaction per channel and the cost of each frequency row."""
    s = study_for(spark, data_dir)
    return dashboard.frequency_cost(dashboard.frequency_response(s.sample, "channel"), s.scorecard)


def funnel_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, middle and last touch counts per channel indexed to their mean."""
    return dashboard.funnel_position(study_for(spark, data_dir).sample, "channel")


def average_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean touches per reached user per channel and sub-channel, with scorecard totals."""
    s = study_for(spark, data_dir)
    return dashboard.average_frequency(s.sample, s.scorecard)


def time_to_convert_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact min, quartiles and max of days from touch to conversion per channel."""
    return dashboard.time_to_convert_quantiles(study_for(spark, data_dir).journeys, "channel")


def approx_time_to_convert_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of days from touch to conversion per channel."""
    return dashboard.approx_time_to_convert_quantiles(study_for(spark, data_dir).journeys, "channel")


def lookback_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches per channel in 4-hour buckets over the week before conversion, per conversion weekday and hour."""
    return dashboard.lookback_profile(study_for(spark, data_dir).journeys)


def lookahead_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converters' touches per channel by 4-hour buckets until conversion, per touch weekday and hour."""
    return dashboard.lookahead_profile(study_for(spark, data_dir).journeys)


def sub_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, converters and non-converters per ordered pair of sub-channels sharing a path."""
    return dashboard.sub_channel_overlap(study_for(spark, data_dir).sample)


# -- side files --------------------------------------------------------------------------------------


def clean_hierarchies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both hierarchy files with cleaned labels, keyword rows deduplicated."""
    t = Tables(spark, data_dir)
    return hierarchy.clean_hierarchies(t["placement_hierarchy"], t["keyword_hierarchy"])


def channel_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (channel, sub-channel) pairs of the hierarchies and of journeys."""
    s = study_for(spark, data_dir)
    return hierarchy.channel_lookup(s.tables["placement_hierarchy"], s.tables["keyword_hierarchy"], s.journeys)


def keyword_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stacked keyword feeds with exact repeats removed."""
    from pathcredit.sources.feeds import keyword_dimension as op

    return op(Tables(spark, data_dir)["search_keywords"])


def hierarchy_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every violation of both hierarchy files: errors that stop a study run, and warnings."""
    t = Tables(spark, data_dir)
    return hierarchy.hierarchy_violations(t["placement_hierarchy"], t["keyword_hierarchy"])


# -- jobs -------------------------------------------------------------------------------------------


def _target(spark: SparkSession, name: str):
    from pathcredit.plans.jobs import RunTarget
    from pathcredit.sources.ingest import new_work_dir

    return RunTarget(new_work_dir(spark, name), client="default", run_id="run")


def journey_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole journey stage with the default study, written to a fresh run folder; returns the journeys."""
    from pathcredit.plans import jobs

    config = StudyConfig()
    return jobs.journey_build_job(spark, Tables(spark, data_dir), config, _target(spark, "journey-build"))


def monthly_studies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attribution study per month, each with its own warm-up, written under the month's name."""
    from pathcredit.plans import many_studies
    from pathcredit.sources.ingest import new_work_dir

    return many_studies.monthly_studies_job(Tables(spark, data_dir), new_work_dir(spark, "monthly-studies"))


def business_line_studies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One attribution study per business line, written under the line's name."""
    from pathcredit.plans import many_studies
    from pathcredit.sources.ingest import new_work_dir

    return many_studies.business_line_studies_job(Tables(spark, data_dir), new_work_dir(spark, "business-line-studies"))


def gateway_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of a study with brand search as a gateway, fitted on a bounded sample."""
    from pathcredit.plans import jobs

    return jobs.whole_study_job(Tables(spark, data_dir), jobs.gateway_config(), _target(spark, "gateway-study"))


def search_route_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard of a study labelled by placement, site and keyword, without newsletters, with the cost file's revenue."""
    from pathcredit.plans import jobs

    return jobs.whole_study_job(Tables(spark, data_dir), jobs.search_route_config(), _target(spark, "search-route-study"))


def frequency_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency response by channel and sub-channel, over the study and per day, week and month, with cost."""
    from pathcredit.plans import jobs

    return jobs.frequency_datasets_job(Tables(spark, data_dir), StudyConfig(), _target(spark, "frequency-datasets"))


def hierarchy_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placements, keywords and search campaigns that the side files lack, with the touches that they leave unlabelled."""
    t = Tables(spark, data_dir)
    touches = cohorts.scope_touches(t["ad_impressions"], t["ad_clicks"], StudyConfig().periods)
    return hierarchy.hierarchy_gaps(touches, t["placement_hierarchy"], t["search_keywords"], t["keyword_hierarchy"])


def rolling_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reach and exclusive reach of each day's trailing week, four weeks and study to date, from daily sketches."""
    from pathcredit.operators import reach_sketches
    from pathcredit.sources.ingest import new_work_dir

    study, sketches = study_for(spark, data_dir), new_work_dir(spark, "daily-reach")
    reach_sketches.add_touches(study.label(study.scoped_touches), sketches)
    periods = study.periods
    return reach_sketches.rolling_reach(reach_sketches.read_sketches(spark, sketches), periods.warm_start, periods.main_end)


def markov_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions shared by what would be lost without each sub-channel, over all users' paths."""
    from pathcredit.operators.markov import markov_attribution

    return markov_attribution(study_for(spark, data_dir).journeys)


def delivery_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged against billed delivery per day and placement; days whose whole log is missing are written beside it."""
    from pathcredit.operators import delivery

    t, target = Tables(spark, data_dir), _target(spark, "delivery-reconciliation")
    target.write({"reconciliation": delivery.reconcile_delivery(t["ad_impressions"], t["ad_clicks"], t["placement_delivery"])})
    found = target.read(spark, "reconciliation")
    target.write({"missing_log_days": delivery.missing_log_days(found)})
    return found


def credit_reliability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard error and range of each sub-channel's credited conversions over fits without a tenth of the users."""
    from pathcredit.plans import reliability

    return reliability.credit_reliability_job(Tables(spark, data_dir), StudyConfig(), _target(spark, "credit-reliability"))


def keyword_journey_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyword-routed, capped study run through a table store (here a Parquet folder store)."""
    from pathcredit.plans import jobs
    from pathcredit.sources.ingest import new_work_dir
    from pathcredit.sources.warehouse import FolderStore

    store = FolderStore(data_dir, out=new_work_dir(spark, "keyword-journey-build"))
    return jobs.keyword_journey_build_job(spark, store, StudyConfig(mapping="keyword"), cap=TOUCH_CAP)


def attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey stage then attribution stage into one run folder; returns the credited touches."""
    from pathcredit.plans import jobs

    tables, config, target = Tables(spark, data_dir), StudyConfig(), _target(spark, "attribution")
    jobs.journey_build_job(spark, tables, config, target)
    return jobs.attribution_job(spark, tables, config, target)


def dashboard_datasets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Journey, attribution and dashboard stages into one run folder; returns the dashboard manifest."""
    from pathcredit.plans import jobs

    tables, config, target = Tables(spark, data_dir), StudyConfig(), _target(spark, "dashboard")
    jobs.journey_build_job(spark, tables, config, target)
    jobs.attribution_job(spark, tables, config, target)
    return jobs.dashboard_datasets_job(spark, tables, config, target)


def publish_run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stage output, report and coefficient table of a default run, saved per client and run id."""
    from pathcredit.plans import jobs

    tables, config, target = Tables(spark, data_dir), StudyConfig(), _target(spark, "publish")
    return jobs.publish_run_outputs(spark, tables, config, target)


def new_visitor_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even-rule attribution of the new-visitor cohort as credited conversions at six levels."""
    from pathcredit.plans import jobs

    return jobs.new_visitor_attribution_job(
        spark, Tables(spark, data_dir), StudyConfig(), _target(spark, "new-visitor-attribution")
    )


def media_cost_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily media cost per channel and sub-channel from delivery data, also saved as a cost file."""
    from pathcredit.plans import jobs
    from pathcredit.sources.ingest import new_work_dir

    return jobs.media_cost_job(spark, Tables(spark, data_dir), new_work_dir(spark, "media-cost") + "/costs.csv")


def ingest_touch_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches of 2025-01-01 to 2025-04-30 loaded into a month-partitioned table; returns its rows."""
    import datetime as dt

    from pathcredit.sources import ingest

    t = Tables(spark, data_dir)
    path = ingest.new_work_dir(spark, "touch-table")
    return ingest.ingest_touch_logs(
        spark, t["ad_impressions"], t["ad_clicks"], dt.date(2025, 1, 1), dt.date(2025, 4, 30), path
    )


def stream_daily_channel_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily channel volumes maintained by a stream over the log files; returns the table it keeps."""
    from pathcredit.sources.ingest import new_work_dir
    from pathcredit.streaming import logs

    work = new_work_dir(spark, "daily-volumes-stream")
    volumes = logs.daily_channel_volumes_stream(
        logs.log_stream(spark, data_dir, "ad_impressions"),
        logs.log_stream(spark, data_dir, "ad_clicks"),
        Tables(spark, data_dir)["placement_hierarchy"],
    )
    query = logs.start_daily_channel_volumes(volumes, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return logs.read_daily_channel_volumes(spark, f"{work}/table")


def stream_touch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Touches appended by a stream to a month-partitioned table, exactly once; returns the table."""
    from pathcredit.sources.ingest import new_work_dir
    from pathcredit.streaming import logs

    work = new_work_dir(spark, "touch-ingest-stream")
    touches = logs.touch_ingest_stream(
        logs.log_stream(spark, data_dir, "ad_impressions"), logs.log_stream(spark, data_dir, "ad_clicks")
    )
    query = logs.start_touch_ingest(touches, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return logs.read_touch_ingest(spark, f"{work}/table")


# -- options of the reports used by other study variants ----------------------------------------------


def last_click_derived_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last-click conversions read from the path (latest click, else impression) at six levels by conversion period."""
    return reports.last_click_rollup(journey_ops.last_click_derived(study_for(spark, data_dir).journeys))


def browser_activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The activity cube keyed by browser instead of operating system."""
    return reports.activity_cube(study_for(spark, data_dir).journeys, device="browser")


def browser_daypart_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volumes and conversions by browser, weekday, hour and daypart."""
    s = study_for(spark, data_dir)
    return reports.daypart_activity(s.journeys, s.converter_profile, device="browser")


def multi_city_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and converter touches per sub-channel by the user's number of distinct cities."""
    return reports.multi_device_distribution(study_for(spark, data_dir).journeys, "city")


def new_converter_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even-rule attribution of the new-converter cohort as credited conversions at six levels."""
    from pathcredit.plans import jobs

    return jobs.new_visitor_attribution_job(
        spark, Tables(spark, data_dir), StudyConfig(), _target(spark, "new-converter-attribution"), cohort="new_converter"
    )


def path_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sampled user's collapsed sub-channel path in long form: one row per step with its position."""
    return study_for(spark, data_dir).path_positions


def new_visitor_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-level scorecard of the new-visitor cohort, credited by the even rule.

    Reach, exclusivity, volumes, credit, exclusive converters, days to convert
    and cost, as for the whole study.  The cohort's outcome is a click or a
    site visit rather than a conversion row, so it has no recorded last click
    and ``lc_conversions`` is 0.
    """

    def build() -> Study:
        base = study_for(spark, data_dir)
        cohort = Study(base.tables, base.config.with_(credit_rule="even"), journeys=base.new_visitor_cohort)
        no_last_click = spark.createDataFrame(
            [], "level string, period string, channel string, sub_channel string, conversions bigint"
        )
        cohort.__dict__["last_click_rollup"] = no_last_click
        return cohort

    return cached_study(spark, data_dir, "new_visitor_cohort", build).scorecard
