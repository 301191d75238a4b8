"""End-to-end jobs: journey building, attribution, dashboards, media cost and checks.

Each job writes its outputs per client and run (see
:mod:`pathcredit.sources.sinks`) and continues from the written tables, so
the lineage of later stages starts at a table in the shared folder rather
than at the raw logs: a lost executor costs a re-read of a written table,
not a rebuild of the whole study.  Rerunning a run id replaces its outputs.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.config import StudyConfig
from pathcredit.functions.versions import complete, current_version, new_version
from pathcredit.operators import dashboard, paths, reports, sampling
from pathcredit.plans.study import Study
from pathcredit.sources import hierarchy
from pathcredit.sources.sinks import read_run_table, run_dir, run_manifest, write_run_tables
from pathcredit.sources.tables import Tables
from pathcredit.sources.warehouse import TableStore

JOURNEY_COLUMNS = ("touch_id", "user_id", "event_time", "kind", "channel", "sub_channel", "converted", "conv_time")
CREDIT_COLUMNS = ("touch_id", "user_id", "event_time", "kind", "channel", "sub_channel", "weight", "revenue", "conv_time")
LOG_TABLES = ("ad_impressions", "ad_clicks", "site_activity")
SIDE_TABLES = ("placement_hierarchy", "keyword_hierarchy", "search_keywords", "activity_categories")


@dataclass(frozen=True)
class RunTarget:
    """Where a run's tables go: ``<root>/<table>/client=<client>/run_id=<run_id>``."""

    root: str
    client: str = "default"
    run_id: str = "run"

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        write_run_tables(tables, self.root, self.client, self.run_id)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return read_run_table(spark, self.root, name, self.client, self.run_id)

    def manifest(self, spark: SparkSession, names) -> DataFrame:
        return run_manifest(spark, self.root, names, self.client, self.run_id)


JOURNEY_STAGES = ("first_conversions", "user_revenue", "journeys", "sample", "feature_counts")
JOURNEY_REPORTS = (
    "audience",
    "reach",
    "exclusive_reach",
    "activity_cube",
    "event_volumes",
    "last_click",
    "last_click_rollup",
    "cost_template",
)


# Reports of a study that its attribution reads as the journey stage wrote them.
REPORTS_READ_BACK = {
    "cube": "activity_cube",
    "reach": "reach",
    "exclusive_reach": "exclusive_reach",
    "event_volumes": "event_volumes",
    "last_click_recorded": "last_click",
    "last_click_rollup": "last_click_rollup",
}


def check_hierarchies(tables: Tables) -> DataFrame:
    """Violations of both hierarchy files; raises :class:`~pathcredit.sources.hierarchy.HierarchyError` on errors."""
    return hierarchy.require_valid_hierarchies(tables["placement_hierarchy"], tables["keyword_hierarchy"])


def _stages_from(spark: SparkSession, target: RunTarget) -> dict[str, DataFrame]:
    return {name: target.read(spark, name) for name in JOURNEY_STAGES}


def _write_journey_reports(study: Study, target: RunTarget) -> None:
    target.write(
        {
            "audience": reports.audience_size(study.journeys),
            "reach": study.reach,
            "exclusive_reach": study.exclusive_reach,
            "activity_cube": study.cube,
            "event_volumes": study.event_volumes,
            "last_click": study.last_click_recorded,
            "last_click_rollup": study.last_click_rollup,
            "cost_template": reports.cost_template(study.cube),
        }
    )


def journey_build_job(spark: SparkSession, tables: Tables, config: StudyConfig, target: RunTarget) -> DataFrame:
    """Logs -> journeys, model sample, feature counts and reach tables, written for the attribution stage.

    The configuration validates its dates when built; hierarchy errors stop
    the run with the list of violations.  Returns the written journeys.
    """
    check_hierarchies(tables)
    build = Study(tables, config)
    target.write({name: getattr(build, name) for name in ("first_conversions", "user_revenue")})
    # The largest tables are written once, to where they stay, and the next stage starts there.
    for name, made in (("journeys", build.build_journeys), ("sample", build.draw_sample)):
        target.write({name: made()})
        build.__dict__[name] = target.read(spark, name)
    target.write({"feature_counts": build.feature_counts})
    build.release()
    written = Study(tables, config, stages=_stages_from(spark, target))
    _write_journey_reports(written, target)
    written.release()
    return target.read(spark, "journeys").select(*JOURNEY_COLUMNS)


def keyword_journey_build_job(
    spark: SparkSession, store: TableStore, config: StudyConfig | None = None, cap: int = 100
) -> DataFrame:
    """Study with search clicks labelled by keyword route, logs read from and results written to ``store``.

    Hierarchies are cleaned and checked (errors stop the run); journeys are
    capped at ``cap`` touches per user, label and kind before sampling.
    Writing a result replaces the store's earlier table of that name.
    Returns the capped journeys as written.
    """
    config = config or StudyConfig(mapping="keyword", match_col="search_campaign")
    tables = Tables(spark, None, {name: store.read(spark, name) for name in LOG_TABLES + SIDE_TABLES})
    check_hierarchies(tables)
    study = Study(tables, config.with_(max_touches=cap))
    store.write(study.journeys, "journeys")
    store.write(study.conversions, "conversions")
    store.write(study.first_conversions, "first_conversions")
    store.write(study.sample, "sample")
    store.write(study.feature_counts, "feature_counts")
    store.write(study.reach, "reach")
    store.write(study.exclusive_reach, "exclusive_reach")
    study.release()
    return store.read_result(spark, "journeys").select(*JOURNEY_COLUMNS)


def whole_study_job(tables: Tables, config: StudyConfig, target: RunTarget) -> DataFrame:
    """A study from raw logs to its scorecard, with the tables that explain it.

    Writes the journeys, the converters of the reports, sampled and total user counts, the
    coefficients, the daily performance and the scorecard.  Returns the scorecard as written.
    """
    spark = tables.spark
    check_hierarchies(tables)
    study = Study(tables, config)
    # Fails before any log is read if the cost file lacks the revenue that the reports need.
    reports.prepare_costs(tables["channel_costs"], require_revenue=study.revenue_from_costs)
    # The journeys are written once, to where they stay.
    target.write({"journeys": study.build_journeys()})
    study.__dict__["journeys"] = target.read(spark, "journeys")
    target.write(
        {
            "sample_counts": sampling.sample_counts(study.journeys, study.sample),
            "converter_profile": study.converter_profile,
            "coefficients": study.coefficients,
            "daily_performance": study.daily_performance,
            "scorecard": study.scorecard,
        }
    )
    study.release()
    return target.read(spark, "scorecard")


def gateway_config(
    gateways: Sequence[str] = ("Brand_Search",), max_converters: int = 50_000, max_non_converters: int = 500_000
) -> StudyConfig:
    """A study in which a converter's last click in a gateway sub-channel only led them in, fitted on a bounded sample."""
    gateways = tuple(gateways)
    return StudyConfig(
        relabelled_sub_channels=gateways,
        gateway_sub_channels=gateways,
        sample_mode="limit",
        max_converters=max_converters,
        max_non_converters=max_non_converters,
    )


def search_route_config(route: str = "placement_site", dropped: Sequence[str] = ("Newsletter",), cap: int = 100) -> StudyConfig:
    """A study whose touches and last clicks are labelled by one search-aware route, with revenue from the cost file."""
    return StudyConfig(
        mapping=route, dropped_sub_channels=tuple(dropped), max_sampled_touches=cap, revenue_option="revenue_in_costs"
    )


ATTRIBUTION_TABLES = (
    "constant_features",
    "coefficients",
    "credited_touches",
    "scorecard",
    "daily_performance",
    "daypart_activity",
    "collapsed_paths",
    "path_performance",
    "path_steps",
    "path_lengths",
    "reallocation_matrix",
    "first_touch_lags",
    "position_frequency",
    "time_to_convert_buckets",
)


def attribution_job(spark: SparkSession, tables: Tables, config: StudyConfig, target: RunTarget) -> DataFrame:
    """Features, constrained fit, credit per touch, revenue and every report table of a journey run.

    Reads the journey stages that :func:`journey_build_job` wrote to
    ``target``.  With the ``revenue_in_costs`` option the cost file must
    carry revenue.  Returns the credited touches as written.
    """
    require_revenue = config.revenue_option == "revenue_in_costs"
    costs = reports.prepare_costs(tables["channel_costs"], require_revenue=require_revenue)
    study = Study(tables, config, stages=_stages_from(spark, target))
    study.__dict__["prepared_costs"] = costs
    for report, name in REPORTS_READ_BACK.items():
        study.__dict__[report] = target.read(spark, name)
    target.write(
        {
            "constant_features": features_constant(study),
            "coefficients": study.coefficients,
            "credited_touches": study.credited_touches,
        }
    )
    credited = target.read(spark, "credited_touches")
    study.__dict__["credited_touches"] = credited
    target.write(
        {
            "scorecard": study.scorecard,
            "daily_performance": study.daily_performance,
            "daypart_activity": reports.daypart_activity(study.journeys, study.converter_profile),
            "collapsed_paths": study.collapsed_paths("sub_channel"),
            "path_performance": study.path_performance,
            "path_steps": paths.path_steps(study.path_positions),
            "path_lengths": study.path_lengths("channel"),
            "reallocation_matrix": paths.reallocation_matrix(credited, study.last_click_recorded, "sub_channel"),
            "first_touch_lags": paths.first_touch_lags(study.journeys, "sub_channel"),
            "position_frequency": paths.position_frequency(study.journeys, 10),
            "time_to_convert_buckets": paths.time_to_convert_buckets(study.journeys),
        }
    )
    study.release()
    return target.read(spark, "credited_touches").select(*CREDIT_COLUMNS)


def features_constant(study: Study) -> DataFrame:
    from pathcredit.operators.features import constant_features

    return constant_features(study.feature_counts, study.sample_totals[0])


DASHBOARD_TABLES = (
    "daily_totals",
    "weekday_hour_heatmap",
    "conversion_hour_matrix",
    "cumulative_path_curve",
    "attribution_gain",
    "frequency_response",
    "frequency_response_by_period",
    "frequency_cost",
    "funnel_position",
    "average_frequency",
    "time_to_convert_quantiles",
    "lookback_profile",
    "lookahead_profile",
    "sub_channel_overlap",
)


def dashboard_datasets_job(spark: SparkSession, tables: Tables, config: StudyConfig, target: RunTarget) -> DataFrame:
    """Derive the dashboard datasets from a finished attribution run and save them with the run.

    Datasets about labels hold both grains, told apart by ``grain``
    (``channel`` or ``sub_channel``); the frequency response by period holds days,
    weeks and months, told apart by ``period``.
    Returns the manifest (table, client, run_id, rows) of the saved datasets.
    """
    study = Study(tables, config, stages=_stages_from(spark, target))
    scorecard = target.read(spark, "scorecard")

    def both_grains(build: Callable[[str], DataFrame]) -> DataFrame:
        channel, sub_channel = (build(by).withColumn("grain", F.lit(by)) for by in ("channel", "sub_channel"))
        return channel.unionByName(sub_channel)

    target.write({"frequency_response": study.frequency_responses.filter("span = 'all'").select("label", *dashboard.RESPONSE_COLUMNS, "grain")})
    response = target.read(spark, "frequency_response")
    periods = study.frequency_responses.filter("span <> 'all'").withColumnRenamed("span", "period")
    target.write(
        {
            "daily_totals": dashboard.daily_totals(target.read(spark, "daily_performance")),
            "weekday_hour_heatmap": dashboard.weekday_hour_heatmap(target.read(spark, "activity_cube")),
            "conversion_hour_matrix": dashboard.conversion_hour_matrix(study.converter_profile),
            "cumulative_path_curve": dashboard.cumulative_path_curve(target.read(spark, "path_lengths")),
            "attribution_gain": dashboard.attribution_gain(scorecard),
            "frequency_response_by_period": periods.select("label", *dashboard.RESPONSE_COLUMNS, "period", "grain"),
            "frequency_cost": both_grains(
                lambda by: dashboard.frequency_cost(response.filter(F.col("grain") == by).drop("grain"), scorecard, by)
            ),
            "funnel_position": both_grains(lambda by: dashboard.funnel_position(study.sample, by)),
            "average_frequency": dashboard.average_frequency(study.sample, scorecard),
            "time_to_convert_quantiles": both_grains(
                lambda by: dashboard.time_to_convert_quantiles(study.journeys, by)
            ),
            "lookback_profile": dashboard.lookback_profile(study.journeys),
            "lookahead_profile": dashboard.lookahead_profile(study.journeys),
            "sub_channel_overlap": dashboard.sub_channel_overlap(study.sample),
        }
    )
    study.release()
    return target.manifest(spark, DASHBOARD_TABLES)


def frequency_datasets_job(tables: Tables, config: StudyConfig, target: RunTarget) -> DataFrame:
    """Every frequency dataset of the dashboard in one table; each is also saved with the run under its grain and span."""
    study = Study(tables, config)
    found = dashboard.frequency_datasets(study.sample, study.event_volumes, study.cost_rollup)
    target.write({"frequency_datasets": found})
    study.release()
    found = target.read(tables.spark, "frequency_datasets")
    target.write(
        {
            f"frequency_{grain}_{span}": found.filter((F.col("grain") == grain) & (F.col("span") == span)).drop("grain", "span")
            for grain in ("channel", "sub_channel")
            for span in dashboard.SPANS
        }
    )
    return found


def new_visitor_attribution_job(
    spark: SparkSession, tables: Tables, config: StudyConfig, target: RunTarget, cohort: str = "new_visitor"
) -> DataFrame:
    """Impression-only attribution of a new-user cohort, credited by the even rule, at six levels.

    ``cohort`` is ``'new_visitor'`` or ``'new_converter'``.  Writes the
    cohort's journeys, the coefficients and the level report; returns the report.
    """
    base = Study(tables, config)
    journeys = {"new_visitor": base.new_visitor_cohort, "new_converter": base.new_converter_cohort}[cohort]
    target.write({"cohort_journeys": journeys})
    base.release()
    study = Study(tables, config.with_(credit_rule="even"), journeys=target.read(spark, "cohort_journeys"))
    target.write({"cohort_coefficients": study.coefficients, "cohort_credit_rollup": study.credit_rollup})
    study.release()
    return target.read(spark, "cohort_credit_rollup").select("level", "period", "channel", "sub_channel", "conversions")


def media_cost_job(spark: SparkSession, tables: Tables, cost_file: str) -> DataFrame:
    """Daily media cost per channel and sub-channel from delivery data, also saved as a cost file.

    The cost file is CSV with a header and ``dd/MM/yyyy`` dates, the layout
    that :func:`~pathcredit.operators.reports.prepare_costs` reads.  It must
    not exist yet: the job never replaces a file it did not make.
    """
    spend = reports.delivered_spend(tables["placement_delivery"], with_volumes=True)
    media = reports.media_cost(spend, tables["placement_hierarchy"])
    reports.as_cost_file(media).write.mode("errorifexists").option("header", True).csv(cost_file)
    return media


def read_cost_file(spark: SparkSession, cost_file: str) -> DataFrame:
    """A cost file written by :func:`media_cost_job`, typed as the analyst cost file."""
    schema = "date string, channel string, sub_channel string, impressions bigint, clicks bigint, media_cost decimal(18,4)"
    return spark.read.option("header", True).schema(schema).csv(cost_file)


def published_run(spark: SparkSession, target: RunTarget) -> RunTarget | None:
    """Where the tables of a run that was published as a whole lie; None if it never was."""
    version = current_version(spark, _published(target))
    return None if version is None else RunTarget(version, target.client, target.run_id)


def _published(target: RunTarget) -> str:
    return run_dir(target.root, "published", target.client, target.run_id)


def publish_run_outputs(spark: SparkSession, tables: Tables, config: StudyConfig, target: RunTarget) -> DataFrame:
    """Run journeys, attribution and dashboards, and publish their tables together; returns the manifest.

    The tables go to a new version of the run, which replaces the one before only when all are
    written, so readers (see :func:`published_run`) never see tables of two runs, nor half a run.
    """
    version = RunTarget(new_version(spark, _published(target)), target.client, target.run_id)
    journey_build_job(spark, tables, config, version)
    attribution_job(spark, tables, config, version)
    dashboard_datasets_job(spark, tables, config, version)
    complete(spark, version.root)
    names = JOURNEY_STAGES + JOURNEY_REPORTS + ATTRIBUTION_TABLES + DASHBOARD_TABLES
    return version.manifest(spark, names).orderBy(F.col("table"))
