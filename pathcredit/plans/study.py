"""A study: the operators wired together for one configuration.

``Study`` builds one lazy plan per stage and materialises only the results
that several reports share (journeys, the model sample, model features,
credited touches): checkpointed to the shared folder named by
``spark.checkpoint.dir`` when there is one, so later plans start at a scan of
the stage table and a lost executor costs a re-read.  Only the feature vocabulary, the coefficients and scalar
counts reach the driver.

Studies are cached per (session, data folder, configuration) by
:func:`study_for`, so a batch of reports over one study computes the journeys
and the model once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcredit.config import StudyConfig
from pathcredit.functions.joins import broadcast_bounded
from pathcredit.functions.lineage import content_state, drop_stored, read_stored, write_stored
from pathcredit.operators import attribution, channels, cohorts, dashboard, features, journeys, model, paths, reports, sampling
from pathcredit.sources.tables import Tables


class Study:
    """One study over a set of tables.

    ``journeys`` may be given to run the sampling, model and reports over a
    cohort built elsewhere (for example the new-visitor cohort); it needs the
    journey columns and ``os_id`` / ``browser_id`` / ``city_id`` only for the
    reports that use them.
    """

    def __init__(
        self,
        tables: Tables,
        config: StudyConfig | None = None,
        persist: bool = True,
        journeys: DataFrame | None = None,
        stages: dict[str, DataFrame] | None = None,
    ):
        self.tables = tables
        self.config = config or StudyConfig()
        self.persist = persist
        self._written: list[str] = []
        given = dict(stages or {})
        if journeys is not None:
            given["journeys"] = journeys
        for name, df in given.items():
            if name not in self.STAGES:
                raise ValueError(f"unknown stage {name!r}; known: {', '.join(self.STAGES)}")
            self.__dict__[name] = df

    # Stages that may be given precomputed, for example read back from a
    # finished run, which also cuts the lineage there.
    STAGES = ("conversions", "first_conversions", "user_revenue", "journeys", "sample", "feature_counts")

    # -- helpers ---------------------------------------------------------
    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def _keep(self, df: DataFrame) -> DataFrame:
        """Write a stage that several others read to the shared folder and continue from the written table.

        Later plans start at a scan of it, so they stay short and read only
        their columns, and a lost executor costs a re-read of the stage.
        """
        if not self.persist:
            return df
        path = write_stored(df)
        self._written.append(path)
        return read_stored(self.spark, path)

    def keep_stage(self, name: str, df: DataFrame) -> DataFrame:
        """Keeps ``df`` as the stage ``name``, for callers that need other columns or rows of it."""
        self.__dict__[name] = kept = self._keep(df)
        return kept

    def release(self) -> None:
        """Delete every stage table this study wrote."""
        drop_stored(self.spark, self._written)
        self._written.clear()

    @property
    def periods(self):
        return self.config.periods

    def _t(self, name: str) -> DataFrame:
        return self.tables[name]

    # -- cohort and labels -----------------------------------------------
    def _log(self, name: str) -> DataFrame:
        """A log's rows of the studied share of users."""
        c, log = self.config, self._t(name)
        return log if c.user_fraction == 1 else sampling.sample_users(log, c.user_fraction, c.sample_seed)

    def _touch_log(self, name: str) -> DataFrame:
        lines, log = self.config.business_lines, self._log(name)
        if not lines:
            return log
        return cohorts.filter_business_line_touches(
            log, self._t("activity_categories"), self._t("advertiser_spots"), lines
        )

    def impressions(self) -> DataFrame:
        return self._touch_log("ad_impressions")

    def clicks(self) -> DataFrame:
        return self._touch_log("ad_clicks")

    def activity(self) -> DataFrame:
        lines, log = self.config.business_lines, self._log("site_activity")
        if not lines:
            return log
        categories = self._t("activity_categories")
        resolved = cohorts.resolve_activity_types(log, categories)
        return cohorts.filter_business_line_conversions(resolved, categories, lines)

    @cached_property
    def scoped_touches(self) -> DataFrame:
        c = self.config
        return cohorts.scope_touches(
            self.impressions(), self.clicks(), c.periods, c.advertiser_ids, c.campaign_ids
        )

    def _route(self) -> dict:
        """The tables and options that label touches and recorded last clicks alike."""
        c = self.config
        needs_keywords = c.mapping != "placement"
        return {
            "hierarchy": self._t("placement_hierarchy"),
            "keywords": self._t("search_keywords") if needs_keywords else None,
            "keyword_hierarchy": self._t("keyword_hierarchy") if needs_keywords else None,
            "mapping": c.mapping,
            "match_col": c.match_col,
        }

    def _less_warmup(self, touches: DataFrame) -> DataFrame:
        """``touches`` less warm-up converters (a bounded broadcast of the few warm-up converters)."""
        return touches.join(broadcast_bounded(self.warmup_converters), "user_id", "left_anti")

    def label(self, touches: DataFrame) -> DataFrame:
        return channels.label_touches(touches, **self._route(), how=self.config.how)

    @cached_property
    def labelled_touches(self) -> DataFrame:
        """Labelled touches with their simultaneous duplicates."""
        return channels.label_by_route(self.scoped_touches, **self._route(), how=self.config.how)

    @cached_property
    def mapped_touches(self) -> DataFrame:
        """Labelled touches; a small kept filter of the repeated ones spares all others a shuffle and a sort."""
        repeated = self._keep(channels.repeated_touches(self.labelled_touches)) if self.persist else None
        return channels.dedupe_touches(self.labelled_touches, repeated)

    @cached_property
    def conversions(self) -> DataFrame:
        """Selected conversions; kept, since warm-up, first conversion and revenue all read them."""
        return self._keep(
            cohorts.select_conversions(
                self.activity(), self._t("activity_categories"), self.periods, self.config.conditions
            )
        )

    @cached_property
    def warmup_converters(self) -> DataFrame:
        return cohorts.warmup_converters(self.conversions, self.periods)

    # -- journeys --------------------------------------------------------
    @cached_property
    def study_touches(self) -> DataFrame:
        """Mapped touches less warm-up converters."""
        return self._less_warmup(self.mapped_touches)

    @cached_property
    def first_touch_times(self) -> DataFrame:
        """Each study user's earliest touch: the touched users and the converter test in one aggregate.

        Read from the labelled touches with their simultaneous duplicates, which
        change no earliest time but would need a shuffle of all touches to go.
        """
        return journeys.first_touch_times(self._less_warmup(self.labelled_touches))

    @cached_property
    def touched_conversions(self) -> DataFrame:
        """First conversions of touched users, with the user's earliest touch as ``_first_touch``.

        Kept, since the touches are read once to find both who was touched and who was touched in time.
        """
        first = self.__dict__.get("first_conversions")  # may have been given
        if first is None:
            first = journeys.first_conversions(
                self.conversions, None, self.warmup_converters, self.periods, self.config.how, self._t("placement_hierarchy")
            )
        return self._keep(first.join(self.first_touch_times, "user_id"))

    @cached_property
    def first_conversions(self) -> DataFrame:
        return self.touched_conversions.drop("_first_touch")

    @cached_property
    def user_revenue(self) -> DataFrame:
        return journeys.user_revenue(self.first_conversions, self.conversions, self.periods)

    @cached_property
    def converter_touches(self) -> DataFrame:
        return journeys.converter_touches(self.study_touches, self.first_conversions)

    @cached_property
    def converters(self) -> DataFrame:
        """``user_id, conv_time, conversion_id`` of users touched before their first conversion."""
        in_time = self.touched_conversions.filter(F.col("_first_touch") < F.col("conv_time"))
        return in_time.select("user_id", "conv_time", "conversion_id")

    @cached_property
    def journeys(self) -> DataFrame:
        """Kept (see ``_keep``): every report reads the journeys."""
        return self._keep(self.build_journeys())

    def build_journeys(self) -> DataFrame:
        """The journeys, not kept yet, for callers that write them elsewhere."""
        c = self.config
        # A broadcast leaves the touches where they are.
        converters = broadcast_bounded(self.converters) if self.persist else self.converters
        built = journeys.build_journeys(
            self.study_touches, self.first_conversions, self.first_touch_times, converter_table=converters
        )
        if c.dropped_sub_channels:
            built = channels.drop_sub_channels(built, c.dropped_sub_channels)
        if c.relabelled_sub_channels:  # reads the journeys several times
            built = journeys.relabel_gateway(self._keep(built), c.relabelled_sub_channels)
        if c.max_touches:
            built = journeys.cap_touches(built, c.max_touches)
        return built

    @cached_property
    def converter_journeys(self) -> DataFrame:
        """The journeys that converter tables describe: a limited sample's own, else all."""
        return self.sample if self.config.sample_mode == "limit" else self.journeys

    @cached_property
    def converter_profile(self) -> DataFrame:
        return journeys.converter_profile(self.first_conversions, self.converter_journeys)

    @cached_property
    def last_click_recorded(self) -> DataFrame:
        return journeys.last_click_recorded(self.converter_profile, **self._route())

    # -- sample and features ---------------------------------------------
    @cached_property
    def sample(self) -> DataFrame:
        """The model sample; kept unless it is only a filter of the journeys, which are kept already."""
        drawn, c = self.draw_sample(), self.config
        filtered = c.sample_mode in ("all", "ratio") and not c.max_sampled_touches
        return drawn if filtered else self._keep(drawn)

    def draw_sample(self) -> DataFrame:
        """The model sample, not kept yet, for callers that write it elsewhere."""
        c = self.config
        if c.sample_mode == "all":
            drawn = self.journeys
        elif c.sample_mode == "limit":
            drawn = sampling.sample_by_limit(self.journeys, c.max_converters, c.max_non_converters, c.sample_seed)
        else:
            draw = sampling.sample_by_ratio if c.sample_mode == "ratio" else sampling.sample_exact_ratio
            drawn = draw(self.journeys, c.sample_ratio, c.sample_seed)
        if c.max_sampled_touches:
            drawn = journeys.cap_touches(drawn, c.max_sampled_touches)
        return drawn

    @cached_property
    def feature_counts(self) -> DataFrame:
        return self._keep(features.touch_counts(self.sample))

    @cached_property
    def pools(self) -> DataFrame:
        c = self.config
        return self._keep(
            features.pool_rare_features(self.feature_counts, c.click_cutoff, c.imp_cutoff, c.gateway_sub_channels)
        )

    @cached_property
    def model_features(self) -> DataFrame:
        return self._keep(features.model_features(self.feature_counts, self.pools, self.config.count_cap))

    @cached_property
    def coefficients(self) -> DataFrame:
        c = self.config
        coefs = model.fit_conversion_model(self.model_features, c.gateway_sub_channels, c.max_iter)
        return self._keep(coefs)

    @cached_property
    def shares(self) -> DataFrame:
        return self._keep(attribution.removal_effect(self.model_features, self.coefficients))

    @cached_property
    def sample_converter_touches(self) -> DataFrame:
        return attribution.touch_model_features(self.sample.filter("converted"), self.pools)

    def credited(
        self, rule: str | None = None, revenue_option: str | None = None, revenue_value: float | None = None
    ) -> DataFrame:
        """Credited converter touches; options default to the configuration's."""
        c = self.config
        rule = c.credit_rule if rule is None else rule
        revenue_option = c.revenue_option if revenue_option is None else revenue_option
        revenue_value = c.revenue_value if revenue_value is None else revenue_value
        key = (rule, revenue_option, revenue_value)
        cache = self.__dict__.setdefault("_credited", {})
        if key not in cache:
            cr = attribution.credit_touches(self.sample_converter_touches, self.shares, rule)
            cr = attribution.attribute_revenue(cr, revenue_option, revenue_value, self.user_revenue)
            cache[key] = self._keep(attribution.with_calendars(cr))
        return cache[key]

    @cached_property
    def credited_touches(self) -> DataFrame:
        return self.credited()

    @cached_property
    def frequency_responses(self) -> DataFrame:
        """Kept, since several datasets are parts of it."""
        return self._keep(dashboard.frequency_responses(self.sample))

    # -- cohorts of new users ------------------------------------------------
    @cached_property
    def prior_visitors(self) -> DataFrame:
        return cohorts.prior_visitors(self.clicks(), self.activity(), self.periods)

    @cached_property
    def new_visitor_cohort(self) -> DataFrame:
        """Impression journeys of first-time visitors; outcome a main-period click or visit."""
        outcomes = cohorts.new_visitor_outcomes(self.clicks(), self.activity(), self.periods)
        return cohorts.impression_cohort(self.mapped_touches, outcomes, self.prior_visitors)

    @cached_property
    def new_converter_cohort(self) -> DataFrame:
        """Impression journeys of users new to the brand; outcome their first selected conversion."""
        outcomes = cohorts.first_outcomes(self.conversions, self.periods)
        return cohorts.impression_cohort(self.mapped_touches, outcomes, self.prior_visitors)

    @cached_property
    def credited_even(self) -> DataFrame:
        return self.credited(rule="even")

    # -- reports ---------------------------------------------------------
    @cached_property
    def cube(self) -> DataFrame:
        return self._keep(reports.activity_cube(self.journeys))

    @property
    def revenue_from_costs(self) -> bool:
        return self.config.revenue_option == "revenue_in_costs"

    @cached_property
    def prepared_costs(self) -> DataFrame:
        return reports.prepare_costs(self._t("channel_costs"), require_revenue=self.revenue_from_costs)

    @cached_property
    def user_counts(self) -> DataFrame:
        """Kept, since reach and exclusive reach are parts of it."""
        return self._keep(reports.count_users(self.journeys))

    @cached_property
    def reach(self) -> DataFrame:
        return reports.reach(self.journeys, self.user_counts)

    @cached_property
    def exclusive_reach(self) -> DataFrame:
        return reports.exclusive_reach(self.journeys, self.user_counts)

    @cached_property
    def event_volumes(self) -> DataFrame:
        return reports.event_volumes(self.cube)

    @cached_property
    def last_click_rollup(self) -> DataFrame:
        return reports.last_click_rollup(self.last_click_recorded)

    @cached_property
    def credit_rollup(self) -> DataFrame:
        return reports.credit_rollup(self.credited_touches)

    @cached_property
    def exclusive_converters(self) -> DataFrame:
        return reports.exclusive_converters(self.sample)

    @cached_property
    def days_to_convert(self) -> DataFrame:
        return reports.days_to_convert(self.converter_journeys)

    @cached_property
    def cost_rollup(self) -> DataFrame:
        return reports.cost_rollup(self.prepared_costs)

    @cached_property
    def scorecard(self) -> DataFrame:
        return self._keep(
            reports.scorecard(
                self.reach,
                self.exclusive_reach,
                self.event_volumes,
                self.last_click_rollup,
                self.credit_rollup,
                self.exclusive_converters,
                self.days_to_convert,
                self.cost_rollup,
                self.revenue_from_costs,
            )
        )

    @cached_property
    def daily_performance(self) -> DataFrame:
        return self._keep(
            reports.daily_performance(self.credited_touches, self.cube, self.prepared_costs, self.revenue_from_costs)
        )

    def collapsed_paths(self, by: str = "sub_channel") -> DataFrame:
        cache = self.__dict__.setdefault("_paths", {})
        if by not in cache:
            positions = self.path_positions if by == "sub_channel" else None
            cache[by] = self._keep(paths.collapsed_paths(self.sample, by, positions))
        return cache[by]

    @cached_property
    def path_positions(self) -> DataFrame:
        """Sub-channel paths of the sample in long form."""
        return self._keep(paths.path_positions(self.sample, "sub_channel"))

    @cached_property
    def path_performance(self) -> DataFrame:
        return paths.path_performance(self.sample, self.path_positions, *self.scale)

    @cached_property
    def scale(self) -> tuple[int, int, int]:
        """(audience, sampled users, sampled converters) for scaling sample counts up."""
        users, conv = self.sample_totals
        return self.audience, users, conv

    def path_lengths(self, by: str = "channel") -> DataFrame:
        return paths.path_length_report(self.sample, *self.scale, by=by)

    @cached_property
    def audience(self) -> int:
        """Distinct users of the journeys (used to scale sample counts back up)."""
        return self.journeys.select("user_id").distinct().count()

    @cached_property
    def sample_totals(self) -> tuple[int, int]:
        """(users, converters) of the model sample."""
        row = sampling.user_status(self.sample).agg(F.count("*"), F.count_if(F.col("converted"))).first()
        return int(row[0]), int(row[1])


# By session, folder and study: the state of the folder's files when the study was built, and the study.
_STUDIES: dict[tuple, tuple[tuple, Study]] = {}


def study_for(spark: SparkSession, data_dir: str, config: StudyConfig | None = None) -> Study:
    """The cached study of a data folder and configuration in this session."""
    config = config or StudyConfig()
    return cached_study(spark, data_dir, config, lambda: Study(Tables(spark, data_dir), config))


def release_all() -> None:
    """Release every cached study."""
    for _, study in _STUDIES.values():
        study.release()
    _STUDIES.clear()


def cached_study(spark: SparkSession, data_dir: str, name, build) -> Study:
    """A study built by ``build()`` and cached under ``name`` until the folder's files change."""
    key, state = (id(spark), data_dir, name), content_state(spark, data_dir)
    known, study = _STUDIES.get(key, (None, None))
    if study is None or study.spark is not spark or known != state:
        study = build()
        _STUDIES[key] = state, study
    return study
