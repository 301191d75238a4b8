"""Many studies in one run: a study per month, or a study per business line.

Events are fanned out to every study they belong to, and a user becomes one user of
each study, so labelling, first conversions and journeys run once over all
studies together.  Samples and fits need a study's rows alone; they run side by side, each from its own part of the
written journeys.  A study's results therefore do not depend on which others run with it.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcredit.config import Conditions, Periods, StudyConfig
from pathcredit.functions.columns import CLICK, IMPRESSION
from pathcredit.functions.joins import broadcast_bounded
from pathcredit.functions.lineage import drop_stored, read_stored, stored, write_stored
from pathcredit.operators import attribution, channels, cohorts, journeys
from pathcredit.operators.model import OneClassError
from pathcredit.plans.jobs import RunTarget
from pathcredit.plans.study import Study
from pathcredit.sources.tables import Tables

WARMUP_DAYS = 14
FITS_AT_ONCE = 4
RESULT = "study_rollup"
LABELS = ("channel", "sub_channel")


class StudiesFailedError(RuntimeError):
    """Some studies ended with an error; the others' results are written."""


@dataclass(frozen=True)
class FannedOut:
    """Scoped touches and selected conversions, a row for each ``study`` they belong to, with their study's periods."""

    touches: DataFrame
    conversions: DataFrame
    periods: Mapping[str, Periods]


def month_periods(month: str, warmup_days: int = WARMUP_DAYS) -> Periods:
    """The calendar month 'YYYYMM' with the days before it as warm-up."""
    start = dt.date(int(month[:4]), int(month[4:]), 1)
    return Periods(
        warm_start=start - dt.timedelta(days=warmup_days),
        warm_end=start - dt.timedelta(days=1),
        main_start=start,
        main_end=start.replace(day=calendar.monthrange(start.year, start.month)[1]),
    )


def _span(periods: Mapping[str, Periods]) -> Periods:
    """Periods that hold all the given ones; its main period starts with the earliest."""
    main_start = min(p.main_start for p in periods.values())
    return Periods(
        warm_start=min(p.warm_start for p in periods.values()),
        warm_end=main_start - dt.timedelta(days=1),
        main_start=main_start,
        main_end=max(p.main_end for p in periods.values()),
    )


def by_month(tables: Tables, months: Sequence[str], conditions: Conditions = Conditions()) -> FannedOut:
    """Events of each month's warm-up and main period; the last days of a month also serve the next one's warm-up."""
    periods = {month: month_periods(month) for month in months}
    span = _span(periods)

    def fanned(events: DataFrame) -> DataFrame:
        studies = [F.when(cohorts.dated_between(p.warm_start, p.main_end), F.lit(name)) for name, p in periods.items()]
        return events.withColumn("study", F.explode(F.array_compact(F.array(*studies))))

    touches = cohorts.scope_touches(tables["ad_impressions"], tables["ad_clicks"], span)
    conversions = cohorts.select_conversions(tables["site_activity"], tables["activity_categories"], span, conditions)
    return FannedOut(fanned(touches), fanned(conversions), periods)


def by_business_line(tables: Tables, periods: Periods, conditions: Conditions = Conditions(sub_types=None)) -> FannedOut:
    """Touches of each line's advertisers, and conversions of its categories; an event may belong to several lines."""
    categories = tables["activity_categories"]
    lines = categories.select(F.col("report_name").alias("study"), "spot_id", "activity_type", "activity_sub_type").distinct()
    advertisers = lines.select("study", "spot_id").distinct().join(tables["advertiser_spots"], "spot_id")
    touches = cohorts.scope_touches(tables["ad_impressions"], tables["ad_clicks"], periods).join(
        broadcast_bounded(advertisers.select("study", "advertiser_id").distinct()), "advertiser_id"
    )
    conversions = cohorts.select_conversions(tables["site_activity"], categories, periods, conditions).join(
        broadcast_bounded(lines), ["spot_id", "activity_type", "activity_sub_type"]
    )
    return FannedOut(touches, conversions, {r["study"]: periods for r in lines.select("study").distinct().collect()})


def _as_study_users(events: DataFrame) -> DataFrame:
    return events.withColumn("user_id", F.struct("study", "user_id")).drop("study")


def _as_users(rows: DataFrame) -> DataFrame:
    return rows.withColumn("study", F.col("user_id.study")).withColumn("user_id", F.col("user_id.user_id"))


def _dated(periods: Mapping[str, Periods], start: str, end: str) -> Column:
    """The event lies between two days of its own study's periods."""
    inside = F.lit(False)
    for first, last in {(getattr(p, start), getattr(p, end)) for p in periods.values()}:
        names = [name for name, p in periods.items() if (getattr(p, start), getattr(p, end)) == (first, last)]
        inside = inside | (F.col("user_id.study").isin(names) & cohorts.dated_between(first, last))
    return inside


def all_journeys(events: FannedOut, hierarchy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Journeys and recorded last clicks of every study, with their ``study``."""
    conversions = _as_study_users(events.conversions)
    warmup = conversions.filter(_dated(events.periods, "warm_start", "warm_end")).select("user_id").distinct()
    labelled = channels.label_by_route(_as_study_users(events.touches), hierarchy)
    touches = channels.dedupe_touches(labelled).join(warmup, "user_id", "left_anti")
    # Simultaneous duplicates change no earliest time, so the touches need no shuffle to find it.
    earliest = journeys.first_touch_times(labelled).join(warmup, "user_id", "left_anti")
    main = conversions.filter(_dated(events.periods, "main_start", "main_end"))
    first = journeys.first_conversions(main, None, warmup, _span(events.periods))
    # Stored, so that the touches are read once for it, and its size is known: while it is small, a broadcast
    # leaves the touches where they are.
    credited = stored(first.join(earliest, "user_id").filter(F.col("_first_touch") < F.col("conv_time")).drop("_first_touch"))
    converters = broadcast_bounded(credited.select("user_id", "conv_time", "conversion_id"))
    built = journeys.build_journeys(touches, first, earliest, converters)
    return _as_users(built), _as_users(journeys.last_click_recorded(credited, hierarchy))


def measures(built: DataFrame, last_clicks: DataFrame) -> DataFrame:
    """Users, converters, volumes and last clicks per study and label; every measure starts from one row per user and label."""
    users = built.groupBy("study", "user_id", "converted", *LABELS).agg(
        F.count_if(F.col("kind") == CLICK).alias("clicks"), F.count_if(F.col("kind") == IMPRESSION).alias("impressions")
    )
    reached = users.groupBy("study", *LABELS).agg(
        F.count("*").alias("users"), F.count_if("converted").alias("converters"), F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")
    )
    clicked = last_clicks.groupBy("study", *LABELS).agg(F.count("*").alias("lc_conversions"))
    both = reached.unionByName(clicked, allowMissingColumns=True)
    names = ("users", "converters", "clicks", "impressions", "lc_conversions")
    return both.groupBy("study", *LABELS).agg(*[F.coalesce(F.max(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def _credit(tables: Tables, config: StudyConfig, own: DataFrame, target: RunTarget) -> DataFrame | None:
    """Credited conversions per label by a fit on one study's journeys; None if all of its users converted.

    Writes the coefficients, of which there are none when only one class exists.
    """
    study = Study(tables, config, stages={"journeys": own})
    try:
        coefficients = study.coefficients
    except OneClassError:
        target.write({"coefficients": tables.spark.createDataFrame([], "term string, estimate double, deviance double")})
        return None if not own.filter("converted").isEmpty() else own.limit(0).select(*LABELS, F.lit(0.0).alias("conversions"))
    else:
        target.write({"coefficients": coefficients})
        credited = attribution.credit_touches(study.sample_converter_touches, study.shares, config.credit_rule)
        target.write({"study_credit": credited.groupBy(*LABELS).agg(F.sum("weight").alias("conversions"))})
        return target.read(tables.spark, "study_credit")
    finally:
        study.release()


def run_studies(
    tables: Tables, events: FannedOut, config: StudyConfig, root: str, client: str = "default", keep_journeys: bool = False
) -> DataFrame:
    """Each study's measures and credited conversions per label, as written under its own name.

    Running some studies again replaces only theirs.  ``conversions`` is null throughout a
    study whose users all converted, since no model can be fitted.  An error in one study does not stop the
    others; it is raised once they are written.
    """
    spark = tables.spark
    paths = []

    def kept(df: DataFrame) -> DataFrame:
        # A study's rows lie together, so they can be read alone; whole numbers sort fastest.
        paths.append(write_stored(df.sortWithinPartitions(F.xxhash64("study"))))
        return read_stored(spark, paths[-1])

    built, last_clicks = all_journeys(events, tables["placement_hierarchy"])
    built = kept(built)
    measured = kept(measures(built, last_clicks))

    def run(name: str) -> None:
        target = RunTarget(root, client, name)
        own = built.filter(F.col("study") == name).drop("study")
        if keep_journeys:
            target.write({"journeys": own})
            own = target.read(spark, "journeys")
        credit = _credit(tables, config.with_(periods=events.periods[name]), own, target)
        rows = measured.filter(F.col("study") == name)
        if credit is None:
            rows = rows.withColumn("conversions", F.lit(None).cast("double"))
        else:
            known = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in LABELS]
            rows = rows.join(credit.toDF(*[f"_{c}" for c in LABELS], "conversions"), known, "left").fillna(0.0, ["conversions"])
        target.write({RESULT: rows.drop(*[f"_{c}" for c in LABELS])})

    with ThreadPoolExecutor(FITS_AT_ONCE) as pool:
        runs = {name: pool.submit(inheritable_thread_target(spark)(run), name) for name in events.periods}
    drop_stored(spark, paths)
    failed = {name: r.exception() for name, r in runs.items() if r.exception()}
    if failed:
        raise StudiesFailedError("; ".join(f"{name}: {error}" for name, error in failed.items())) from next(iter(failed.values()))
    return read_studies(tables, root, client, list(events.periods))


def read_studies(tables: Tables, root: str, client: str, names: Sequence[str]) -> DataFrame:
    """The written results of the named studies."""
    targets = [RunTarget(root, client, name).read(tables.spark, RESULT) for name in names]
    out = targets[0]
    for other in targets[1:]:
        out = out.unionByName(other)
    return out


def monthly_studies_job(
    tables: Tables, root: str, months: Sequence[str] = ("202502", "202503", "202504"), config: StudyConfig | None = None, client: str = "default"
) -> DataFrame:
    """A study per month, for trends and backfills: ``study_month``, labels, measures and credited conversions."""
    config = config or StudyConfig()
    found = run_studies(tables, by_month(tables, months, config.conditions), config, root, client)
    return found.withColumnRenamed("study", "study_month")


def business_line_studies_job(tables: Tables, root: str, config: StudyConfig | None = None, client: str = "default") -> DataFrame:
    """A study per business line: ``report_name``, labels, measures and credited conversions; journeys are written too."""
    config = config or StudyConfig(conditions=Conditions(sub_types=None))
    found = run_studies(tables, by_business_line(tables, config.periods, config.conditions), config, root, client, keep_journeys=True)
    return found.withColumnRenamed("study", "report_name")
