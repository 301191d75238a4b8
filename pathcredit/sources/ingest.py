"""Loading logs into the typed touch table, and the shared work folder.

The touch table holds clicks and impressions together, one row per
``touch_id``, partitioned by event month.  A load replaces the months it
writes (dynamic partition overwrite), so a rerun or a restart after a stop
leaves no duplicates and no gaps, and late log lines are included because the window is
applied to the event date, not to the log file's date.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathcredit.functions.columns import identified_user
from pathcredit.functions.lineage import path_exists, stored
from pathcredit.functions.ranking import one_per_key
from pathcredit.operators.cohorts import dated_between, union_touches
from pathcredit.sources.feeds import NOT_SEARCH_KEYWORD, with_touch_dates
from pathcredit.sources.schemas import SCHEMAS

TOUCH_TABLE_COLUMNS = (
    "touch_id",
    "kind",
    "user_id",
    "event_time",
    "date",
    "week",
    "month",
    "advertiser_id",
    "campaign_id",
    "placement_id",
    "site_id",
    "keyword_id",
    "os_id",
    "browser_id",
    "city_id",
)

_LOG_TYPES = {f.name: f.dataType for f in SCHEMAS["ad_clicks"].fields}
_DATE_KEY_TYPES = {"kind": T.StringType(), "date": T.DateType(), "week": T.StringType(), "month": T.StringType()}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder for one run of ``name``."""
    return os.path.join(shared_root(spark), "pathcredit", f"{name}-{uuid.uuid4().hex[:12]}")


def touch_table(impressions: DataFrame, clicks: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Identified users' touches with an advertiser, dated in [start, end], one row per ``touch_id``.

    Impressions get keyword '0'.  Replayed lines are identical rows, so any
    row of a ``touch_id`` may be kept.
    """

    def scoped(df: DataFrame) -> DataFrame:
        return df.filter(
            identified_user("user_id") & F.col("advertiser_id").isNotNull() & dated_between(start, end)
        )

    touches = union_touches(scoped(impressions), scoped(clicks), impression_keyword=NOT_SEARCH_KEYWORD)
    return with_touch_dates(one_per_key(touches, ["touch_id"], order="event_time")).select(*TOUCH_TABLE_COLUMNS)


def write_touch_table(touches: DataFrame, path: str) -> None:
    """Write (or replace the written months of) a month-partitioned touch table.

    Every task writes its own rows, sorted by month so it opens one file per
    month; no month is funnelled into a single task.
    """
    (
        touches.sortWithinPartitions("month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def touch_schema(columns: Sequence[str] = TOUCH_TABLE_COLUMNS) -> T.StructType:
    """Types of touch table columns; the month stays text, which partition discovery would make a number."""
    types = _LOG_TYPES | _DATE_KEY_TYPES
    return T.StructType([T.StructField(name, types[name]) for name in columns])


def read_touch_table(spark: SparkSession, path: str, columns: Sequence[str] = TOUCH_TABLE_COLUMNS) -> DataFrame:
    """The touch table at ``path``; a table without any touch, or not written yet, is empty."""
    schema = touch_schema(columns)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*columns)


def empty_months(spark: SparkSession, path: str, months: Sequence[str]) -> None:
    """Leaves no rows in the given months of the table; months that it does not hold are skipped."""
    schema = touch_schema([c for c in TOUCH_TABLE_COLUMNS if c != "month"])
    for month in months:
        if path_exists(spark, f"{path}/month={month}"):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/month={month}")


def ingest_touch_logs(
    spark: SparkSession, impressions: DataFrame, clicks: DataFrame, start: dt.date, end: dt.date, path: str
) -> DataFrame:
    """Load the window's touches into the table at ``path`` and return the window's rows from it.

    Months are replaced whole, so the table's other days of the first and last
    month are written again with the window's.  A month that has no touches any
    more is emptied; a new table has none, so its touches are not searched for months.
    """
    months = sorted({f"{d.year:04d}{d.month:02d}" for d in _days(start, end)})
    touches = touch_table(impressions, clicks, start, end)
    loaded_before = path_exists(spark, path)
    if loaded_before:
        others = read_touch_table(spark, path).filter(F.col("month").isin(months) & ~dated_between(start, end))
        touches = touches.unionByName(stored(others))
    touches = stored(touches)
    write_touch_table(touches, path)
    if loaded_before:
        present = {r["month"] for r in touches.select("month").distinct().collect()}
        empty_months(spark, path, [m for m in months if m not in present])
    return read_touch_table(spark, path).filter(F.col("month").isin(months) & dated_between(start, end))


def _days(start: dt.date, end: dt.date):
    d = start
    while d <= end:
        yield d
        d += dt.timedelta(days=1)
