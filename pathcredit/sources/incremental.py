"""Loading only new or changed log files into the monthly touch table.

Log files lie below ``<folder>/<log>/log_date=<day>``.  A ledger remembers what each of
them brought and what it looked like, so a run without new files reads no log line, and a
file that was delivered again replaces what its earlier version loaded.

Only months that a changed file touches, now or in its earlier version, are written again.  The months
and the ledger become current together (see :mod:`pathcredit.functions.versions`), so a run that stops
halfway can simply be started again.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathcredit.functions.columns import CLICK, IMPRESSION, identified_user
from pathcredit.functions.lineage import path_exists, stored
from pathcredit.functions.ranking import one_per_key
from pathcredit.functions.versions import complete, current_version, new_version
from pathcredit.sources.feeds import NOT_SEARCH_KEYWORD, with_touch_dates
from pathcredit.sources.ingest import TOUCH_TABLE_COLUMNS, touch_schema, write_touch_table
from pathcredit.sources.schemas import SCHEMAS

LOGS = {IMPRESSION: "ad_impressions", CLICK: "ad_clicks"}
LEDGER_COLUMNS = ("kind", "log_date", "lines", "touches", "late", "months")
LEDGER = "kind string, log_date date, lines bigint, touches bigint, late bigint, months array<string>, state string"
MONTHS = "month string, folder string"
_NOTHING = {"lines": 0, "touches": 0, "late": 0, "months": []}
_STORED = T.StructType([*touch_schema().fields, T.StructField("log_date", T.DateType())])


@dataclass(frozen=True)
class LogFile:
    kind: str
    log_date: dt.date
    path: str
    state: str  # differs once the file is written again


def delivered_files(spark: SparkSession, folder: str) -> list[LogFile]:
    """The log files below ``folder``, from their listing alone."""
    found = []
    for kind, log in LOGS.items():
        if not path_exists(spark, f"{folder}/{log}"):
            continue
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{log}")
        fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for day in fs.listStatus(target):
            name = day.getPath().getName()
            if name.startswith("log_date="):
                parts = sorted((p.getPath().getName(), p.getLen(), p.getModificationTime()) for p in fs.listStatus(day.getPath()))
                date = dt.date.fromisoformat(name.removeprefix("log_date="))
                found.append(LogFile(kind, date, f"{folder}/{log}/{name}", str(parts)))
    return found


def _lines(spark: SparkSession, folder: str, files: list[LogFile]) -> DataFrame:
    """All lines of the given files in the touch table's columns, with their ``log_date``."""
    out = None
    for kind, log in LOGS.items():
        paths = [f.path for f in files if f.kind == kind]
        if paths:
            lines = spark.read.schema(SCHEMAS[log]).option("basePath", f"{folder}/{log}").parquet(*paths).withColumn("kind", F.lit(kind))
            lines = lines if kind == CLICK else lines.withColumn("keyword_id", F.lit(NOT_SEARCH_KEYWORD))
            lines = with_touch_dates(lines).select(*_STORED.names)
            out = lines if out is None else out.unionByName(lines)
    return out


def _entries(lines: DataFrame, touches: DataFrame) -> list[dict]:
    """What each file brought, one row per file."""
    read = lines.groupBy("kind", "log_date").agg(F.count("*").alias("lines"))
    kept = touches.groupBy("kind", "log_date").agg(
        F.count("*").alias("touches"), F.count_if(F.col("date") < F.col("log_date")).alias("late"), F.sort_array(F.collect_set("month")).alias("months")
    )
    found = read.join(kept, ["kind", "log_date"], "left").collect()
    return [{name: value for name, value in r.asDict().items() if value is not None} for r in found]


def _months(spark: SparkSession, version: str | None) -> dict[str, str]:
    return {} if version is None else {r["month"]: r["folder"] for r in spark.read.schema(MONTHS).parquet(f"{version}/months").collect()}


def _read_months(spark: SparkSession, months: dict[str, str]) -> DataFrame:
    out = spark.createDataFrame([], _STORED)
    for folder in sorted(set(months.values())):
        paths = [f"{folder}/month={month}" for month, f in months.items() if f == folder]
        out = out.unionByName(spark.read.schema(_STORED).option("basePath", folder).parquet(*paths).select(*_STORED.names))
    return out


def read_loaded_touches(spark: SparkSession, table: str) -> DataFrame:
    """The current touch table: one row per kind and ``touch_id``."""
    return _read_months(spark, _months(spark, current_version(spark, table))).select(*TOUCH_TABLE_COLUMNS)


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """What each loaded file brought: lines read, touches kept, how many of them were late, and their months."""
    version = current_version(spark, table)
    ledger = spark.createDataFrame([], LEDGER) if version is None else spark.read.schema(LEDGER).parquet(f"{version}/ledger")
    return ledger.select(*LEDGER_COLUMNS)


def load_new_files(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Brings the touch table at ``table`` up to date with the log files of ``folder``; returns the ledger.

    Files that are gone keep what they loaded.  Files, days and months are few, so their lists pass through the driver; log lines never do.
    """
    version = current_version(spark, table)
    known = {} if version is None else {(r["kind"], r["log_date"]): r.asDict() for r in spark.read.schema(LEDGER).parquet(f"{version}/ledger").collect()}
    changed = {(f.kind, f.log_date): f for f in delivered_files(spark, folder) if known.get((f.kind, f.log_date), {}).get("state") != f.state}
    if not changed:
        return read_ledger(spark, table)
    lines = _lines(spark, folder, list(changed.values()))
    identified = lines.filter(identified_user("user_id") & F.col("advertiser_id").isNotNull())
    new = stored(one_per_key(identified, ["touch_id", "kind"], order="log_date"))
    before = {key: known[key]["months"] for key in changed if key in known}
    ledger = known | {key: _NOTHING | {"kind": f.kind, "log_date": f.log_date, "state": f.state} for key, f in changed.items()}
    for entry in _entries(lines, new):
        ledger[entry["kind"], entry["log_date"]] |= entry
    rows = [tuple(entry[c] for c in (*LEDGER_COLUMNS, "state")) for entry in ledger.values()]

    months = _months(spark, version)
    affected = {m for old in before.values() for m in old} | {m for key in changed for m in ledger[key]["months"]}
    replaced = spark.createDataFrame(list(changed), "kind string, log_date date")
    kept = _read_months(spark, {m: f for m, f in months.items() if m in affected}).join(F.broadcast(replaced), ["kind", "log_date"], "left_anti")
    following = new_version(spark, table)
    write_touch_table(kept.unionByName(new), f"{following}/touches")
    written = {m for m in affected if path_exists(spark, f"{following}/touches/month={m}")}
    months = {m: f for m, f in months.items() if m not in affected} | {m: f"{following}/touches" for m in written}
    spark.createDataFrame(list(months.items()), MONTHS).coalesce(1).write.parquet(f"{following}/months")
    spark.createDataFrame(rows, LEDGER).coalesce(1).write.parquet(f"{following}/ledger")
    complete(spark, following)
    return read_ledger(spark, table)
