"""Structured Streaming forms of log ingestion and daily channel volumes.

Log files arrive in a folder; each is read once by the file source, whose
offsets live in the query's checkpoint, so a restart after a stop resumes
where it left off.  Nothing depends on the order in which files arrive: replays
are recognised by the ids in the target table, and whether a line is too late
for the daily volumes follows from the line itself, its log date and its event
date.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pathcredit.functions.columns import CLICK, IMPRESSION, identified_user
from pathcredit.functions.lineage import is_folder, path_exists
from pathcredit.functions.ranking import one_per_key
from pathcredit.operators.channels import map_by_placement
from pathcredit.sources.feeds import NOT_SEARCH_KEYWORD, with_touch_dates
from pathcredit.sources.ingest import read_touch_table
from pathcredit.sources.schemas import SCHEMAS

MAX_LATE_DAYS = 4  # a line logged longer after its event does not count in the daily volumes
VOLUME_SCHEMA = "date date, channel string, sub_channel string, impressions bigint, clicks bigint"
COUNTED_COLUMNS = ("touch_id", "date", "channel", "sub_channel", "kind")


def log_stream(spark: SparkSession, folder: str, name: str, pattern: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """A stream of one log with the declared schema.

    Reads the part files of the table folder ``<folder>/<name>.parquet``, or
    that one file.  With ``pattern``, reads the files of ``folder`` whose names
    match.  ``files_per_batch`` bounds the size of a micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    table = f"{folder}/{name}.parquet"
    if pattern is None and is_folder(spark, table):
        folder = table
    else:
        reader = reader.option("pathGlobFilter", pattern or f"{name}.parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _touch_stream(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Both logs stacked, identified users only."""
    cols = ["touch_id", "kind", "user_id", "event_time", "log_date", "advertiser_id", "campaign_id", "placement_id", "site_id",
            "keyword_id", "os_id", "browser_id", "city_id"]
    imp = impressions.withColumn("kind", F.lit(IMPRESSION)).withColumn("keyword_id", F.lit(NOT_SEARCH_KEYWORD))
    clk = clicks.withColumn("kind", F.lit(CLICK))
    return imp.select(*cols).unionByName(clk.select(*cols)).filter(identified_user("user_id"))


def daily_channel_volumes_stream(impressions: DataFrame, clicks: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Labelled touches that count in the daily volumes: those logged at most :data:`MAX_LATE_DAYS` after their event."""
    touches = _touch_stream(impressions, clicks).withColumn("date", F.to_date("event_time"))
    in_time = touches.filter(F.datediff("log_date", "date") <= MAX_LATE_DAYS).drop("log_date")
    return map_by_placement(in_time, hierarchy, "left").select(*COUNTED_COLUMNS)


def _new_rows(batch: DataFrame, table: str, keys: list[str], partition: str) -> DataFrame:
    """Distinct rows of a batch that the table does not hold; only the table's partitions of the batch are read."""
    rows = one_per_key(batch, keys, order=partition)
    if not path_exists(batch.sparkSession, table):
        return rows
    values = [r[0] for r in rows.select(partition).distinct().collect()]
    known = batch.sparkSession.read.parquet(table).filter(F.col(partition).isin(values)).select(*keys)
    return rows.join(known, keys, "left_anti") if len(keys) == 1 else rows.join(
        known.toDF(*[f"_{k}" for k in keys]), reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]), "left_anti"
    )


def _merge_volumes(table: str):
    """foreachBatch writer: keeps the counted touches and recounts the dates of the batch.

    Only new touches are appended, and a date's volumes always come from all its
    touches, so a batch run again after a failure changes nothing.
    """
    touches, volumes = f"{table}/touches", f"{table}/volumes"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        dates = [r[0] for r in batch.select("date").distinct().collect()]
        if dates:
            new = _new_rows(batch, touches, ["touch_id", "channel", "sub_channel"], "date")
            new.write.mode("append").partitionBy("date").parquet(touches)
            counted = spark.read.parquet(touches).filter(F.col("date").isin(dates)).groupBy("date", "channel", "sub_channel")
            counts = counted.agg(
                F.count_if(F.col("kind") == IMPRESSION).cast("bigint").alias("impressions"),
                F.count_if(F.col("kind") == CLICK).cast("bigint").alias("clicks"),
            )
            counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(volumes)
        batch.unpersist()

    return write


def start_daily_channel_volumes(
    volumes: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``table`` (partitioned by date) from the stream of counted touches; progress lives in ``checkpoint``."""
    writer = volumes.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        _merge_volumes(table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


INGEST_COLUMNS = ("touch_id", "kind", "user_id", "event_time", "date", "week", "month", "placement_id", "keyword_id")


def touch_ingest_stream(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Typed touches of identified users with an advertiser; replays are left to the table's writer."""
    touches = _touch_stream(impressions, clicks).filter(F.col("advertiser_id").isNotNull())
    return with_touch_dates(touches).select(*INGEST_COLUMNS)


def _append_new_touches(table: str):
    """foreachBatch writer: append touches whose id the table does not hold yet, so replays and reruns add nothing.

    A batch is kept only if there is a table to compare it with; the first one is read just once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        if path_exists(batch.sparkSession, table):
            batch = batch.persist()
        _new_rows(batch, table, ["touch_id"], "month").write.mode("append").partitionBy("month").parquet(table)
        batch.unpersist()

    return write


def start_touch_ingest(
    touches: DataFrame, table: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Append the touch stream to the month-partitioned ``table`` exactly once."""
    writer = touches.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(
        _append_new_touches(table)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval or "1 minute")
    return writer.start()


def read_daily_channel_volumes(spark: SparkSession, table: str) -> DataFrame:
    """The volume table kept by :func:`start_daily_channel_volumes`; empty as long as no touch has arrived."""
    if not path_exists(spark, f"{table}/volumes"):
        return spark.createDataFrame([], VOLUME_SCHEMA)
    volumes = spark.read.schema(VOLUME_SCHEMA).parquet(f"{table}/volumes")
    return volumes.select("date", "channel", "sub_channel", "impressions", "clicks")  # the partition's date is read last


def read_touch_ingest(spark: SparkSession, table: str) -> DataFrame:
    """The touch table kept by :func:`start_touch_ingest`, month read back as text."""
    return read_touch_table(spark, table, INGEST_COLUMNS)
