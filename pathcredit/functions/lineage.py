"""Stage tables in the cluster's shared folder.

A stage that several later steps read is written once as Parquet below the
folder named by ``spark.checkpoint.dir`` and read back.  Later plans start at a
plain table scan, so they read only the columns and rows they need, and a lost
executor costs a re-read instead of a rerun of the whole lineage.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Stage tables this process wrote and has not dropped yet.
_WRITTEN: set[str] = set()


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as the session or its context names it.

    Only a session that runs in one process may do without the setting; it
    gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="pathcredit-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint folder and read back."""
    return read_stored(df.sparkSession, write_stored(df))


def write_stored(df: DataFrame) -> str:
    """Writes ``df`` as a stage table and returns its path."""
    path = f"{checkpoint_folder(df.sparkSession)}/stages/{uuid.uuid4().hex}"
    _WRITTEN.add(path)
    df.write.option("compression", "zstd").parquet(path)
    return path


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def drop_stored(spark: SparkSession, paths: list[str] | None = None) -> None:
    """Deletes the given stage tables, or all that this process wrote; anything else is left alone."""
    jvm = spark.sparkContext._jvm
    for path in sorted(_WRITTEN if paths is None else _WRITTEN.intersection(paths)):
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
        _WRITTEN.discard(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that holds it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def is_folder(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def content_state(spark: SparkSession, folder: str) -> tuple:
    """Changes whenever files in ``folder`` are added, removed or resized, or a table in it is rewritten."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    whole = fs.getContentSummary(target)
    entries = sorted((s.getPath().getName(), s.getModificationTime()) for s in fs.listStatus(target))
    return whole.getLength(), whole.getFileCount(), tuple(entries)
