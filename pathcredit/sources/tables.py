"""Reading the study's tables.

``Tables`` maps a table name to a DataFrame read from ``<root>/<name>.parquet``
(or a directory of Parquet files of that name) with the declared schema.
Any table can be replaced by a DataFrame, so a study can start from tables
built elsewhere, for example by :mod:`pathcredit.sources.warehouse`.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pathcredit.operators.cohorts import dated_between, logged_since
from pathcredit.sources.schemas import SCHEMAS


class MissingColumnError(ValueError):
    """A table's files lack columns that the library needs."""


# Files kept by analysts: their checks report missing columns with the file's other faults.
CHECKED_LATER = ("placement_hierarchy", "keyword_hierarchy", "channel_costs")


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _typed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Files at ``path`` with the declared columns, by name; the files' own columns are compared first.

    Reading with a declared schema alone would fill missing columns with nulls.
    """
    present = {c.lower() for c in spark.read.parquet(path).columns}
    fields = [f for f in SCHEMAS[name].fields if f.name.lower() in present]
    missing = [f.name for f in SCHEMAS[name].fields if f not in fields]
    if missing and name not in CHECKED_LATER:
        raise MissingColumnError(f"{path} lacks {', '.join(missing)}")
    return spark.read.schema(StructType(fields)).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared types, in declared column order; extra columns are ignored.

    A missing column is an error, except in the analysts' side files, which
    come without it.
    """
    return _typed(spark, table_path(root, name), name)


def read_logs(spark: SparkSession, path: str, name: str, start=None, end=None, fmt: str = "parquet") -> DataFrame:
    """Read one log with its declared schema, optionally only the events of a date window.

    ``fmt`` is ``'parquet'`` or ``'tsv'`` (tab-separated text with ``\\N`` as
    null, no header).  With ``start`` and ``end``, rows are limited to events
    dated in [start, end], however late they were logged; log files dated
    before ``start`` are not read.
    """
    if fmt == "tsv":
        df = spark.read.schema(SCHEMAS[name]).option("sep", "\t").option("nullValue", "\\N").option("header", False).csv(path)
    elif fmt == "parquet":
        df = _typed(spark, path, name)
    else:
        raise ValueError("fmt must be 'parquet' or 'tsv'")
    if start is not None and end is not None:
        df = df.filter(dated_between(start, end) & logged_since(start))
    return df


class Tables:
    """Lazily read tables of one data folder, with optional overrides."""

    def __init__(self, spark: SparkSession, root: str | None = None, overrides: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name!r} was not given and no data folder is set")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of these tables with some of them replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, self.root, merged)
