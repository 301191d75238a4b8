"""Saving stage outputs, reports and coefficients per client and run.

Each named table is stored under ``<root>/<name>/client=.../run_id=.../``.
Saving a run again replaces that folder, also by an empty table, and leaves
other runs alone.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from pathcredit.functions.lineage import path_exists


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def run_dir(root: str, name: str, client: str, run_id: str) -> str:
    """The folder of one run's rows, named as Spark names partitions."""
    return f"{table_dir(root, name)}/client={quote(client, safe=' ')}/run_id={quote(run_id, safe=' ')}"


def write_run_table(df: DataFrame, root: str, name: str, client: str, run_id: str, fmt: str = "parquet") -> str:
    """Save one table of a run; returns the table's folder."""
    df.write.mode("overwrite").format(fmt).options(**({"header": True} if fmt == "csv" else {})).save(run_dir(root, name, client, run_id))
    return table_dir(root, name)


def write_run_tables(tables: Mapping[str, DataFrame], root: str, client: str, run_id: str, fmt: str = "parquet") -> dict[str, str]:
    """Save several tables of a run; returns ``name -> folder``."""
    return {name: write_run_table(df, root, name, client, run_id, fmt) for name, df in tables.items()}


def read_run_table(spark: SparkSession, root: str, name: str, client: str, run_id: str) -> DataFrame:
    """One run's rows of a saved table."""
    return spark.read.parquet(run_dir(root, name, client, run_id))


def saved_rows(spark: SparkSession, root: str, name: str, client: str, run_id: str) -> int:
    """Rows of one saved table of a run; 0 when the run has not saved it."""
    if not path_exists(spark, run_dir(root, name, client, run_id)):
        return 0
    return read_run_table(spark, root, name, client, run_id).count()


def run_manifest(spark: SparkSession, root: str, names, client: str, run_id: str) -> DataFrame:
    """``table, client, run_id, rows`` for saved tables of one run (one small count job per table)."""
    rows = []
    for name in names:
        rows.append((name, client, run_id, saved_rows(spark, root, name, client, run_id)))
    return spark.createDataFrame(rows, "table string, client string, run_id string, rows bigint")
