"""Attribution by what would be lost without a sub-channel.

Users' paths make a chain of steps between labels, from a start to a conversion
or to a loss.  A label's removal effect is the share of conversions lost if every
step into it led to a loss.

Steps are counted by Spark, from touches in chunks, without gathering a path.  Only the counted steps
between labels, a table bounded by the vocabulary, reach the driver, where one matrix inverse serves all labels:
conversions lost without a label are those of paths that reach it, the chance of
ever reaching it times the chance of converting from there.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.operators.paths import ORDER, mark_run_starts, path_rows

MAX_LABELS = 5_000  # the matrix of steps between them has 200 MB


def count_steps(journeys: DataFrame, by: str = "sub_channel") -> tuple[DataFrame, DataFrame]:
    """``first, before, label, n`` of steps into labels, and ``label, converted, n`` of users by their last label.

    Steps within one label are left out; they change no chance of getting elsewhere.
    """
    rows = path_rows(journeys, by)
    steps = mark_run_starts(rows).filter("_start").groupBy(F.col("_opens").alias("first"), F.col("_before").alias("before"), "label")
    last = F.max(F.struct(*ORDER, "label")).alias("_last")
    ends = rows.groupBy("user_id").agg(last, F.max("converted").alias("converted"))
    return steps.agg(F.count("*").alias("n")), ends.groupBy(F.col("_last.label").alias("label"), "converted").agg(F.count("*").alias("n"))


def removal_effects(steps: list[tuple], ends: list[tuple]) -> dict[str | None, float]:
    """Each label's removal effect; 0 for all when nobody converted."""
    labels = sorted({s[2] for s in steps}, key=lambda x: (x is None, x))
    if len(labels) > MAX_LABELS:
        raise ValueError(f"a chain of more than {MAX_LABELS} labels; attribute by a coarser label")
    at = {label: i for i, label in enumerate(labels)}
    between, start, converting, lost = (np.zeros(shape) for shape in ((len(at), len(at)), len(at), len(at), len(at)))
    for first, before, label, n in steps:
        if first:
            start[at[label]] += n
        else:
            between[at[before], at[label]] += n
    for label, converted, n in ends:
        (converting if converted else lost)[at[label]] += n
    if not converting.sum():
        return dict.fromkeys(labels, 0.0)
    leaving = between.sum(axis=1) + converting + lost
    visits = np.linalg.inv(np.eye(len(at)) - between / leaving[:, None])
    chance = visits @ (converting / leaving)  # of converting from each label
    reached = start / start.sum() @ visits / visits.diagonal()
    effects = reached * chance / (converting.sum() / start.sum())
    return {label: float(effects[i]) for label, i in at.items()}


def markov_attribution(journeys: DataFrame, by: str = "sub_channel") -> DataFrame:
    """``<by>, removal_effect, conversions``: all converters shared out in proportion to the removal effects."""
    steps, ends = ([tuple(r) for r in df.collect()] for df in count_steps(journeys, by))
    effects, converters = removal_effects(steps, ends), sum(n for _, converted, n in ends if converted)
    total = sum(effects.values())
    rows = [(label, effect, converters * effect / total if total else 0.0) for label, effect in effects.items()]
    return journeys.sparkSession.createDataFrame(rows, f"{by} string, removal_effect double, conversions double")
