"""Join helpers.

Broadcasting is used only behind an explicit size check: a side that turns out
larger than the bound is left to the planner, which then shuffles both sides
(and, with adaptive execution on, may still switch to a broadcast at run time
or split skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side (in rows) that a join broadcasts without asking the planner.
DEFAULT_BROADCAST_ROWS = 2_000_000


# Outcome of the size check per session, plan and estimated size, so the same side table is counted once.
_CHECKED: dict[tuple[int, int, int, str], bool] = {}


def broadcast_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so its cost is bounded too.
    Its outcome is remembered per session, plan and size of the files below it,
    so a side table used by several joins is counted once, and again when its
    files have changed.
    """
    size = str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    key = (id(df.sparkSession), df.semanticHash(), max_rows, size)
    small = _CHECKED.get(key)
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        _CHECKED[key] = small
    return F.broadcast(df) if small else df
