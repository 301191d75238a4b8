"""Distributed ordering helpers: global row numbers, exact quantiles and dense grids.

None of them moves a whole table or group into one task:

* :func:`global_row_number` range-partitions the rows, numbers them inside
  each sorted partition and adds per-partition offsets, whose list (one number
  per partition) is the only thing that reaches the driver.
* :func:`exact_quantiles` finds order statistics through a histogram of
  fixed-width buckets; only the buckets that hold a wanted rank are read
  again, value by value.
* :func:`label_grid` builds a dense grid from bounded label lists with
  generators, without a join.
* :func:`one_per_key` drops repeated rows before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pathcredit.functions.lineage import stored

_PID_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33

# Largest label vocabulary that a grid or a label list may collect.
MAX_VOCABULARY = 100_000


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, ... in the order given by ``order``.

    ``order`` must make rows unique for a repeatable numbering.  The rows are
    range-partitioned on the order (sampled bounds), sorted inside each
    partition and numbered there; offsets of the partitions come from their
    row counts.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled anew in every job, so the rows are numbered once and stored with their numbers.
    ranged = stored(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _PID_SHIFT))
    )
    counts = sorted((int(r["_pid"]), int(r["count"])) for r in ranged.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, cnt in counts:
        offsets.append((pid, running))
        running += cnt
    if not offsets:
        return df.withColumn(name, F.lit(None).cast("int")).limit(0)
    off = spark.createDataFrame(offsets, "_pid long, _off long")
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _PID_SHIFT) + F.lit(1)
    return (
        ranged.join(F.broadcast(off), "_pid", "inner")
        .withColumn(name, (F.col("_off") + local).cast("int"))
        .drop("_mid", "_pid", "_off")
    )


def one_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per combination of ``keys``, the lowest in ``order``; for rows whose repeats are copies.

    ``dropDuplicates`` aggregates every other column, which makes rows wider while they are
    shuffled and sorted.  Here they keep their width, and each task still passes on only one row
    per key.  The key that differs most should come first, since tasks sort by the keys in turn.
    """
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(order))
    return df.withColumn("_nth", nth).filter(F.col("_nth") == 1).drop("_nth")


def exact_quantiles(
    df: DataFrame, key: str, value: str, probs: Sequence[float], width: float, names: Sequence[str] | None = None
) -> DataFrame:
    """Exact quantiles of ``value`` per ``key`` with linear interpolation.

    The quantile at ``p`` lies at position ``p (n - 1)`` of the sorted values
    (counted from 0) and interpolates between its two neighbours.  Values are
    counted in buckets of ``width``; running bucket counts locate each wanted
    rank, and only those buckets are grouped by exact value.  No group is
    sorted whole, so a key holding most rows costs no more than its buckets.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    # The key is wrapped in a struct, which is never null, so a null key is an ordinary group in every join.
    v = df.select(F.struct(F.col(key).alias("k")).alias("_k"), F.col(value).cast("double").alias("_v")).filter(
        F.col("_v").isNotNull()
    )
    v = v.withColumn("_b", F.floor(F.col("_v") / F.lit(float(width))).cast("long"))
    hist = v.groupBy("_k", "_b").agg(F.count("*").alias("_cnt"))
    by_key = Window.partitionBy("_k")
    running = by_key.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = (
        hist.withColumn("_hi", F.sum("_cnt").over(running))
        .withColumn("_lo", F.col("_hi") - F.col("_cnt"))
        .withColumn("_n", F.sum("_cnt").over(by_key))
    )
    p_arr = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    totals = hist.select("_k", "_n").distinct()
    targets = (
        totals.select("_k", "_n", F.explode(p_arr).alias("_q"))
        .withColumn("_pos", F.col("_q.p") * (F.col("_n") - 1))
        .withColumn("_r0", F.floor("_pos").cast("long"))
        .withColumn("_r1", F.least(F.col("_r0") + 1, F.col("_n") - 1))
        .withColumn("_frac", F.col("_pos") - F.col("_r0"))
    )
    ranks = targets.select("_k", F.explode(F.array_distinct(F.array("_r0", "_r1"))).alias("_r")).distinct()
    located = ranks.join(hist, "_k", "inner").filter((F.col("_lo") <= F.col("_r")) & (F.col("_r") < F.col("_hi")))
    located = located.select("_k", "_b", "_r", (F.col("_r") - F.col("_lo")).alias("_off"))
    needed = located.select("_k", "_b").distinct()
    in_needed = v.join(needed, ["_k", "_b"], "left_semi").groupBy("_k", "_b", "_v").agg(F.count("*").alias("_c"))
    within = Window.partitionBy("_k", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_needed = in_needed.withColumn("_vhi", F.sum("_c").over(within)).withColumn("_vlo", F.col("_vhi") - F.col("_c"))
    values = (
        located.join(in_needed, ["_k", "_b"], "inner")
        .filter((F.col("_vlo") <= F.col("_off")) & (F.col("_off") < F.col("_vhi")))
        .select("_k", "_r", "_v")
    )
    v0 = values.select("_k", F.col("_r").alias("_r0"), F.col("_v").alias("_v0"))
    v1 = values.select("_k", F.col("_r").alias("_r1"), F.col("_v").alias("_v1"))
    q = (
        targets.join(v0, ["_k", "_r0"], "inner")
        .join(v1, ["_k", "_r1"], "inner")
        .withColumn("_val", F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0")))
    )
    return q.groupBy("_k").agg(
        *[F.max(F.when(F.col("_q.i") == i, F.col("_val"))).alias(nm) for i, nm in enumerate(names)],
        F.max("_n").cast("bigint").alias("n"),
    ).select(F.col("_k.k").alias(key), *names, "n")


def label_list(df: DataFrame, column: str) -> list:
    """Sorted distinct values of a label column, refusing an unbounded vocabulary."""
    values = df.select(column).distinct().limit(MAX_VOCABULARY + 1).collect()
    if len(values) > MAX_VOCABULARY:
        raise ValueError(f"{column} has more than {MAX_VOCABULARY} distinct values; it is not a label vocabulary")
    return sorted((r[0] for r in values), key=lambda x: (x is None, x))


def label_grid(spark: SparkSession, dims: Sequence[tuple[str, list, str]]) -> DataFrame:
    """Every combination of the given value lists: ``dims`` is ``(name, values, type)``.

    Rows come from generators over a one-row table, one ``explode`` per
    dimension, so no join is planned.
    """
    grid = spark.range(1).select(F.lit(1).alias("_one"))
    for name, values, dtype in dims:
        arr = F.array(*[F.lit(x).cast(dtype) for x in values]) if values else F.array().cast(f"array<{dtype}>")
        grid = grid.select("*", F.explode(arr).alias(name))
    return grid.drop("_one")
