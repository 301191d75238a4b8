"""Hard negatives for contrastive training, by exact inner-product search in cover trees.

A hard negative of an anchor and one of its positives has another label, yet scores
almost as high as the positive: within a window of shares of the positive's score.

Rows are dealt into blocks, and each block gets a cover tree.  Vectors take one
more component that puts them all on one sphere, where a larger inner product
is a smaller distance, so a node's covering radius bounds the scores of all that
lies below it.  Each anchor descends every tree best node first, skips nodes whose
bounds lie outside its windows or below what it has found, and scores what the others hold
exactly.  The blocks' finds are then merged.  Anchors times blocks is the number of searches:
the whole query set meets all rows, in blocks.

Defined results: rows without a label or vector, or with a null or non-finite
component, take no part.  Vectors of another length than the anchor's are not compared with it.
Of rows that repeat an id, the one with the smallest label, then vector, counts.
Ties in score go to the smaller id.  Other columns are ignored.  Without anchors,
positives or negatives in the window there are no rows.
"""

from __future__ import annotations

import heapq
import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcredit.functions.lineage import stored

ROWS_PER_BLOCK = 65_536
LEAST_ROWS_PER_BLOCK = 4_096
ANCHORS_PER_PART = 65_536
LEAF = 64  # nodes of so few rows are not split
LEAST_CHILD = 8  # a ball that covers fewer rows is no node of its own
MISSES = 32  # so many such balls in a row end the split of a node
EXACT_NORM = 1 << 53  # inner products below this are exact in double precision


def quantised(vector: Column, steps: int = 256) -> Column:
    """The vector in whole steps of 1/``steps``, rounded down; null if a component is null or not finite."""
    numbers = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return F.when(finite, F.transform(numbers, lambda x: F.floor(x * F.lit(float(steps)))))


@dataclass
class Tree:
    """Rows in the order of the nodes that hold them; a node holds rows [first, last) and the nodes in ``children``."""

    ids: np.ndarray
    labels: np.ndarray
    names: dict[str, int]  # label to its number in ``labels``
    vectors: np.ndarray
    radius2: float  # squared norm of the sphere
    centres: np.ndarray
    radii: np.ndarray
    first: np.ndarray
    last: np.ndarray
    children: list[np.ndarray]


def cover_tree(ids: np.ndarray, labels: list[str], vectors: np.ndarray) -> Tree:
    """Each level's balls have at most half the radius of the one above, with centres further apart than that.

    Rows that no ball shares with enough others stay in the node itself.
    """
    norms = np.einsum("ij,ij->i", vectors, vectors)
    radius2 = float(norms.max())
    if radius2 >= EXACT_NORM:
        raise ValueError("vectors are too long for exact inner products; use fewer steps")
    points = np.column_stack([vectors, np.sqrt(np.maximum(radius2 - norms, 0))])
    centres, radii, first, last, children, order = [], [], [], [], [], []
    waiting, held = [(np.arange(len(ids)), None)], 0
    while waiting:  # breadth first, so nodes are numbered as they are met
        following = []
        for rows, parent in waiting:
            node = len(centres)
            if parent is not None:
                children[parent].append(node)
            distances = np.linalg.norm(points[rows] - points[rows[0]], axis=1)
            radius = float(distances.max())
            own, rest, misses = [], rows, 0
            while len(rest) and len(rows) > LEAF and radius > 0 and misses < MISSES:
                near = np.linalg.norm(points[rest] - points[rest[0]], axis=1) <= radius / 2
                if np.count_nonzero(near) < LEAST_CHILD:
                    own.append(rest[near])
                    misses += 1
                else:
                    following.append((rest[near], node))
                    misses = 0
                rest = rest[~near]
            own.append(rest)
            here = np.concatenate(own)
            centres.append(points[rows[0]])
            radii.append(radius)
            first.append(held)
            held += len(here)
            last.append(held)
            children.append([])
            order.append(here)
        waiting = following
    order = np.concatenate(order)
    names = {name: i for i, name in enumerate(sorted(set(labels)))}
    exact = np.float32 if radius2 < 1 << 24 else np.float64  # single precision holds smaller scores exactly
    return Tree(
        ids[order],
        np.array([names[x] for x in labels], np.int32)[order],
        names,
        vectors[order].astype(exact),
        radius2,
        np.array(centres),
        np.array(radii),
        np.array(first),
        np.array(last),
        [np.array(c, np.int64) for c in children],
    )


def _bounds(tree: Tree, anchor: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product of the anchor with anything below each node.

    The anchor is scaled to the sphere, where its distance to a row tells their inner product.
    """
    norm = math.sqrt(float(anchor @ anchor))
    if norm == 0 or tree.radius2 == 0:
        return np.zeros(len(nodes)), np.zeros(len(nodes))
    scale = math.sqrt(tree.radius2) / norm
    centres = tree.centres[nodes]
    away = np.sqrt(((centres[:, :-1] - anchor * scale) ** 2).sum(axis=1) + centres[:, -1] ** 2)
    radii = tree.radii[nodes]
    slack = 0.5 + norm * math.sqrt(tree.radius2) * 1e-9  # for rounding
    least = (tree.radius2 - (away + radii) ** 2 / 2) / scale - slack
    most = (tree.radius2 - np.maximum(away - radii, 0) ** 2 / 2) / scale + slack
    return least, most


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        enough = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search(
    tree: Tree, anchor_id: int, anchor: np.ndarray, label: str, same_label: bool, windows: list[tuple[float, float]], k: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each window [least, most] of scores the best ``k`` other rows of the same, or of another, label: scores and ids."""
    code = tree.names.get(label, -1)
    found = [(np.zeros(0), np.zeros(0, np.int64)) for _ in windows]
    query = anchor.astype(tree.vectors.dtype)
    least, most = _bounds(tree, anchor, np.zeros(1, np.int64))
    frontier = [(-most[0], 0, least[0])]
    while frontier:
        top, node, bottom = heapq.heappop(frontier)
        # What a window still needs: scores from its lower end, or from the worst of k finds on.
        needed = [lo if len(s) < k else s[-1] for (lo, _), (s, _) in zip(windows, found)]
        if -top < min(needed):
            break  # no other node reaches higher
        if not any(bottom <= hi and -top >= need for (_, hi), need in zip(windows, needed)):
            continue
        rows = slice(tree.first[node], tree.last[node])
        if rows.stop > rows.start:
            fits = (tree.labels[rows] == code) == same_label
            fits &= tree.ids[rows] != anchor_id
            scores, ids = (tree.vectors[rows] @ query)[fits], tree.ids[rows][fits]
            for i, (lo, hi) in enumerate(windows):
                inside = (scores >= needed[i]) & (scores <= hi)
                if inside.any():
                    s, d = found[i]
                    found[i] = _best(np.concatenate([s, scores[inside].astype(float)]), np.concatenate([d, ids[inside]]), k)
        if len(tree.children[node]):
            least, most = _bounds(tree, anchor, tree.children[node])
            for child, lo, hi in zip(tree.children[node], least, most):
                heapq.heappush(frontier, (-hi, int(child), lo))
    return found


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1)


def _grow(table: pa.Table) -> pa.Table:
    """One block's tree."""
    if table.num_rows == 0:
        return pa.table({"size": [], "block": [], "tree": []}, pa.schema([("size", pa.int32()), ("block", pa.int64()), ("tree", pa.binary())]))
    tree = cover_tree(table["id"].to_numpy(), table["label"].to_pylist(), _vectors(table["vector"]))
    return pa.table(
        {"size": table["size"][:1], "block": table["block"][:1], "tree": pa.array([pickle.dumps(tree)], pa.binary())}
    )


FOUND = "anchor_id long, window long, id long, score long"


def _visits(same_label: bool, k: int, low: int, high: int):
    """Searches one block for the windows that its anchors bring; a window is named by its positive's score."""

    def visit(trees: pa.Table, anchors: pa.Table) -> pa.Table:
        out = [[], [], [], []]
        if trees.num_rows and anchors.num_rows:
            tree = pickle.loads(trees["tree"][0].as_py())
            vectors = _vectors(anchors["vector"])
            for i, (own, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "windows")))):
                windows = [(-math.inf, math.inf)] if same_label else [(-(-low * p // 100), high * p // 100) for p in positives]
                for name, (scores, ids) in zip(positives, search(tree, own, vectors[i], label, same_label, windows, k)):
                    for column, values in zip(out, ([own] * len(ids), [name] * len(ids), ids, scores.astype(np.int64))):
                        column.extend(values)
        return pa.table([pa.array(c, pa.int64()) for c in out], names=["anchor_id", "window", "id", "score"])

    return visit


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    vec_id: str = "vec_id",
    vector: str = "vector",
    label: str = "label",
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vector`` holds whole numbers (see :func:`quantised`).  An anchor's positives are its best ``positives``
    rows of the same label.  The negatives of each are the best rows of other labels that score from ``low`` to
    ``high`` percent of the positive's score.
    """
    whole = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull())
    valid = rows.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & whole).select(
        F.col(vec_id).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<long>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    one = F.min(F.struct("label", "vector", "is_anchor")).alias("row")
    known = stored(valid.groupBy("id").agg(one).select("id", "row.*", F.size("row.vector").alias("size")))
    total, asked = (int(x or 0) for x in known.agg(F.count("*"), F.count_if("is_anchor")).first())
    tasks = min(known.sparkSession.sparkContext.defaultParallelism, total // LEAST_ROWS_PER_BLOCK)
    blocks, parts = max(1, tasks, -(-total // ROWS_PER_BLOCK)), max(1, -(-asked // ANCHORS_PER_PART))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n))

    trees = stored(known.withColumn("block", dealt(blocks)).groupBy("size", "block").applyInArrow(_grow, "size int, block long, tree binary"))
    trees = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>"))).groupBy("size", "block", "part")
    anchors = known.filter("is_anchor").withColumn("part", dealt(parts))

    def visited(asking: DataFrame, same_label: bool, k: int) -> DataFrame:
        everywhere = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
        return _ranked(trees.cogroup(everywhere.groupBy("size", "block", "part")).applyInArrow(_visits(same_label, k, low, high), FOUND), k)

    near = stored(visited(anchors.withColumn("windows", F.array(F.lit(0).cast("long"))), True, positives).drop("window", "rank"))
    windows = near.groupBy("anchor_id").agg(F.collect_set("score").alias("windows")).withColumnRenamed("anchor_id", "id")
    far = visited(anchors.join(windows, "id"), False, negatives)
    pairs = near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("window"))
    return pairs.join(far, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("window").alias("positive_score"), F.col("score").alias("negative_score")
    )
