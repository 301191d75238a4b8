"""Path building, global ranking and exact quantiles against brute-force Python on hand-built rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathcredit.functions.ranking import exact_quantiles, global_row_number, label_grid
from pathcredit.operators import paths

T0 = dt.datetime(2025, 3, 1, 23, 59, 59)
SCHEMA = "touch_id bigint, user_id string, event_time timestamp_ntz, kind string, channel string, sub_channel string, converted boolean"


def _rows():
    """Made-up touches: ties in time, clicks and impressions at one second, runs across hour and day edges, a null label."""
    rows = []
    tid = 0

    def add(user, seconds, kind, ch, sub, conv=False):
        nonlocal tid
        tid += 1
        rows.append((tid, user, T0 + dt.timedelta(seconds=seconds), kind, ch, sub, conv))

    add("a", 0, "impression", "D", "X", True)
    add("a", 0, "click", "S", "Y", True)  # same second: the click sorts first
    add("a", 1, "impression", "D", "X", True)  # crosses midnight and an hour edge
    add("a", 3600, "impression", "D", "X", True)
    add("a", 7200, "impression", "S", "Y", True)
    add("b", 5, "impression", "D", "X")
    add("c", 10, "impression", "D", None)
    add("c", 20, "impression", "D", None)
    add("c", 4000, "impression", "D", "X")
    rng = random.Random(7)
    for i in range(300):  # a long, busy user spread over many hours
        add("z", rng.randint(0, 200_000), rng.choice(["impression", "click"]), "D", rng.choice(["X", "X", "Y"]))
    return rows


def _brute(rows):
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    out = {}
    for user, rs in by_user.items():
        rs.sort(key=lambda r: (r[2], 0 if r[3] == "click" else 1, r[0], r[4] or "", r[5] or ""))
        labels = [r[5] for r in rs]
        collapsed = [x for i, x in enumerate(labels) if i == 0 or x != labels[i - 1]]
        out[user] = (collapsed, len(rs), rs[-1][2], rs[-1][5], list(reversed(labels)))
    return out


def test_collapsed_and_full_paths(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = _brute(rows)
    got = {r["user_id"]: r for r in paths.collapsed_paths(df, "sub_channel").collect()}
    assert set(got) == set(want)
    for user, (collapsed, length, last_time, last_label, _) in want.items():
        assert got[user]["path"] == collapsed, user
        assert got[user]["length"] == length
        assert got[user]["last_time"] == last_time
        assert got[user]["last_label"] == last_label
    full = {r["user_id"]: r["path"] for r in paths.full_paths(df, "sub_channel").collect()}
    assert {u: w[4] for u, w in want.items()} == full


def test_path_steps_pad(spark):
    df = spark.createDataFrame(_rows(), SCHEMA)
    steps = {r["user_id"]: r for r in paths.path_steps(paths.path_positions(df)).collect()}
    assert steps["b"]["step_1"] == "X" and steps["b"]["step_2"] == "_" and steps["b"]["step_20"] == "_"
    # A null label is a step of its own, not padding.
    assert steps["c"]["step_1"] is None and steps["c"]["step_2"] == "X" and steps["c"]["step_3"] == "_"


def test_path_positions_match_collapsed_paths(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    want = _brute(rows)
    got = {}
    for r in paths.path_positions(df).collect():
        got.setdefault(r["user_id"], {})[r["position"]] = r["label"]
    for user, (collapsed, *_rest) in want.items():
        assert [got[user][k] for k in range(1, len(got[user]) + 1)] == collapsed, user


def test_path_performance_groups_equal_paths(spark):
    rows = [r for r in _rows()]
    copies = [(r[0] + 10_000 * k, f"{r[1]}{k}", *r[2:]) for k in (1, 2) for r in rows if r[1] != "b"]
    df = spark.createDataFrame(rows + copies, SCHEMA).repartition(5)
    want = {}
    for collapsed, length, *_ in _brute(rows + copies).values():
        want.setdefault(tuple(collapsed), []).append(length)
    found = paths.path_performance(df, paths.path_positions(df), 10, 10, 0).collect()
    assert {tuple(r["path"]): (r["users"], r["mean_length"]) for r in found} == {p: (len(n), sum(n) / len(n)) for p, n in want.items()}


def test_global_row_number_matches_sort(spark):
    rng = random.Random(3)
    data = [(i, rng.randint(0, 50), rng.choice(["p", "q", "r"])) for i in range(2000)]
    df = spark.createDataFrame(data, "id int, score int, tag string")
    ranked = global_row_number(df, [F.col("score").desc(), F.col("tag").asc(), F.col("id").asc()], partitions=7)
    got = {r["id"]: r["rank"] for r in ranked.collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(data, key=lambda t: (-t[1], t[2], t[0])))}
    assert got == want


def test_exact_quantiles_with_ties(spark):
    rng = random.Random(11)
    values = {"big": [rng.choice([0.5, 1.25, 2.0]) + rng.randint(0, 40) / 7 for _ in range(3000)], "one": [3.0], "two": [1.0, 4.0]}
    rows = [(k, v) for k, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = (0.0, 0.25, 0.5, 0.75, 1.0)
    got = {r["k"]: r for r in exact_quantiles(df, "k", "v", probs, width=0.1).collect()}
    for k, vs in values.items():
        want = np.quantile(np.array(vs), probs, method="linear")
        for i, w in enumerate(want):
            assert got[k][f"q{i}"] == pytest.approx(w, abs=1e-9), (k, i)
        assert got[k]["n"] == len(vs)


def test_label_grid_is_dense(spark):
    g = label_grid(spark, [("a", ["x", "y"], "string"), ("b", [1, 2, 3], "int")])
    assert sorted(tuple(r) for r in g.collect()) == [(a, b) for a in "xy" for b in (1, 2, 3)]


def test_busy_users_have_the_same_paths_as_ordinary_ones(spark, monkeypatch):
    labels = ["A", "A", None, "B", "B", "A", None, None, "C", "C"]
    rows = [
        (u, (k + len(u)) % 3 == 0, dt.datetime(2025, 3, 20, 9, k // 3, k % 2), k, labels[(k * len(u)) % 10], "click" if k % 4 else "impression")
        for u in ("u", "uu", "uuu")
        for k in range(4 * len(u) + 1)
    ]
    sample = spark.createDataFrame(
        rows, "user_id string, converted boolean, event_time timestamp_ntz, touch_id bigint, sub_channel string, kind string"
    ).withColumn("channel", F.lit("ch"))

    def found(most: int):
        monkeypatch.setattr(paths, "BUSY_TOUCHES", most)
        busy = {r["user_id"] for r in paths.split_busy_users(sample)[1].select("user_id").distinct().collect()}
        marked = paths.mark_run_starts(paths.path_rows(sample)).select("user_id", "touch_id", "_before", "_opens", "_start")
        results = (paths.path_positions(sample), paths.collapsed_paths(sample), marked)
        return busy, [sorted(map(str, df.drop("converted").collect())) for df in results]

    (none, ordinary), (some, mixed), (all_three, chunked) = found(100), found(8), found(0)
    assert (none, some, all_three) == (set(), {"uu", "uuu"}, {"u", "uu", "uuu"})
    assert ordinary == mixed == chunked
