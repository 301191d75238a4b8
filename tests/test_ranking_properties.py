"""Randomised checks of the distributed rank and the exact quantiles against plain Python."""

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pathcredit.functions.ranking import exact_quantiles, global_row_number

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(
    scores=st.lists(st.integers(min_value=-5, max_value=5), min_size=1, max_size=300),
    partitions=st.integers(min_value=1, max_value=9),
)
def test_global_row_number_is_a_sort(spark, scores, partitions):
    rows = [(i, s) for i, s in enumerate(scores)]
    df = spark.createDataFrame(rows, "id int, score int")
    got = {r["id"]: r["rank"] for r in global_row_number(df, [F.col("score").desc(), F.col("id")], partitions=partitions).collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda t: (-t[1], t[0])))}
    assert got == want


@SETTINGS
@given(
    groups=st.dictionaries(
        keys=st.sampled_from(["a", "b", "c", None]),
        values=st.lists(st.integers(min_value=0, max_value=40), min_size=1, max_size=200),
        min_size=1,
        max_size=4,
    ),
    width=st.sampled_from([0.05, 0.5, 3.0, 100.0]),
)
def test_exact_quantiles_match_numpy(spark, groups, width):
    rows = [(k, v / 4.0) for k, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "k string, v double")
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    got = {r["k"]: r for r in exact_quantiles(df, "k", "v", probs, width=width).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        want = np.quantile(np.array(vs, dtype=float) / 4.0, probs, method="linear")
        for i, w in enumerate(want):
            assert got[k][f"q{i}"] == pytest.approx(w, abs=1e-9), (k, probs[i])
        assert got[k]["n"] == len(vs)
