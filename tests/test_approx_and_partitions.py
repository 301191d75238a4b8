"""Approximate reports stay within their error bounds; results do not depend on the number of partitions."""

import pytest

from pathcredit.plans import catalog
from pathcredit.plans.study import release_all

KEYS = ["level", "period", "channel", "sub_channel"]


def _by_key(df, keys, value):
    return {tuple(r[k] for k in keys): r[value] for r in df.collect()}


def test_approx_reach_within_bound(spark, sf001):
    exact = _by_key(catalog.reach_levels(spark, sf001), KEYS, "users")
    approx = _by_key(catalog.approx_reach_levels(spark, sf001), KEYS, "users")
    assert set(exact) == set(approx)
    for k, n in exact.items():
        if n <= 100:
            assert abs(approx[k] - n) <= 5, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k


def test_approx_quantiles_rank_error(spark, sf001):
    from pathcredit.operators.dashboard import _touch_days

    s_exact = catalog.time_to_convert_quantiles(spark, sf001)
    approx = {r["label"]: r for r in catalog.approx_time_to_convert_quantiles(spark, sf001).collect()}
    exact = {r["label"]: r for r in s_exact.collect()}
    assert set(exact) == set(approx)
    from pathcredit.plans.study import study_for

    days = _touch_days(study_for(spark, sf001).journeys, "channel").collect()
    by_label = {}
    for r in days:
        by_label.setdefault(r["label"], []).append(r["days"])
    for label, values in by_label.items():
        values.sort()
        n = len(values)
        a = approx[label]
        assert a["q0"] == pytest.approx(values[0]) and a["q100"] == pytest.approx(values[-1])
        assert a["touches"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            target = p * (n - 1)
            ranks = [i for i, v in enumerate(values) if v == pytest.approx(a[col])]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n + 1, (label, col)


@pytest.mark.parametrize("name", ["journeys", "reach_levels", "collapsed_paths", "credited_touches"])
def test_partition_count_does_not_change_results(spark, sf0001, name):
    def run(parts):
        release_all()
        old = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            df = getattr(catalog, name)(spark, sf0001)
            cols = [c for c in df.columns]
            return sorted(
                tuple(round(v, 9) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v) for v in r)
                for r in df.select(*cols).collect()
            )
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", old)
            release_all()

    assert run(3) == run(11)
