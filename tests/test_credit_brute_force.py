"""Credit and its reports against a brute-force pandas computation from the fitted coefficients."""

import math

import pandas as pd
import pytest

from pathcredit.plans import catalog
from pathcredit.plans.study import study_for


def _brute_credit(sample: pd.DataFrame, coefs: dict[str, float], click_cutoff=5, imp_cutoff=250, cap=100):
    conv = sample[sample["converted"]].copy()
    sample = sample.copy()
    sample["feature"] = sample["sub_channel"] + sample["kind"].map({"click": "_1", "impression": "_2"})
    counts = sample.groupby(["user_id", "feature"]).size().rename("n").reset_index()
    conv_users = set(sample.loc[sample["converted"], "user_id"])
    counts["conv"] = counts["user_id"].isin(conv_users)
    stats = counts.groupby("feature").agg(users=("user_id", "nunique"), converters=("conv", "sum"))
    pooled = {}
    for f, r in stats.iterrows():
        cut = click_cutoff if f.endswith("_1") else imp_cutoff
        pooled[f] = ("subChAggr" + f[-2:]) if (r["converters"] > 0 and r["users"] < cut) else f
    counts["mf"] = counts["feature"].map(pooled)
    x = counts.groupby(["user_id", "mf"])["n"].sum().clip(upper=cap).rename("x").reset_index()
    b0 = coefs["(Intercept)"]

    def sig(t):
        return 1.0 / (1.0 + math.exp(-t))

    shares = {}
    for user, g in x[x["user_id"].isin(conv_users)].groupby("user_id"):
        c = {r.mf: coefs.get(r.mf, 0.0) * r.x for r in g.itertuples()}
        z = min(sum(c.values()), 100.0) + b0
        d = {k: sig(z) - sig(z - v) for k, v in c.items()}
        if sum(d.values()) == 0:
            d = dict(c)
        tot = sum(d.values())
        shares[user] = {k: (v / tot if tot != 0 else 0.0) for k, v in d.items()}
    conv = conv.assign(feature=conv["sub_channel"] + conv["kind"].map({"click": "_1", "impression": "_2"}))
    conv["mf"] = conv["feature"].map(pooled)
    n = conv.groupby(["user_id", "mf"]).size()
    weights = {}
    for r in conv.itertuples():
        w = shares.get(r.user_id, {}).get(r.mf, 0.0)
        denom = sum(n[(r.user_id, k)] * shares.get(r.user_id, {}).get(k, 0.0) for k in n[r.user_id].index)
        weights[(r.touch_id, r.channel, r.sub_channel)] = (
            w / denom if denom != 0 else 0.0,
            w / n[(r.user_id, r.mf)],
        )
    return weights


def test_credited_touches_match_brute_force(spark, sf001):
    s = study_for(spark, sf001)
    sample = s.sample.select("touch_id", "user_id", "event_time", "kind", "channel", "sub_channel", "converted").toPandas()
    coefs = {r["term"]: r["estimate"] for r in s.coefficients.collect()}
    want = _brute_credit(sample, coefs)
    default = {(r["touch_id"], r["channel"], r["sub_channel"]): r["weight"] for r in catalog.credited_touches(spark, sf001).collect()}
    even = {(r["touch_id"], r["channel"], r["sub_channel"]): r["weight"] for r in catalog.credited_touches_even(spark, sf001).collect()}
    assert set(default) == set(want) == set(even)
    # Slopes held at the bound make removal effects differences of nearly equal logistic values, so the
    # two exp implementations agree to about 1e-6 relative there, not to the last digit.
    for k, (w_default, w_even) in want.items():
        assert default[k] == pytest.approx(w_default, rel=1e-5, abs=1e-12), k
        assert even[k] == pytest.approx(w_even, rel=1e-5, abs=1e-12), k


def test_credit_rollup_matches_pandas(spark, sf001):
    credited = catalog.credited_touches(spark, sf001).toPandas()
    got = {
        (r["level"], r["period"], r["channel"], r["sub_channel"]): r["conversions"]
        for r in catalog.credit_rollup(spark, sf001).collect()
    }
    for level, period_col, by_sub in (("1_c", None, False), ("2_s", "conv_month", True), ("3_c", "conv_week", False)):
        keys = ([period_col] if period_col else []) + ["channel"] + (["sub_channel"] if by_sub else [])
        for key, w in credited.groupby(keys)["weight"].sum().items():
            key = key if isinstance(key, tuple) else (key,)
            period = key[0] if period_col else None
            rest = key[1:] if period_col else key
            sub = rest[1] if by_sub else None
            assert got[(level, period, rest[0], sub)] == pytest.approx(w, abs=1e-9)


def test_scorecard_carries_each_measure(spark, sf001):
    sc = {(r["level"], r["period"], r["channel"], r["sub_channel"]): r for r in catalog.scorecard(spark, sf001).collect()}
    for r in catalog.reach_levels(spark, sf001).collect():
        assert sc[(r["level"], r["period"], r["channel"], r["sub_channel"])]["users"] == r["users"]
    for r in catalog.cost_rollup(spark, sf001).collect():
        row = sc[(r["level"], r["period"], r["channel"], r["sub_channel"])]
        assert row["cost_clicks"] == r["clicks"]
        assert row["media_cost"] == pytest.approx(float(r["media_cost"] or 0))
    for r in catalog.credit_rollup(spark, sf001).collect():
        assert sc[(r["level"], r["period"], r["channel"], r["sub_channel"])]["conversions"] == pytest.approx(r["conversions"])
    assert all(row["top"] == row["level"][0] and row["ch_sub_flag"] == row["level"][-1] for row in sc.values())


def test_daily_performance_matches_pandas(spark, sf001):
    credited = catalog.credited_touches(spark, sf001).toPandas()
    journeys = catalog.journeys(spark, sf001).toPandas()
    got = {(r["grain"], r["date"], r["channel"], r["sub_channel"]): r for r in catalog.daily_performance(spark, sf001).collect()}
    for (date, ch, sub), w in credited.groupby(["conv_date", "channel", "sub_channel"])["weight"].sum().items():
        assert got[("s", date, ch, sub)]["weight"] == pytest.approx(w, abs=1e-9)
    journeys["date"] = journeys["event_time"].dt.date
    clicks = journeys[journeys["kind"] == "click"].groupby(["date", "channel"]).size()
    for (date, ch), n in clicks.items():
        assert got[("c", date, ch, None)]["clicks"] == n
