"""The bounded logistic fit and the credit rules on hand-built cases with known answers."""

import math

import pytest

from pathcredit.operators import attribution, model


def _groups(spark, groups):
    """Long model features for groups of users: (feature or None, users, converters)."""
    rows = []
    uid = 0
    for feature, users, converters in groups:
        for i in range(users):
            uid += 1
            conv = 1 if i < converters else 0
            if feature is None:
                rows.append((f"u{uid}", None, 0, conv))
            else:
                rows.append((f"u{uid}", feature, 1, conv))
    df = spark.createDataFrame(rows, "user_id string, model_feature string, x bigint, conv int")
    return df


def test_closed_form_fit(spark):
    # Groups (1,0), (0,1), (0,0) of 40 users with 30, 5 and 10 converters: the second slope is held at the
    # bound, so the intercept is the log-odds of the pooled (0,1)+(0,0) groups.
    df = _groups(spark, [("a_1", 40, 30), ("b_2", 40, 5), (None, 40, 10)])
    coefs = {r["term"]: r for r in model.fit_conversion_model(df).collect()}
    assert coefs["(Intercept)"]["estimate"] == pytest.approx(math.log(15 / 65), abs=1e-3)
    assert coefs["a_1"]["estimate"] == pytest.approx(math.log(3) - math.log(15 / 65), abs=1e-3)
    assert coefs["b_2"]["estimate"] == pytest.approx(0.0, abs=1e-6)
    assert coefs["(Intercept)"]["estimate"] == pytest.approx(-1.4663, abs=1e-3)
    assert coefs["a_1"]["estimate"] == pytest.approx(2.5649, abs=1e-3)
    p = {"a": 0.75, "rest": 15 / 80}
    want = -2 * (30 * math.log(p["a"]) + 10 * math.log(1 - p["a"]) + 15 * math.log(p["rest"]) + 65 * math.log(1 - p["rest"]))
    assert coefs["a_1"]["deviance"] == pytest.approx(want, rel=1e-6)


def test_gateway_impressions_are_pinned(spark):
    df = _groups(spark, [("a_1", 40, 30), ("Brand_2", 40, 20), (None, 40, 10)])
    coefs = {r["term"]: r["estimate"] for r in model.fit_conversion_model(df, gateway_sub_channels=("Brand",)).collect()}
    assert coefs["Brand_2"] == model.SLOPE_BOUND


def test_one_class_is_an_error(spark):
    df = _groups(spark, [("a_1", 10, 0), (None, 10, 0)])
    with pytest.raises(model.OneClassError):
        model.fit_conversion_model(df)


def _worked_example(spark):
    features = spark.createDataFrame(
        [("u", "Display_2", 3, 1), ("u", "Search_1", 1, 1)], "user_id string, model_feature string, x bigint, conv int"
    )
    coefs = spark.createDataFrame(
        [("(Intercept)", -2.0), ("Display_2", 0.2), ("Search_1", 1.0)], "term string, estimate double"
    )
    return features, coefs


def test_removal_effect_worked_example(spark):
    features, coefs = _worked_example(spark)
    got = {r["model_feature"]: r for r in attribution.removal_effect(features, coefs).collect()}
    assert got["Display_2"]["d"] == pytest.approx(0.132371, abs=1e-6)
    assert got["Search_1"]["d"] == pytest.approx(0.203496, abs=1e-6)
    assert got["Display_2"]["share"] == pytest.approx(0.394117, abs=1e-6)
    assert got["Search_1"]["share"] == pytest.approx(0.605883, abs=1e-6)


def test_credit_rules(spark):
    features, coefs = _worked_example(spark)
    shares = attribution.removal_effect(features, coefs)
    touches = spark.createDataFrame(
        [(1, "u", "Display_2"), (2, "u", "Display_2"), (3, "u", "Display_2"), (4, "u", "Search_1")],
        "touch_id bigint, user_id string, model_feature string",
    )
    even = {r["touch_id"]: r["weight"] for r in attribution.credit_touches(touches, shares, "even").collect()}
    assert even[1] == pytest.approx(0.131372, abs=1e-6)
    assert even[4] == pytest.approx(0.605883, abs=1e-6)
    default = {r["touch_id"]: r["weight"] for r in attribution.credit_touches(touches, shares, "default").collect()}
    assert sum(default.values()) == pytest.approx(1.0)
    # w_f / sum_k n_k w_k: 0.394117 / (3 x 0.394117 + 0.605883)
    assert default[1] == pytest.approx(0.394117 / (3 * 0.394117 + 0.605883), abs=1e-6)


def test_saturated_score_falls_back_to_contributions(spark):
    # A huge score saturates the logistic: every removal effect is 0, so the shares follow c_j.
    features = spark.createDataFrame(
        [("u", "a_1", 1, 1), ("u", "b_2", 1, 1)], "user_id string, model_feature string, x bigint, conv int"
    )
    coefs = spark.createDataFrame([("(Intercept)", 200.0), ("a_1", 3.0), ("b_2", 1.0)], "term string, estimate double")
    got = {r["model_feature"]: r["share"] for r in attribution.removal_effect(features, coefs).collect()}
    assert got["a_1"] == pytest.approx(0.75)
    assert got["b_2"] == pytest.approx(0.25)


def test_no_python_udf_in_credit_plan(spark):
    features, coefs = _worked_example(spark)
    plan = attribution.removal_effect(features, coefs)._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
