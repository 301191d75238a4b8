"""The conversion model: unpenalised logistic regression with non-negative slopes.

The fit is Spark ML's ``LogisticRegression`` with ``regParam=0`` and lower
bounds on the coefficients, which it solves with bounded L-BFGS over the
distributed rows.  Long features are pivoted to one column per model feature
(the list is the bounded feature vocabulary).  Users with the same counts and
label contribute identical terms to the likelihood, so they are collapsed
into one row with a weight before the fit: counts are small capped integers,
so the distinct rows are far fewer than users and every solver pass reads
only those.  The deviance is recomputed from the estimates with a
distributed aggregate over all users.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcredit.functions.columns import IMPRESSION_SUFFIX
from pathcredit.operators.features import feature_list
from pathcredit.functions.joins import broadcast_bounded
from pathcredit.functions.lineage import stored

INTERCEPT = "(Intercept)"
SLOPE_BOUND = 1e-10


class OneClassError(ValueError):
    """The sample holds converters only or non-converters only."""


def _softplus(t):
    """log(1 + e^t) without overflow."""
    return F.greatest(t, F.lit(0.0)) + F.log1p(F.exp(-F.abs(t)))


def deviance(features: DataFrame, coefficients: DataFrame) -> DataFrame:
    """One-row ``deviance``: -2 x log-likelihood of the labels under the estimates."""
    b = coefficients.filter(F.col("term") != INTERCEPT).select(
        F.col("term").alias("model_feature"), F.col("estimate").alias("_b")
    )
    b0 = intercept(coefficients)
    per_user = (
        features.join(broadcast_bounded(b), "model_feature", "left")
        .groupBy("user_id")
        .agg(F.sum(F.coalesce(F.col("_b"), F.lit(0.0)) * F.col("x")).alias("_s"), F.max("conv").alias("conv"))
    )
    z = F.col("_s") + F.lit(b0)
    loss = F.when(F.col("conv") == 1, _softplus(-z)).otherwise(_softplus(z))
    return per_user.agg((F.lit(2.0) * F.sum(loss)).alias("deviance"))


def intercept(coefficients: DataFrame) -> float:
    """The fitted intercept, a scalar read from the coefficient table."""
    row = coefficients.filter(F.col("term") == INTERCEPT).select("estimate").first()
    if row is None:
        raise ValueError("the coefficient table has no intercept")
    return float(row[0])


def fit_conversion_model(
    features: DataFrame,
    gateway_sub_channels=(),
    max_iter: int = 500,
    tol: float = 1e-10,
    feature_names: list[str] | None = None,
) -> DataFrame:
    """Fit and return ``term, estimate, deviance`` (intercept first, then each model feature).

    ``features`` is long: ``user_id, model_feature, x, conv`` with ``x > 0``.
    Gateway impression features stay out of the fit and get the bound as
    their estimate.  Raises :class:`OneClassError` when only one class exists.
    """
    spark = features.sparkSession
    classes = features.select("user_id", "conv").distinct().groupBy("conv").count().collect()
    if len(classes) < 2:
        raise OneClassError("the model sample holds only one class; a logistic fit needs converters and non-converters")
    names = (
        feature_list(features, "model_feature")
        if feature_names is None
        else list(feature_names)
    )
    pinned = {f"{g}{IMPRESSION_SUFFIX}" for g in gateway_sub_channels}
    fit_names = [n for n in names if n not in pinned]
    cols = [f"_f{i}" for i in range(len(fit_names))]
    wide = (
        features.groupBy("user_id", "conv")
        .pivot("model_feature", fit_names)
        .agg(F.first("x"))
        .toDF("user_id", "conv", *cols)
        .fillna(0, subset=cols)
        .withColumn("label", F.col("conv").cast("double"))
    )
    # Identical (counts, label) rows collapse into one weighted row; the solver
    # reads this table once per loss evaluation, so its lineage is cut first.
    wide = stored(wide.groupBy(*cols, "label").agg(F.count("*").cast("double").alias("weight")))
    estimates: dict[str, float] = {}
    if cols:
        assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(wide)
        lr = LogisticRegression(
            featuresCol="features",
            labelCol="label",
            weightCol="weight",
            family="binomial",
            regParam=0.0,
            elasticNetParam=0.0,
            maxIter=max_iter,
            tol=tol,
            fitIntercept=True,
            lowerBoundsOnCoefficients=Matrices.dense(1, len(cols), [SLOPE_BOUND] * len(cols)),
        )
        model = lr.fit(assembled)
        estimates[INTERCEPT] = float(model.intercept)
        for n, v in zip(fit_names, model.coefficients.toArray()):
            estimates[n] = max(float(v), SLOPE_BOUND)  # the solver may end a rounding error below its bound
    else:
        rate = wide.agg(F.sum(F.col("label") * F.col("weight")) / F.sum("weight")).first()[0]
        import math

        estimates[INTERCEPT] = math.log(rate / (1 - rate))
    for n in names:
        if n in pinned:
            estimates[n] = SLOPE_BOUND
    rows = [(INTERCEPT, estimates[INTERCEPT])] + [(n, estimates[n]) for n in names]
    coefs = spark.createDataFrame(rows, "term string, estimate double")
    d = deviance(features, coefs).first()["deviance"]
    return coefs.withColumn("deviance", F.lit(float(d)))
