"""Regression building blocks on MLlib: features, splits, regressors, metrics.

Features are packed by ``VectorAssembler`` (rows with a NULL or NaN feature are
skipped) and divided by their sample standard deviation without centring
(``StandardScaler(withMean=False)``), then passed to one of ten MLlib
regressors. Every estimator gets an explicit seed so reruns agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    GeneralizedLinearRegression,
    IsotonicRegression,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.operators.factorization import FactorizationMachine

SEED = 84
RAW_VECTOR = "raw_features"
SCALED_VECTOR = "features"

MODEL_KINDS = [
    "linear", "decision_tree", "random_forest", "factorization_machine", "glm_gaussian", "glm_poisson",
    "glm_gamma", "glm_tweedie", "isotonic", "gradient_boosting",
]


def regressor(kind: str, label: str, features: list[str], isotonic_feature: str = "original_price",
              seed: int = SEED, **params):
    """One configured MLlib regressor reading the scaled vector."""
    common = {"featuresCol": SCALED_VECTOR, "labelCol": label, "predictionCol": "prediction"}
    if kind == "linear":
        return LinearRegression(**common, **params)
    if kind == "decision_tree":
        return DecisionTreeRegressor(**common, maxDepth=5, maxBins=32, seed=seed, **params)
    if kind == "random_forest":
        return RandomForestRegressor(**common, numTrees=20, maxDepth=5, bootstrap=True, seed=seed, **params)
    if kind == "factorization_machine":
        return FactorizationMachine(**common, factorSize=8, maxIter=100, stepSize=1.0, solver="adamW", seed=seed, **params)
    if kind == "glm_gaussian":
        return GeneralizedLinearRegression(**common, family="gaussian", link="identity", **params)
    if kind == "glm_poisson":
        return GeneralizedLinearRegression(**common, family="poisson", link="log", **params)
    if kind == "glm_gamma":
        return GeneralizedLinearRegression(**common, family="gamma", link="inverse", **params)
    if kind == "glm_tweedie":
        return GeneralizedLinearRegression(**common, family="tweedie", variancePower=params.pop("variancePower", 0.0),
                                           **params)
    if kind == "isotonic":
        return IsotonicRegression(**common, isotonic=True, featureIndex=features.index(isotonic_feature), **params)
    if kind == "gradient_boosting":
        return GBTRegressor(**common, maxIter=20, maxDepth=5, stepSize=0.1, lossType="squared", seed=seed, **params)
    raise ValueError(f"unknown model kind: {kind!r}")


def feature_stages(features: list[str]) -> list:
    return [
        VectorAssembler(inputCols=features, outputCol=RAW_VECTOR, handleInvalid="skip"),
        StandardScaler(inputCol=RAW_VECTOR, outputCol=SCALED_VECTOR, withMean=False, withStd=True),
    ]


def build_pipeline(kind: str, features: list[str], label: str, **params) -> Pipeline:
    return Pipeline(stages=[*feature_stages(features), regressor(kind, label, features, **params)])


def complete_rows(features: list[str], label: str | None = None) -> Column:
    """True when no feature (nor the label) is NULL or NaN."""
    cond = F.lit(True)
    for c in [*features, *([label] if label else [])]:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def keyed_split(columns: list[str], seed: int = SEED, test_fraction: float = 0.3) -> Column:
    """'train' or 'test' from a 64-bit hash of the row's values and the seed.

    The assignment depends on nothing but the values, so it is the same for
    any partitioning, order or rerun; the test share is ``test_fraction`` in
    expectation.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns])
    u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    return F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train"))


def metric_columns(label: str, prediction: str) -> list[Column]:
    """The five regression metrics (plus n) as aggregate columns for one pass."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    e = y - p
    mse = F.avg(e * e)
    return [
        F.count(F.lit(1)).alias("n"),
        (F.lit(1.0) - F.try_divide(mse, F.when(F.var_pop(y) != 0, F.var_pop(y)))).alias("r2"),
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        (F.var_pop(p) + F.pow(F.avg(p) - F.avg(y), 2)).alias("explained_variance"),
    ]


def regression_metrics(df: DataFrame, label: str, prediction: str, by: list[str] | None = None) -> DataFrame:
    """n, r2, mae, rmse, mse and explained variance, in one aggregation (per group if ``by``)."""
    if by:
        return df.groupBy(*by).agg(*metric_columns(label, prediction))
    return df.agg(*metric_columns(label, prediction))


@dataclass(frozen=True)
class LinearParameters:
    features: list[str]
    weights: list[float]
    intercept: float
    means: list[float]
    stds: list[float]


def linear_parameters(model: PipelineModel, features: list[str]) -> LinearParameters:
    """Weights on scaled features, intercept and the scaler's statistics."""
    scaler = model.stages[1]
    linear = model.stages[-1]
    stds = [float(s) for s in scaler.std.toArray()]
    weights = [float(w) if s > 0 else 0.0 for w, s in zip(linear.coefficients.toArray(), stds)]
    return LinearParameters(list(features), weights, float(linear.intercept),
                            [float(m) for m in scaler.mean.toArray()], stds)


def linear_score(params: LinearParameters) -> Column:
    """intercept + sum(weight / std * x) over features with std > 0; not centred."""
    expr = F.lit(params.intercept)
    for name, w, s in zip(params.features, params.weights, params.stds):
        if s > 0:
            expr = expr + F.lit(w / s) * F.col(name).cast("double")
    return expr
