"""Price models on the sample tables: closed-form and law checks."""

import os

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.regression import FMRegressor
from pyspark.sql import functions as F

from shelfprice.operators import modeling as ml
from shelfprice.plans import listings, modeling
from shelfprice.plans.listings import FEATURE_COLUMNS


@pytest.fixture(scope="module")
def fit_rows(spark, data_root):
    processed, _ = modeling.processed_and_state(spark, os.path.join(data_root, "sf0.001"))
    return modeling.checkpointed(modeling.fit_set(processed))


def _predict(kind, rows):
    model = ml.build_pipeline(kind, FEATURE_COLUMNS, "price").fit(rows)
    out = model.transform(rows).select("price", "original_price", "prediction").toPandas()
    return out


def test_linear_matches_least_squares(fit_rows):
    data = fit_rows.select(*FEATURE_COLUMNS, "price").toPandas().astype(float)
    x = np.column_stack([np.ones(len(data)), data[FEATURE_COLUMNS].to_numpy()])
    beta, *_ = np.linalg.lstsq(x, data["price"].to_numpy(), rcond=None)
    exact = np.sqrt(np.mean((data["price"].to_numpy() - x @ beta) ** 2))
    for kind in ("linear", "glm_gaussian", "glm_tweedie"):
        out = _predict(kind, fit_rows)
        rmse = np.sqrt(np.mean((out["price"] - out["prediction"]) ** 2))
        assert rmse == pytest.approx(exact, rel=1e-6), kind


def test_tree_models_obey_their_laws(fit_rows):
    tree = _predict("decision_tree", fit_rows)
    assert tree["prediction"].nunique() <= 32
    forest = _predict("random_forest", fit_rows)
    assert forest["prediction"].between(forest["price"].min() - 1e-9, forest["price"].max() + 1e-9).all()
    boosted = _predict("gradient_boosting", fit_rows)
    assert np.sqrt(np.mean((boosted["price"] - boosted["prediction"]) ** 2)) < boosted["price"].std(ddof=0)


def test_isotonic_is_non_decreasing_in_list_price(fit_rows):
    out = _predict("isotonic", fit_rows).sort_values(["original_price", "prediction"])
    assert (np.diff(out["prediction"].to_numpy()) >= -1e-9).all()
    assert out.groupby("original_price")["prediction"].nunique().max() == 1


def test_failed_candidate_is_reported(spark, data_root):
    processed, _ = modeling.processed_and_state(spark, os.path.join(data_root, "sf0.001"))
    with_zero = processed.withColumn("price", F.when(F.col("num_ratings") == F.lit(
        processed.agg(F.min("num_ratings")).first()[0]), F.lit(0.0)).otherwise(F.col("price")))
    rows = {r["model"]: r for r in modeling.compare_models(with_zero, ["linear", "glm_gamma"]).table.collect()}
    assert rows["glm_gamma"]["error"] and rows["glm_gamma"]["rmse"] is None
    assert rows["linear"]["error"] is None and rows["linear"]["rmse"] > 0
    assert rows["linear"]["n_train"] + rows["linear"]["n_test"] > 0


def test_split_is_disjoint_complete_and_partition_free(spark, data_root):
    processed, _ = modeling.processed_and_state(spark, os.path.join(data_root, "sf0.001"))
    distinct = processed.dropDuplicates()
    a = modeling.with_split(distinct.repartition(3)).select(*distinct.columns, "split")
    b = modeling.with_split(distinct.repartition(7)).select(*distinct.columns, "split")
    assert a.exceptAll(b).count() == 0 and a.count() == distinct.count()
    assert a.select("split").distinct().count() == 2


def test_split_share_is_within_bound(spark, sf001):
    counts = {r["split"]: r["rows"] for r in modeling.split_train_test(spark, sf001).collect()}
    n = sum(counts.values())
    assert n >= 10000
    assert abs(counts["test"] - 0.3 * n) <= 0.01 * n


def test_poisson_predictions_add_up_to_the_prices(fit_rows):
    """With an intercept and a log link, the fitted means have the label's sum."""
    out = _predict("glm_poisson", fit_rows)
    assert (out["prediction"] > 0).all()
    assert out["prediction"].sum() == pytest.approx(out["price"].sum(), rel=1e-4)


def test_factorization_machine_is_closer_than_the_mean(fit_rows):
    out = _predict("factorization_machine", fit_rows)
    assert np.sqrt(np.mean((out["price"] - out["prediction"]) ** 2)) < out["price"].std(ddof=0)


def test_approximate_medians_are_near_the_exact_ones(spark, sf001):
    exact, near = (job(spark, sf001).collect() for job in (listings.median_fill_values, listings.approx_median_fill_values))
    values = lambda rows: {r[0]: [v for v in r if isinstance(v, float)] for r in rows}
    assert set(values(exact)) == set(values(near))
    for column, found in values(near).items():
        assert found[0] == pytest.approx(values(exact)[column][0], rel=0.02)


def test_factorization_machine_reads_rows_once_for_all_steps(spark, fit_rows):
    rows = Pipeline(stages=ml.feature_stages(FEATURE_COLUMNS)).fit(fit_rows).transform(fit_rows).select("features", "price")
    sc, passes = spark.sparkContext, []
    for steps in (3, 60):
        fitted = ml.regressor("factorization_machine", "price", FEATURE_COLUMNS).setMaxIter(steps)
        sc.setJobGroup(f"steps-{steps}", "one fit")
        model = fitted.fit(rows)
        passes.append(len(sc.statusTracker().getJobIdsForGroup(f"steps-{steps}")))
        sc.setJobGroup("other", "other jobs")
    assert passes[0] == passes[1]
    plain = FMRegressor(labelCol="price", factorSize=8, maxIter=60, seed=ml.SEED).fit(rows)
    assert np.allclose(model.factors.toArray(), plain.factors.toArray(), atol=1e-9)
    assert np.allclose(model.linear.toArray(), plain.linear.toArray(), atol=1e-9)
    assert model.intercept == pytest.approx(plain.intercept, abs=1e-9)
