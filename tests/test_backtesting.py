"""The backtest against least squares fitted anew for each week."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.operators.least_squares import fit_with_levels, moments_by, moments_of
from shelfprice.plans.backtesting import LABEL, LEVELS, SLOPES, backtest, backtest_weekly_retraining, weekly_rows


def refitted(frame, week):
    train, test = frame[frame.week < week], frame[frame.week == week]
    design = lambda f: np.column_stack([f[SLOPES], *[(f.level == i + 1).astype(float) for i in range(len(LEVELS))], np.ones(len(f))])
    scale = np.maximum(np.abs(design(train)).max(axis=0), 1e-9)
    weights = np.linalg.lstsq(design(train) / scale, train[LABEL], rcond=1e-12)[0]
    error = test[LABEL] - design(test) / scale @ weights
    plain = test[LABEL] - train[LABEL].mean()
    return len(train), len(test), float(np.sqrt((error**2).mean())), float(error.abs().mean()), float(np.sqrt((plain**2).mean()))


def test_equals_refits(spark, sf001):
    rows = weekly_rows(spark, sf001).toPandas()
    found = {int(r.scheduled_for.timestamp()): tuple(r)[1:] for r in
             backtest_weekly_retraining(spark, sf001).select(F.col("scheduled_for"), "n_train", "n_test", "rmse", "mae", "baseline_rmse").collect()}
    weeks = sorted(rows.week.unique())
    assert sorted(found) == [w // 1_000_000 for w in weeks[1:]]
    for week in (weeks[5], weeks[30], weeks[-1]):
        seen = set(rows[rows.week < week].level)
        assert seen >= set(rows[rows.week == week].level)
        assert found[week // 1_000_000] == pytest.approx(refitted(rows, week), rel=1e-6)


def test_later_weeks_do_not_change_earlier_ones(spark, sf001):
    rows = weekly_rows(spark, sf001).checkpoint()
    last = rows.agg(F.max("week")).first()[0]
    changed = rows.withColumn(LABEL, F.when(F.col("week") == last, F.lit(1e6)).otherwise(F.col(LABEL)))
    errors = [{r.scheduled_for: r.rmse for r in backtest(r).collect()} for r in (rows, changed)]
    moved = {w for w in errors[0] if abs(errors[0][w] - errors[1][w]) > 1e-9}
    assert moved == {max(errors[0])} and backtest(rows.limit(0)).count() == 0


def test_constant_and_repeated_columns(spark):
    """Columns that tell nothing new leave the predictions as they are."""
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 2))
    rows = [(int(i % 3), float(a), float(2 * a), 7.0, float(b), float(3 * a - b + i % 3)) for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "level int, a double, twice double, same double, b double, y double").repartition(5)
    levels = {r["level"]: moments_of(r) for r in moments_by(df, ["level"], df.columns[1:]).collect()}
    fit = fit_with_levels(levels)
    predicted = [fit.intercept(r[0]) + float(np.dot(fit.slopes, r[1:-1])) for r in rows]
    assert predicted == pytest.approx([r[-1] for r in rows], abs=1e-9)
    assert fit.intercept(99) == pytest.approx(np.mean([i % 3 for i in range(200)]), abs=0.1)
