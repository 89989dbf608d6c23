"""How well the weekly retrained price model would have predicted the week that followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.least_squares import fit_with_levels, moments_by, moments_of
from shelfprice.operators.modeling import complete_rows
from shelfprice.plans.listings import (
    FEATURE_COLUMNS,
    TITLE_RANK_COLUMNS,
    apply_feature_state,
    fit_feature_state,
    transform_listings,
)
from shelfprice.plans.modeling import LABEL, checkpointed
from shelfprice.sources.tables import ingest_runs, raw_listings

LEVELS = [*TITLE_RANK_COLUMNS, "product_title_others"]
SLOPES = [c for c in FEATURE_COLUMNS if c not in LEVELS]


def weekly_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct complete processed rows of each week: ``week`` in microseconds, measures, ``level`` of the title and price."""
    transformed = transform_listings(raw_listings(spark, folder), keep=["run_id"])
    processed = apply_feature_state(transformed, fit_feature_state(transformed), keep=["run_id"])
    runs = ingest_runs(spark, folder).select("run_id", F.unix_micros("scheduled_for").alias("week"))
    rows = processed.join(runs, "run_id").drop("run_id").distinct().where(complete_rows(FEATURE_COLUMNS, LABEL))
    level = F.array_position(F.array(*LEVELS), 1).cast("int").alias("level")
    return rows.select("week", level, *[F.col(c).cast("double").alias(c) for c in [*SLOPES, LABEL]])


def backtest(rows: DataFrame) -> DataFrame:
    """One row per week but the first, with the errors of a linear model fitted on all weeks before it.

    Each week is aggregated once per title level, and its sums are added to those of
    earlier weeks, so no fit reads a row again. What reaches the driver is one row
    per week and level. A title that no earlier week has leaves its prediction open;
    it gets the mean intercept.
    """
    weeks: dict[int, dict] = {}
    for r in moments_by(rows, ["week", "level"], [*SLOPES, LABEL]).collect():
        weeks.setdefault(r["week"], {})[r["level"]] = moments_of(r)
    known, fits = {}, []
    for week in sorted(weeks):
        if known:
            fit = fit_with_levels(known)
            fits.append((week, fit.n, fit.label_mean, fit.slopes.tolist(), [fit.intercept(i + 1) for i in range(len(LEVELS))]))
        for level, found in weeks[week].items():
            known[level] = known[level] + found if level in known else found
    fitted = rows.sparkSession.createDataFrame(
        fits, "week long, n_train long, mean_price double, slopes array<double>, intercepts array<double>")
    predicted = F.element_at("intercepts", F.col("level"))
    for i, c in enumerate(SLOPES):
        predicted = predicted + F.col("slopes")[i] * F.col(c)
    # One row per week is broadcast.
    tested = rows.join(F.broadcast(fitted), "week").select(
        "week", "n_train", (F.col(LABEL) - predicted).alias("error"), (F.col(LABEL) - F.col("mean_price")).alias("plain"))
    return tested.groupBy("week", "n_train").agg(
        F.count(F.lit(1)).alias("n_test"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse"), F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("plain") ** 2)).alias("baseline_rmse"),
    ).select(F.timestamp_micros("week").alias("scheduled_for"), "n_train", "n_test", "rmse", "mae", "baseline_rmse")


def backtest_weekly_retraining(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest of the linear price model over the whole listing history."""
    return backtest(checkpointed(weekly_rows(spark, folder)))
