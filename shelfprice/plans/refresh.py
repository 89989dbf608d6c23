"""The weekly refresh: zones, products table, model comparison and saved model."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfprice.plans.listings import prepare_features, transform_listings
from shelfprice.plans.modeling import PriceModel, compare_models, model_home, save_model
from shelfprice.plans.storage import PRODUCTS_TABLE, publish
from shelfprice.session import job_home
from shelfprice.sources.tables import raw_listings
from shelfprice.sources.zones import read_snapshot, write_snapshot


def refresh(spark: SparkSession, raw: DataFrame, base: str, chosen: str = "linear",
            model_path: str | None = None) -> DataFrame:
    """Rebuilds both zones, reloads the table, compares models and saves the chosen one.

    Each stage reads the snapshot the previous stage wrote, which cuts the
    lineage and means a rerun after a stop recomputes from stable inputs.
    Zones and the table are replaced, never appended, so reruns converge.
    """
    transformed_path = os.path.join(base, "transformed_zone")
    processed_path = os.path.join(base, "processed_zone")
    write_snapshot(transform_listings(raw), transformed_path)
    transformed = read_snapshot(spark, transformed_path)
    processed, state = prepare_features(transformed)
    write_snapshot(processed, processed_path)
    publish(read_snapshot(spark, processed_path), transformed)
    comparison = compare_models(spark.table(PRODUCTS_TABLE))
    if chosen in comparison.models:
        fitted = comparison.models[chosen]
        save_model(PriceModel(fitted, state, list(fitted.stages[0].getInputCols())),
                   model_path or os.path.join(base, "model"))
    write_snapshot(comparison.table, os.path.join(base, "comparison"))
    return read_snapshot(spark, os.path.join(base, "comparison"))


def refresh_home(spark: SparkSession, folder: str) -> str:
    """The stable folder of one input's refresh: reruns replace what an earlier run wrote."""
    return job_home(spark, "refresh", folder)


def refresh_and_train(spark: SparkSession, folder: str, chosen: str = "linear") -> DataFrame:
    """Weekly job over the raw zone; saves the ``chosen`` kind of model and returns the comparison."""
    return refresh(spark, raw_listings(spark, folder), refresh_home(spark, folder), chosen,
                   model_path=model_home(spark, folder))
