"""Price models over the processed listings.

The fit set is the deduplicated processed zone restricted to rows with every
model feature and the price present. Training and test rows come from a
keyed hash split, so they never depend on partitioning. The ten candidate
regressors share one fitted assembler and scaler and one cached scaled
training set; their test metrics come from a single aggregation.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice import __version__
from shelfprice.operators import modeling as ml
from shelfprice.operators.encoding import Vocabulary
from shelfprice.operators.imputation import FillValue
from shelfprice.operators.parallelism import in_even_parts
from shelfprice.plans.listings import (
    FEATURE_COLUMNS,
    PROCESSED_COLUMNS,
    FeatureState,
    prepare_features,
    save_feature_state,
    transform_listings,
)
from shelfprice.session import folder_digest, shared_dir
from shelfprice.sources.tables import raw_listings
from shelfprice.sources.versions import current_version, new_version, publish_version

LABEL = "price"
METRICS = ["r2", "mae", "rmse", "mse", "explained_variance"]
COMPARISON_SCHEMA = ("model string, n_train bigint, n_test bigint, r2 double, mae double, rmse double, "
                     "mse double, explained_variance double, error string")


def fit_set(processed: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """Distinct processed rows with every feature and the price present."""
    return processed.dropDuplicates().where(ml.complete_rows(features, LABEL))


def with_split(processed_distinct: DataFrame) -> DataFrame:
    return processed_distinct.withColumn("split", ml.keyed_split(PROCESSED_COLUMNS))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, kept in memory while used.

    Callers release the memory copy with ``unpersist`` when done; the
    checkpoint files stay the lineage, so later reads remain correct.

    Model fitting runs many jobs over its input; a checkpoint computes the
    cleaning and encoding once, survives the loss of executors, and gives the
    optimizer a plain scan instead of the whole cleaning plan (whose many
    aliased expressions make constraint inference very slow once MLlib adds
    its own filters on top).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)


def split_fit_rows(processed: DataFrame, features: list[str] = FEATURE_COLUMNS) -> DataFrame:
    """The fit set with its train/test assignment, checkpointed."""
    return checkpointed(with_split(in_even_parts(fit_set(processed, features), processed.count())))


def processed_and_state(spark: SparkSession, folder: str) -> tuple[DataFrame, FeatureState]:
    return prepare_features(transform_listings(raw_listings(spark, folder)))


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Training and test row counts of the deduplicated processed listings."""
    processed, _ = processed_and_state(spark, folder)
    return with_split(processed.dropDuplicates()).groupBy("split").agg(F.count(F.lit(1)).alias("rows"))


def assemble_feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The 23 features of each complete deduplicated row as an array, with its price."""
    processed, _ = processed_and_state(spark, folder)
    rows = fit_set(processed)
    return rows.select(F.array(*[F.col(c).cast("double") for c in FEATURE_COLUMNS]).alias("features"),
                       F.col(LABEL).cast("double").alias("price"))


def feature_scaling_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample stddev of each feature over the fit set, in assembly order."""
    processed, _ = processed_and_state(spark, folder)
    rows = fit_set(processed)
    aggs = []
    for i, c in enumerate(FEATURE_COLUMNS):
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m{i}"), F.stddev_samp(F.col(c).cast("double")).alias(f"s{i}")]
    stats = rows.agg(*aggs)
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("position"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"))
        for i, c in enumerate(FEATURE_COLUMNS)
    ])))


def regression_metrics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five metrics with list price as the prediction of current price."""
    raw = raw_listings(spark, folder)
    pairs = raw.where(ml.complete_rows(["product_price", "product_original_price"]))
    return ml.regression_metrics(pairs, "product_price", "product_original_price").select(
        "n", "r2", "mae", "rmse", "mse", "explained_variance")


# ---------------------------------------------------------------- single fits


def _fit_report(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    processed, _ = processed_and_state(spark, folder)
    rows = checkpointed(in_even_parts(fit_set(processed), processed.count()))
    model = ml.build_pipeline(kind, FEATURE_COLUMNS, LABEL).fit(rows)
    rows.unpersist()
    scored = model.transform(rows)
    metrics = ml.regression_metrics(scored, LABEL, "prediction")
    return metrics.select(F.lit(kind).alias("model"), F.col("n").alias("n_fit"), "rmse", "r2")


def fit_linear_price(spark, folder):
    """Unpenalised least squares with intercept, on scaled features."""
    return _fit_report(spark, folder, "linear")


def fit_glm_gaussian_price(spark, folder):
    """Gaussian GLM with identity link."""
    return _fit_report(spark, folder, "glm_gaussian")


def fit_glm_tweedie_price(spark, folder):
    """Tweedie GLM with variance power 0 (identity link)."""
    return _fit_report(spark, folder, "glm_tweedie")


def fit_glm_poisson_price(spark, folder):
    """Poisson GLM with log link."""
    return _fit_report(spark, folder, "glm_poisson")


def fit_glm_gamma_price(spark, folder):
    """Gamma GLM with inverse link."""
    return _fit_report(spark, folder, "glm_gamma")


def fit_isotonic_price(spark, folder):
    """Increasing step function of list price."""
    return _fit_report(spark, folder, "isotonic")


def fit_decision_tree_price(spark, folder):
    """Depth-5 regression tree with 32 bins."""
    return _fit_report(spark, folder, "decision_tree")


def fit_random_forest_price(spark, folder):
    """20 bootstrapped depth-5 trees."""
    return _fit_report(spark, folder, "random_forest")


def fit_gradient_boosting_price(spark, folder):
    """20 boosting rounds of depth-5 trees, step 0.1."""
    return _fit_report(spark, folder, "gradient_boosting")


def fit_factorization_machine_price(spark, folder):
    """Factorization machine with 8 factors."""
    return _fit_report(spark, folder, "factorization_machine")


# ---------------------------------------------------------------- comparison


@dataclass
class Comparison:
    table: DataFrame
    models: dict[str, PipelineModel]


def compare_models(processed: DataFrame, kinds: list[str] = ml.MODEL_KINDS,
                   features: list[str] = FEATURE_COLUMNS, parallelism: int = 4) -> Comparison:
    """Fits every candidate on the training split and measures it on the test split.

    The assembler and scaler are fitted once; the scaled training rows are
    cached and shared by all regressors. Up to ``parallelism`` candidates are
    fitted at the same time from driver threads (as MLlib's tuning classes
    do), each as its own Spark jobs. Test predictions of all models are
    stacked and measured by one grouped aggregation.
    """
    spark = processed.sparkSession
    split = split_fit_rows(processed, features)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    prep = Pipeline(stages=ml.feature_stages(features)).fit(train)
    scaled_train = prep.transform(train).select(LABEL, ml.SCALED_VECTOR).persist(StorageLevel.MEMORY_AND_DISK)
    scaled_test = prep.transform(test)
    counts = split.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()
    n = {r["split"]: r["n"] for r in counts}

    def fit(kind: str):
        try:
            return kind, ml.regressor(kind, LABEL, features).fit(scaled_train), None
        except Exception as exc:  # a candidate that cannot fit is reported, the rest still run
            return kind, None, _error_text(exc)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        fitted = list(pool.map(fit, kinds))
    models: dict[str, PipelineModel] = {}
    errors: dict[str, str] = {}
    predictions = []
    for kind, regressor, error in fitted:
        if regressor is None:
            errors[kind] = error
            continue
        models[kind] = PipelineModel(stages=[*prep.stages, regressor])
        predictions.append(regressor.transform(scaled_test).select(F.lit(kind).alias("model"), LABEL, "prediction"))
    metric_rows = {}
    if predictions:
        stacked = predictions[0]
        for p in predictions[1:]:
            stacked = stacked.unionByName(p)
        for r in ml.regression_metrics(stacked, LABEL, "prediction", by=["model"]).collect():
            metric_rows[r["model"]] = r
    rows = []
    for kind in kinds:
        r = metric_rows.get(kind)
        rows.append((kind, n.get("train", 0), n.get("test", 0),
                     *[(float(r[m]) if r is not None and r[m] is not None else None) for m in METRICS],
                     errors.get(kind)))
    scaled_train.unpersist()
    split.unpersist()
    return Comparison(spark.createDataFrame(rows, COMPARISON_SCHEMA), models)


def _error_text(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__


def compare_price_models(spark: SparkSession, folder: str) -> DataFrame:
    """Five test metrics of each of the ten candidate price models."""
    processed, _ = processed_and_state(spark, folder)
    return compare_models(processed).table


# ---------------------------------------------------------------- saved model


@dataclass
class PriceModel:
    """A fitted pipeline with the vocabulary and fill values needed to score raw rows."""

    pipeline: PipelineModel
    state: FeatureState
    features: list[str]


def save_model(model: PriceModel, path: str) -> None:
    """Saves pipeline, vocabulary and fill values as the next version under ``path``; scorers see it once all are there."""
    spark = SparkSession.getActiveSession()
    version = new_version(path)
    model.pipeline.write().save(os.path.join(version, "pipeline"))
    save_feature_state(spark, model.state, version)
    publish_version(spark, path, version)


def load_model(spark: SparkSession, path: str) -> PriceModel:
    """The last model saved in full under ``path``."""
    path = current_version(spark, path)
    pipeline = PipelineModel.load(os.path.join(path, "pipeline"))
    vocabulary = Vocabulary.from_frame(spark.read.parquet(os.path.join(path, "vocabulary")))
    fills = tuple(FillValue(r["column_name"], r["method"], r["fill_value"], r["filled"])
                  for r in spark.read.parquet(os.path.join(path, "fills")).collect())
    features = list(pipeline.stages[0].getInputCols())
    return PriceModel(pipeline, FeatureState(vocabulary, fills), features)


def train_linear(spark: SparkSession, folder: str) -> tuple[PriceModel, DataFrame]:
    """Linear model fitted on the training split; returns it with the test rows."""
    processed, state = processed_and_state(spark, folder)
    split = split_fit_rows(processed)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    pipeline = ml.build_pipeline("linear", FEATURE_COLUMNS, LABEL).fit(train)
    split.unpersist()
    return PriceModel(pipeline, state, list(FEATURE_COLUMNS)), test


def model_home(spark: SparkSession, folder: str, kind: str = "chosen") -> str:
    """The stable folder of a price model trained on one input folder: the ``chosen`` one or the ``linear`` one."""
    return os.path.join(shared_dir(spark), "models", f"{folder_digest(folder)}-v{__version__}", kind)


def saved_linear_model(spark: SparkSession, folder: str) -> tuple[PriceModel, DataFrame, str]:
    """Fits the linear model, saves it over the previous one and reloads it.

    Returns the reloaded model, the held-out test rows and the model folder.
    """
    model, test = train_linear(spark, folder)
    path = model_home(spark, folder, "linear")
    save_model(model, path)
    return load_model(spark, path), test, path


def current_price_model(spark: SparkSession, folder: str) -> PriceModel:
    """The chosen model saved for ``folder``, else its linear model."""
    chosen = model_home(spark, folder)
    return load_model(spark, chosen) if current_version(spark, chosen) else linear_price_model(spark, folder)


def linear_price_model(spark: SparkSession, folder: str) -> PriceModel:
    """The linear model saved for ``folder``; trained and saved first only when there is none."""
    path = model_home(spark, folder, "linear")
    return load_model(spark, path) if current_version(spark, path) else saved_linear_model(spark, folder)[0]


def save_price_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out prices with predictions of the saved and reloaded linear model."""
    reloaded, test, _ = saved_linear_model(spark, folder)
    return reloaded.pipeline.transform(test).select(F.col(LABEL).cast("double").alias("price"), "prediction")


def export_linear_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Weights, intercept and scaling statistics of the saved linear model as a table."""
    reloaded = linear_price_model(spark, folder)
    params = ml.linear_parameters(reloaded.pipeline, reloaded.features)
    return parameters_frame(spark, params)


def parameters_frame(spark: SparkSession, params: ml.LinearParameters) -> DataFrame:
    rows = [(f, i, w, m, s) for i, (f, w, m, s) in
            enumerate(zip(params.features, params.weights, params.means, params.stds))]
    rows.append(("(intercept)", None, params.intercept, None, None))
    return spark.createDataFrame(rows, "feature string, position int, weight double, mean double, std double")


def parameters_from_frame(frame: DataFrame) -> ml.LinearParameters:
    rows = frame.collect()
    features = sorted((r for r in rows if r["position"] is not None), key=lambda r: r["position"])
    intercept = next(r["weight"] for r in rows if r["position"] is None)
    return ml.LinearParameters([r["feature"] for r in features], [r["weight"] for r in features], intercept,
                               [r["mean"] for r in features], [r["std"] for r in features])


def score_with_exported_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions from exported weights and statistics alone, for every complete processed row."""
    params = parameters_from_frame(export_linear_parameters(spark, folder))
    processed, _ = processed_and_state(spark, folder)
    rows = processed.where(ml.complete_rows(params.features))
    return rows.select(F.col(LABEL).cast("double").alias("price"), ml.linear_score(params).alias("prediction"))
