"""A factorization machine that reads its training rows once.

The model is linear in products of two features, so its squared error depends on the
rows only through mean products of these terms. Spark sums them in one pass. All
steps of the descent then use these sums, and give what full passes over the rows would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.ml.regression import FMRegressionModel, FMRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.tasks import ship_by_value

BLOCK_ROWS = 4096
FIRST_DECAY, SECOND_DECAY, EPSILON = 0.9, 0.999, 1e-8  # of the AdamW method


def term_products(rows: DataFrame, features: str, label: str, width: int) -> np.ndarray:
    """Mean products of all terms: the features, 1, products of two features, and the label last."""
    left, right = np.triu_indices(width, 1)
    upper = np.triu_indices(width + len(left) + 2)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + len(left) + 2,) * 2)
        for batch in batches:
            points = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for at in range(0, len(points), BLOCK_ROWS):
                x, y = points[at:at + BLOCK_ROWS], labels[at:at + BLOCK_ROWS, None]
                terms = np.hstack((x, np.ones((len(x), 1)), x[:, left] * x[:, right], y))
                total += terms.T @ terms
        yield pa.record_batch([pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["at", "total"])

    sums = (rows.select(vector_to_array(F.col(features)), F.col(label).cast("double"))
            .mapInArrow(add_up, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toPandas())
    out = np.zeros((width + len(left) + 2,) * 2)
    out[upper] = sums.sort_values("at")["total"]
    return (out + np.triu(out, 1).T) / out[width, width]


class FactorizationMachine(FMRegressor):
    """``FMRegressor`` with squared loss and full batches of rows, fitted by the AdamW method from one pass."""

    def _fit(self, dataset: DataFrame) -> FMRegressionModel:
        if self.getSolver() != "adamW" or self.getMiniBatchFraction() != 1.0 or not (self.getFitLinear() and self.getFitIntercept()):
            return super()._fit(dataset)
        features, label = self.getFeaturesCol(), self.getLabelCol()
        first = dataset.select(features).first()
        if first is None:
            return super()._fit(dataset)
        width, size = len(first[0]), self.getFactorSize()
        means = term_products(dataset, features, label, width)
        left, right = np.triu_indices(width, 1)
        spark = dataset.sparkSession
        random = spark._jvm.java.util.Random(self.getSeed())
        start = [random.nextGaussian() * self.getInitStd() for _ in range(width * size)]
        weights = np.concatenate((start, np.zeros(width + 1)))  # factors by feature, slopes, intercept
        drift, spread = np.zeros_like(weights), np.zeros_like(weights)
        for step in range(1, self.getMaxIter() + 1):
            factors = weights[:width * size].reshape(width, size)
            terms = np.concatenate((weights[width * size:], (factors @ factors.T)[left, right]))
            slope = 2 * (means[:-1, :-1] @ terms - means[:-1, -1])
            pairs = np.zeros((width, width))
            pairs[left, right] = pairs[right, left] = slope[width + 1:]
            gradient = np.concatenate(((pairs @ factors).ravel(), slope[:width + 1]))
            drift = FIRST_DECAY * drift + (1 - FIRST_DECAY) * gradient
            spread = SECOND_DECAY * spread + (1 - SECOND_DECAY) * gradient ** 2
            change = self.getStepSize() * (drift / (1 - FIRST_DECAY ** step) / (np.sqrt(spread / (1 - SECOND_DECAY ** step)) + EPSILON)
                                           + self.getRegParam() * weights)
            weights = weights - change
            if np.linalg.norm(change) < self.getTol() * max(np.linalg.norm(weights), 1.0):
                break
        context = spark.sparkContext
        fitted = spark._jvm.org.apache.spark.ml.regression.FMRegressionModel(
            self.uid, float(weights[-1]), _py2java(context, DenseVector(weights[width * size:-1])),
            _py2java(context, DenseMatrix(width, size, weights[:width * size], isTransposed=True)))
        return self._copyValues(FMRegressionModel(fitted))


ship_by_value(__name__)
