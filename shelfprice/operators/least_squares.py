"""Least squares from sums that add up over groups of rows.

Counts, means and centred products of a group of rows say all that a linear fit needs.
They are aggregated once per group; the fit over any union of groups then comes from
their merged sums, without a second look at the rows. Indicator columns of
which exactly one is set need no columns of their own: each level has its own
intercept, and slopes come from what varies within the levels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

SINGULAR = 1e-11  # share of the largest eigenvalue below which a direction counts as undetermined


@dataclass(frozen=True)
class Moments:
    """Rows, column means and centred sums of products of a group."""

    n: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        n, apart = self.n + other.n, other.means - self.means
        return Moments(n, self.means + apart * (other.n / n),
                       self.products + other.products + np.outer(apart, apart) * (self.n * other.n / n))


def moments_by(df: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """``n``, ``means`` and ``products`` (upper triangle, row by row) of each group, in one map-side combined aggregation."""
    products = [F.covar_pop(a, b) * F.count(F.lit(1)) for i, a in enumerate(columns) for b in columns[i:]]
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.array(*[F.avg(c) for c in columns]).alias("means"),
                               F.array(*products).alias("products"))


def moments_of(row: Row) -> Moments:
    """One collected row of :func:`moments_by`."""
    means = np.array(row["means"], float)
    products = np.zeros((len(means), len(means)))
    products[np.triu_indices(len(means))] = row["products"]
    return Moments(row["n"], means, products + np.triu(products, 1).T)


@dataclass(frozen=True)
class LeveledFit:
    """``prediction = intercepts[level] + slopes . x``"""

    n: int
    slopes: np.ndarray
    intercepts: dict
    label_mean: float

    def intercept(self, level) -> float:
        """A level without training rows leaves its intercept open; it gets the mean one."""
        return self.intercepts.get(level, self.intercepts[None])


def solve(products: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The smallest least squares solution in standardised columns; constant columns get 0."""
    size = np.sqrt(np.diag(products))
    used = size > 0
    out = np.zeros(len(target))
    if used.any():
        scale = size[used]
        values, vectors = np.linalg.eigh(products[np.ix_(used, used)] / np.outer(scale, scale))
        keep = values > SINGULAR * values.max()
        out[used] = vectors[:, keep] @ ((vectors[:, keep].T @ (target[used] / scale)) / values[keep]) / scale
    return out


def fit_with_levels(levels: dict[object, Moments]) -> LeveledFit:
    """Least squares of the last column on the others, with an intercept per level."""
    within = sum(m.products for m in levels.values())
    slopes = solve(within[:-1, :-1], within[:-1, -1])
    intercepts = {level: float(m.means[-1] - m.means[:-1] @ slopes) for level, m in levels.items()}
    n = sum(m.n for m in levels.values())
    intercepts[None] = sum(m.n * intercepts[level] for level, m in levels.items()) / n
    return LeveledFit(n, slopes, intercepts, float(sum(m.n * m.means[-1] for m in levels.values()) / n))


def explained(products: np.ndarray, columns: list[int]) -> float:
    """The part of the last column's squared sum that least squares explains from the given columns."""
    target = products[columns, -1]
    return float(target @ solve(products[np.ix_(columns, columns)], target)) if columns else 0.0
