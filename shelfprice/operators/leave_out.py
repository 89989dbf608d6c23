"""Predictions for each group of rows by a linear model of all other rows.

Least squares needs only sums of products. Those of a group are taken from those of all
rows, and what is left gives the model that never saw the group. So each group costs one small
solution, however many rows there are, and a group with very many rows is
combined before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.operators.least_squares import SINGULAR, moments_by, moments_of
from shelfprice.tasks import ship_by_value

_AT_ONCE = 1000  # groups solved together
_OUTSIDE = 1e-9  # share of a group's squared size in directions that no other row has, from which on it counts as undetermined


def _sums(parts: np.ndarray, owner: np.ndarray, groups: int, slopes: int, levels: int) -> np.ndarray:
    """Sums of products per group over slopes, level indicators and the label, from rows of level, count, sums and products."""
    out = np.zeros((groups, slopes + levels + 1, slopes + levels + 1))
    numeric = np.r_[0:slopes, slopes + levels]
    level, count, sums = parts[:, 0].astype(int) - 1 + slopes, parts[:, 1], parts[:, 2:slopes + 3]
    upper = np.triu_indices(slopes + 1)
    products = np.zeros((len(parts), slopes + 1, slopes + 1))
    products[:, upper[0], upper[1]] = products[:, upper[1], upper[0]] = parts[:, slopes + 3:]
    np.add.at(out, (owner[:, None, None], numeric[None, :, None], numeric[None, None, :]), products)
    out[owner, level, level] = count
    out[owner[:, None], level[:, None], numeric[None, :]] = out[owner[:, None], numeric[None, :], level[:, None]] = sums
    return out


def _expected(own: np.ndarray, total: np.ndarray, slopes: int) -> np.ndarray:
    """Mean prediction for each group by the model of all other rows; NaN where those leave it open."""
    rest, size = total - own, np.sqrt(np.diag(total)[:-1])
    left = np.einsum("gii->gi", rest)[:, :-1]
    scale = np.where(left > 1e-12 * size**2, np.sqrt(np.maximum(left, 0)), size)
    scale[scale == 0] = 1
    both = scale[:, :, None] * scale[:, None, :]
    values, vectors = np.linalg.eigh(rest[:, :-1, :-1] / both)
    known = values > SINGULAR * np.maximum(values[:, -1:], 1)
    along = np.einsum("gij,gi->gj", vectors, rest[:, :-1, -1] / scale)
    weights = np.einsum("gij,gj->gi", vectors, np.where(known, along / np.where(known, values, 1), 0)) / scale
    held = own[:, :-1, :-1] / both
    outside = np.where(known, 0, np.einsum("gij,gik,gkj->gj", vectors, held, vectors, optimize=True)).sum(axis=1)
    rows = np.einsum("gii->gi", own)[:, slopes:-1]
    sums = own[:, slopes:-1, :-1].sum(axis=1)  # the indicators add up to 1 in every row
    mean = np.einsum("gi,gi->g", sums, weights) / rows.sum(axis=1)
    return np.where(outside > _OUTSIDE * np.einsum("gii->g", held), np.nan, mean)


def predictions_without_own_rows(rows: DataFrame, by: str, level: str, levels: int, slopes: list[str], label: str) -> DataFrame:
    """One row per ``by``: ``n`` rows, mean ``actual`` label and mean ``expected`` one.

    ``level`` numbers the levels of a category from 1 on, each with an intercept of its own.
    ``expected`` is NULL where the other groups do not determine a prediction, as for the only
    group of a level. ``rows`` is read twice, must hold no NULL, and should be
    stored. No rows give no result.
    """
    columns = [*slopes, label]
    found = {r[level]: moments_of(r) for r in moments_by(rows, [level], columns).collect()}
    schema = f"`{by}` {rows.schema[by].dataType.simpleString()}, n long, actual double, expected double"
    if not found:
        return rows.sparkSession.createDataFrame([], schema)
    whole = None
    for m in found.values():
        whole = m if whole is None else whole + m
    means, spread = whole.means, np.sqrt(np.diag(whole.products) / whole.n)
    spread[spread == 0] = 1
    upper = np.triu_indices(len(columns))
    parts = []
    for at, m in found.items():
        apart = (m.means - means) / spread
        products = m.products / np.outer(spread, spread) + m.n * np.outer(apart, apart)
        parts.append([at, m.n, *(m.n * apart), *products[upper]])
    total = _sums(np.array(parts, float), np.zeros(len(parts), int), 1, len(slopes), levels)[0]

    scaled = [(F.col(c) - float(means[i])) / float(spread[i]) for i, c in enumerate(columns)]
    sums = rows.select(by, level, label, *[c.alias(f"z{i}") for i, c in enumerate(scaled)]).groupBy(by, level).agg(
        F.count(F.lit(1)).alias("n"), F.sum(label).alias("sum"), *[F.sum(f"z{i}").alias(f"s{i}") for i in range(len(columns))],
        *[F.sum(F.col(f"z{i}") * F.col(f"z{j}")).alias(f"p{i}_{j}") for i, j in zip(*upper)])
    numbers = [level, "n", *[f"s{i}" for i in range(len(columns))], *[f"p{i}_{j}" for i, j in zip(*upper)]]
    # At most one entry per level is collected for a group.
    groups = sums.groupBy(by).agg(F.sum("n").alias("n"), (F.sum("sum") / F.sum("n")).alias("actual"),
                                  F.collect_list(F.array(*[F.col(c).cast("double") for c in numbers])).alias("parts"))
    width, centre, unit = len(slopes), float(means[-1]), float(spread[-1])

    def solve_groups(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), _AT_ONCE):
                some = frame.iloc[start:start + _AT_ONCE]
                owner = np.repeat(np.arange(len(some)), [len(p) for p in some["parts"]])
                own = _sums(np.array([part for p in some["parts"] for part in p], float), owner, len(some), width, levels)
                expected = pd.Series(centre + unit * _expected(own, total, width), index=some.index)
                yield some[[by, "n", "actual"]].assign(expected=expected.astype(object).where(expected.notna(), None))

    return groups.mapInPandas(solve_groups, schema)


ship_by_value(__name__)
