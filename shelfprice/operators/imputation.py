"""Fill values for missing measures: rounded means and rounded exact medians.

Means and NULL counts come from one aggregation pass. Values are rounded half
up to ``scale`` decimals (whole numbers by default); an all-NULL column has
no fill value and stays NULL. NaN is not a missing value here; callers turn
NaN into NULL first when they want it filled.

Exact medians come from ``operators.quantiles.exact_medians``, which counts
values in ranges, so no task merges every distinct value. ``exact=False`` uses
a fixed-size sketch instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.operators.quantiles import exact_medians

APPROX_ACCURACY = 10000


@dataclass(frozen=True)
class FillValue:
    column: str
    method: str
    value: float | None
    nulls: int
    estimate: float | None = None


def _rounded(c, scale):
    return c if scale is None else F.round(c, scale)


def fill_values(df: DataFrame, mean_columns: list[str], median_columns: list[str], scale: int | None = 0,
                exact: bool = True, accuracy: int = APPROX_ACCURACY) -> list[FillValue]:
    """Mean and median fill values plus NULL counts.

    Means, NULL counts and approximate medians take one pass over ``df``;
    exact medians add the pass of ``exact_medians``.
    """
    medians = exact_medians(df, median_columns) if exact and median_columns else {}
    stats = {}
    for c in mean_columns:
        stats[c] = ("mean", F.avg(F.col(c).cast("double")))
    for c in median_columns:
        if exact:
            stats[c] = ("median", F.lit(medians[c]).cast("double"))
        else:
            stats[c] = ("median", F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy))
    aggs = []
    for i, (c, (_, stat)) in enumerate(stats.items()):
        aggs.append(stat.alias(f"s{i}"))
        aggs.append(_rounded(stat, scale).alias(f"r{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
    row = df.agg(*aggs).first()
    return [FillValue(c, method, row[f"r{i}"], row[f"n{i}"], row[f"s{i}"])
            for i, (c, (method, _)) in enumerate(stats.items())]


def apply_fills(df: DataFrame, fills: list[FillValue] | dict[str, float | None]) -> DataFrame:
    """Replaces NULL with the fill value; filled columns become double."""
    mapping = fills if isinstance(fills, dict) else {f.column: f.value for f in fills}
    return df.withColumns({
        c: F.coalesce(F.col(c).cast("double"), F.lit(v).cast("double")) for c, v in mapping.items()
    })
