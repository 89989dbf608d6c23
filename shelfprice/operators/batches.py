"""Stacking batches that were produced separately (per term list, per run)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _common_type(types: list[T.DataType]) -> T.DataType:
    """The type every batch's column can be cast to without failing: equal types stay, else string."""
    distinct = {t.simpleString(): t for t in types}
    if len(distinct) == 1:
        return next(iter(distinct.values()))
    if all(isinstance(t, T.NumericType) for t in distinct.values()):
        return T.DoubleType()
    return T.StringType()


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Stacks batches by column name, keeps duplicates, pads missing columns with NULL.

    Columns whose types differ between batches are aligned first (numbers to
    double, anything else to string), since a plain union would try to cast
    text to numbers and fail under ANSI mode.
    """
    if not batches:
        raise ValueError("union_batches needs at least one batch")
    types: dict[str, list[T.DataType]] = {}
    for b in batches:
        for f in b.schema.fields:
            types.setdefault(f.name, []).append(f.dataType)
    target = {name: _common_type(ts) for name, ts in types.items()}
    aligned = [b.select(*[F.col(f"`{f.name}`").cast(target[f.name]).alias(f.name) for f in b.schema.fields])
               for b in batches]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), aligned)
