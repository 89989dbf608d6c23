"""Naming a value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, even where ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
