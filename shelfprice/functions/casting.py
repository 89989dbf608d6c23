"""Safe casts for raw listing measures: NULL in, NULL out, never an error.

Spark runs with ANSI mode on, where an ordinary cast of an out-of-range value
raises. These helpers use ``try_cast`` so one bad value cannot fail a job.
"""

from __future__ import annotations

from pyspark.sql import Column

from shelfprice.functions.pricing import nan_to_null


def flag_to_int(c: Column) -> Column:
    """true 1, false 0, NULL stays NULL."""
    return c.try_cast("boolean").cast("int")


def double_to_int(c: Column) -> Column:
    """Truncate toward zero; NaN, NULL and out-of-range values give NULL."""
    return nan_to_null(c).try_cast("int")


def clean_double(c: Column) -> Column:
    return nan_to_null(c).try_cast("double")


def clean_float(c: Column) -> Column:
    return nan_to_null(c).try_cast("float")
