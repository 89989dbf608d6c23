"""Shipping Python task code to executors.

Functions that run inside Spark tasks (``mapInPandas`` and the like) are
pickled by value instead of by module reference, so executors do not need
this package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
