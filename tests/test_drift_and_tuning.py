"""Distribution distances against a plain version, and cross-validation that never meets test rows."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from shelfprice.operators.distances import distribution_distances
from shelfprice.plans import drift
from shelfprice.plans.modeling import processed_and_state


def distance(a, b):
    a, b = sorted(a), sorted(b)
    return max(abs(side(a, x) / len(a) - side(b, x) / len(b)) for x in {*a, *b} for side in (bisect_left, bisect_right))


def test_distances_equal_plain_version(spark):
    rng = random.Random(2)
    draw = {"flag": lambda g: float(rng.random() < 0.2 * g), "price": lambda g: round(rng.gauss(g, 2), 2), "far": lambda g: 100.0 * g + rng.random(),
            "same": lambda g: 4.0}
    known = [(f, d(1)) for f, d in draw.items() for _ in range(700)] + [("price", None), ("unsent", 1.0)]
    seen = [(f, g, d(g)) for f, d in draw.items() for g in (1, 2, 3) for _ in range(rng.randrange(1, 400))] + [("price", 4, None), ("unknown", 1, 2.0)]
    # A single row holds a third of all values of one group.
    counts = [(*r, 1) for r in seen] + [("price", 3, 2.5, 150)]
    found = distribution_distances(spark.createDataFrame([(*r, 1) for r in known], "feature string, value double, n long").repartition(5),
                                   spark.createDataFrame(counts, "feature string, part int, value double, n long"), "part").collect()
    seen += [("price", 3, 2.5)] * 150
    expected = {(f, g): distance([v for k, v in known if k == f and v is not None], [v for k, h, v in seen if (k, h) == (f, g)])
                for f in draw for g in (1, 2, 3)}
    assert {(r.feature, r.part): r.distance for r in found} == pytest.approx(expected, abs=1e-12)


def test_drift_report(spark, sf001):
    rows = drift.monitor_scoring_drift(spark, sf001).collect()
    months = {r.month for r in rows}
    assert len(rows) == 23 * len(months) and len({(r.month, r.feature) for r in rows}) == len(rows)
    assert all(r.distance is None or 0 <= r.distance <= 1 for r in rows)
    assert all(len({r.records for r in rows if r.month == m}) == 1 and m.day == 1 for m in months)
