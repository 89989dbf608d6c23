"""Column expressions on small hand-built rows, including odd ones."""

import math

from pyspark.sql import functions as F

from shelfprice.functions.names import unique_safe_names
from shelfprice.functions.pricing import price_metrics
from shelfprice.functions.sales import parse_sales_volume

SALES_CASES = [
    (None, None, None),
    ("50+ bought in past month", 50, 50),
    ("2K+ bought in past month", 2000, 2000),
    ("1.5K+ bought", 15000, 1500),
    ("2k+", 2, 2000),
    ("1M+ bought", 1, 1000000),
    ("1,200 sold", 1200, 1200),
    ("100+ in 30 days", 10030, 100),
    ("Kindle: 5", 5000, 5),
    ("New arrival", None, None),
    ("", None, None),
    ("99999999999", None, 99999999999),
    ("3000000K", None, 3000000000),
    ("  7K+  ", 7000, 7000),
]


def test_sales_volume_readings(spark):
    df = spark.createDataFrame([(c[0],) for c in SALES_CASES], "s string")
    rows = df.select("s", parse_sales_volume(F.col("s"), "digits").alias("d"),
                     parse_sales_volume(F.col("s"), "scaled").alias("k")).collect()
    got = {r["s"]: (r["d"], r["k"]) for r in rows}
    for text, digits, scaled in SALES_CASES:
        assert got[text] == (digits, scaled), text


PRICE_CASES = [
    (100.0, 75.0, 25.0, 0.0, 25.0, 0.0),
    (80.0, 100.0, 0.0, 20.0, 0.0, 20.0),
    (30.0, 20.0, 10.0, 0.0, 33.33, 0.0),
    (50.0, 50.0, 0.0, 0.0, 0.0, 0.0),
    (None, 10.0, 0.0, 0.0, 0.0, 0.0),
    (10.0, None, 0.0, 0.0, 0.0, 0.0),
    (0.0, 10.0, 0.0, 10.0, 0.0, 100.0),
    (0.0, -5.0, 5.0, 0.0, None, 0.0),
]


def test_price_metrics_worked_cases(spark):
    df = spark.createDataFrame([c[:2] for c in PRICE_CASES], "o double, p double")
    rows = df.select("o", "p", *price_metrics(F.col("o"), F.col("p"))).collect()
    for row, case in zip(rows, PRICE_CASES):
        for got, want in zip(row[2:], case[2:]):
            if want is None:
                assert got is None
            else:
                assert math.isclose(got, want, rel_tol=1e-6), (case, row)
        assert not (row["discount"] > 0 and row["profit"] > 0)


def test_safe_names_are_distinct_ignoring_case():
    names = unique_safe_names(["Lee", "LEE", "a b", "a.b"], "product_title_")
    assert names == ["product_title_Lee", "product_title_LEE_2", "product_title_a_b", "product_title_a_b_2"]
    assert len({n.lower() for n in names}) == 4
