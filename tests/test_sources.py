"""Landed responses, scoring requests, CSV zones and catalog loads on hand-built rows."""

import datetime as dt
import math
import os
import tempfile

from pyspark.sql import functions as F

from shelfprice.sources import catalog
from shelfprice.sources.zones import read_csv, write_csv

RESPONSE_SCHEMA = ("response_id bigint, run_id bigint, term_id bigint, term string, page int, geo string, "
                   "requested_at timestamp, status int, body string, error string, landed_at timestamp")
T0 = dt.datetime(2025, 1, 6, 9, 0)

# Made-up search responses covering a good body, an empty list and each failure kind.
GOOD = ('{"status": "OK", "products": [{"asin": "B01", "product_title": " Café  ", "product_price": "$1,299.00", '
        '"product_star_rating": "4.5", "is_prime": true, "offers_count": 3, "coupon_text": "x", '
        '"badges": {"label": "new", "rank": 2}}, {"asin": "B02", "product_price": 12.5, "climate_pledge": false, '
        '"product_num_ratings": 1200}]}')
RESPONSES = [
    (1, 10, 100, "mug", 1, "US", T0, 200, GOOD, None, T0),
    (2, 10, 101, "cup", 1, "US", T0, 200, '{"status": "OK", "products": []}', None, T0),
    (3, 10, 102, "pan", 1, "US", T0, None, None, "read timeout", T0),
    (4, 10, 103, "pot", 1, "US", T0, 503, "<html>busy</html>", None, T0),
    (5, 10, 104, "lid", 1, "US", T0, 200, None, None, T0),
    (6, 10, 105, "jar", 1, "US", T0, 200, '{"status": "OK", "products": [{"asin": "B0', None, T0),
    (7, 10, 106, "bag", 1, "US", T0, 200, '{"status": "ERROR", "error": {"code": 400}}', None, T0),
]


def _responses(spark):
    return spark.createDataFrame(RESPONSES, RESPONSE_SCHEMA)


REQUEST_SCHEMA = "request_id bigint, received_at timestamp, endpoint string, body string"


def test_csv_round_trip_keeps_text(spark):
    # Made-up awkward text values.
    rows = [("a,b", ' "quoted" ', "line\nbreak", 1.5, T0.replace(microsecond=123456)),
            ("", None, "  spaces  ", float("nan"), None),
            ("Größe — ｗｉｄｅ", "x", None, None, T0)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d double, e timestamp")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "zone")
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema).collect()

    def norm(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    assert sorted(map(norm, back), key=str) == sorted(map(norm, df.collect()), key=str)


def test_insert_by_position_and_by_name(spark):
    db = "shelfprice_test_catalog"
    if not spark.catalog.databaseExists(db):
        catalog.create_database(spark, db, os.path.join(tempfile.mkdtemp(prefix="catalog-test-"), f"{db}.db"))
    schema = spark.createDataFrame([], "x int, y int").schema
    for name in ("by_position", "by_name"):
        catalog.create_table(spark, f"{db}.{name}", schema)
    swapped = spark.createDataFrame([(2, 1)], "y int, x int")
    catalog.insert_into(swapped, f"{db}.by_position")
    catalog.insert_into(swapped, f"{db}.by_name", by_name=True, overwrite=True)
    catalog.insert_into(swapped, f"{db}.by_name", by_name=True, overwrite=True)
    assert spark.table(f"{db}.by_position").collect()[0].asDict() == {"x": 2, "y": 1}
    assert [r.asDict() for r in spark.table(f"{db}.by_name").collect()] == [{"x": 1, "y": 2}]
    assert spark.table(f"{db}.by_name").where(F.col("x") == 1).count() == 1


def test_csv_files_have_bounded_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-rows-"), "zone")
    df = spark.range(1000).selectExpr("id", "concat('a\n', id) as t").coalesce(1)
    write_csv(df, path, file_rows=300)
    files = read_csv(spark, path, schema=df.schema).groupBy(F.input_file_name()).count().collect()
    assert sorted(r["count"] for r in files) == [100, 300, 300, 300]


def test_csv_keeps_texts_that_read_like_its_null_token(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "zone")
    texts = ["\\N", "\\\\N", "N", "\\", "", None, "a\n\\N", "\\N\n"]
    write_csv(spark.createDataFrame(list(enumerate(texts)), "i int, `odd.name` string"), path)
    back = read_csv(spark, path, spark.createDataFrame([], "i int, `odd.name` string").schema)
    assert [r[1] for r in sorted(back.collect())] == texts
