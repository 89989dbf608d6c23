"""Physical plan shape: native expressions, pushed filters, pruned columns, bounded broadcasts."""

import os

from shelfprice.plans import listings, refresh


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_features_stay_native(spark, sf001):
    transformed = listings.transform_listings(listings.raw_listings(spark, sf001))
    processed, _ = listings.prepare_features(transformed)
    for df in (transformed, processed):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(listings.title_bucket_summary(spark, sf001))
    assert ("ReadSchema: struct<product_original_price:double,product_price:double,product_title:string,"
            "sales_volume:string>") in plan
    assert "product_delivery_info" not in plan
    assert "PushedFilters: [IsNotNull(product_title)" in plan


def test_top_titles_broadcast_is_bounded(spark, sf001):
    plan = _plan(listings.title_bucket_summary(spark, sf001))
    assert "TakeOrderedAndProject" in plan and "BroadcastExchange" in plan


def test_refresh_home_is_stable(spark, sf001):
    assert refresh.refresh_home(spark, sf001) == refresh.refresh_home(spark, os.path.join(sf001, "."))
