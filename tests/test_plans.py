"""Plan shape: no Cartesian products, nested-loop joins or Python evaluation, and time
bounds that reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from tillroll import jobs

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")

QUERIES = [
    "build_users",
    "build_receipt_items",
    "resolve_brand",
    "top_brands_month_over_month",
    "monthly_brand_ranking_history",
    "brand_rank_movement",
    "top_brand_by_spend",
    "top_catalogue_brand_by_transactions",
    "user_spend_summary",
    "user_cohort_activity",
    "processing_latency_by_month",
    "dq_items_profile",
    "dq_receipts_unknown_user",
    "dq_barcode_match_rate",
    "required_field_violations",
    "approx_distinct_users_by_brand_month",
    "dq_field_presence",
]


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_no_forbidden_operators(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scan_month_bounds_reach_parquet(spark, sf0001):
    from tillroll.plans.brands import completed_months
    from tillroll.sources.docs import Exports

    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(completed_months(Exports(spark, sf0001).receipts, 2))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    assert "GreaterThanOrEqual(dateScanned.`$date`" in plan
    assert "LessThan(dateScanned.`$date`" in plan


@pytest.mark.parametrize(
    ("name", "fields"),
    [
        ("resolve_brand", {"barcode", "description"}),
        ("top_brand_by_spend", {"barcode", "description"}),
        ("top_catalogue_brand_by_transactions", {"barcode", "description"}),
        ("monthly_status_summary", {"quantityPurchased"}),
        ("duplicate_receipt_candidates", {"quantityPurchased"}),
        ("dq_receipts_without_items", {"quantityPurchased"}),
        ("dq_quantity_reconciliation", {"quantityPurchased"}),
        ("dq_items_duplicates", {"quantityPurchased"}),
        ("dq_price_mismatch", {"finalPrice", "itemPrice", "quantityPurchased"}),
    ],
)
def test_scans_read_only_needed_item_fields(spark, sf0001, name, fields):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    scans = re.findall(r"rewardsReceiptItemList:array<struct<(.*?)>>", plan)
    assert scans
    for scan in scans:
        assert {part.split(":")[0] for part in scan.split(",")} <= fields
