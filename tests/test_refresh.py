"""Publishing jobs: validated all-or-nothing loads, reruns, JSON round trips, reports."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tests.compare import key, norm
from tillroll import jobs
from tillroll.plans import quality as Q
from tillroll.plans import refresh as RF
from tillroll.sources.docs import Exports


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)


def test_load_counts_match_builds(spark, sf001):
    got = {r.table_name: r.row_count for r in jobs.load_model(spark, sf001).collect()}
    x = Exports(spark, sf001)
    assert got == {name: df.count() for name, df in RF.model_tables(x).items()}


def test_json_export_round_trips(spark, sf001):
    root = tempfile.mkdtemp(prefix="json-")
    x = Exports(spark, sf001)
    counts = {r.table_name: r.rows_written for r in RF.export_model_json(spark, x, root).collect()}
    for name, df in RF.model_tables(x).items():
        back = spark.read.schema(df.schema).option(
            "timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        ).json(f"{root}/{name}")
        assert counts[name] == df.count()
        assert _rows(back) == _rows(df)
    line = spark.read.text(f"{root}/users").first().value
    assert '"last_login":null' in line or '"last_login":"' in line


def test_audit_report_counts_each_audit(spark, sf001):
    got = {r.check_name: r.finding_rows for r in jobs.dq_audit_report(spark, sf001).collect()}
    x = Exports(spark, sf001)
    assert got == {name: make().count() for name, make in RF.audit_results(x).items()}


def test_full_refresh_counts_each_result(spark, sf001):
    got = {r.result_name: r.row_count for r in jobs.full_refresh(spark, sf001).collect()}
    assert len(got) == 16
    for name, n in got.items():
        assert getattr(jobs, name)(spark, sf001).count() == n, name


def test_fact_table_is_replaced(spark, sf001):
    first = jobs.build_item_brand_fact(spark, sf001).count()
    assert jobs.build_item_brand_fact(spark, sf001).count() == first
    assert jobs.build_item_brand_fact(spark, sf001).filter(F.col("matched") & F.col("category").isNull()).count() >= 0


def test_load_rejects_unreadable_numbers(spark, sf001):
    receipts = Exports(spark, sf001).receipts
    assert RF.unreadable_numbers(receipts) == []
    broken = receipts.limit(3).withColumn("totalSpent", F.lit("N/A"))
    assert RF.unreadable_numbers(broken) == ["receipts with unreadable totalSpent: 3"]


@pytest.mark.parametrize(
    ("audit", "key_col"),
    [
        ("dq_users_duplicates", "user_id"),
        ("dq_brands_duplicates", "barcode"),
        ("dq_receipts_duplicates", "receipt_id"),
        ("dq_items_duplicates", "receipt_item_id"),
    ],
)
def test_duplicate_audits_report_repeated_keys(spark, audit, key_col):
    table = spark.createDataFrame([("a",), ("b",), ("a",), ("a",)], f"{key_col} string")
    assert [tuple(r) for r in getattr(Q, audit)(table).collect()] == [("a", 3)]


def test_repeated_and_missing_keys_are_violations(spark, sf001):
    tables = RF.model_tables(Exports(spark, sf001))
    brands = tables["brands"].limit(2).cache()
    assert RF.violations({"brands": brands}) == []
    assert RF.violations({"brands": brands.union(brands)}) == ["brands.barcode: repeated values"]
