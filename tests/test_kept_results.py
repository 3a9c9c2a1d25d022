"""Results of earlier runs stay readable, and refreshed ones lose what no longer holds."""

from __future__ import annotations

import json

from tests.compare import norm
from tests.test_brand_questions import _documents
from tillroll import jobs
from tillroll.plans.brands import monthly_brand_ranking_history
from tillroll.plans.incremental import refresh_ranking

LINES = "file_name string, line_no long, collection string, line string"


def test_a_month_left_empty_by_a_merge_leaves_the_ranking(spark, sf0001, tmp_path):
    receipts = [("2023-01-05T00:00:00", None, [(None, "acme x")]), ("2023-02-05T00:00:00", None, [(None, "zest x")])]
    _, r, b = _documents(spark, sf0001, receipts)
    table = str(tmp_path / "ranking")
    none = spark.createDataFrame([], LINES)
    before = refresh_ranking(spark, r, b, none, table).collect()
    assert sorted(x.brand_name for x in before) == ["acme", "zest"]
    # Made-up new version of the first receipt, now scanned in March.
    at = {"$date": 1678000000000}
    moved = {"_id": {"$oid": "r0"}, "userId": "u", "createDate": at, "dateScanned": at, "modifyDate": at,
             "rewardsReceiptStatus": "FINISHED", "rewardsReceiptItemList": [{"description": "acme x"}]}
    lines = spark.createDataFrame([("f", 1, "receipts", json.dumps(moved))], LINES)
    for _ in range(2):
        after = refresh_ranking(spark, r, b, lines, table).collect()
        assert sorted((norm(x.scanned_month).month, x.brand_name) for x in after) == [(2, "zest"), (3, "acme")]
    assert monthly_brand_ranking_history(r, b).count() == 2


def test_classified_lines_stay_readable_without_loadable_ones(spark, tmp_path):
    rows = [("f", 1, "users", "{broken"), ("f", 2, "users", "[")]
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/export_lines.parquet")
    first = jobs.classify_delivery_lines(spark, str(tmp_path))
    jobs.classify_delivery_lines(spark, str(tmp_path))
    assert [tuple(r) for r in first.collect()] == [("f", 1, "users", "corrupt", None)]
