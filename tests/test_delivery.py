"""Delivery-line jobs against the brute-force Python rules, on the test tables and on
hand-made lines covering each framing and defect."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import delivery_rules as R
from tillroll.plans.merge import delivered_receipts
from tillroll.sources import array_files
from tillroll.sources import delivery as D

# Made-up delivery lines for the test, one file per framing plus defects.
HAND_LINES = [
    ("a.json", 1, "users", "["),
    ("a.json", 2, "users", '{"_id":{"$oid":"u1"},"active":true,"createdDate":{"$date":1},"role":"consumer"},'),
    ("a.json", 3, "users", '{"_id":{"$oid":"u2"},"active":"TRUE","createdDate":{"$date":2},"role":"staff"}'),
    ("a.json", 4, "users", "]"),
    ("b.json", 1, "brands", '[{"_id":{"$oid":"b1"},"barcode":"511110000001","cpg":{"$id":{"$oid":"c"}},"topBrand":"yes"},'),
    ("b.json", 2, "brands", '  {"_id":{"$oid":"b2"},"barcode":"511110000002","cpg":{"$id":{"$oid":"c"}}}]  '),
    ("c.json", 1, "receipts", '{"_id":{"$oid":"r1"},"userId":"u1","createDate":{"$date":5},"dateScanned":{"$date":5},"rewardsReceiptStatus":"FINISHED","totalSpent":"N/A"}'),
    ("c.json", 2, "receipts", '{"_id":{"$oid":"r2"},"userId":"u1","createDate":{"$date":5},"dateScanned":{"$date":5},"rewardsReceiptStatus":"FINISHED","rewardsReceiptItemList":[{"quantityPurchased":"two"}]}'),
    ("c.json", 3, "receipts", '{"_id":{"$oid":"r3"},"userId":null,"createDate":{"$date":5},"dateScanned":{"$date":5},"rewardsReceiptStatus":"FINISHED"}'),
    ("c.json", 4, "receipts", '{"_id":{"$oid":"r4"},"userId":"u1"}{"_id":{"$oid":"r5"}}'),
    ("c.json", 5, "receipts", '{"_id":{"$oid":"r6"},"userId":"u1","createDate":{"$date'),
    ("c.json", 6, "receipts", "   "),
    ("c.json", 7, "receipts", ""),
    ("c.json", 8, "receipts", '{"_id":{"$oid":"r7"},"userId":"u\\u00e9","createDate":{"$date":5},"dateScanned":{"$date":5},"rewardsReceiptStatus":"Finished","totalSpent":12.5,"pointsEarned":"7","purchasedItemCount":3.0}'),
    ("c.json", 9, "receipts", '{"_id":{"$oid":"r8"},"userId":"u1","createDate":{"$date":5},"dateScanned":{"$date":5},"rewardsReceiptStatus":"FINISHED","bonusPointsEarned":2.5}'),
    ("c.json", 10, "receipts", '{"_id":{"$oid":"r10"},"userId":"u1","createDate":{"$date":5},"dateScanned":{"$date":5},"rewardsReceiptStatus":"FINISHED","purchasedItemCount":99999999999}'),
    ("c.json", 11, "receipts", '{"_id":{"$oid":"r11"},"userId":"u1","createDate":{"$date":5},"dateScanned":{"$date":5},"rewardsReceiptStatus":"FINISHED","purchasedItemCount":"3.0"}'),
    ("d.json", 1, "receipts", '[{"_id":{"$oid":"r9"}},'),
    ("d.json", 2, "receipts", ' {"x":1}'),
    ("d.json", 3, "receipts", "]"),
]


def _table(source_dir):
    t = pq.read_table(f"{source_dir}/export_lines.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["collection"], r["line"]) for r in t]


def _df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, collection string, line string")


def _inputs(spark, sf001, odd):
    return [_table(sf001), _table(odd), HAND_LINES]


@pytest.mark.parametrize("which", [0, 1, 2])
def test_repair_matches_rules(spark, sf001, odd, which):
    rows = _inputs(spark, sf001, odd)[which]
    got = sorted(tuple(r) for r in D.repair_export_lines(_df(spark, rows)).collect())
    assert got == R.repair(rows)


@pytest.mark.parametrize("which", [0, 1, 2])
def test_classify_matches_rules(spark, sf001, odd, which):
    rows = _inputs(spark, sf001, odd)[which]
    got = sorted(tuple(r) for r in D.classify_delivery_lines(_df(spark, rows)).collect())
    assert got == R.classify_all(rows)


@pytest.mark.parametrize("which", [0, 1, 2])
def test_malformed_matches_rules(spark, sf001, odd, which):
    rows = _inputs(spark, sf001, odd)[which]
    got = sorted(tuple(r) for r in D.malformed_json(_df(spark, rows)).collect())
    assert got == R.malformed(rows)


@pytest.mark.parametrize("which", [0, 1, 2])
def test_field_presence_matches_rules(spark, sf001, odd, which):
    rows = _inputs(spark, sf001, odd)[which]
    got = sorted(tuple(r) for r in D.field_presence(_df(spark, rows)).collect())
    assert got == R.presence(rows)


@pytest.mark.parametrize("which", [0, 1, 2])
def test_array_files_match_rules(spark, sf001, odd, which):
    rows = _inputs(spark, sf001, odd)[which]
    elements, rejected = array_files.scan_json_array(_df(spark, rows))
    want_el, want_bad = R.array_files(rows)
    assert sorted(tuple(r) for r in elements.collect()) == want_el
    assert sorted(r[0] for r in rejected.collect()) == want_bad


def test_hand_lines_cover_every_status(spark):
    statuses = {r.status for r in D.classify_delivery_lines(_df(spark, HAND_LINES)).collect()}
    assert statuses == {"ok", "corrupt", "missing_key", "bad_value"}
    elements, _ = array_files.scan_json_array(_df(spark, HAND_LINES))
    assert elements.count() == 6  # a.json, b.json and d.json are arrays of two; c.json is not


def test_integers_load_whole_or_are_set_aside(spark):
    """A quoted ``3.0`` counts like a bare one; a count beyond 32 bits is a bad value."""
    lines = [r for r in HAND_LINES if r[0] == "c.json" and r[1] >= 10]
    status = {r.record_id: r.status for r in D.classify_delivery_lines(_df(spark, lines)).collect()}
    assert status == {"r10": "bad_value", "r11": "ok"}
    docs = _df(spark, lines).select(F.parse_json("line").alias("doc"))
    counts = docs.select(*delivered_receipts()).collect()
    assert {r.receipt_id: r.purchased_item_count for r in counts}["r11"] == 3
