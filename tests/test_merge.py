"""Delivery merges against a brute-force Python merge of the same inputs."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests import delivery_rules as R
from tests.compare import norm
from tillroll.plans import merge as MG
from tillroll.plans.model import build_receipt_items, build_receipts
from tillroll.sources.docs import Exports


def _lines(source_dir):
    t = pq.read_table(f"{source_dir}/export_lines.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["collection"], r["line"]) for r in t]


def _norm(rows):
    return sorted(tuple(norm(x) for x in r) for r in rows)


@pytest.fixture(params=["sf001", "odd"])
def source(request, sf001, odd):
    return {"sf001": sf001, "odd": odd}[request.param]


def test_upsert_receipts(spark, source):
    x = Exports(spark, source)
    got = MG.upsert_receipts(x.receipts, x.lines)["receipts"].collect()
    docs = pq.read_table(f"{source}/receipt_docs.parquet").to_pylist()
    assert _norm(got) == _norm(R.upsert_receipts(docs, _lines(source)))


def test_upsert_receipt_items_replace_whole_lists(spark, source):
    x = Exports(spark, source)
    merged = MG.upsert_receipts(x.receipts, x.lines)
    items = merged["receipt_items"]
    ids = [r[0] for r in items.select("receipt_item_id").collect()]
    assert len(ids) == len(set(ids))
    assert items.join(merged["receipts"], "receipt_id", "left_anti").isEmpty()


def test_upsert_users(spark, source):
    x = Exports(spark, source)
    got = MG.upsert_users(x.users, x.lines).collect()
    docs = pq.read_table(f"{source}/user_docs.parquet").to_pylist()
    assert _norm(got) == _norm(R.upsert_users(docs, _lines(source)))


def test_upsert_brands(spark, source):
    x = Exports(spark, source)
    got = MG.upsert_brands(x.brands, x.lines).collect()
    docs = pq.read_table(f"{source}/brand_docs.parquet").to_pylist()
    assert _norm(got) == _norm(R.upsert_brands(docs, _lines(source)))


def test_upsert_items_match_rules(spark, source):
    x = Exports(spark, source)
    items = MG.upsert_receipts(x.receipts, x.lines)["receipt_items"]
    got = items.select("receipt_id", "barcode", "description", "final_price", "quantity_purchased").collect()
    docs = pq.read_table(f"{source}/receipt_docs.parquet").to_pylist()
    want = R.upsert_items(docs, _lines(source))
    key = lambda r: tuple((v is None, str(v)) for v in r)
    assert sorted((tuple(norm(v) for v in r) for r in got), key=key) == [tuple(norm(v) for v in r) for r in want]
    ids = [r[0] for r in items.select("receipt_item_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1)) or len(set(ids)) == len(ids)


def test_receipt_job_publishes_the_merge(spark, sf001):
    from tillroll import jobs

    got = jobs.upsert_receipts_from_delivery(spark, sf001).collect()
    x = Exports(spark, sf001)
    assert _norm(got) == _norm(MG.upsert_receipts(x.receipts, x.lines)["receipts"].collect())


def test_items_with_some_columns_keep_only_those(spark):
    merged = spark.createDataFrame(
        [("a", None, None, 0), ("b", "f", 1, 1)], "receipt_id string, file_name string, line_no long, _src int")
    items = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "receipt_item_id long, receipt_id string, barcode string")
    delivered = merged.filter("_src = 1").selectExpr(
        "receipt_id", "file_name", "line_no", """parse_json('{"rewardsReceiptItemList": [{"barcode": "z"}]}') AS doc""")
    after = MG.items_after(merged.drop("_src"), merged, items, delivered)
    assert after.columns == items.columns and sorted(map(tuple, after.collect())) == [(1, "a", "x"), (3, "b", "z")]


def test_items_without_some_receipts_keep_their_numbers(spark, odd):
    docs = Exports(spark, odd).receipts
    every = build_receipt_items(docs).collect()
    gone = {r.receipt_id for r in every[::3]} - {None}
    ids = spark.createDataFrame([(i,) for i in [*gone, None]], "receipt_id string")
    left = build_receipt_items(docs, without=ids).collect()
    numbered = lambda rows: {r.receipt_item_id: tuple(norm(v) for v in r) for r in rows}
    assert gone and left and numbered(left) == numbered(r for r in every if r.receipt_id not in gone)


def test_a_delivery_is_parsed_and_merged_once(spark, sf0001):
    """Neither table reads the delivery or the receipt documents again to be written."""
    x = Exports(spark, sf0001)
    narrow = ["receipt_id", "scanned_date", "modify_date"]
    items = spark.createDataFrame([(1, "none", "x")], "receipt_item_id long, receipt_id string, barcode string")
    merged = MG.apply_receipts(build_receipts(x.receipts).select(narrow), items, x.lines)
    assert not merged["receipts"].inputFiles() and not merged["receipt_items"].inputFiles()
    assert merged["receipts"].columns == [*narrow, *MG.ORIGIN]
    whole = MG.upsert_receipts(x.receipts, x.lines)["receipts"].select(narrow)
    assert _norm(merged["receipts"].select(narrow).collect()) == _norm(whole.collect())
