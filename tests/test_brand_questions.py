"""The brand questions against brute-force Python, and worked out by hand on a few receipts."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import brand_rules as R
from tests.compare import norm
from tillroll import jobs
from tillroll.operators.ranking import rank_all_desc
from tillroll.plans import brands as B
from tillroll.plans import scorecards as SC
from tillroll.sources.docs import Exports

QUESTIONS = {
    "monthly_brand_ranking": lambda u, r, b: R.ranking(r, b),
    "monthly_brand_ranking_history": lambda u, r, b: R.history(r, b),
    "top_brands_month_over_month": lambda u, r, b: R.top_brands(r, b),
    "brand_rank_movement": lambda u, r, b: R.movement(r, b),
    "top_brand_by_spend": lambda u, r, b: R.top_group(u, r, b, spend=True),
    "top_brand_by_transactions": lambda u, r, b: R.top_group(u, r, b, spend=False),
    "brand_monthly_scorecard": lambda u, r, b: R.monthly_scorecard(r, b),
    "new_user_brand_scorecard": R.new_user_scorecard,
    "brand_pairs_bought_together": lambda u, r, b: R.pairs(r, b),
    "receipt_item_brand_share": lambda u, r, b: R.share(r, b),
}


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("source", ["sf0001", "odd"])
@pytest.mark.parametrize("name", QUESTIONS)
def test_equals_brute_force(spark, request, source, name):
    folder = request.getfixturevalue(source)
    docs = [pq.read_table(f"{folder}/{t}_docs.parquet").to_pylist() for t in ("user", "receipt", "brand")]
    want = QUESTIONS[name](*docs)
    assert _sorted(getattr(jobs, name)(spark, folder).collect()) == _sorted(want)


def _ms(text):
    return {"$date": int(dt.datetime.fromisoformat(text + "+00:00").timestamp() * 1000) + 999}


def _documents(spark, folder, receipts, brands=(), users=()):
    """Documents with only the fields a question reads; all others are NULL."""
    x = Exports(spark, folder)
    item_type = x.receipts.schema["rewardsReceiptItemList"].dataType.elementType
    item = lambda code, text, price=None: {
        **dict.fromkeys(item_type.names), "barcode": code, "description": text, "finalPrice": price}
    blank = lambda df: dict.fromkeys(df.columns)
    r = [{**blank(x.receipts), "export_seq": n, "_id": {"$oid": f"r{n}"}, "userId": "u", "dateScanned": _ms(at),
          "totalSpent": spent, "rewardsReceiptItemList": [item(*i) for i in items]}
         for n, (at, spent, items) in enumerate(receipts)]
    b = [{**blank(x.brands), "export_seq": n, "barcode": code, "name": name} for n, (code, name) in enumerate(brands)]
    u = [{**blank(x.users), "export_seq": n, "_id": {"$oid": i}, "createdDate": _ms(at)} for n, (i, at) in enumerate(users)]
    return [spark.createDataFrame(rows, df.schema) for rows, df in ((u, x.users), (r, x.receipts), (b, x.brands))]


def test_top_brands_by_hand(spark, sf0001):
    line = lambda *words: [(None, w) for w in words]
    receipts = [
        ("2023-03-31T23:59:59", None, line("LATE brand")),  # the latest month is not complete
        ("2023-01-01T00:00:00", None, line("acme x", "acme y", "zest", "Capri", "ITEM NOT FOUND")),
        ("2023-02-28T23:59:59", None, line("ACME a", "acme a", "acme b", "acme c", "new", "new", "new")),
        ("2023-02-01T00:00:00", None, [*line("zest", "capri", "DELETED ITEM", "deleted"), ("1", "x"), ("1", "y")]),
        ("2022-12-31T23:59:59", None, line("new")),  # three months back
        ("2023-02-02T00:00:00", None, []),
    ]
    _, r, b = _documents(spark, sf0001, receipts, [("1", "Capri Sun")])
    # February: acme 4, new 3, capri sun 2, zest 1, capri 1. January: acme 2, zest 1, capri 1.
    got = [tuple(row) for row in B.top_brands_month_over_month(r, b).collect()]
    assert got[:2] == [("acme", 1, 4, 1, 2), ("capri sun", 3, 2, 2, 1)]
    assert sorted(got[2:]) == [("capri sun", 4, 1, 2, 1), ("zest", 4, 1, 2, 1)]


def test_top_brands_of_new_users_by_hand(spark, sf0001):
    receipts = [
        ("2023-08-31T12:00:00", "10", [("7", "Soda can", "4"), ("7", "Soda can", "6")]),
        ("2023-08-01T12:00:00", "3", [(None, "ITEM NOT FOUND")] * 3),
        ("2023-08-01T12:00:00", None, [("8", "Soda cup")] * 2),
    ]
    u, r, b = _documents(spark, sf0001, receipts, [("8", "Fizz")], [("u", "2023-02-28T12:00:00")])
    # The receipt's total counts once for each of its lines; lines without a brand take part.
    assert [tuple(x) for x in B.top_brand_by_spend(u, r, b).collect()] == [("soda", 20.0)]
    assert [tuple(x) for x in B.top_brand_by_transactions(u, r, b).collect()] == [("item", 3)]
    got = {x.brand_name: tuple(x)[1:] for x in SC.new_user_brand_scorecard(u, r, b).collect()}
    assert got == {"soda": (1, 1, 10.0, 1, 1), "fizz": (1, 1, 0.0, 2, 1)}
    late, r, b = _documents(spark, sf0001, receipts, (), [("u", "2023-02-28T11:59:58")])
    assert B.top_brand_by_spend(late, r, b).collect() == []


def test_receipts_of_one_new_user_are_spread_over_tasks(spark, sf0001):
    receipts = [("2023-08-01T12:00:00", "1", [(None, "Soda can")])] * 400
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        u, r, _ = _documents(spark, sf0001, receipts, (), [("u", "2023-07-01T12:00:00"), ("v", "2023-07-01T12:00:00")])
        lines = B.cohort_lines(u, r).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(n for _, n in lines) == 400
    assert max(n for _, n in lines) < 200


def test_ranks_over_ranges_equal_counting(spark):
    values = [i * i % 97 for i in range(500)]
    got = rank_all_desc(spark.createDataFrame([(v,) for v in values], "v long"), "v", "rk", 7).collect()
    assert sorted(tuple(r) for r in got) == sorted((v, 1 + sum(o > v for o in values)) for v in values)
