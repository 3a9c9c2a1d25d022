"""Sketches, components and the classifier against exact or brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.operators.components import connected_components
from tillroll.plans import approximate as AP
from tillroll.plans.brands import resolve_brand
from tillroll.sources.docs import Exports


def test_distinct_users_within_bounds(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_users_by_brand_month(spark, sf001).collect()}
    x = Exports(spark, sf001)
    from tillroll.plans.model import item_lines
    from tillroll.plans.brands import with_brand
    from tillroll.functions.columns import month_start

    exact = {
        (r[0], r[1]): r[2]
        for r in with_brand(item_lines(x.receipts, ["receipt_id", "user_id", "scanned_date"], ["barcode", "description"]), x.brands)
        .groupBy(month_start("scanned_date"), "brand_name")
        .agg(F.count_distinct("user_id"))
        .collect()
    }
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - v) / v for k, v in exact.items() if v]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantile_ranks_within_bounds(spark, sf001):
    got = {r[0]: r for r in jobs.approx_spend_quantiles_by_status(spark, sf001).collect()}
    totals = defaultdict(list)
    for r in Exports(spark, sf001).receipts.select("rewardsReceiptStatus", F.col("totalSpent").try_cast("double")).collect():
        if r[1] is not None:
            totals[r[0]].append(r[1])
    assert got.keys() == totals.keys()
    for status, values in totals.items():
        values.sort()
        n = len(values)
        assert got[status].receipt_count == n
        for q, v in zip((0.5, 0.9, 0.99), got[status][2:]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            assert ranks and any(lo <= r <= hi for r in ranks), (status, q, v)


def test_heavy_hitters_exact(spark, sf001):
    got = {r[0]: r[1] for r in jobs.approx_heavy_hitter_brands(spark, sf001).collect()}
    x = Exports(spark, sf001)
    counts = {r[0]: r[1] for r in resolve_brand(x.receipts, x.brands).groupBy("brand_name").count().collect()}
    n = sum(counts.values())
    assert {b for b, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[b] >= 0.009 * n for b in got)
    assert all(abs(got[b] - counts[b]) <= 0.001 * n for b in got)


def _union_find(edges):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    return {n: find(n) for n in parent}


def test_components_match_union_find_on_made_up_graph(spark):
    # A path, a star, a cycle and an isolated pair, with repeated and reversed edges.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("z", "y"), ("z", "x"), ("z", "w"),
             ("m", "n"), ("n", "o"), ("o", "m"), ("q", "p"), ("p", "q"), ("e", "f")]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_barcode_components_match_union_find(spark, sf001):
    x = Exports(spark, sf001)
    rows = resolve_brand(x.receipts, x.brands).select("barcode", "description").collect()
    edges = []
    for b, d in rows:
        if b is None or d is None:
            continue
        w = d.split(" ")[0].lower()
        if w in ("", "item", "deleted"):
            continue
        edges.append(("b" + b, "w" + w))
    want = {(("barcode" if n[0] == "b" else "word"), n[1:]): c[1:] for n, c in _union_find(edges).items()}
    got = {(r.node_type, r.node): r.component for r in jobs.barcode_brand_components(spark, sf001).collect()}
    assert got == want


def test_classifier_holdout_accuracy(spark, sf001):
    x = Exports(spark, sf001)
    predictions, accuracy = AP.item_brand_classifier(x.receipts, x.brands)
    row = accuracy.first()
    assert row.held_out_lines > 0 and row.accuracy >= 0.8
    labels = {r[0] for r in AP.labelled_lines(x.receipts, x.brands).filter("matched").select("label").distinct().collect()}
    preds = predictions.collect()
    assert all(p.predicted_brand in labels and 0.0 <= p.confidence <= 1.0 for p in preds)
    unmatched = AP.labelled_lines(x.receipts, x.brands).filter(~F.col("matched")).count()
    assert len(preds) == unmatched
