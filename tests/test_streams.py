"""Delivery streams: same answers as the batch merges and brute force, whether the
lines arrive in one run or across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import delivery_rules as R
from tests.compare import norm
from tillroll import jobs
from tillroll.plans import merge as MG
from tillroll.sources import delivery as D
from tillroll.sources.docs import Exports
from tillroll.streaming import deliveries as ST


def _rows(source_dir):
    t = pq.read_table(f"{source_dir}/export_lines.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["collection"], r["line"]) for r in t]


def _catalogue(source_dir):
    out = {}
    for d in sorted(pq.read_table(f"{source_dir}/brand_docs.parquet").to_pylist(), key=lambda d: d["export_seq"]):
        out.setdefault(d["barcode"], d["name"])
    return out


def _brand_counts(source_dir):
    cat = _catalogue(source_dir)
    seen, counts = set(), Counter()
    for f, n, o in R.ok_objects(_rows(source_dir), "receipts"):
        rid = o["_id"]["$oid"]
        if rid in seen:
            continue
        seen.add(rid)
        ts = R._ts(o["dateScanned"]["$date"])
        month = dt.datetime(ts.year, ts.month, 1)
        for it in o.get("rewardsReceiptItemList") or []:
            name = cat.get(it.get("barcode")) if it.get("barcode") is not None else None
            desc = it.get("description")
            word = desc.split(" ")[0] if isinstance(desc, str) else None
            b = name if name is not None else word
            counts[(month, b.lower() if b is not None else None)] += 1
    return counts


def _late(source_dir):
    out, high = [], None
    for f, n, o in R.ok_objects(_rows(source_dir), "receipts"):
        ts = R._ts(o["dateScanned"]["$date"])
        if high is not None and (high - ts).total_seconds() > 7 * 86400:
            out.append((f, n, o["_id"]["$oid"], ts, high, int((high - ts).total_seconds())))
        high = ts if high is None else max(high, ts)
    return sorted(out)


def test_ingest_matches_batch_merges(spark, sf001):
    got = {r.collection: (r.model_rows, r.quarantined_lines) for r in jobs.stream_delivery_ingest(spark, sf001).collect()}
    x = Exports(spark, sf001)
    q = Counter(r.collection for r in D.classify_delivery_lines(x.lines).filter("status != 'ok'").collect())
    want = {
        "users": (MG.upsert_users(x.users, x.lines).count(), q["users"]),
        "brands": (MG.upsert_brands(x.brands, x.lines).count(), q["brands"]),
        "receipts": (MG.upsert_receipts(x.receipts, x.lines)["receipts"].count(), q["receipts"]),
    }
    assert got == want


def test_status_counts_match_batch_merge(spark, sf001):
    got = sorted(tuple(r) for r in jobs.stream_receipt_status_counts(spark, sf001).collect())
    x = Exports(spark, sf001)
    want = sorted(tuple(r) for r in MG.upsert_receipts(x.receipts, x.lines)["receipts"].groupBy("rewards_receipt_status").count().collect())
    assert got == want


def test_brand_counts_match_rules(spark, sf001):
    got = {(norm(r[0]), r[1]): r[2] for r in jobs.stream_monthly_brand_counts(spark, sf001).collect()}
    assert got == dict(_brand_counts(sf001))


def test_late_receipts_match_rules(spark, sf001):
    got = sorted(tuple(norm(v) for v in r) for r in jobs.stream_late_receipts(spark, sf001).collect())
    assert got == _late(sf001)


def _land(folder, rows, files, start):
    """Write delivered files into a landing folder, one Parquet file each, in order."""
    schema = pa.schema([("file_name", pa.string()), ("line_no", pa.int64()), ("collection", pa.string()), ("line", pa.string())])
    for i, name in enumerate(files):
        part = [r for r in rows if r[0] == name]
        path = os.path.join(folder, f"{start + i:04d}-{name}.parquet")
        pq.write_table(pa.table(list(zip(*part)), schema=schema), path)
        os.utime(path, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


def test_quarantine_counts_match_rules(spark, sf0001):
    rows = [tuple(r) for r in Exports(spark, sf0001).lines.select("file_name", "line_no", "collection", "line").collect()]
    want = R.Counter((c, f, status) for f, _, c, status, _ in R.classify_all(rows) if status != "ok")
    for _ in range(2):
        got = {tuple(r)[:3]: r.line_count for r in jobs.stream_quarantine_by_reason(spark, sf0001).collect()}
        assert got == dict(want) and got


def test_late_lines_do_not_depend_on_how_a_file_is_cut(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("b", n, f"r{n}", day + dt.timedelta(days=(n * 37) % 60)) for n in range(40)] + [("a", 7, "first", day)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, receipt_id string, scanned_date timestamp")
    want, high = set(), None
    for _, _, receipt, scanned in sorted(rows):
        if high and (high - scanned).days > 7:
            want.add((receipt, high))
        high = max(high or scanned, scanned)
    for step in (1, 7, 1000):
        assert {(r.receipt_id, r.high_water) for r in ST.late_lines(lines, step).collect()} == want
