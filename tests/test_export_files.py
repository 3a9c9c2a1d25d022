"""Export files of any framing, and what deliveries of them do to the model, against
brute-force Python."""

from __future__ import annotations

import json
import random

import pyarrow.parquet as pq
import pytest

from tests import delivery_rules as R
from tests.compare import norm
from tillroll import jobs
from tillroll.plans import deliveries as DL
from tillroll.plans.model import RECEIPT_COLUMNS
from tillroll.sources import array_files
from tillroll.sources.docs import Exports

LINES = "file_name string, line_no long, collection string, line string"


def _lines(source, table):
    rows = pq.read_table(f"{source}/{table}.parquet").to_pylist()
    return [(r["file_name"], r["line_no"], r["collection"], r["line"]) for r in rows]


def _sorted(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(params=["sf0001", "odd"])
def source(request, sf0001, odd):
    return {"sf0001": sf0001, "odd": odd}[request.param]


def made_up_files():
    """Arrays broken over lines at every kind of place, whole and damaged."""
    rng = random.Random(11)
    values = [1, -2.5, None, True, "a,]}[\\\\", 'say \\"hi\\" {', "", [], {}, [[1], {"k": "]"}], "é\\u2028"]
    files = {"empty": "[]", "spaced": " \n[\n \n]\n ", "two": "[1][2]", "object": '{"a": [1, 2]}', "open": "[1, 2",
             "hole": "[1,,2]", "comma": "[1,\n]", "tail": "[1] x", "head": "x [1]", "text": '"[1]"', "none": "",
             "bracket": "[1}", "broken string": '["a\nb"]', "zero": "[01]", "over": "[1]]\n[", "line": "[1, 2, 3]"}
    for i in range(40):
        text = json.dumps([{"_id": {"$oid": f"{i}-{k}"}, "v": rng.choice(values), "w": rng.sample(values, 3)}
                           for k in range(rng.randrange(12))], indent=rng.choice([None, 0, 1]))
        if rng.random() < 0.3:
            at = rng.randrange(len(text))
            text = text[:at] + rng.choice(',]}"[{\n') + text[at + 1 :]
        files[f"f{i}"] = text
    return [(name, n, "users", line) for name, text in files.items() for n, line in enumerate(text.split("\n"), 1)]


@pytest.mark.parametrize("lines_per_task", [1, 5, 10_000])
def test_arrays_equal_the_json_module(spark, lines_per_task):
    rows = made_up_files()
    want, rejected = R.array_files(rows)
    found, bad = array_files.scan_json_array(spark.createDataFrame(rows, LINES), lines_per_task)
    assert sorted(tuple(r) for r in found.collect()) == want
    assert sorted(r[0] for r in bad.collect()) == rejected
    assert len(want) > 100 and len(rejected) > 15


def test_records_do_not_depend_on_framing(spark, source):
    rows = _lines(source, "later_export_lines")
    got = array_files.records(spark.createDataFrame(rows, LINES), 50)
    want = [(f, i, c, *R.classify(c, t)) for f, c, i, t in R.file_records(rows)]
    assert _sorted(got.select("file_name", "line_no", "collection", "status", "record_id").collect()) == _sorted(want)


def test_load_json_exports(spark, source):
    got = jobs.load_json_exports(spark, source).collect()
    rows = R.as_lines(_lines(source, "later_export_lines"))
    assert _sorted(got) == _sorted(R.upsert_receipts([], rows))


def test_deliveries_build_on_each_other(spark, source, tmp_path):
    docs = {t: pq.read_table(f"{source}/{t}_docs.parquet").to_pylist() for t in ("user", "brand", "receipt")}
    first, later = (R.as_lines(_lines(source, t)) for t in ("export_lines", "later_export_lines"))
    # File names of the two differ, and later ones must win ties.
    later = [("~" + f, *rest) for f, *rest in later]
    model = lambda rows: (R.upsert_users(docs["user"], rows), R.upsert_brands(docs["brand"], rows), R.upsert_receipts(docs["receipt"], rows))
    steps, want = [model([]), model(first), model(first + later)], []
    for number, rows in enumerate((first, later), 1):
        for i, name in enumerate(("users", "brands", "receipts")):
            old, new = ({r[0]: r for r in steps[k][i]} for k in (number - 1, number))
            refused = sum(c == name and R.classify(c, t)[0] != "ok" for _, _, c, t in rows)
            want.append((number, name, len(new) - len(old), refused, len(new)))
    x = Exports(spark, source)
    got = DL.apply_deliveries(spark, x, str(tmp_path)).collect()
    assert _sorted((r.delivery_no, r.collection, r.inserted_rows, r.quarantined_records, r.model_rows) for r in got) == _sorted(want)

    chain = DL.ModelChain(spark, x, str(tmp_path))
    assert len(chain.store.published()) == 3
    for name in ("export_lines", "later_export_lines"):
        chain.apply(name, None)  # already applied, so the lines are not needed
    assert len(chain.store.published()) == 3
    tables = chain.tables()
    assert _sorted(tables["receipts"].select(*RECEIPT_COLUMNS).collect()) == _sorted(steps[2][2])
    updated = {(r.delivery_no, r.collection): r.updated_rows for r in got}
    assert updated[2, "users"] == updated[2, "brands"] == 0
    new = sum(r[2] for r in want if r[:2] == (2, "receipts"))
    assert updated[2, "receipts"] == tables["receipts"].filter("_src = 2").count() - new > 0
    items = tables["receipt_items"]
    assert items.select("receipt_item_id").distinct().count() == items.count()
    counts = {r.receipt_id: r["count"] for r in items.groupBy("receipt_id").count().collect()}
    rows = R.upsert_items(docs["receipt"], first + later)
    assert counts == {rid: n for rid, n in R.Counter(r[0] for r in rows).items()}


def test_version_history(spark, source):
    got = jobs.receipt_version_history(spark, source).collect()
    docs = pq.read_table(f"{source}/receipt_docs.parquet").to_pylist()
    deliveries = [R.as_lines(_lines(source, t)) for t in ("export_lines", "later_export_lines")]
    assert _sorted(got) == _sorted(R.versions(docs, deliveries))


def test_rejected_values(spark, source):
    got = jobs.rejected_field_values(spark, source).collect()
    want = [v for number, t in enumerate(("export_lines", "later_export_lines"), 1)
            for v in R.rejected_values(number, R.as_lines(_lines(source, t)))]
    assert _sorted(got) == _sorted(want) and want


def test_rejected_values_are_reported_as_written(spark, tmp_path):
    # Made-up receipts whose numbers have several spellings.
    bad = '{"_id": {"$oid": "r"}, "purchasedItemCount": 3.50, "bonusPointsEarned": 1e3, "totalSpent": 1e3, "rewardsReceiptItemList": [{"quantityPurchased": 2.0}, {"needsReview": 1.10, "finalPrice": "1,99"}]}'
    for table, line in (("export_lines", bad), ("later_export_lines", f"[{bad}]")):
        spark.createDataFrame([("r.json", 1, "receipts", line)], LINES).write.parquet(f"{tmp_path}/{table}.parquet")
    got = jobs.rejected_field_values(spark, str(tmp_path)).collect()
    want = {("bonusPointsEarned", 0, "1e3"), ("purchasedItemCount", 0, "3.50"), ("needsReview", 2, "1.10"), ("finalPrice", 2, "1,99")}
    for number in (1, 2):
        assert {(r.field, r.item_no, r.value) for r in got if r.delivery_no == number} == want
