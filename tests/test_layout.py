"""Results do not depend on how the export tables are split into files: the same tables
rewritten as folders of shuffled part files give the same answers (streams then see the
delivery's lines spread over several micro-batches in mixed order)."""

from __future__ import annotations

import tempfile

import pytest

from tests.compare import key, norm
from tillroll import jobs

QUERIES = [
    "build_receipt_items",
    "top_brands_month_over_month",
    "upsert_receipts_from_delivery",
    "barcode_brand_components",
    "stream_late_receipts",
    "stream_monthly_brand_counts",
    "stream_receipt_status_counts",
    "stream_delivery_ingest",
]


@pytest.fixture(scope="module")
def split_copy(spark, sf001):
    folder = tempfile.mkdtemp(prefix="split-")
    for t in ("user_docs", "brand_docs", "receipt_docs", "export_lines"):
        spark.read.parquet(f"{sf001}/{t}.parquet").repartition(3).write.parquet(f"{folder}/{t}.parquet")
    return folder


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=key)


@pytest.mark.parametrize("name", QUERIES)
def test_same_answer_for_split_tables(spark, sf001, split_copy, name):
    job = getattr(jobs, name)
    assert _rows(job(spark, split_copy)) == _rows(job(spark, sf001))
