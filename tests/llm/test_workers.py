"""Spark's Python workers need no installed copy of this package."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from tillroll.llm import bpe, decontaminate, licenses

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
item = "the quick brown fox jumps over the lazy dog near the old river bank today"
docs = spark.createDataFrame(
    [(1, item), (2, "Licensed under the Apache License, Version 2.0"), (3, "plain words")], "doc_id long, text string")
tests = spark.createDataFrame([(7, item)], "item_id long, text string")
print("KEPT", sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, tests).collect()))
print("LICENSED", sorted(r.doc_id for r in licenses.license_statements(docs).collect()))
print("ENCODED", bpe.token_digests(docs, bpe.vocabulary_path()).count())
"""


def test_operators_run_where_workers_cannot_import_the_package(tmp_path):
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    root = str(Path(__file__).resolve().parents[2])
    run = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert run.stdout.split("\n")[:3] == ["KEPT [2, 3]", "LICENSED [2]", "ENCODED 3"], run.stderr[-2000:]
