"""Core operators against brute-force Python on generated inputs, including a key that
holds a third of all rows, NULLs, ties, and several partition counts."""

from __future__ import annotations

import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import key
from tillroll.operators.dedup import keep_first
from tillroll.operators.quantiles import lower_median
from tillroll.operators.ranking import rank_desc
from tillroll.operators.sequence import exclusive_prefix_sum

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@st.composite
def keyed_rows(draw):
    n = draw(st.integers(min_value=1, max_value=60))
    keys = draw(st.lists(st.sampled_from(["a", "b", "c", None]), min_size=n, max_size=n))
    hot = n // 3
    keys = ["hot"] * hot + keys[hot:]
    seqs = draw(st.permutations(list(range(n))))
    vals = draw(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=n, max_size=n))
    return [(k, s * 7 + 3, v) for k, s, v in zip(keys, seqs, vals)]


@SETTINGS
@given(rows=keyed_rows(), parts=st.sampled_from([1, 3, 8]))
def test_keep_first_is_min_by_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k string, seq long, v int").repartition(parts)
    got = sorted((tuple(r) for r in keep_first(df, ["k"], "seq").collect()), key=key)
    best = {}
    for k, s, v in rows:
        if k not in best or s < best[k][1]:
            best[k] = (k, s, v)
    assert got == sorted(best.values(), key=key)
    again = sorted((tuple(r) for r in keep_first(keep_first(df, ["k"], "seq"), ["k"], "seq").collect()), key=key)
    assert again == got


@SETTINGS
@given(rows=keyed_rows(), parts=st.sampled_from([1, 4]), per_bucket=st.sampled_from([1, 5, 1000]))
def test_prefix_sum_matches_running_total(spark, rows, parts, per_bucket):
    data = [(s, abs(v or 0)) for _, s, v in rows]
    df = spark.createDataFrame(data, "seq long, w int").repartition(parts)
    got = {r.seq: r.before for r in exclusive_prefix_sum(df, "seq", "w", "before", per_bucket).collect()}
    total, want = 0, {}
    for s, w in sorted(data):
        want[s] = total
        total += w
    assert got == want


def test_prefix_sum_of_repeated_numbers(spark):
    """Rows that share a number follow each other, so no two rows with a weight start alike."""
    rows = [(s, w, text) for s, w in ((1, 2), (1, 2), (4, 3), (4, 1), (4, 1), (9, 5)) for text in (None, "a")]
    df = spark.createDataFrame(rows, "seq long, w int, text string").repartition(3)
    found = exclusive_prefix_sum(df, "seq", "w", "before", 2).collect()
    assert sorted(((r.seq, r.w, r.text) for r in found), key=key) == sorted(rows, key=key)
    placed, total = sorted((r.before, r.seq, r.w) for r in found), 0
    for before, _, w in placed:
        assert before == total
        total += w
    assert [s for _, s, _ in placed] == sorted(s for s, _, _ in rows)


def test_prefix_sum_reads_its_rows_twice(spark, tmp_path):
    """Once for the numbers and weights, once to add the sums; lists are long to read."""
    spark.range(100).selectExpr("id", "1 AS n").write.parquet(str(tmp_path / "rows"))
    summed = exclusive_prefix_sum(spark.read.parquet(str(tmp_path / "rows")), "id", "n", "before")
    assert summed._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1


def test_prefix_sum_sorts_no_other_columns(spark):
    """Sorting wide rows fills a task's memory; only the numbers and weights are needed."""
    df = spark.range(1000).selectExpr("id", "1 AS n", "repeat('x', 1000) || id AS wide")
    summed = exclusive_prefix_sum(df, "id", "n", "before")
    plan = spark._jvm.PythonSQLUtils.explainString(summed._jdf.queryExecution(), "formatted")
    sorted_columns = re.findall(r"\) (?:Sort|Window)\b.*\nInput \[\d+\]: \[(.*)\]", plan)
    assert sorted_columns and not any("wide" in columns for columns in sorted_columns)


@SETTINGS
@given(rows=keyed_rows())
def test_rank_matches_sql_rank(spark, rows):
    counts = defaultdict(int)
    for k, s, v in rows:
        counts[(k or "none", abs(v or 0) % 3)] += 1
    data = [(g, f"b{i}", c) for i, ((g, _), c) in enumerate(counts.items())]
    df = spark.createDataFrame(data, "g string, brand string, n long")
    got = {r.brand: r.rk for r in rank_desc(df, ["g"], "n").collect()}
    for g, brand, n in data:
        assert got[brand] == 1 + sum(1 for g2, _, n2 in data if g2 == g and n2 > n)


@SETTINGS
@given(rows=keyed_rows())
def test_lower_median(spark, rows):
    df = spark.createDataFrame(rows, "k string, seq long, v int")
    got = {r.k: r.m for r in lower_median(df, ["k"], "v", "m").collect()}
    groups = defaultdict(list)
    for k, _, v in rows:
        if v is not None:
            groups[k].append(v)
    want = {k: sorted(vs)[(len(vs) + 1) // 2 - 1] for k, vs in groups.items()}
    assert got == want


def test_running_sums_are_shared_by_many_tasks(spark):
    """No task numbers more than a small share of a large table's rows."""
    conf = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        rows = spark.range(2_000_000).selectExpr("id", "1 AS n")
        summed = exclusive_prefix_sum(rows, "id", "n", "before").selectExpr("before = id AS right", "spark_partition_id() AS task")
        found = summed.groupBy("task").agg({"*": "count", "right": "min"}).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert all(r["min(right)"] for r in found) and sum(r["count(1)"] for r in found) == 2_000_000
    assert max(r["count(1)"] for r in found) < 240_000
