"""Compare a Spark result with the rows a DuckDB query gives, as multisets."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb

import tillroll.plans

SQL_DIR = Path(tillroll.plans.__file__).parent
TABLES = ("user_docs", "brand_docs", "receipt_docs", "export_lines")


def duckdb_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')"
        )
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(spark_rows) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in spark_rows), key=key)


def diff(spark_df, source_dir: str, name: str, limit: int = 5) -> str | None:
    """None when equal; else a short description of the first differences."""
    got = rows(spark_df.collect())
    con = duck(source_dir)
    res = con.execute(duckdb_sql(name))
    cols = [d[0] for d in res.description]
    want = rows(res.fetchall())
    if list(spark_df.columns) != cols:
        return f"columns differ: {spark_df.columns} vs {cols}"
    if got == want:
        return None
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return f"{len(got)} vs {len(want)} rows; extra {extra}; missing {missing}"
