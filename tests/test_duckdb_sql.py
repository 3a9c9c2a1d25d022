"""Every query with a DuckDB SQL file gives the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from tests.compare import SQL_DIR, diff
from tillroll import jobs

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert diff(df, sf001, name) is None, diff(df, sf001, name)


# The odd tables keep user records that lack required keys, so a validated load must
# refuse them rather than publish counts.
REJECTED_ON_ODD = {"load_model"}


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    if name in REJECTED_ON_ODD:
        from tillroll.plans.refresh import LoadRejected

        with pytest.raises(LoadRejected):
            getattr(jobs, name)(spark, odd)
        return
    df = getattr(jobs, name)(spark, odd)
    assert diff(df, odd, name) is None, diff(df, odd, name)
