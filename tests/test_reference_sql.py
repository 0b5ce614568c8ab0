"""Every job with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from listpulse import jobs
from listpulse.reference_sql import queries_with_reference_sql, reference_sql
from oracle_harness import compare_with_sql

QUERIES = [q for q in queries_with_reference_sql() if hasattr(jobs, q)]


@pytest.mark.parametrize("query", QUERIES)
def test_matches_reference_sql(spark, data_root, query):
    tables_dir = str(data_root / "sf0.01")
    diff = compare_with_sql(getattr(jobs, query)(spark, tables_dir), reference_sql(query), tables_dir)
    assert diff is None, diff


ODD_QUERIES = [q for q in QUERIES if not q.startswith("streaming_")]


@pytest.mark.parametrize("query", ODD_QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, data_root, query):
    """The odd copy of the tables holds NULLs, repeated rows and repeated keys."""
    tables_dir = data_root / "odd"
    if not tables_dir.exists():
        pytest.skip("no odd copy of the tables")
    diff = compare_with_sql(getattr(jobs, query)(spark, str(tables_dir)), reference_sql(query), str(tables_dir))
    assert diff is None, diff
