"""Every query with a DuckDB statement of its result matches it row for row."""

from __future__ import annotations

import pytest

from regstack.plans import jobs
from tests import oracle


@pytest.mark.parametrize("name", oracle.oracle_names())
def test_matches_duckdb(spark, sf001, name):
    ok, message = oracle.compare(getattr(jobs, name)(spark, sf001), name, sf001)
    assert ok, message


@pytest.mark.parametrize("name", oracle.oracle_names())
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    ok, message = oracle.compare(getattr(jobs, name)(spark, odd), name, odd)
    assert ok, message
