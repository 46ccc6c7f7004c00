"""Every job that has a DuckDB reference query returns the same rows as it."""

from __future__ import annotations

import pytest

from pitwall import jobs
from pitwall.plans.reference_sql import reference_names, reference_sql
from tests.compare import canonical_rows, duckdb_rows


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    got = df.collect()
    names, expected = duckdb_rows(sf001, reference_sql(name))
    assert df.columns == names
    assert len(got) == len(expected)
    assert canonical_rows(got) == canonical_rows(expected)


@pytest.mark.parametrize("name", reference_names())
def test_matches_reference_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    _, expected = duckdb_rows(odd, reference_sql(name))
    assert canonical_rows(df.collect()) == canonical_rows(expected)
