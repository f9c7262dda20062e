"""Each named query equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from ledgerflow.plans import catalog, generation, merchants, queries, review, training
from ledgerflow.plans.reference_sql import by_query
from ledgerflow.streaming import queries as stream_queries
from tests.compare import duck, duck_rows, spark_rows

SQL = by_query()
# The resume query stages a stopped run first; it is exercised with the stored-layer tests.
FUNCTIONS = {
    name: next((getattr(m, name) for m in (queries, review, merchants, training, catalog, generation, stream_queries) if hasattr(m, name)), None)
    for name in SQL
}
NAMES = sorted(n for n, f in FUNCTIONS.items() if f is not None)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, con, name):
    cols, got = spark_rows(FUNCTIONS[name](spark, sf001))
    want = duck_rows(con, SQL[name], cols)
    assert len(got) == len(want)
    assert got == want
