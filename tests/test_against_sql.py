"""Each query that has a plain-SQL statement gives the same rows as DuckDB."""

from __future__ import annotations

import pytest

from railyard import jobs
from railyard.oracle import oracle_queries
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir

QUERIES = sorted(oracle_queries())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql(spark, name, folder):
    path = data_dir(folder)
    names, expected = duckdb_rows(path, oracle_queries()[name])
    df = getattr(jobs, name)(spark, path)
    assert df.columns == names, f"{name}: columns {df.columns} vs {names}"
    assert_same_rows(df.collect(), expected, f"{name} on {folder}")
