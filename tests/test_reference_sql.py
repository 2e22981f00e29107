"""Each query with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from wardline import jobs
from tests.conftest import tables_dir
from tests.reference_sql import as_multiset, reference_sql_files, run_duckdb, spark_rows

QUERIES = sorted(name for name in reference_sql_files() if hasattr(jobs, name))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, name, folder):
    root = tables_dir(folder)
    df = getattr(jobs, name)(spark, root)
    expected = as_multiset(run_duckdb(reference_sql_files()[name].read_text(), root))
    got = as_multiset(spark_rows(df))
    assert len(got) == len(expected)
    assert got == expected
