"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from surveylake.plans import building_blocks, jobs
from surveylake.plans.reference_sql import ORACLES
from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    root = f"{data_root}/{request.param}"
    return root, duckdb_connection(root)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_reference_sql(spark, source, name):
    root, con = source
    job = getattr(building_blocks, f"{name}_job", None) or getattr(jobs, name)
    df = job(spark, root)
    got = spark_rows(df)
    columns, expected = duckdb_rows(con, ORACLES[name])
    assert list(df.columns) == columns
    assert got == expected, diff(got, expected)
