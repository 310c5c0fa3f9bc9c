"""Every query with reference SQL returns the same rows as that SQL in DuckDB.

The comparison runs on the small copy of the tables with nulls, repeated rows
and repeated keys, and on the smallest scale factor.
"""

from __future__ import annotations

import pytest

from tests.frames import differences, duckdb_over
from welltide.plans import jobs, runs
from welltide.plans.reference_sql import REFERENCE_SQL


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, folder, name):
    job = getattr(jobs, f"{name}_job", None) or getattr(runs, f"{name}_job")
    got = job(spark, folder).toPandas()
    want = duckdb_over(folder).execute(REFERENCE_SQL[name]).df()
    report = differences(got, want)
    assert not report, f"{name} on {folder}:\n{report}"
