"""Every job with expected-result SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from salesdeck.operators.duckdb_sql import EXPECTED_SQL
from salesdeck.plans import jobs
from tests.conftest import assert_same_rows, data_root, duckdb_views

# sf0.01 is the regular sample; "odd" has nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return data_root() / request.param


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb_views(folder)
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_job_matches_expected_sql(spark, folder, duck, name):
    result = duck.execute(EXPECTED_SQL[name])
    columns = [d[0] for d in result.description]
    rows = result.fetchall()
    df = getattr(jobs, name)(spark, str(folder))
    assert_same_rows(df, rows, columns)
