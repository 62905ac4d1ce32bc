"""Every job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tallyclean.plans import jobs
from tallyclean.plans.reference_sql import REFERENCE_SQL
from tests.conftest import assert_same_rows, data_dir, duck

SETS = ("sf0.01", "odd")


@pytest.mark.parametrize("table_set", SETS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, table_set):
    tables = data_dir(table_set)
    got = getattr(jobs, name)(spark, tables).collect()
    want = duck(tables).sql(REFERENCE_SQL[name]).fetchall()
    assert_same_rows(got, want)
