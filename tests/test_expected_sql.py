"""Every query with expected-result SQL returns exactly what the SQL returns, on the
scaled tables and on the small odd tables (nulls, repeats, dirty values)."""

from __future__ import annotations

import pytest

from skywave import jobs
from skywave.expected_sql import expected_sql
from tests.compare import assert_same
from tests.conftest import data_dir

SQL = expected_sql()


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_expected_sql(spark, name, folder):
    path = data_dir(folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, path, SQL[name])
