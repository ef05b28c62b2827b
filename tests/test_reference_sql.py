"""Every job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from starmart.plans import jobs
from starmart.plans.reference_sql import REFERENCE_SQL

NAMES = sorted(REFERENCE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, mid_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, mid_dir)
    assert_same_rows(df, REFERENCE_SQL[name], mid_dir)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, f"{name}_job")(spark, odd_dir)
    assert_same_rows(df, REFERENCE_SQL[name], odd_dir)
