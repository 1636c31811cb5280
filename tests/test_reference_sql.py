"""Every job with reference SQL returns the same rows as DuckDB does on the same tables."""

from __future__ import annotations

import pytest

from tests.reference import assert_matches
from tributary.plans import jobs
from tributary.plans.sql import reference_sql

SQL = reference_sql()
# Approximate jobs are checked against their error bounds elsewhere.
APPROXIMATE = {"approx_distinct_customers_by_month"}


@pytest.mark.parametrize("name", sorted(n for n in SQL if n not in APPROXIMATE))
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_matches(df, SQL[name], sf001)
