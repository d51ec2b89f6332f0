"""Every batch job equals its DuckDB statement on the sample tables and on the odd tables."""

import pytest

from earshot.operators.oracle_sql import BY_QUERY
from earshot.plans import batch
from tests.compare import assert_same


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_statement_sf001(spark, sf001, name):
    assert_same(getattr(batch, name)(spark, sf001), sf001, BY_QUERY[name], name)


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_job_matches_statement_odd(spark, odd, name):
    assert_same(getattr(batch, name)(spark, odd), odd, BY_QUERY[name], name)
