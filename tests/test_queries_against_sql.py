"""Check that every named query with a SQL equivalent returns the same rows as that SQL."""

import pytest

from ictalwatch.plans import sql
from ictalwatch.plans.registry import QUERIES
from tests.support import assert_rows_equal, run_named_query


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_rows_equal(QUERIES[name](spark, data_dir), run_named_query(data_dir, name))
