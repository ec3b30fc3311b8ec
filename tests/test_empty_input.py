"""Test that every query handles empty input tables."""

import pytest

from ictalwatch.plans.registry import QUERIES
from tests.support import write_tables

# These reports return one row per candidate value, regardless of the input.
ROW_COUNTS = {"threshold_sweep": 21, "watermark_sweep": 8}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == ROW_COUNTS.get(name, 0)
