"""Tests that each query with an exact SQL definition returns the same result as that SQL."""

import pytest

from larder.definitions import has_sql, sql
from larder.registry import QUERIES


@pytest.mark.parametrize("query", [name for name in QUERIES if has_sql(name)])
@pytest.mark.parametrize("folder", ["small", "awkward", "empty"])
def test_query_matches_reference_sql(outcome, query, folder):
    outcome.assert_equals(sql(query))
