"""Test physical plans and code paths that normally run only on large datasets."""

from dataclasses import replace

import pytest

from larder.analytics.customers import compute_repurchase_intervals
from larder.definitions import sql
from larder.entities import LINES
from larder.plans.history import build_cleaned_view, build_silver_view
from larder.registry import QUERIES
from larder.sources.dataset import Dataset
from tests.support import Outcome, get_physical_plan


@pytest.fixture
def data(spark, folders):
    return Dataset(spark, folders["awkward"])


def test_repurchase_intervals_span_block_boundaries(data, as_if_large):
    intervals = compute_repurchase_intervals(build_silver_view(data), block_orders=3)
    Outcome(intervals.toArrow(), data.path).assert_equals(
        sql("product_repurchase_interval")
    )


def test_deduplication_partially_aggregates_before_single_shuffle(data):
    plan = get_physical_plan(build_cleaned_view(data, LINES))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_min")
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id)]" in plan


def test_small_lookup_tables_are_broadcast(data):
    plan = get_physical_plan(build_silver_view(data).fact())
    assert plan.count("BroadcastHashJoin") == 4
    assert not any(
        node in plan for node in ("SortMergeJoin", "NestedLoop", "Cartesian", "Python")
    )


def test_large_orders_table_is_not_broadcast(spark, data):
    silver = replace(
        build_silver_view(data), orders=spark.range(10**10).toDF("order_id")
    )
    assert "_salt" in get_physical_plan(silver.fact("order_id"))


def test_report_prunes_unused_line_columns(spark, data):
    plan = get_physical_plan(QUERIES["basket_size_distribution"](spark, data.path))
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint>" in plan
