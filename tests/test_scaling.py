"""Test that jobs keep task sizes bounded and avoid unnecessary shuffles on large tables."""

import random
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from larder.analytics import sales
from larder.entities import AISLES, DEPARTMENTS, LINES, ORDERS, PRODUCTS
from larder.models import recommendations
from larder.operators import joins, layout, narrowing
from larder.operators.merge import as_inserts
from larder.plans import silver
from larder.plans.cleaning import clean
from larder.plans.fact import SilverTables
from larder.quality import reconciliation
from larder.sources.scratch import materialize
from larder.sources.tables import FILE, Table
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def large(as_if_large, configure):
    """Simulate large tables with AQE disabled, so shuffles can be counted in a static plan."""
    configure({"spark.sql.adaptive.enabled": False})


def test_applying_change_set_keeps_unchanged_rows_colocated(spark, tmp_path, large):
    target = Table(spark, str(tmp_path / "table"), {"id": "bigint"})
    target.overwrite(spark.range(2000, numPartitions=1))
    deletes_df = (
        target.locate()
        .filter("id % 20 = 0")
        .withColumn("change_type", F.lit("deleted"))
    )
    target.apply(materialize(deletes_df), ["id"])
    assert {row.id for row in target.read().collect()} == {
        n for n in range(2000) if n % 20
    }
    rows_per_file = [
        count for _, count in target.locate().groupBy(FILE).count().collect()
    ]
    assert sum(rows_per_file) == 1900 and max(rows_per_file) > 1800


@pytest.fixture(scope="module")
def bronze(spark):
    """Build 600 four-line orders in two batches; all contain product 0 and user 0 places half."""

    def make_df(entity, count, *exprs, batch_expr="1"):
        raw_df = spark.range(count).selectExpr(*exprs, "DATE '2025-01-01'", batch_expr)
        df = raw_df.toDF(*entity.bronze_columns)
        return df.select(
            *(F.col(name).cast(dtype) for name, dtype in entity.bronze_columns.items())
        )

    line_exprs = ("id div 4", "if(id % 4 = 0, 0, id % 49 + 1)", "1", "id % 2")
    order_exprs = ("id", "id % 2 * (id % 60)", "'prior'", "1", "id % 7", "id % 24", "1")
    return {
        AISLES: make_df(AISLES, 5, "id", "concat('aisle ', id)"),
        DEPARTMENTS: make_df(DEPARTMENTS, 2, "id", "concat('department ', id)"),
        PRODUCTS: make_df(
            PRODUCTS, 50, "id", "concat('product ', id)", "id % 5", "id % 2"
        ),
        ORDERS: make_df(ORDERS, 600, *order_exprs, batch_expr="id div 300 + 1"),
        LINES: make_df(LINES, 2400, *line_exprs, batch_expr="id div 1200 + 1"),
    }


@pytest.fixture
def written(monkeypatch):
    """Capture each table's latest write plan, keyed by its path relative to the gold root."""
    plans, original_save = {}, Table._save

    def capture_plan_and_save(table, df):
        plans[table.path.rpartition("/gold/")[2]] = get_physical_plan(df)
        return original_save(table, df)

    monkeypatch.setattr(Table, "_save", capture_plan_and_save)
    return plans


def test_reading_change_log_shuffles_only_changed_rows(spark, house, large):
    log = house.gold_log("log", {"id": "bigint"}, ["id"])
    log.apply(as_inserts(spark.range(2000, numPartitions=1)))
    log.apply(spark.range(0, 2000, 20).withColumn("change_type", F.lit("deleted")))
    rows = log.read().withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.id for row in rows) == [n for n in range(2000) if n % 20]
    partition_ids = [row.task for row in rows]
    assert max(map(partition_ids.count, set(partition_ids))) > 1800


def test_key_prefilter_stays_selective_at_size_limit(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_WORDS", 200)
    filtered_rows = narrowing.prefilter_by_key(
        spark.range(20_000), spark.range(1500), "id"
    ).collect()
    assert {row.id for row in filtered_rows} >= set(range(1500))
    assert len(filtered_rows) < 3000


@pytest.fixture
def small_tasks(large, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 150)


def max_rows_per_task(df):
    partition_ids = [
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids)))


def test_fact_join_task_size_is_bounded(bronze, small_tasks):
    assert max_rows_per_task(SilverTables.from_bronze(bronze).fact()) < 400


def test_cleaning_large_lines_table_uses_one_shuffle_and_bounded_tasks(
    bronze, small_tasks
):
    lines = clean(LINES, bronze[LINES])
    plan = get_physical_plan(lines)
    assert plan.count("Exchange") == 1 and plan.rindex("Sort") < plan.index("Exchange")
    assert max_rows_per_task(lines) < 300


def test_hot_key_duplicates_are_partially_aggregated_before_shuffle(bronze, large):
    plan = get_physical_plan(
        clean(LINES, bronze[LINES].withColumn("order_id", F.expr("order_id % 2")))
    )
    assert plan.index("Exchange") < plan.index("partial_min")


def test_stored_ids_compress_to_less_than_half_their_raw_size(spark, tmp_path):
    target = Table(spark, str(tmp_path / "table"), {"id": "bigint"})
    ids = spark.range(100_000, numPartitions=1).selectExpr(
        "pmod(xxhash64(id), 10000000) AS id"
    )
    target.overwrite(ids)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 4 * 100_000
    )


def test_rollup_shuffles_lines_once_and_counts_distinct_users_under_skew(bronze):
    fact = materialize(SilverTables.from_bronze(bronze).fact())
    report = sales.compute_category_rollup(fact)
    shuffles = [
        node for node in get_physical_plan(report).splitlines() if "Exchange" in node
    ]
    assert sum("user_id" in node for node in shuffles) == 1
    expected = fact.rollup("department", "aisle").agg(
        F.count("*"),
        F.count_distinct("order_id"),
        F.count_distinct("user_id"),
        F.avg("reordered"),
    )
    assert collect_sorted_rows(report.drop("rollup_level")) == collect_sorted_rows(
        expected
    )


@pytest.fixture
def members(table):
    """Build (group, item) rows for 300 groups of four items and one group of nine."""
    rng = random.Random(4)
    groups = [*(rng.sample(range(90), 4) for _ in range(300)), range(9)]
    rows = [(group, item) for group, items in enumerate(groups) for item in items]
    return table(rows, "group bigint, item bigint")


def test_long_history_of_rare_products_needs_few_popular_candidates(spark):
    popularity = spark.range(1, 3000).selectExpr("id AS product_id", "id AS rank")
    purchases = popularity.filter("rank < 3 OR rank > 2000").selectExpr(
        "1L AS user_id", "product_id"
    )
    candidates = recommendations._get_popular_candidates(
        purchases, popularity, 10
    ).collect()
    assert sorted(row.product_id for row in candidates) == list(range(1, 13))


def test_range_clustering_bounds_task_size_for_highly_compressible_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(layout, "FILE_ROWS", 500)
    df = materialize(spark.range(5000))
    assert (
        max_rows_per_task(
            layout.cluster_by_range(df, ["id"], layout.estimate_file_count(df))
        )
        < 1000
    )


def test_joining_cleaned_lines_to_orders_adds_no_shuffle(bronze, large):
    view = SilverTables.from_bronze(bronze)
    assert (
        get_physical_plan(view.with_orders(view.lines, "user_id")).count("Exchange")
        == 2
    )


def test_highly_compressible_date_partition_is_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(layout, "FILE_ROWS", 500)
    df = materialize(
        spark.range(5000).select(F.lit(date(2025, 1, 1)).alias("load_date"))
    )
    repartitioned_df = layout.repartition_evenly(df, "load_date")
    assert (
        repartitioned_df.count() == 5000 and max_rows_per_task(repartitioned_df) < 600
    )


def test_reconciliation_skips_map_side_aggregation_by_key(bronze, large):
    null_key_df = (
        bronze[LINES].filter("order_id < 2").withColumn("order_id", F.lit(None))
    )
    duplicates_df = bronze[LINES].filter("order_id < 3")
    counts_df = reconciliation._count_row_outcomes(
        LINES, bronze[LINES].union(null_key_df).union(duplicates_df)
    )
    plan = get_physical_plan(counts_df)
    assert plan.rindex("HashAggregate(keys=[order_id") < plan.index(
        "hashpartitioning(order_id"
    )
    assert collect_sorted_rows(counts_df) == [(2420, 8, 12, 2400)]


def test_two_key_clustering_bounds_task_size(spark, monkeypatch):
    monkeypatch.setattr(layout, "FILE_ROWS", 500)
    df = materialize(spark.range(5000).selectExpr("id", "id % 70 AS a", "id % 71 AS b"))
    clustered_df = layout.cluster_by_two_keys(
        df, "a", "b", ["id"], layout.estimate_file_count(df, 4)
    )
    assert max_rows_per_task(clustered_df) < 1000


def get_shuffled_columns(df, partition_key):
    """Return the columns of each shuffle partitioned by ``partition_key``, last shuffle first."""

    def walk_plan(node):
        if (
            node.nodeName() == "Exchange"
            and partition_key in node.outputPartitioning().toString()
        ):
            yield list(node.schema().fieldNames())
        for index in range(node.children().size()):
            yield from walk_plan(node.children().apply(index))

    return list(walk_plan(df._jdf.queryExecution().executedPlan()))


def test_product_join_shuffles_only_three_line_columns(bronze, configure):
    nullif_exprs = {
        name: F.expr(f"nullif({name}, 3)") for name in ("user_id", "order_dow")
    }
    bronze = {**bronze, ORDERS: bronze[ORDERS].withColumns(nullif_exprs)}
    expected = collect_sorted_rows(SilverTables.from_bronze(bronze).fact())
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    fact = SilverTables.from_bronze(bronze).fact()
    assert len(get_shuffled_columns(fact, "product_id")[0]) == 3
    assert len(expected) == 2400 and collect_sorted_rows(fact) == expected


@pytest.mark.parametrize("last_batch", [2, 2**61, 2**63 - 1])
def test_deduplication_avoids_sort_aggregate_for_narrow_value_ranges(
    table, configure, last_batch
):
    rng = random.Random(4)
    dates = [date(2025, 1, 1), date(2025, 1, 2)]
    choices = (
        range(300),
        range(2),
        [None, -1, 5],
        [None, 0, 1],
        dates,
        [-1, last_batch],
    )
    raw_df = table(
        [tuple(map(rng.choice, choices)) for _ in range(3000)], LINES.bronze_columns
    )
    expected = collect_sorted_rows(clean(LINES, raw_df))
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    lines = clean(LINES, raw_df)
    assert ("SortAggregate" in get_physical_plan(lines)) == (last_batch > 2)
    assert collect_sorted_rows(lines) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_on_hot_key_sorts_by_single_column(table, large, how):
    colliding_ids = [7 ^ (salt << 44) for salt in range(1, 20)]
    ids = [*[7] * 1000, *colliding_ids * 20, None, -1, 2**63 - 1, -(2**63)]
    df = table(enumerate(ids), "line int, id bigint")
    lookup_ids = [7, *colliding_ids[::2], None, -1, -(2**63)]
    lookup_df = table([(key, str(key)) for key in lookup_ids], "id bigint, name string")
    joined_df = joins.join_lookup(df, lookup_df, ["id"], how, by_row_count=True)
    plan = get_physical_plan(joined_df)
    assert "_salt" in plan
    assert {node.count(" ASC ") for node in plan.splitlines() if "Sort [" in node} == {
        1
    }
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        df.join(lookup_df, "id", how)
    )


def test_two_key_clustering_packs_numeric_columns_before_shuffle(bronze, configure):
    fact = materialize(SilverTables.from_bronze(bronze).fact())
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    clustered_df = layout.cluster_by_two_keys(
        fact, "product_id", "user_id", ["order_id"], 9
    )
    [shuffled_columns] = get_shuffled_columns(clustered_df, "product_id")
    assert not {"order_id", "user_id", "order_dow", "reordered"} & set(shuffled_columns)
    assert clustered_df.dtypes == fact.dtypes and collect_sorted_rows(
        clustered_df
    ) == collect_sorted_rows(fact)
    assert max_rows_per_task(clustered_df) < 2 * 2400 / 9
