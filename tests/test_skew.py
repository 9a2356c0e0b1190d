"""Compare skew-resistant operators with brute-force results on inputs with a hot key."""

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from larder.operators import joins, narrowing
from larder.operators.graph import to_directed_edges, connected_components, page_rank
from larder.operators.itemsets import find_frequent_itemsets
from larder.operators.joins import fits_broadcast, join_lookup
from larder.operators.ordered import add_window_columns, top_n_per_group
from tests.support import sort_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Build a DataFrame where half the rows have key 0 and a tenth have a null key."""
    key = F.expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id % 700 END")
    return spark.range(6000, numPartitions=3).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_rows(
        join_lookup(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = join_lookup(skewed, spark.range(700).toDF("key"), ["key"], "left")
    assert "Broadcast" not in get_physical_plan(joined_df)
    partition_sizes = Counter(
        pid for (pid,) in joined_df.select(F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 6000 * 0.35


def test_lookup_is_broadcast_only_within_threshold(spark, skewed):
    small_df = spark.range(700).toDF("key")
    large_df = spark.range(10**9).toDF("key")
    assert fits_broadcast(small_df) and not fits_broadcast(large_df)
    assert "hashpartitioning" not in get_physical_plan(
        join_lookup(skewed, small_df, ["key"])
    )
    assert "_salt" in get_physical_plan(join_lookup(skewed, large_df, ["key"]))


def test_salts_every_hot_key_and_samples_table_once(spark, configure, monkeypatch):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 2000,
        }
    )
    df = spark.range(2_400_000).selectExpr("id % 1200 AS key")
    sample_calls = []
    sample = type(df).sample
    monkeypatch.setattr(
        type(df), "sample", lambda *a, **k: sample_calls.append(a) or sample(*a, **k)
    )
    salt_counts = [joins._salts_per_key(df, ["key"]) for _ in range(2)]
    assert len(sample_calls) == 1
    assert spark.range(1200).toDF("key").filter(salt_counts[0] > 1).count() == 1200


def test_key_prefilter_has_no_false_negatives_at_high_load_factor(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(narrowing, "KEYS_PER_WORD", 6)
    stored_df = spark.range(-50_000, 50_000)
    incoming_df = spark.range(-750, 750)
    filtered_df = narrowing.prefilter_by_key(stored_df, incoming_df, "id")
    assert "SortMergeJoin" not in get_physical_plan(filtered_df)
    assert incoming_df.subtract(filtered_df).isEmpty()
    assert 1500 < filtered_df.count() < 1500 + 5000


def test_add_window_columns_splits_hot_group_across_partitions(skewed, as_if_large):
    df = add_window_columns(
        skewed.dropna(), ["key"], ["id"], running={"position": F.lit(1)}
    )
    partition_sizes = Counter(
        row[-1] for row in df.select("*", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < partition_sizes.total() * 0.3


@pytest.mark.parametrize("keys", [["key"], []])
def test_add_window_columns_matches_native_window_functions(skewed, as_if_large, keys):
    df = skewed.dropna().withColumn("step", F.col("id") % 3)
    value, order_by = F.col("id") % 7, ["step", "id"]
    window = Window.partitionBy(*keys)
    expected = df.select(
        "*",
        F.sum(value).over(window.orderBy(*order_by)),
        F.sum(value).over(window),
        F.lag("id").over(window.orderBy(*order_by)),
    )
    actual = add_window_columns(
        df,
        keys,
        order_by,
        running={"r": value},
        overall={"o": value},
        previous={"p": F.col("id")},
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, ["key"], ["id"], 3, "rank"))
    assert plan.index("Exchange") < plan.index(", 3, Partial")


def test_frequent_itemsets_match_brute_force_subset_counts(table):
    rng = random.Random(6)
    groups = [{0, *rng.sample(range(-2, 9), rng.randint(0, 8))} for _ in range(60)]
    groups += [{3, 4}] * 30
    subset_counts = Counter(
        subset
        for items in groups
        for size in range(1, len(items) + 1)
        for subset in itertools.combinations(sorted(items), size)
    )
    members = [(group, item) for group, items in enumerate(groups) for item in items]
    actual = find_frequent_itemsets(
        table(members, "group bigint, item bigint"), min_groups=6
    )
    assert collect_sorted_rows(actual) == sort_rows(
        (list(s), n) for s, n in subset_counts.items() if n >= 6
    )


def test_connected_components_handles_long_chains_and_hubs(table):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = list(itertools.pairwise(chain)) + [
        (900, spoke) for spoke in range(500, 700)
    ]
    edges += [(-1, -2), (-2, -1), (-3, -2), (-3, -1), (7000, 7000)]
    expected = [(node, 0) for node in range(1, 200)] + [(-1, -3), (-2, -3)]
    expected += [(node, 500) for node in (*range(501, 700), 900)]
    actual = connected_components(table(edges, "a bigint, b bigint"), "a", "b")
    assert collect_sorted_rows(actual) == sort_rows(expected)


def test_page_rank_matches_power_iteration(table, as_if_large):
    edges = [(0, spoke, spoke % 4 + 1) for spoke in range(1, 30)] + [
        (1, 2, 9),
        (40, 41, 1),
    ]
    weights = defaultdict(dict)
    for src, dst, weight in edges:
        weights[src][dst] = weights[dst][src] = weight
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(7):
        contribs = {
            node: scores[node] / sum(weights[node].values()) for node in weights
        }
        scores = {
            node: 0.15 / len(weights)
            + 0.85 * sum(contribs[n] * w for n, w in weights[node].items())
            for node in weights
        }

    directed_edges = to_directed_edges(
        table(edges, "a bigint, b bigint, weight bigint"), "a", "b"
    )
    actual = page_rank(directed_edges, iterations=7).collect()
    assert {row.node: row.score for row in actual} == pytest.approx(scores)
    assert all(row.neighbours == len(weights[row.node]) for row in actual)
