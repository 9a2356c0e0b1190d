"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from larder.llm import components
from larder.llm.minhash import build_shingle_sets, compute_signatures
from larder.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from larder.llm.prefix_filter import find_cross_group_candidates
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def are_similar(left, right):
    return bool(left) and 100 * len(left & right) >= 75 * len(left | right)


def brute_force_duplicate_groups(texts):
    word_lists = [text.lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in word_lists
    ]
    groups = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if groups[left] != groups[right] and are_similar(
            shingle_sets[left], shingle_sets[right]
        ):
            low, high = sorted((groups[left], groups[right]))
            groups = [low if group == high else group for group in groups]
    return [
        (i, len(shingle_sets[i]), group, i == group) for i, group in enumerate(groups)
    ]


def make_near_threshold_corpus():
    """Build edited copies, shared-prefix texts and sliding windows on both sides of the threshold."""
    rng, texts = random.Random(7), []
    base_words = generate_text(90, 1).split()
    for copy_id in range(120):
        edit_indices = rng.sample(range(90), rng.randint(0, 4))
        texts.append(
            " ".join(
                f"e{copy_id}" if i in edit_indices else w
                for i, w in enumerate(base_words)
            )
        )
    texts += [
        f"{generate_text(60, 2)} {generate_text(rng.randint(1, 30), 100 + n)}"
        for n in range(120)
    ]
    chain_words = generate_text(400, 3).split()
    texts += [
        " ".join(chain_words[start : start + 60])
        for start in (*range(0, 200, 8), 201, 210)
    ]
    for seed in range(300, 330):
        texts += [
            generate_text(44, seed),
            generate_text(34, seed),
            generate_text(26, seed),
        ]
    rng.shuffle(texts)
    return [*texts, "", "a b", "A\tb", "a b c"]


def test_minhash_signatures_estimate_jaccard_similarity():
    left, right = compute_signatures(
        build_shingle_sets([generate_text(4004, 1), generate_text(3004, 1)], 5), 2000
    )
    assert (left == right).mean() == pytest.approx(0.75, abs=0.03)


@pytest.mark.parametrize("large", [False, True])
def test_groups_match_brute_force(docs, configure, request, large):
    if large:
        request.getfixturevalue("as_if_large")
        configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    texts = make_near_threshold_corpus()
    assert collect_sorted_rows(
        group_near_duplicates(docs(texts))
    ) == brute_force_duplicate_groups(texts)


def test_prefix_filter_prunes_most_pairs_without_false_negatives(table):
    rng = random.Random(2)
    shingle_sets = [
        {*rng.sample(range(14), 11), *rng.sample(range(999), n % 4)} for n in range(90)
    ]
    rows = [
        (node, node % 7, len(shingles), sorted(shingles))
        for node, shingles in enumerate(shingle_sets)
    ]
    schema = "node bigint, group bigint, size bigint, shingles array<bigint>"
    candidates = set(
        collect_sorted_rows(find_cross_group_candidates(table(rows, schema), 75))
    )
    cross_group_pairs = {
        (high, low) for low, high in combinations(range(90), 2) if (high - low) % 7
    }
    similar_pairs = {
        pair
        for pair in cross_group_pairs
        if are_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
    }
    assert (
        set() < similar_pairs <= candidates <= cross_group_pairs
        and len(candidates) < len(cross_group_pairs) / 2
    )


def test_chain_split_across_partitions_forms_one_component(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    groups = components.ConnectedComponents()
    groups.link(spark.range(19).selectExpr("id + 1 AS node", "id AS other"))
    labeled_df = groups.name(spark.range(21).toDF("node"))
    assert collect_sorted_rows(labeled_df) == [
        *((node, 0) for node in range(20)),
        (20, 20),
    ]


def test_small_edge_set_is_contracted_across_all_partitions(
    spark, monkeypatch, as_if_large
):
    original_connected_components = components.connected_components
    partition_counts = []

    def record_partition_count(contracted_df, *endpoint_columns):
        partition_counts.append(
            contracted_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_connected_components(contracted_df, *endpoint_columns)

    monkeypatch.setattr(components, "connected_components", record_partition_count)
    groups = components.ConnectedComponents()
    groups.link(spark.range(0, 19, 1, 1).selectExpr("id + 1 AS node", "id AS other"))
    assert partition_counts == [5]
    assert collect_sorted_rows(groups.name(spark.range(20).toDF("node"))) == [
        (node, 0) for node in range(20)
    ]


def test_keeps_one_row_per_group_regardless_of_ids_and_columns(docs):
    long_text = generate_text(200_000, 1)
    short_text = generate_text(50, 2)
    expected_rows = [
        (1, f"{long_text} end"),
        (3, short_text),
        (None, "alone"),
        (3, "same id"),
        (7, None),
        (7, None),
    ]
    expected_rows += [(8, ""), (9, "")]
    duplicates = [
        (2, long_text),
        (3, short_text),
        (None, short_text.upper()),
        (None, "alone"),
        *[(4, short_text)] * 500,
    ]
    corpus = with_clashing_columns(docs(expected_rows + duplicates), "keeper")
    deduped_df = drop_near_duplicates(corpus)
    assert deduped_df.columns == corpus.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        expected_rows
    )
    assert_clashing_columns_survive(deduped_df, "keeper")
