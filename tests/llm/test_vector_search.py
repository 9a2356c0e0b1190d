"""Tests for the M-tree and sharded vector search against brute-force top-k."""

import math

import numpy as np
import pytest

from larder.llm.mtree import MTree
from larder.llm.vector_search import build_index, search_index
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_sorted_rows

INTEGER_VECTOR_SCHEMA = {"vec_id": "bigint", "embedding": "array<bigint>"}


def brute_force_top_k(vectors, query, k, exclude_id=None):
    scores = [
        (i, int(score)) for i, score in enumerate(vectors @ query) if i != exclude_id
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:k]


def make_varied_vectors(num_rows, dim, spread):
    """Generate vectors with widely varying norms; a third of the vectors are identical."""
    rng = np.random.default_rng(num_rows)
    vectors = rng.integers(-spread, spread + 1, (num_rows, dim)) * rng.integers(
        1, 5, (num_rows, 1)
    )
    vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize(("width", "spread"), [(2, 1), (3, 1000), (32, 100), (0, 1)])
@pytest.mark.parametrize("page_size", [2, 16])
def test_mtree_search_matches_brute_force(width, spread, page_size):
    vectors = make_varied_vectors(600, width, spread)
    tree = MTree.build(np.arange(600), vectors, page_size)
    assert max(len(page.targets) for page in tree.pages) <= page_size
    for query_id in range(0, 600, 23):
        assert tree.search(vectors[query_id], 5, skip=query_id) == brute_force_top_k(
            vectors, vectors[query_id], 5, query_id
        )


def test_bounds_prune_most_candidates_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.choice([-100, 100], (40, 32))
    vectors = centroids[rng.integers(0, 40, 8000)] + rng.integers(-3, 4, (8000, 32))
    tree = MTree.build(np.arange(8000), vectors, page_size=64)
    assert tree.search(vectors[0], 5) == brute_force_top_k(vectors, vectors[0], 5)
    assert tree.scored < len(vectors) / 4


def test_search_across_shards_and_blocks_returns_exact_top_k(table):
    vectors = make_varied_vectors(400, 8, 3)
    df = with_clashing_columns(
        table(enumerate(vectors.tolist()), INTEGER_VECTOR_SCHEMA), "shard", "block"
    )
    index = build_index(df, page_size=8, shard_size=50)
    result_df = search_index(
        index, df.filter("vec_id % 10 = 0"), count=5, block_size=15
    )
    assert collect_sorted_rows(result_df) == [
        (query_id, rank, *pair)
        for query_id in range(0, 400, 10)
        for rank, pair in enumerate(
            brute_force_top_k(vectors, vectors[query_id], 5, query_id), start=1
        )
    ]


def test_handles_invalid_rows_duplicates_and_mismatched_dimensions(table):
    valid_rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.5]), (2, [0.0])]
    invalid_rows = [
        (None, [9.0]),
        (3, None),
        (4, [None]),
        (5, [math.nan]),
        (6, [-math.inf]),
    ]
    df = table(
        valid_rows + invalid_rows,
        INTEGER_VECTOR_SCHEMA | {"embedding": "array<double>"},
    )
    index = build_index(df)
    assert collect_sorted_rows(search_index(index, df, count=5)) == [
        (1, 1, 2, 0.5),
        (2, 1, 1, 0.5),
    ]
    assert search_index(index, df.limit(0), count=5).isEmpty()
    assert search_index(build_index(df.limit(0)), df, count=5).isEmpty()


def test_integer_scores_are_exact_and_saturate_at_bigint_max(table):
    df = table(
        [(1, [2**31, 1]), (2, [2**31, 3]), (3, [2**62, 0])], INTEGER_VECTOR_SCHEMA
    )
    result_df = search_index(build_index(df), df.filter("vec_id = 1"), count=2)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, 2**62 + 3),
    ]
