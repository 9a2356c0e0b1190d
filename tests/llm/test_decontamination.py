"""Test suffix arrays and contamination metrics against brute-force implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.decontamination import (
    decontaminate,
    find_longest_matches,
    measure_contamination,
)
from larder.llm.suffix_array import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def generate_overlapping_word_lists(count, max_length, seed):
    """Generate word lists from a three-word vocabulary so that they overlap heavily."""
    rng = random.Random(seed)
    return [rng.choices("abc", k=rng.randint(0, max_length)) for _ in range(count)]


def common_prefix_length(first, second):
    mismatches = (
        i for i, (left, right) in enumerate(zip(first, second)) if left != right
    )
    return next(mismatches, min(len(first), len(second)))


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(database=None, deadline=None)
def test_suffixes_are_sorted(tokens):
    tokens = [*tokens, 3]
    expected = sorted(range(len(tokens)), key=lambda i: tokens[i:])
    assert sort_suffixes(np.array(tokens)).tolist() == expected


@pytest.mark.parametrize("block_bytes", [150, 2**22], ids=["in blocks", "broadcast"])
def test_contamination_metrics_match_brute_force(docs, table, block_bytes):
    texts = generate_overlapping_word_lists(60, 40, seed=1)
    items = generate_overlapping_word_lists(12, 14, seed=2)
    benchmark_df = table(enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    corpus_df = docs(map(", ".join, texts))
    rows = measure_contamination(
        corpus_df, benchmark_df, window=6, block_bytes=block_bytes
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        words = texts[row.doc_id]
        matches = [
            (str(item_id), offset, length)
            for item_id, item in enumerate(items)
            for start in range(len(item))
            for offset in range(len(words))
            if (length := common_prefix_length(item[start:], words[offset:]))
            >= min(6, len(item))
        ]
        hit_positions = sorted(
            {
                pos
                for _, offset, length in matches
                for pos in range(offset, offset + length)
            }
        )
        assert [pos for span in row.hit_spans for pos in range(*span)] == hit_positions
        assert (row.n_words, row.n_hit) == (len(words), len(hit_positions))
        assert row.item_ids == sorted({item_id for item_id, _, _ in matches})
        assert row.longest_match == max((length for _, _, length in matches), default=0)


def test_finds_earliest_longest_match_per_item_suffix(docs, table):
    texts = generate_overlapping_word_lists(40, 30, seed=3)
    items = generate_overlapping_word_lists(6, 12, seed=4)
    benchmark_df = table(enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    matches_df = find_longest_matches(
        docs(map(" ".join, texts)), benchmark_df, min_words=3, block_bytes=100
    )
    expected = []
    for item_id, item in enumerate(items):
        for start in range(len(item)):
            neg_length, doc_id, offset = min(
                (-common_prefix_length(item[start:], words[offset:]), doc_id, offset)
                for doc_id, words in enumerate(texts)
                for offset in range(len(words))
            )
            expected += [(str(item_id), start, -neg_length, doc_id, offset)] * (
                -neg_length >= 3
            )
    assert collect_sorted_rows(matches_df) == expected != []


def test_contamination_threshold_is_five_percent_at_any_offset(docs, table):
    item = generate_text(13, 1)
    texts = [
        f"{generate_text(247, 2)} {item}",
        f"{generate_text(248, 2)} {item}",
        f"{generate_text(300_000, 3)} {item}",
    ]
    metrics_df = measure_contamination(docs(texts), table([(1, item)], ITEMS_SCHEMA))
    actual = collect_sorted_rows(metrics_df.select("doc_id", "n_hit", "contaminated"))
    assert actual == [(0, 13, True), (1, 13, False), (2, 13, False)]


def test_preserves_edge_case_rows_without_shuffling_corpus(table):
    item = generate_text(20, 1)
    rows = [*((None, text) for text in EDGE_CASE_TEXTS * 2), (1, item), (1, item)]
    corpus_df = with_clashing_columns(
        table(rows, "doc_id bigint, text string"), "contaminated"
    )
    benchmark_df = table([(None, item), (2, None)], ITEMS_SCHEMA)
    clean_df = decontaminate(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns and clean_df.count() == 2 * len(
        EDGE_CASE_TEXTS
    )
    assert "Exchange" not in get_physical_plan(clean_df)
    assert_clashing_columns_survive(clean_df, "contaminated")
    assert decontaminate(corpus_df, benchmark_df.limit(0)).count() == len(rows)
