"""Tests for line-level deduplication against a sequential reference implementation."""

import random

import pytest

from larder.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpus import (
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def brute_force_line_dedup(texts, window):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            *(nonblank_indices[offset:] for offset in range(window))
        ):
            passage = tuple(lines[i].strip() for i in window_indices)
            if passage in seen:
                removed.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(passage)
        remaining_lines = (line for i, line in enumerate(lines) if i not in removed)
        yield doc_id, "\n".join(remaining_lines), sorted(removed)


@pytest.mark.parametrize("window", [1, 3])
def test_line_dedup_matches_sequential_reference(docs, as_if_large, window):
    rng = random.Random(1)
    choices = [*"abcdefg", " a\r", "", "\t"]
    texts = ["\n".join(rng.choices(choices, k=rng.randint(0, 14))) for _ in range(120)]
    texts += ["hot\npassage\nhere\nend"] * 60
    actual = [
        (row.doc_id, row.text, [i for span in row.removed_spans for i in range(*span)])
        for row in sorted(remove_repeated_lines(docs(texts), window=window).collect())
    ]
    assert actual == list(brute_force_line_dedup(texts, window))


def test_removes_one_or_two_line_duplicates_over_fifty_words(docs):
    line = generate_text(51, 1)
    pair = f"{generate_text(25, 2)}\n\n{generate_text(26, 3)}"
    short_line = generate_text(50, 4).replace(" ", " \t")
    short_pair = f"{generate_text(25, 5)}\n{generate_text(25, 6)}"
    unchanged = [
        line,
        pair,
        short_line,
        short_line,
        short_pair,
        short_pair,
        generate_text(26, 3),
    ]
    expected_by_input = {
        line: "",
        pair: "",
        f"a\n {line}\r\nb": "a\nb",
        f"c\n{pair}\nd": "c\nd",
        f"{generate_text(60, 7)}\ne\n{generate_text(60, 7)}": f"{generate_text(60, 7)}\ne",
    }
    actual = sorted(
        remove_repeated_lines(docs([*unchanged, *expected_by_input])).collect()
    )
    assert [row.text for row in actual] == [*unchanged, *expected_by_input.values()]


def test_removes_all_duplicates_from_very_long_text(docs):
    text = "".join(f"a\nb\nc\nown {number}\n" for number in range(30_000))
    (row,) = remove_repeated_lines(docs([text])).collect()
    assert row.text == "a\nb\nc\n" + "".join(
        f"own {number}\n" for number in range(30_000)
    )
    assert (row.n_lines, row.n_removed) == (120_001, 3 * 29_999)


def test_null_keys_sort_last_and_duplicate_rows_count_as_one_document(docs):
    unchanged = [
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
        (1, None),
        (2, ""),
        (None, None),
        (3, "a\nb"),
    ]
    corpus = with_clashing_columns(
        docs([*unchanged, (None, "a\nb\nc\nd"), (6, "a\nb\nc\n")])
    )
    deduped_df = drop_repeated_lines(corpus)
    assert deduped_df.columns == corpus.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == sort_rows(
        [*unchanged, (None, "d")]
    )
    assert_clashing_columns_survive(deduped_df)
