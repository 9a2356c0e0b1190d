"""Tests for license detection. All documents and copyright holders are synthetic."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from larder.llm.licenses import (
    LicenseMatcher,
    Template,
    extract_normalized_words,
    read_templates,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    generate_text,
    with_clashing_columns,
)

TEMPLATES = read_templates()
MATCHER = LicenseMatcher(TEMPLATES)


def names(text):
    return [match[0] for match in MATCHER.matches(text)]


def dice(left, right):
    left = Counter(pairwise(left))
    right = Counter(pairwise(right))
    return 2 * (left & right).total() / (left.total() + right.total())


def test_each_template_matches_only_its_own_license_inside_a_comment():
    for name, template_text in TEMPLATES:
        comment = "\n".join(f" * {line}" for line in template_text.upper().splitlines())
        assert names(
            f"{generate_text(30, 1)}\nCopyright 2031 Nobody\n{comment}\n{generate_text(30, 2)}"
        ) == [name]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("This work is licenced under the GNU General Public Licence v3.", ["GPL-3.0"]),
        (
            "All rights reserved. Images: CC BY-NC 4.0.",
            ["CC-BY-NC-4.0", "All-Rights-Reserved"],
        ),
        ("They lost their license under the bridge, and all rights to it.", []),
        ("Licensed under the Example License, Version 2.0.", []),
    ],
)
def test_detects_short_license_notices(text, expected):
    assert names(text) == expected


def test_edited_license_is_detected_with_offsets():
    full_text = max(
        (text for name, text in TEMPLATES if name == "BSD-3-Clause"), key=len
    )
    edited = full_text.replace("the copyright holder", "Example Inc").strip()
    text = f"İ {generate_text(200_000, 1)} {edited} {generate_text(9, 2)}"
    [(name, score, start, end)] = MATCHER.matches(text)
    assert (
        name == "BSD-3-Clause" and 0.95 < score < 1 and text[start : end + 1] == edited
    )


def test_size_bounds_prune_candidates_for_short_notice():
    assert (
        len(
            MATCHER.candidates(
                extract_normalized_words("Released under the MIT License.")
            )
        )
        == 1
    )


def test_pruned_search_matches_brute_force():
    rng, outcomes = random.Random(5), set()
    for _ in range(400):
        template_words = rng.choices("abcd", k=rng.randint(3, 9))
        words = rng.choices("abcde", k=25)
        passages = (words[start : end + 1] for start, end in combinations(range(25), 2))
        expected = any(dice(template_words, passage) >= 0.7 for passage in passages)
        text = " ".join(words)
        matches = LicenseMatcher(
            [Template("X", " ".join(template_words))], 0.7
        ).matches(text)
        assert bool(matches) == expected
        for _, score, start, end in matches:
            assert dice(template_words, text[start:end].split()) == score
        outcomes.add(expected)
    assert outcomes == {True, False}


def test_handles_edge_case_rows_ties_and_clashing_columns(docs):
    tied_templates = [
        Template("B", "free for all"),
        Template("A", "free for all"),
        Template("C", ""),
    ]
    corpus = docs(
        [*EDGE_CASE_TEXTS, (None, "Free, for ALL!"), (None, "Free, for ALL!")]
    )
    scanned_df = scan_licenses(with_clashing_columns(corpus, "license"), tied_templates)
    match_counts = Counter((row.license, row.dice) for row in scanned_df.collect())
    assert match_counts == {(None, None): len(EDGE_CASE_TEXTS), ("A", 1.0): 2}
    assert_clashing_columns_survive(scanned_df)
