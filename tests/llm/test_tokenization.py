"""Tests for byte-pair encoding against a naive merge loop and the ``tokenizers`` library."""

import json
import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.pair_merging import RankTree, merge_pairs
from larder.llm.queries import VOCABULARY_FILE, document_tokens
from larder.llm.tokenization import Tokenizer
from larder.llm.vocabulary import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    read_column,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

BYTE_LEVEL_FILE = "byte_bpe_50k.json"


def read_tokenizer_definition(filename):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text("utf-8")


@pytest.fixture(scope="module", params=[VOCABULARY_FILE, BYTE_LEVEL_FILE])
def both(request):
    """Load the same definition as a ``Vocabulary`` and as a reference ``tokenizers.Tokenizer``."""
    definition = read_tokenizer_definition(request.param)
    return Vocabulary(definition), tokenizers.Tokenizer.from_str(definition)


@given(st.lists(st.integers(0, 5), min_size=1, max_size=40), st.randoms())
@settings(database=None, deadline=None)
def test_rank_tree_returns_leftmost_minimum_after_updates(ranks, rng):
    tree = RankTree(ranks)
    for _ in range(20):
        assert tree.lowest() == (min(ranks), ranks.index(min(ranks)))
        i = rng.randrange(len(ranks))
        ranks[i] = rng.randrange(7)
        tree.update(i, ranks[i])


@given(st.lists(st.integers(0, 1), max_size=50))
@settings(database=None, deadline=None)
def test_merge_pairs_matches_brute_force(symbols):
    pairs = [(3, 0), (0, 0), (0, 1), (2, 2), (1, 3)]
    merged_ids = [4, 2, 3, 5, 6]
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    expected = list(symbols)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(pairwise(expected)) if p in ranks
    ]:
        rank, i = min(candidates)
        expected[i : i + 2] = [merged_ids[rank]]
    assert merge_pairs(symbols, ranks, merged_ids) == expected


@given(st.text() | st.text(" \n\x1c\x85'sSΣ1½e\u0301\u0323İ<|>"))
@settings(database=None, deadline=None, max_examples=500)
def test_token_ids_match_reference_for_arbitrary_text(both, text):
    vocabulary, reference = both
    assert (
        vocabulary.encode(text).tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_token_ids_match_reference_for_long_words_and_recent_unicode(both):
    vocabulary, reference = both
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "ab" * 60_000,
        "a\u1df6\u0323 \ua7cb",
        "1\U00011de0\U00011de1.",
    ]
    for text in texts:
        assert (
            vocabulary.encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_document_token_digests_match_reference(spark, folders):
    reference = tokenizers.Tokenizer.from_str(
        read_tokenizer_definition(VOCABULARY_FILE)
    )
    expected = []
    columns = (
        read_column(folders["medium"], "documents", name) for name in ("doc_id", "text")
    )
    for doc_id, text in sorted(zip(*columns)):
        ids = reference.encode(text, add_special_tokens=False).ids
        outputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(output.encode()).hexdigest() for output in outputs),
            )
        )
    assert collect_sorted_rows(document_tokens(spark, folders["medium"])) == expected


def test_byte_level_vocabulary_round_trips_text(spark, docs):
    tokenizer = Tokenizer(spark, BYTE_LEVEL_FILE)
    corpus = docs(
        [*EDGE_CASE_TEXTS, "long text " * 300_000, (None, "twice"), (None, "twice")]
    )
    decoded_df = tokenizer.decode(
        tokenizer.encode(with_clashing_columns(corpus, "token_ids"))
    )
    assert all(row.decoded == (row.text or "") for row in decoded_df.collect())
    assert_clashing_columns_survive(decoded_df.filter("doc_id = 0"))


def test_decode_skips_null_and_unknown_ids(spark, table):
    ids_df = table(
        [([320, None, -1, 10**6, 49407],), (None,), ([],)], "token_ids array<int>"
    )
    decoded_df = Tokenizer(spark, VOCABULARY_FILE).decode(ids_df)
    assert sorted(row.decoded for row in decoded_df.collect()) == [
        "",
        "",
        "a</w> <|endoftext|>",
    ]


def test_rejects_vocabulary_with_unsupported_option():
    definition = json.loads(read_tokenizer_definition(VOCABULARY_FILE))
    definition["model"]["byte_fallback"] = True
    with pytest.raises(ValueError, match="byte_fallback"):
        Vocabulary(json.dumps(definition))
