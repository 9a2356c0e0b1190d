"""Test forward-backward against brute force and the language tagger on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm.crf import Posterior
from larder.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from larder.llm.queries import is_held_out
from larder.llm.words import letters, split_words
from larder.sources.dataset import Dataset
from tests.llm.corpus import assert_clashing_columns_survive, with_clashing_columns
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def documents(spark, folders):
    return Dataset(spark, folders["medium"]).table("documents")


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents.filter(~is_held_out()))


@pytest.fixture(scope="module")
def unseen_words(documents):
    """Return the alphabetic words in the held-out documents, grouped by language."""
    words_by_lang = {}
    for row in sorted(documents.filter(is_held_out()).collect()):
        words_by_lang.setdefault(row.lang, []).extend(
            filter(str.isalpha, row.text.split())
        )
    return words_by_lang


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(3)
    bounds = np.array([0, 2, 2, 7, 8, 12])
    scores = rng.normal(0, 2, (12, 3))
    transitions = rng.normal(0, 2, (3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(bounds):
        paths = [list(path) for path in product(range(3), repeat=end - start) if path]
        positions = range(start, end)
        path_scores = [
            scores[positions, p].sum() + transitions[p[:-1], p[1:]].sum() for p in paths
        ]
        for path, probability in zip(
            paths, np.exp(path_scores) / np.exp(path_scores).sum()
        ):
            marginals[positions, path] += probability
            for transition in pairwise(path):
                transition_counts[transition] += probability
    posterior = Posterior(scores, bounds, transitions)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_transitions() == pytest.approx(transition_counts)


def test_predicts_language_of_held_out_documents(documents, model):
    rows = identify_languages(documents.filter(is_held_out()), model).collect()
    assert (
        len(rows) > 100 and np.mean([row.lang == row.lang_pred for row in rows]) >= 0.99
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_learned_transitions_improve_accuracy_on_code_switched_text(
    model, unseen_words
):
    segments = [
        (lang, offset) for offset in range(0, 1200, 12) for lang in model.languages
    ]
    text = " ".join(
        word
        for lang, offset in segments
        for word in unseen_words[lang][offset : offset + 12]
    )
    true_labels = np.repeat([model.languages.index(lang) for lang, _ in segments], 12)
    baseline_model = type(model)(
        model.languages, model.lexicons, model.weights, np.zeros((4, 4))
    )
    accuracy, baseline_accuracy = (
        (
            tagger.marginals(split_words([text], letters())).argmax(axis=1)
            == true_labels
        ).mean()
        for tagger in (model, baseline_model)
    )
    assert accuracy > 0.97 and accuracy > baseline_accuracy + 0.02


def test_spans_split_at_language_boundaries(docs, model, unseen_words):
    german = " ".join([*unseen_words["de"][:59], "und"])
    text = f"{german} " + " ".join(["the", *unseen_words["en"][:19]])
    (row,) = identify_languages(docs([text]), model).collect()
    assert row.lang_spans == [
        (0, len(german) + 1, "de"),
        (len(german) + 1, len(text), "en"),
    ]
    assert (row.lang_pred, row.score) == ("de", pytest.approx(0.75, abs=0.03))


def test_rejects_wordless_and_mixed_texts_and_does_not_truncate_long_texts(
    docs, model, unseen_words
):
    french = " ".join(unseen_words["fr"][:1000])
    long_text = " ".join([*unseen_words["en"][:20_000], *[french] * 30])
    mixed_text = " ".join(
        word for words in unseen_words.values() for word in words[:30]
    )
    wordless_texts = [None, "", "12 + 3", "\N{COMBINING ACUTE ACCENT}"]
    corpus_df = docs(
        [*wordless_texts, mixed_text, long_text, (None, french), (None, french)]
    )
    actual = collect_sorted_rows(
        identify_languages(corpus_df, model).select("doc_id", "lang_pred", "score")
    )
    assert actual[:4] == [(doc_id, "und", 0.0) for doc_id in range(4)]
    assert [row[1] for row in actual[5:]] == ["fr"] * 3 and actual[6] == actual[7]

    filtered_df = filter_by_language(with_clashing_columns(corpus_df, "score"), model)
    assert collect_sorted_rows(filtered_df.select("doc_id")) == [(5,), (None,), (None,)]
    assert_clashing_columns_survive(filtered_df, "score")
    assert filter_by_language(corpus_df, model, languages=["de"]).isEmpty()


def test_training_sample_is_invariant_to_duplicates_and_partitioning(documents):
    duplicated_df = documents.union(documents.filter("doc_id < 300")).repartition(5)
    expected, actual = (
        fit_language_model(df, sample_size=40) for df in (documents, duplicated_df)
    )
    assert np.array_equal(expected.weights, actual.weights)


def test_model_without_labels_predicts_undetermined_and_keeps_texts_with_words(docs):
    corpus_df = docs(["some words", "42"]).withColumn("lang", F.lit(None))
    untrained_model = fit_language_model(corpus_df)
    assert {
        row.lang_pred
        for row in identify_languages(corpus_df, untrained_model).collect()
    } == {"und"}
    assert [
        row.text for row in filter_by_language(corpus_df, untrained_model).collect()
    ] == ["some words"]
