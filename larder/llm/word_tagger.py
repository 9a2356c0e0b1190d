"""Linear-chain conditional random field (CRF) for word-level language identification.

A word's features are its prefixes and suffixes, its character n-grams, and its membership in each
language's lexicon of common words. Labelled texts are monolingual, so training splices spans of
their words into code-switched sequences, from which the transition weights are also learned.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.crf import Posterior, get_non_initial_indices
from larder.llm.words import Words, concat_ranges, lengths_to_offsets

MAX_AFFIX_LENGTH = 4
MAX_NGRAM_LENGTH = 3
LEXICON_WORDS = 2000
LEXICON_MIN_COUNT = 3
FEATURE_BITS = 17

TRAINING_STEPS = 100
SEQUENCES_PER_STEP = 128
RUNS_PER_SEQUENCE = 4
MAX_RUN_LENGTH = 30
LEARNING_RATE = 0.2
_TRANSITION_RATE = 0.5
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

Features = tuple[np.ndarray, np.ndarray]
"""Sparse features as parallel arrays of vocabulary indices and feature indices."""


@dataclass(frozen=True, eq=False)
class WordTagger:
    """CRF language tagger. ``weights`` has one row per language and one column per feature."""

    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, words: Words, text_languages: Sequence[str]) -> "WordTagger":
        """Maximize the conditional likelihood with AdaGrad. Training is deterministic."""
        languages = sorted(
            {name for name, count in zip(text_languages, words.counts) if count}
        )
        labels = np.searchsorted(languages, text_languages)[words.owners]
        num_labels = len(languages)
        lexicons = [
            _build_lexicon(words, labels == label) for label in range(num_labels)
        ]
        weights = np.zeros((num_labels, 2**FEATURE_BITS + num_labels))
        transitions = np.zeros((num_labels, num_labels))
        model = cls(languages, lexicons, weights, transitions)
        rng = np.random.default_rng(0)

        accumulators = np.ones_like(weights), np.ones_like(transitions)
        for _ in range(TRAINING_STEPS if languages else 0):
            positions, bounds = _sample_spliced_sequences(len(labels), rng)
            unique_ids, ids = np.unique(words.ids[positions], return_inverse=True)
            grads = model.gradient(
                words.vocabulary.take(unique_ids), ids, bounds, labels[positions]
            )
            rates = LEARNING_RATE, _TRANSITION_RATE
            for param, grad, sum_squares, rate in zip(
                (weights, transitions), grads, accumulators, rates
            ):
                sum_squares += grad**2
                param += rate * grad / np.sqrt(sum_squares)
        return model

    def marginals(self, words: Words) -> np.ndarray:
        """Return each word's marginal language probabilities, conditioned on its entire text."""
        scores = self._scores(self._features(words.vocabulary), len(words.vocabulary))
        return Posterior(scores[words.ids], words.bounds, self.transitions).marginals()

    def gradient(
        self,
        vocabulary: pa.Array,
        ids: np.ndarray,
        bounds: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature and transition gradients, as observed minus expected counts."""
        word_ids, features = map(np.concatenate, zip(*self._features(vocabulary)))
        scores = self._scores([(word_ids, features)], len(vocabulary))
        posterior = Posterior(scores[ids], bounds, self.transitions)

        errors = -posterior.marginals()
        errors[np.arange(len(ids)), labels] += 1
        word_errors = (np.bincount(ids, column, len(vocabulary)) for column in errors.T)
        num_features = self.weights.shape[1]
        weight_grad = np.array(
            [
                np.bincount(features, error[word_ids], num_features)
                for error in word_errors
            ]
        )

        non_initial = get_non_initial_indices(bounds)
        observed = np.zeros_like(self.transitions)
        np.add.at(observed, (labels[non_initial - 1], labels[non_initial]), 1)
        return weight_grad, observed - posterior.expected_transitions()

    def _scores(
        self, groups: Iterator[Features] | list[Features], num_words: int
    ) -> np.ndarray:
        scores = np.zeros((len(self.languages), num_words))
        for word_ids, features in groups:
            for row, weights in zip(scores, self.weights):
                row += np.bincount(word_ids, weights[features], num_words)
        return np.ascontiguousarray(scores.T)

    def _features(self, vocabulary: pa.Array) -> Iterator[Features]:
        yield from _extract_spelling_features(vocabulary)
        for label, lexicon in enumerate(self.lexicons):
            word_ids = np.flatnonzero(
                pc.is_in(vocabulary, lexicon).to_numpy(zero_copy_only=False)
            )
            yield word_ids, np.full(len(word_ids), 2**FEATURE_BITS + label)


def _extract_spelling_features(vocabulary: pa.Array) -> Iterator[Features]:
    codes = np.frombuffer(
        b"".join(vocabulary.to_numpy(zero_copy_only=False)), np.uint32
    )
    lengths = pc.binary_length(vocabulary).to_numpy() // codes.itemsize
    bounds = lengths_to_offsets(lengths)
    word_ids = np.repeat(np.arange(len(lengths)), lengths)
    chars_left = bounds[1:][word_ids] - np.arange(len(codes))
    hashes = np.zeros(len(codes), np.uint64)
    for size in range(1, max(MAX_AFFIX_LENGTH, MAX_NGRAM_LENGTH) + 1):
        hashes = ((hashes ^ (hashes >> 29)) + np.roll(codes, 1 - size)) * _GOLDEN_RATIO
        if size <= MAX_NGRAM_LENGTH:
            yield word_ids[chars_left >= size], _hash_to_feature_indices(
                hashes[chars_left >= size], kind=0
            )
        if size <= MAX_AFFIX_LENGTH:
            eligible_ids = np.flatnonzero(lengths >= size)
            yield eligible_ids, _hash_to_feature_indices(
                hashes[bounds[eligible_ids]], kind=1
            )
            yield eligible_ids, _hash_to_feature_indices(
                hashes[bounds[eligible_ids + 1] - size], kind=2
            )


def _hash_to_feature_indices(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes + np.uint64(kind)) * _GOLDEN_RATIO >> (64 - FEATURE_BITS)).view(
        np.int64
    )


def _build_lexicon(words: Words, language_mask: np.ndarray) -> pa.Array:
    counts = np.bincount(words.ids[language_mask])
    top_ids = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return words.vocabulary.take(top_ids[counts[top_ids] >= LEXICON_MIN_COUNT])


def _sample_spliced_sequences(
    num_words: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Sample one mini-batch and return its word positions and sequence boundaries."""
    num_runs = SEQUENCES_PER_STEP * RUNS_PER_SEQUENCE
    lengths = rng.integers(1, MAX_RUN_LENGTH, num_runs, endpoint=True)
    positions = concat_ranges(rng.integers(0, num_words, num_runs), lengths) % num_words
    return positions, lengths_to_offsets(lengths)[::RUNS_PER_SEQUENCE]
