"""Word-level suffix array over one shard of texts, with vectorized multi-pattern search."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from larder.llm.words import Words

_UNKNOWN_WORD_ID = -1


class Matches(NamedTuple):
    """The pattern suffixes whose first ``length`` words occur in the shard.

    ``starts[i]`` is the suffix's index into the flattened pattern words, and
    ``order[low[i]:high[i]]`` holds the positions where it matches.
    """

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """Suffix array over concatenated texts.

    Each text ends with a unique sentinel token so that matches cannot span texts.

    Attributes:
        order: the start positions of all suffixes, in lexicographic order of their tokens.
        text_starts: the position of each text's first token.
    """

    def __init__(self, words: Words):
        text_indices = np.arange(len(words.counts))
        self._vocabulary = words.vocabulary
        self._tokens = np.insert(
            words.ids, words.bounds[1:], len(words.vocabulary) + text_indices
        )
        self.text_starts = words.bounds[:-1] + text_indices
        self.order = sort_suffixes(self._tokens)

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each position to its text index and its word offset within that text."""
        text_indices = np.searchsorted(self.text_starts, positions, side="right") - 1
        return text_indices, positions - self.text_starts[text_indices]

    def search(self, patterns: Words) -> Iterator[Matches]:
        """Binary-search all pattern suffixes, extending one word at a time until none match."""
        word_ids = (
            pc.index_in(patterns.vocabulary, self._vocabulary)
            .fill_null(_UNKNOWN_WORD_ID)
            .to_numpy()
        )
        pattern_tokens = np.insert(
            word_ids[patterns.ids], patterns.bounds[1:], _UNKNOWN_WORD_ID
        )
        starts = np.arange(len(patterns.ids))
        positions = starts + patterns.owners
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for depth in range(patterns.counts.max(initial=0)):
            targets = pattern_tokens[positions[starts] + depth]
            low = self._bisect(targets, depth, low, high)
            high = self._bisect(targets + 1, depth, low, high)
            has_match = low < high
            if not has_match.any():
                return
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            yield Matches(depth + 1, starts, low, high)

    def _bisect(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Find the first suffix in each range whose token at ``depth`` is at least the target."""
        low, high = low.copy(), high.copy()
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            is_below = self._tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low


def sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last token must be unique.

    Each pass sorts only the suffixes that are still tied, a set that shrinks quickly for prose.
    """
    order = np.arange(len(tokens))
    rank = np.zeros(len(tokens), np.int64)
    slots = np.arange(len(tokens))
    keys = tokens
    prefix_length = 1
    while len(slots):
        sort_indices = np.argsort(keys)
        suffixes = order[slots][sort_indices]
        keys = keys[sort_indices]
        order[slots] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], slots, 0))
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = rank[suffixes] * len(tokens) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order
