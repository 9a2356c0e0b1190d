"""Word shingling and MinHash signatures."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import xxhash

from larder.llm.words import all_but_space, lengths_to_offsets, split_words

_SHINGLE_BATCH_SIZE = 1024


def build_shingle_sets(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer words produces a single shingle, and a text with no words produces none.
    """
    words = split_words(texts, all_but_space())
    vocabulary = words.vocabulary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    # Zero-pad each text so that a short one still fills a complete shingle.
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.ids)) + width * words.owners] = word_hashes[words.ids]
    shingles = combine_hashes(
        [padded[shift : shift + offsets[-1]] for shift in range(width)]
    )
    counts = np.where(words.counts, np.maximum(words.counts - width + 1, 1), 0)
    return [
        _sorted_unique(shingles[start : start + count])
        for start, count in zip(offsets, counts)
    ]


def compute_signatures(
    shingle_sets: Sequence[np.ndarray], num_permutations: int
) -> np.ndarray:
    """Return one MinHash signature row per set, holding its minimum under each permutation.

    Two signatures match at a position with probability equal to their sets' Jaccard similarity.
    """
    # Shingles are already hashed, so multiplying by an odd number is an adequate permutation.
    multipliers = (
        combine_hashes([np.arange(1, num_permutations + 1)]).astype(np.uint32) | 1
    )[:, None]
    signatures = np.full(
        (len(shingle_sets), num_permutations), np.iinfo(np.uint32).max, np.uint32
    )
    for signature, shingles in zip(signatures, shingle_sets):
        odd_hashes = shingles.astype(np.uint32) | 1
        for start, end in pairwise(
            [*range(0, len(odd_hashes), _SHINGLE_BATCH_SIZE), len(odd_hashes)]
        ):
            np.minimum(
                signature,
                (multipliers * odd_hashes[start:end]).min(axis=1),
                out=signature,
            )
    return signatures


def combine_hashes(parts: Sequence[np.ndarray]) -> np.ndarray:
    """Combine integer arrays element-wise into order-dependent, signed 64-bit hashes."""
    state = np.uint64(0)
    for part in parts:
        # SplitMix64 finalizer.
        state = state + part.astype(np.uint64)
        state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
