"""Split batches of texts into dictionary-encoded words without creating a Python object per word.

An alphabet is a lookup table from code points to codes. Word separators map to 0, and equivalent
characters map to the same positive code.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, flattened in text order.

    Attributes:
        ids: each word's index in the vocabulary.
        vocabulary: the distinct words, each stored as the bytes of its 32-bit codes.
        bounds: text ``i`` contains the words ``bounds[i]:bounds[i + 1]``.
        offsets: each word's character offset within its text.
    """

    ids: np.ndarray
    vocabulary: pa.LargeBinaryArray
    bounds: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: Sequence[str], alphabet: np.ndarray) -> Words:
    """Split texts into maximal runs of characters that have a nonzero code in ``alphabet``."""
    joined = " ".join(["", *texts, ""])
    codes = alphabet.take(np.frombuffer(joined.encode("utf-32-le"), np.uint32))
    in_word = codes != 0
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2], edges[1::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    bounds = np.searchsorted(starts, text_starts)

    byte_offsets = lengths_to_offsets(ends - starts) * codes.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(codes[in_word])]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    offsets = starts - np.repeat(text_starts[:-1], np.diff(bounds))
    return Words(encoded.indices.to_numpy(), encoded.dictionary, bounds, offsets)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to cumulative offsets, from 0 through the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@cache
def all_but_space() -> np.ndarray:
    """Return an alphabet that splits only on ASCII whitespace and ignores ASCII case."""
    return _build_ascii_casefold_table(" \t\n\v\f\r")


@cache
def all_but_punctuation() -> np.ndarray:
    """Return an alphabet that splits on non-alphanumeric ASCII and ignores ASCII case."""
    return _build_ascii_casefold_table(
        [chr(code) for code in range(128) if not chr(code).isalnum()]
    )


@cache
def letters() -> np.ndarray:
    """Return an alphabet of the letters and combining marks of any script, lowercased."""
    characters = map(chr, range(sys.maxunicode + 1))
    codes = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
        for c in characters
    )
    return np.fromiter(codes, np.uint32)


def _build_ascii_casefold_table(separators: Sequence[str]) -> np.ndarray:
    alphabet = np.arange(1, sys.maxunicode + 2, dtype=np.uint32)
    alphabet[ord("A") : ord("Z") + 1] = alphabet[ord("a") : ord("z") + 1]
    alphabet[list(map(ord, separators))] = 0
    return alphabet
