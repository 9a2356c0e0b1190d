"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

Text is normalised by lowercasing, removing punctuation and standardising spelling. For a passage
with ``a`` bigrams and a template with ``b``, of which ``shared`` are in common, the coefficient is
``2 * shared / (a + b)``. Since ``shared <= min(a, b)``, a threshold ``t`` can only be met if ``a``
lies between ``b * t / (2 - t)`` and ``b * (2 - t) / t``. These bounds prune nearly all templates
for a document up front, and limit the candidate passages for the rest.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tasks import to_strings, with_computed_columns

MIN_DICE = 0.85
MAX_TEMPLATE_CHARS = 2**24

# Canonical forms of spellings that are equivalent in licence text.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "authorised": "authorized",
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "organisation": "organization",
    "sublicence": "sublicense",
    "v": "version",
    "whilst": "while",
}

_WORD_PATTERN = re.compile(r"[^\W\d_]+|\d+")
_MATCHES_TYPE = "array<struct<license: string, dice: double, start: int, end: int>>"

Bigram = tuple[str, str]


class Template(NamedTuple):
    """One variant of a licence: its full text, its standard header or a short notice."""

    license: str
    text: str


def read_templates(
    folder: str | Path = Path(__file__).parent / "license_texts",
) -> list[Template]:
    """Load templates from a local folder, defaulting to the bundled common licences.

    Each ``<licence>.txt`` file contains one or more variants, separated by ``---`` lines.
    """
    return [
        Template(file.stem, variant)
        for file in sorted(Path(folder).glob("*.txt"))
        for variant in file.read_text("utf-8").split("\n---\n")
    ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    text: str = "text",
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Add licence matches to each document, replacing any columns of the same name.

    - ``license_matches``: non-overlapping passages scoring at least ``min_dice``, best first,
      each with its ``license``, ``dice`` score and zero-based character range.
    - ``license`` and ``dice``: the values of the best match, or null if there is none.

    Matches are ranked by matched minus unmatched bigrams, with ties broken by licence name and then
    by position. Each row is scanned independently on its full text. Null or empty text has no
    matches.
    """
    templates = read_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            "too many templates to broadcast; scan for some of them at a time"
        )
    matcher_bc = docs.sparkSession.sparkContext.broadcast(
        LicenseMatcher(templates, min_dice)
    )

    def scan(texts: pa.Array) -> dict:
        return {
            "license_matches": [
                matcher_bc.value.matches(doc) for doc in to_strings(texts)
            ]
        }

    scanned = with_computed_columns(
        docs, text, scan, {"license_matches": _MATCHES_TYPE}
    )
    best = F.get("license_matches", 0)
    return scanned.withColumns({"license": best["license"], "dice": best["dice"]})


def extract_normalized_words(text: str) -> list[str]:
    # Dotted capital I is the only letter that expands when lowercased, which would split the word.
    words = _WORD_PATTERN.findall(text.replace("İ", "i").lower())
    return list(map(SPELLING_VARIANTS.get, words, words))


class _CompiledTemplate(NamedTuple):
    """A template's bigrams, with the minimum and maximum bigram count of a matching passage."""

    license: str
    bigrams: Counter[Bigram]
    size: int
    least: int
    most: int


class _Passage(NamedTuple):
    """A match spanning bigrams ``first`` to ``last``, inclusive. The best match sorts first."""

    loss: int
    license: str
    first: int
    last: int
    dice: float


class LicenseMatcher:
    """Match text against licence templates using an inverted index of bigrams."""

    def __init__(self, templates: Iterable[Template], min_dice: float = MIN_DICE):
        if not 0 < min_dice <= 1:
            raise ValueError("min_dice must be above 0 and at most 1")
        self._min_dice = min_dice
        self._patterns: list[_CompiledTemplate] = []
        self._holders: dict[Bigram, list[tuple[int, int]]] = defaultdict(list)
        ratio = min_dice / (2 - min_dice) - 1e-12
        for template_idx, template in enumerate(templates):
            bigrams = Counter(pairwise(extract_normalized_words(template.text)))
            size = bigrams.total()
            bounds = math.ceil(size * ratio), math.floor(size / ratio)
            self._patterns.append(
                _CompiledTemplate(template.license, bigrams, size, *bounds)
            )
            for bigram, freq in bigrams.items():
                self._holders[bigram].append((template_idx, freq))

    def matches(self, text: str) -> list[tuple[str, float, int, int]]:
        """Return (licence, dice, start, end) for each non-overlapping match, best first."""
        words = extract_normalized_words(text)
        passages = sorted(
            passage
            for pattern in self.candidates(words)
            for passage in self._passages(words, pattern)
        )
        word_spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)] if passages else []
        )
        results, covered = [], set()
        for _, name, first, last, dice in passages:
            if covered.isdisjoint(range(first, last + 1)):
                covered.update(range(first, last + 1))
                results.append(
                    (name, dice, word_spans[first][0], word_spans[last + 1][1])
                )
        return results

    def candidates(self, words: Sequence[str]) -> list[_CompiledTemplate]:
        """Return the templates that share enough bigrams with the document to allow a match."""
        overlap = Counter()
        for bigram, freq in Counter(
            filter(self._holders.__contains__, pairwise(words))
        ).items():
            for template_idx, template_freq in self._holders[bigram]:
                overlap[template_idx] += min(freq, template_freq)
        patterns = ((self._patterns[idx], count) for idx, count in overlap.items())
        return [pattern for pattern, count in patterns if count >= pattern.least]

    def _passages(
        self, words: Sequence[str], pattern: _CompiledTemplate
    ) -> Iterator[_Passage]:
        """Yield the best match, if any, starting at each occurrence of a template bigram."""
        hits = [
            (pos, pair)
            for pos, pair in enumerate(pairwise(words))
            if pair in pattern.bigrams
        ]
        for index in range(len(hits) - pattern.least + 1):
            first = hits[index][0]
            remaining = dict(pattern.bigrams)
            shared, best = 0, None
            for last, bigram in hits[index : index + pattern.most]:
                size = last - first + 1
                if size > pattern.most:
                    break
                if remaining[bigram]:
                    remaining[bigram] -= 1
                    shared += 1
                    total_size = size + pattern.size
                    dice = 2 * shared / total_size
                    loss = total_size - 4 * shared
                    if dice >= self._min_dice and (best is None or loss < best.loss):
                        best = _Passage(loss, pattern.license, first, last, dice)
            if best:
                yield best
