"""Byte-pair encoding (BPE) vocabulary, loaded from the JSON format of the ``tokenizers`` library.

Only the features used by byte-level and end-of-word vocabularies are supported; files that need
others are rejected. Truncation, padding and post-processing are left to the caller.

Libraries disagree on recently added Unicode characters. To keep token ids consistent, the rare
text containing such a character is pre-tokenized by ``tokenizers`` itself.
"""

import json
import unicodedata
from array import array
from collections.abc import Callable, Iterator
from functools import cache, partial

import regex
import tokenizers

from larder.llm.pair_merging import merge_pairs

# Default split pattern of the byte-level pre-tokenizer, used when the file does not define one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 48


def _build_byte_to_char() -> list[str]:
    """Map each byte to a character: itself if visible, else the next code point from U+0100."""
    substitutes = map(chr, range(256, 512))
    characters = map(chr, range(256))
    return [
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    ]


_BYTE_TO_CHAR = _build_byte_to_char()
_CHAR_TO_BYTE = {character: byte for byte, character in enumerate(_BYTE_TO_CHAR)}


class Vocabulary:
    """Encodes text as token ids and maps ids back to bytes.

    Attributes:
        spellings: the bytes that each id decodes to; None for an unused id.
        separator: the bytes inserted between tokens when decoding.
    """

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        self._added = _parse_added_tokens(config["added_tokens"])
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._normalizers = list(
            map(_build_normalizer, _flatten_steps(config["normalizer"], "normalizers"))
        )
        self._word_pattern = _word_pattern(
            list(_flatten_steps(config["pre_tokenizer"], "pretokenizers"))
        )
        self._word_ids = _WordIdCache(config["model"])
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter = tokenizers.Tokenizer.from_str(json.dumps(config | empty_model))

        decoder = (config["decoder"] or {}).get("type")
        _require_supported(decoder in (None, "ByteLevel"), f"the decoder {decoder}")
        token_to_id = config["model"]["vocab"] | self._added
        self.separator = b"" if decoder else b" "
        self.spellings: list[bytes | None] = [None] * (max(token_to_id.values()) + 1)
        for token, token_id in token_to_id.items():
            is_byte_level = decoder and all(
                character in _CHAR_TO_BYTE for character in token
            )
            token_bytes = (
                bytes(map(_CHAR_TO_BYTE.get, token))
                if is_byte_level
                else token.encode()
            )
            self.spellings[token_id] = token_bytes

    def encode(self, text: str) -> array:
        """Encode the full text. Added tokens that appear literally in it map to their own ids."""
        ids = array("i")
        for index, segment in enumerate(self._added_pattern.split(text)):
            if index % 2:
                ids.append(self._added[segment])
            else:
                ids.frombytes(
                    b"".join(map(self._word_ids.__getitem__, self._words(segment)))
                )
        return ids

    def _words(self, text: str) -> list[str]:
        if not text.isascii() and any(map(_is_unicode_version_sensitive, set(text))):
            if self._splitter.normalizer:
                text = self._splitter.normalizer.normalize_str(text)
            pre_tokens = self._splitter.pre_tokenizer.pre_tokenize_str(text)
            return [
                bytes(map(_CHAR_TO_BYTE.get, word)).decode() for word, _ in pre_tokens
            ]
        for normalize in self._normalizers:
            text = normalize(text)
        return self._word_pattern.findall(text)


class _WordIdCache(dict):
    """Bounded cache from words to packed token ids, which are computed on a miss."""

    def __init__(self, model: dict):
        _require_supported(model["type"] == "BPE", f"the model {model['type']}")
        unsupported = (
            "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges"
        )
        for option in unsupported.split():
            _require_supported(not model.get(option), f"the option {option}")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self._merged = [vocab[left + right] for left, right in pairs]
        self._inner = [vocab.get(character) for character in _BYTE_TO_CHAR]
        self._final = [vocab.get(character + suffix) for character in _BYTE_TO_CHAR]

    def __missing__(self, word: str) -> bytes:
        *leading_bytes, last_byte = word.encode()
        symbols = [*map(self._inner.__getitem__, leading_bytes), self._final[last_byte]]
        known_symbols = [symbol for symbol in symbols if symbol is not None]
        packed_ids = array(
            "i", merge_pairs(known_symbols, self._ranks, self._merged)
        ).tobytes()
        if len(self) >= WORD_CACHE_SIZE:
            self.clear()
        if len(symbols) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = packed_ids
        return packed_ids


@cache
def _is_unicode_version_sensitive(character: str) -> bool:
    """Check if a character is unknown to Python or its normalization varies by Unicode version."""
    category = unicodedata.category(character)
    may_vary = (
        category == "Cn"
        or category[0] == "M"
        or bool(unicodedata.decomposition(character))
    )
    return may_vary and unicodedata.ucd_3_2_0.category(character) == "Cn"


def _parse_added_tokens(tokens: list[dict]) -> dict[str, int]:
    for token in tokens:
        for option in ("single_word", "lstrip", "rstrip", "normalized"):
            _require_supported(
                not token.get(option), f"the option {option} of {token['content']}"
            )
    return {token["content"]: token["id"] for token in tokens}


def _flatten_steps(component: dict | None, children_key: str) -> Iterator[dict]:
    if component and component["type"] == "Sequence":
        for child in component[children_key]:
            yield from _flatten_steps(child, children_key)
    elif component:
        yield component


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            return _lower_each_character
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.sub, pattern, content.replace("\\", r"\\"))
    raise ValueError(f"the normalizer {step} is not supported")


def _lower_each_character(text: str) -> str:
    """Lowercase the text without the word-final sigma rule that ``str.lower`` applies."""
    return text.replace("Σ", "σ").lower()


def _word_pattern(steps: list[dict]) -> regex.Pattern:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return regex.compile(BYTE_LEVEL_PATTERN)
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return regex.compile(pattern)
    raise ValueError(f"the pre-tokenizer {steps} is not supported")


def _require_supported(is_supported: bool, feature: str) -> None:
    if not is_supported:
        raise ValueError(f"{feature} is not supported")
