"""Encode a corpus as byte-pair encoding (BPE) token ids, and decode ids back into text.

Both are narrow transformations that process each row whole and independently, so duplicate rows,
null keys and empty tables need no special handling. Output columns replace existing columns of the
same name.
"""

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from larder.llm.tasks import to_strings, with_computed_columns
from larder.llm.vocabulary import Vocabulary
from larder.llm.words import lengths_to_offsets

MAX_VOCABULARY_BYTES = 2**26
_ENCODED_COLUMNS = {"token_ids": "array<int>"}
_DECODED_COLUMNS = {"decoded": "string"}


class Tokenizer:
    """BPE tokenizer whose vocabulary is loaded once on the driver and broadcast.

    Args:
        file: a vocabulary file in the JSON format of the ``tokenizers`` library.
        folder: the base directory for a relative ``file``. Defaults to the ``TOKENIZER_DIR``
            environment variable.
    """

    def __init__(self, spark: SparkSession, file: str, folder: str | None = None):
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file)
        if path.stat().st_size > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large for a vocabulary")
        self._vocabulary = spark.sparkContext.broadcast(
            Vocabulary(path.read_text("utf-8"))
        )

    def encode(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``token_ids`` column. Null or empty text produces an empty array."""
        vocab_bc = self._vocabulary
        return with_computed_columns(
            docs,
            text_col,
            lambda texts: {"token_ids": _encode(vocab_bc.value, texts)},
            _ENCODED_COLUMNS,
        )

    def decode(self, df: DataFrame, ids_col: str = "token_ids") -> DataFrame:
        """Add a ``decoded`` text column, skipping null and unknown ids.

        If the vocabulary defines no decoder, tokens are joined with spaces.
        """
        vocab_bc = self._vocabulary
        return with_computed_columns(
            df,
            ids_col,
            lambda ids: {"decoded": _decode(vocab_bc.value, ids)},
            _DECODED_COLUMNS,
        )

    def round_trip(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Encode and then decode in one pass, to show the text a model would actually see."""
        vocab_bc = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> dict:
            ids = _encode(vocab_bc.value, texts)
            return {"token_ids": ids, "decoded": _decode(vocab_bc.value, ids)}

        return with_computed_columns(
            docs, text_col, encode_and_decode, _ENCODED_COLUMNS | _DECODED_COLUMNS
        )


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    encoded = [vocabulary.encode(text) for text in to_strings(texts)]
    return _build_list_array(
        np.frombuffer(b"".join(encoded), np.int32), list(map(len, encoded))
    )


def _decode(vocabulary: Vocabulary, id_lists: pa.ListArray) -> list[str]:
    id_to_bytes = pa.array(vocabulary.spellings, pa.binary())
    ids = id_lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(id_to_bytes)))
    tokens = id_to_bytes.take(pc.if_else(in_range, ids, None))
    row_indices = np.repeat(
        np.arange(len(id_lists)), id_lists.value_lengths().fill_null(0)
    )
    is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
    row_tokens = _build_list_array(
        tokens.drop_null(), np.bincount(row_indices[is_known], minlength=len(id_lists))
    )
    return to_strings(pc.binary_join(row_tokens, vocabulary.separator))


def _build_list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int]
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
