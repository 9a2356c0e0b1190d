"""Prefilter a large table by key during the scan, without a shuffle.

The keys are summarised in a blocked Bloom filter: a table of 64-bit words in which each key sets
a few bits of a single word. The filter has no false negatives and a false positive rate of
about 1%.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.entities import quoted
from larder.operators.joins import fits_broadcast
from larder.sources.scratch import materialize

KEYS_PER_WORD = 4
MAX_BROADCAST_WORDS = 2**23
# Store many words per row to amortise the overhead of several words per broadcast row.
_WORDS_PER_ROW = 64


class KeyFilter:
    """Bloom filter over the keys in a single-column DataFrame. Null keys never match.

    The filter is built once and sized for the keys. If they are small enough to broadcast, it
    uses a sparse, effectively exact representation. At its maximum size it still accepts more
    keys, at the cost of a higher false positive rate.
    """

    def __init__(self, keys: DataFrame):
        keys = keys.toDF("key")
        if fits_broadcast(keys):
            self._size, self._width = 2**62, 1
            self._rows = self._set_bits(keys).selectExpr(
                "_word AS _row", "array(_bits) AS _words"
            )
            return
        num_words = (
            keys.agg(F.approx_count_distinct("key")).first()[0] // KEYS_PER_WORD + 1
        )
        self._size = min(num_words, MAX_BROADCAST_WORDS)
        self._width = _WORDS_PER_ROW
        words_by_row = self._set_bits(keys).groupBy(
            F.expr(f"_word div {self._width}").alias("_row")
        )
        bits_by_offset = F.expr(
            f"map_from_entries(collect_list(struct(int(_word % {self._width}), _bits)))"
        )
        dense_array_sql = f"transform(sequence(0, {self._width - 1}), at -> coalesce(held[at], 0)) AS _words"
        self._rows = materialize(
            words_by_row.agg(bits_by_offset.alias("held")).selectExpr(
                "_row", dense_array_sql
            )
        )

    def flag(self, df: DataFrame, key: str, name: str) -> DataFrame:
        """Add a boolean column ``name`` that is false only if the key is definitely absent."""
        word_index = self._word(key)
        join_condition = F.col("_row") == F.call_function(
            "div", word_index, F.lit(self._width)
        )
        joined_df = df.join(F.broadcast(self._rows), join_condition, "left")
        bits = F.get("_words", (word_index % self._width).cast("int"))
        might_contain = F.col(key).isNotNull() & bits.bitwiseAND(_bits(key)).eqNullSafe(
            _bits(key)
        )
        return joined_df.withColumn(name, might_contain).drop("_row", "_words")

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        flagged_df = self.flag(df, key, "_passes")
        return tuple(
            flagged_df.filter(predicate).drop("_passes")
            for predicate in ("_passes", "NOT _passes")
        )

    def _set_bits(self, keys: DataFrame) -> DataFrame:
        keys_by_word = keys.groupBy(self._word("key").alias("_word"))
        return keys_by_word.agg(F.bit_or(_bits("key")).alias("_bits"))

    def _word(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._size))


def prefilter_by_key(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return all stored rows whose key is in ``incoming``, possibly with a few false positives."""
    keys = incoming.select(key)
    if fits_broadcast(keys):
        matched_df = stored.join(F.broadcast(keys), key, "left_semi")
        return matched_df.select(*map(quoted, stored.columns))
    return filter_by_any_key(stored, {key: KeyFilter(keys)})


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply ``KeyFilter.split`` to a hash of the key columns, supporting composite keys."""
    key_hash = F.xxhash64(*map(quoted, keys.columns))
    splits = KeyFilter(keys.select(key_hash)).split(
        df.withColumn("_key", key_hash), "_key"
    )
    return tuple(split_df.drop("_key") for split_df in splits)


def join_few(
    stored: DataFrame, few: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``left`` or ``left_anti`` join, shuffling only the stored rows that may match.

    The remaining rows keep their stored order, which preserves their compression ratio.
    """
    if fits_broadcast(few):
        return stored.join(F.broadcast(few), list(keys), how)
    candidates_df, unmatched_df = split_by_keys(stored, few.select(*keys))
    return candidates_df.join(few, list(keys), how).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def filter_by_any_key(df: DataFrame, filters: dict[str, KeyFilter]) -> DataFrame:
    """Return the rows in which at least one key column passes its filter."""
    flagged_df = df
    for key, key_filter in filters.items():
        flagged_df = key_filter.flag(flagged_df, key, f"_has_{key}")
    flag_columns = [f"_has_{key}" for key in filters]
    return flagged_df.filter(" OR ".join(map(quoted, flag_columns))).drop(*flag_columns)


def _bits(key: str) -> Column:
    """Build a mask from three bit positions, using a hash independent of the word index."""
    positions = (
        f"int(shiftright(xxhash64(`{key}`, 1), {shift}) & 63)" for shift in (0, 6, 12)
    )
    return F.expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))
