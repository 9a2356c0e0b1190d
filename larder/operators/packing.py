"""Bit-pack integer columns to reduce shuffle size.

In a shuffle or sort, every column takes eight bytes regardless of its values. IDs, hours and
flags need only a few bits each, so together they usually fit into a single ``bigint``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.entities import quoted

# Leave the sign bit unused so that packed words sort in the same order as their columns.
_WORD_BITS = 63
_PACKABLE_TYPES = ("tinyint", "smallint", "int", "bigint", "date")


class ColumnRange(NamedTuple):
    """A column's range of ``size`` values starting at ``low``.

    Values are encoded as offsets from ``low``, and null is encoded as ``size``.
    """

    name: str
    sql_type: str
    low: int
    size: int

    @property
    def bits(self) -> int:
        return self.size.bit_length()

    def encode(self) -> str:
        value_sql = _to_bigint_sql(self.name, self.sql_type)
        high = self.low + self.size - 1
        return (
            f"CASE WHEN {value_sql} IS NULL THEN {self.size}L "
            f"WHEN {value_sql} >= {self.low}L AND {value_sql} <= {high}L THEN {value_sql} - ({self.low}L) "
            "ELSE raise_error('cannot pack a value outside its measured span') END"
        )

    def decode(self, encoded_sql: str) -> str:
        value_sql = (
            f"if({encoded_sql} = {self.size}L, NULL, {encoded_sql} + ({self.low}L))"
        )
        if self.sql_type == "date":
            return f"date_from_unix_date(CAST({value_sql} AS int))"
        return f"CAST({value_sql} AS {self.sql_type})"


def compute_column_ranges(df: DataFrame, columns: Iterable[str]) -> list[ColumnRange]:
    """Compute exact ranges for the given columns that are integers or dates and fit in a word.

    This triggers a full scan, so ``df`` should be deterministic and cheap to evaluate.
    """
    dtypes = dict(df.dtypes)
    columns = [name for name in columns if dtypes.get(name) in _PACKABLE_TYPES]
    if not columns:
        return []
    bigint_exprs = (_to_bigint_sql(name, dtypes[name]) for name in columns)
    bounds = df.selectExpr(
        *(f"array(min({expr}), max({expr}))" for expr in bigint_exprs)
    ).first()
    ranges = (
        ColumnRange(name, dtypes[name], low or 0, (high or 0) - (low or 0) + 1)
        for name, (low, high) in zip(columns, bounds)
    )
    return [col_range for col_range in ranges if col_range.bits <= _WORD_BITS]


class BitPacker:
    """Packs columns into as few 64-bit words as their order allows.

    The words are never null and preserve the columns' sort order, with nulls last.
    A value outside its column's range fails the job.
    """

    def __init__(self, ranges: Sequence[ColumnRange]):
        groups: list[list[ColumnRange]] = []
        for col_range in ranges:
            if (
                not groups
                or sum(other.bits for other in groups[-1]) + col_range.bits > _WORD_BITS
            ):
                groups.append([])
            groups[-1].append(col_range)
        self.words: dict[str, Column] = {}
        self.values: dict[str, Column] = {}
        for index, group in enumerate(groups):
            word, shift, bit_fields = f"_word_{index}", 0, []
            for col_range in reversed(group):
                bit_fields.append(f"shiftleft({col_range.encode()}, {shift})")
                encoded_sql = (
                    f"(shiftright({word}, {shift}) & {2**col_range.bits - 1}L)"
                )
                self.values[col_range.name] = F.expr(col_range.decode(encoded_sql))
                shift += col_range.bits
            self.words[word] = F.expr(" | ".join(bit_fields))

    def pack(self, df: DataFrame) -> DataFrame:
        """Return the packed words, followed by the columns that are not packed."""
        passthrough_columns = (
            quoted(name) for name in df.columns if name not in self.values
        )
        return df.select(
            *(word.alias(name) for name, word in self.words.items()),
            *passthrough_columns,
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Append the decoded columns and drop the packed words."""
        return df.withColumns(self.values).drop(*self.words) if self.words else df

    def column(self, name: str) -> Column:
        """Return an expression that reads a column of a packed DataFrame, decoding it if needed."""
        return self.values.get(name, F.col(quoted(name)))


def _to_bigint_sql(name: str, sql_type: str) -> str:
    value_sql = f"unix_date({quoted(name)})" if sql_type == "date" else quoted(name)
    return f"CAST({value_sql} AS bigint)"
