"""Column helpers shared by the corpus operators. None of them runs Python on the executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, end: int>>"
"""Zero-based, half-open ranges: ``[start, end)``."""


def pack_rows(df: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct and add ``extra_columns`` without name collisions."""
    aliased = (value.alias(name) for name, value in extra_columns.items())
    return df.select(F.struct("*").alias("row"), *aliased)


def unpack_rows(df: DataFrame, /, **extra_columns: Column) -> DataFrame:
    """Reverse ``pack_rows`` and add ``extra_columns``, replacing any columns of the same name."""
    original = {name: F.col("row")[name] for name in df.schema["row"].dataType.names}
    columns = {
        name.lower(): col.alias(name)
        for name, col in (original | extra_columns).items()
    }
    return df.select(*columns.values())


def rename_columns_by_position(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Return the DataFrame with positional column names, and the new name of column ``name``."""
    renamed = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    return (
        renamed,
        renamed.columns[[col.lower() for col in df.columns].index(name.lower())],
    )


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the sorted ranges of ``[0, length)`` not covered by any span. Spans may overlap.

    After sorting starts and ends independently, a gap lies wherever an end precedes the next start.
    """
    ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    starts = F.array_append(F.sort_array(spans["start"]), length.cast("int"))
    return F.filter(
        F.zip_with(ends, starts, span), lambda gap: gap["start"] < gap["end"]
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = F.lit(0).cast("bigint")
    return F.aggregate(spans, zero, lambda acc, x: acc + x["end"] - x["start"])
