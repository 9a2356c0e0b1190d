"""Deterministic deduplication, independent of partitioning and row order.

Every operator is an aggregation, so duplicates of a hot key are combined map-side before the
shuffle.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.entities import quoted


def precedence_key(
    version: str, tiebreakers: Iterable[str], newest: bool = True, struct_col: str = ""
) -> Column:
    """Build a struct that sorts the preferred row first: by version, then by tiebreakers.

    Tiebreakers sort ascending with nulls last. If ``struct_col`` is given, values are read from
    that struct instead of from top-level columns.
    """
    prefix = f"{struct_col}." if struct_col else ""
    fields = [f"{'~' if newest else ''}{prefix}`{version}` AS version"]
    for index, name in enumerate(map(quoted, tiebreakers)):
        fields += [
            f"{prefix}{name} IS NULL AS null_{index}",
            f"{prefix}{name} AS tie_{index}",
        ]
    return F.expr(f"struct({', '.join(fields)})")


def latest_by_key(
    df: DataFrame, keys: Sequence[str], version: str = "batch_id"
) -> DataFrame:
    """Return the row with the highest version per key. Versions must be non-null integers.

    Ties are broken by the remaining columns in schema order, ascending with nulls last.
    """
    return _deduplicate_by_key(df, keys, version, newest=True)


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], version: str = "batch_id"
) -> DataFrame:
    """Return the row with the lowest version per key, breaking ties as in ``latest_by_key``."""
    return _deduplicate_by_key(df, keys, version, newest=False)


def count_duplicates(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Return the distinct values of ``columns`` (default: all), with row counts in ``copies``."""
    return df.groupBy(*(columns or df.columns)).agg(F.count("*").alias("copies"))


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], version: str, newest: bool
) -> DataFrame:
    tiebreakers = [name for name in df.columns if name not in (*keys, version)]
    if not tiebreakers:
        # A numeric column allows hash aggregation, whereas a struct forces sort aggregation.
        version_agg = (F.max if newest else F.min)(quoted(version)).alias(version)
        return df.groupBy(*keys).agg(version_agg).select(*map(quoted, df.columns))
    deduplicated = df.groupBy(*keys).agg(
        F.min(precedence_key(version, tiebreakers, newest)).alias("_best")
    )
    column_exprs = {
        name: f"_best.tie_{index}" for index, name in enumerate(tiebreakers)
    }
    column_exprs[version] = "~_best.version" if newest else "_best.version"
    column_exprs |= {key: f"`{key}`" for key in keys}
    return deduplicated.selectExpr(
        *(f"{column_exprs[name]} AS {quoted(name)}" for name in df.columns)
    )
