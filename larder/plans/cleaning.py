"""Validation and deduplication rules that transform bronze rows into silver rows.

A row is rejected when a key column is null or, for a product, when its aisle or department ID is
not a 32-bit integer. Valid rows are deduplicated by key, keeping the latest batch for aisles,
departments, products and orders, and the earliest batch for order lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.entities import (
    AISLES,
    DEPARTMENTS,
    LINES,
    ORDERS,
    PRODUCTS,
    Columns,
    Entity,
    quoted,
)
from larder.functions.parsing import parse_padded_integer
from larder.functions.values import DAY_NAMES, any_of, decode, flag, normalize_name
from larder.operators.dedup import earliest_by_key, latest_by_key
from larder.operators.joins import fits_broadcast, repartition_for_aggregation
from larder.operators.packing import BitPacker, compute_column_ranges

_TEXT_KEYS = {PRODUCTS: ("aisle_id", "department_id")}
_NAME_COLUMNS = {AISLES: ("aisle",), DEPARTMENTS: ("department",)}
_GAP_COLUMN = "days_since_prior_order"


def is_rejected(entity: Entity) -> Column:
    """Return a predicate matching bronze rows that fail validation."""
    return any_of(_build_rejection_conditions(entity).values())


def get_rejected_rows(entity: Entity, bronze_df: DataFrame) -> DataFrame:
    """Return rejected rows unchanged, including duplicates, with a 0/1 flag per possible reason."""
    flags = {
        name: flag(condition)
        for name, condition in _build_rejection_conditions(entity).items()
    }
    return (
        bronze_df.select(*entity.bronze_columns)
        .filter(is_rejected(entity))
        .withColumns(flags)
    )


def get_rejected_columns(entity: Entity) -> Columns:
    """Return the output schema of ``get_rejected_rows``."""
    return {
        **entity.bronze_columns,
        **dict.fromkeys(_build_rejection_conditions(entity), "int"),
    }


def get_valid_rows(
    entity: Entity, bronze_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the rows that pass validation, with typed keys and normalised names."""
    typed_keys = {
        name: F.col(name).try_cast("bigint") for name in _TEXT_KEYS.get(entity, ())
    }
    normalized_names = {
        name: normalize_name(F.col(name)) for name in _NAME_COLUMNS.get(entity, ())
    }
    valid_df = bronze_df.filter(~is_rejected(entity)).withColumns(
        typed_keys | normalized_names
    )
    declared_columns = (
        name for name in entity.bronze_columns if name in entity.silver_columns
    )
    return valid_df.select(*declared_columns, *map(quoted, extra_columns))


def clean(
    entity: Entity, bronze_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Validate and deduplicate bronze rows into a silver table, keeping any ``extra_columns``."""
    df = get_valid_rows(entity, bronze_df, extra_columns)
    if entity is LINES:
        df = _deduplicate_order_lines(df)
    else:
        df = latest_by_key(repartition_for_aggregation(df, entity.keys), entity.keys)
    if entity is ORDERS:
        # Use a single projection so that is_first_order sees the null gap before it is filled.
        df = df.withColumns(
            {
                _GAP_COLUMN: F.coalesce(_GAP_COLUMN, F.lit(0.0)),
                "is_first_order": flag(F.isnull(_GAP_COLUMN)),
                "day_name": decode(F.col("order_dow"), DAY_NAMES),
            }
        )
    return df.select(*entity.silver_columns, *map(quoted, extra_columns))


def get_tie_breaker_columns(entity: Entity) -> list[str]:
    """Return the silver columns that break ties within a batch, consistently with ``clean``."""
    tie_breakers = [
        name for name in entity.silver_columns if name not in (*entity.keys, "batch_id")
    ]
    if entity is ORDERS:
        # A zero-filled gap was originally null, so it must still rank after all non-null gaps.
        tie_breakers.remove("is_first_order")
        tie_breakers.insert(tie_breakers.index(_GAP_COLUMN), "is_first_order")
    return tie_breakers


def _deduplicate_order_lines(valid_df: DataFrame) -> DataFrame:
    """Keep the earliest row per order line, bit-packing the ranking columns of large inputs.

    An order's lines stay colocated, which makes them cheap to store and to join to their order.
    """
    ranking_columns = [
        "batch_id",
        *(c for c in valid_df.columns if c not in (*LINES.keys, "batch_id")),
    ]
    ranges = (
        []
        if valid_df.isStreaming or fits_broadcast(valid_df)
        else compute_column_ranges(valid_df, ranking_columns)
    )
    if len(ranges) < len(ranking_columns):
        return earliest_by_key(
            repartition_for_aggregation(valid_df, ["order_id"]), LINES.keys
        )
    packer = BitPacker(ranges)
    packed_df = repartition_for_aggregation(
        packer.pack(valid_df), ["order_id"], like=valid_df
    )
    earliest_df = earliest_by_key(
        packed_df, LINES.keys, version=next(iter(packer.words))
    )
    return packer.unpack(earliest_df.sortWithinPartitions("order_id"))


def _build_rejection_conditions(entity: Entity) -> dict[str, Column]:
    null_key_conditions = {f"{key}_missing": F.isnull(key) for key in entity.keys}
    return null_key_conditions | {
        f"{name}_invalid_format": parse_padded_integer(F.col(name)).isNull()
        for name in _TEXT_KEYS.get(entity, ())
    }
