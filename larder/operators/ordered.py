"""Running totals and lag values over skewed groups that may be too large for one task.

A standard window sends each group to a single task. This module range-partitions on both the
grouping and ordering columns, splitting a large group into consecutive slices. Windows run within
each slice and are then adjusted using a summary of every slice's first and last groups.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.scratch import materialize

_SLICE = "_slice"


def add_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    overall: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running totals, group totals and lag values, computed per group in ascending order.

    Keys and values must not be null. The order of rows that tie on ``order_by`` is undefined.

    Args:
        keys: the grouping columns; empty to treat the whole table as one group.
        running: new columns that sum a value over the current and all preceding rows.
        overall: new columns that sum a value over the whole group.
        previous: new columns that hold a value from the previous row, null for the first row.
    """
    running, overall, previous = running or {}, overall or {}, previous or {}
    # Every job resamples the range boundaries, so materialize the slices to keep them stable.
    sliced_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    slice_window = Window.partitionBy(*keys, _SLICE)
    ordered_window = slice_window.orderBy(*order_by)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Use one task per slice: hash partitioning could colocate several slices of a skewed group.
    partitioned_df = sliced_df.repartitionById(
        max(len(sliced_df.inputFiles()), 1), _SLICE
    )
    windowed_df = partitioned_df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in running.items()}
        | {name: F.sum(value).over(slice_window) for name, value in overall.items()}
        | {name: F.lag(value).over(ordered_window) for name, value in previous.items()}
    )
    # Only a slice's first and last groups can span slices, so this has at most two rows per slice.
    carryover_df = F.broadcast(
        _compute_slice_carryover(sliced_df, keys, order_by, running, overall, previous)
    )
    adjusted_columns = {
        name: F.col(name) + F.coalesce(f"_carry.{name}", F.lit(0))
        for name in (*running, *overall)
    } | {name: F.coalesce(name, f"_carry.{name}") for name in previous}
    joined_df = windowed_df.join(carryover_df, [*keys, _SLICE], "left").withColumns(
        adjusted_columns
    )
    return joined_df.select(*df.columns, *adjusted_columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies the limit within each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def _compute_slice_carryover(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, Column],
    overall: Mapping[str, Column],
    previous: Mapping[str, Column],
) -> DataFrame:
    """Compute per-slice sum offsets and lag values for groups that span multiple slices."""
    if keys:
        key = F.struct(*keys)
        bounds_df = sliced_df.groupBy(_SLICE).agg(
            F.min(key).alias("_first"), F.max(key).alias("_last")
        )
        sliced_df = sliced_df.join(F.broadcast(bounds_df), _SLICE)
        sliced_df = sliced_df.filter((key == F.col("_first")) | (key == F.col("_last")))
    summary_df = sliced_df.groupBy(*keys, _SLICE).agg(
        *(F.sum(value).alias(name) for name, value in {**running, **overall}.items()),
        *(
            F.max_by(value, F.struct(*order_by)).alias(name)
            for name, value in previous.items()
        ),
    )
    group_window = Window.partitionBy(*keys)
    ordered_window = group_window.orderBy(_SLICE)
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in running),
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(name)
            for name in overall
        ),
        *(F.lag(name).over(ordered_window).alias(name) for name in previous),
    )
    carryover_df = summary_df.withColumns(
        {"_carry": carryover, "_spans": F.count("*").over(group_window) > 1}
    )
    return carryover_df.filter("_spans").select(*keys, _SLICE, "_carry")
