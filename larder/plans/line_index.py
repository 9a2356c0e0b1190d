"""Look up stored order lines by order id without a full table scan.

Order ids are not correlated with time, so any load could contain lines for any order. An index
with one row per order and load identifies the loads to read. New orders need no order line files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.entities import LINES
from larder.operators.narrowing import KeyFilter, prefilter_by_key, filter_by_any_key
from larder.plans.lakehouse import Lakehouse
from larder.sources.scratch import materialize


class StoredLines(NamedTuple):
    """A superset of the stored lines for the requested orders, each with its data file.

    Attributes:
        loads: the numbers of the loads that contain the lines.
        all_older: whether every matched order's lines predate the batch it was looked up with.
    """

    rows: DataFrame
    loads: list[int]
    all_older: bool


def enter(house: Lakehouse, lines: DataFrame, load: int) -> None:
    """Index the orders in ``lines`` before the lines are written. Extra entries are harmless."""
    orders_df = lines.groupBy("order_id").agg(F.max("batch_id").alias("batch_id"))
    house.line_index().append(orders_df.dropna().withColumn("load", F.lit(load)))


def look_up(
    house: Lakehouse, orders_df: DataFrame, order_filter: KeyFilter | None = None
) -> StoredLines:
    """Return the stored lines for ``orders_df``, which must have ``order_id`` and ``batch_id``.

    Pass an existing ``order_filter`` for these orders to avoid building new key filters.
    """

    def prefilter_by_order(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        if order_filter is None:
            return prefilter_by_key(df, keys_df, "order_id")
        return filter_by_any_key(df, {"order_id": order_filter})

    requested_df = orders_df.groupBy("order_id").agg(
        F.min("batch_id").alias("asked_batch")
    )
    index_df = prefilter_by_order(house.line_index().read(), orders_df)
    matched_df = materialize(index_df.join(requested_df, "order_id"))
    older_by_load = (
        matched_df.groupBy("load")
        .agg(F.every(F.col("batch_id") < F.col("asked_batch")))
        .collect()
    )
    loads = [load for load, _ in older_by_load]
    lines_df = prefilter_by_order(house.silver(LINES).locate(loads), matched_df)
    return StoredLines(lines_df, loads, all(is_older for _, is_older in older_by_load))
