"""Streams that incrementally update gold tables.

The fact and sales streams also load their input into silver, which serves as their state. They
may run sequentially against the same lakehouse, but not concurrently.
``checkpoint`` and ``trigger_interval`` are passed to ``for_each_increment``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.entities import LINES, ORDERS, Entity
from larder.operators.merge import is_added, supersedes, upsert_changes
from larder.operators.narrowing import prefilter_by_key
from larder.plans import incremental, silver
from larder.plans.cleaning import clean, is_rejected, get_tie_breaker_columns
from larder.plans.lakehouse import Lakehouse
from larder.session import run_concurrently
from larder.sources.scratch import materialize
from larder.sources.tables import Increment, Table
from larder.streaming.increments import for_each_increment


def start_fact_stream(
    lakehouse: Lakehouse,
    orders_df: DataFrame,
    lines_df: DataFrame,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the fact table from streams of bronze orders and order lines.

    Lines stay in silver until their order arrives, however late, and a corrected order updates
    rows already written. A stream-stream join could do neither.
    """
    tagged_df = orders_df.withColumn("entity", F.lit(ORDERS.name)).unionByName(
        lines_df.withColumn("entity", F.lit(LINES.name)), allowMissingColumns=True
    )

    def select_entity(entity: Entity, df: DataFrame) -> DataFrame:
        return df.filter(F.col("entity") == entity.name).select(*entity.bronze_columns)

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        # Each use of a micro-batch rereads both streams in full, and most rows are valid lines.
        # Materialize the other rows once for the steps that do not need valid lines.
        orders_and_rejects_df = materialize(
            batch_df.filter((F.col("entity") == ORDERS.name) | is_rejected(LINES))
        )
        entity_dfs = {
            ORDERS: select_entity(ORDERS, orders_and_rejects_df),
            LINES: select_entity(LINES, batch_df),
        }
        run_concurrently(
            lakehouse.spark,
            partial(silver.load, lakehouse, entity_dfs, increment, keep_rejects=False),
            *(
                partial(
                    silver.quarantine,
                    lakehouse,
                    e,
                    select_entity(e, orders_and_rejects_df),
                    increment,
                )
                for e in entity_dfs
            ),
        )
        incremental.refresh_fact(lakehouse, entity_dfs[ORDERS], increment)

    return for_each_increment(tagged_df, process_batch, checkpoint, trigger_interval)


def start_sales_stream(
    lakehouse: Lakehouse,
    lines_df: DataFrame,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update running sales totals from a stream of bronze order lines, counting each line once."""

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        silver.load(lakehouse, {LINES: batch_df}, increment)
        incremental.refresh_sales(lakehouse, increment)

    return for_each_increment(lines_df, process_batch, checkpoint, trigger_interval)


def get_order_counts_table(lakehouse: Lakehouse) -> Table:
    """Return the table of order and first-order counts by hour of day and day of week."""
    group_columns = {"order_hour_of_day": "int", "order_dow": "int"}
    return lakehouse.gold(
        "orders_by_time",
        {**group_columns, "order_count": "bigint", "first_orders": "bigint"},
    )


def start_order_counts_stream(
    lakehouse: Lakehouse,
    orders_df: DataFrame,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update order counts, retracting corrected orders from their previous group."""
    state_log = lakehouse.gold_log(
        "state/counted_orders", ORDERS.silver_columns, ORDERS.keys
    )
    counts_table = get_order_counts_table(lakehouse)
    is_newer = supersedes(get_tie_breaker_columns(ORDERS))

    def process_batch(batch_df: DataFrame, increment: Increment) -> None:
        if state_log.needs(increment):
            existing_df = state_log.read(
                lambda df: prefilter_by_key(df, batch_df, "order_id")
            )
            state_log.apply(
                upsert_changes(
                    existing_df, clean(ORDERS, batch_df), ORDERS.keys, is_newer
                ),
                increment,
            )
        latest_increment = Increment("changes", state_log.last_change())
        if counts_table.needs(latest_increment):
            changes_df = state_log.changes(
                after=counts_table.progress(latest_increment.source)
            )
            counts_table.overwrite(
                _apply_count_changes(counts_table, changes_df), latest_increment
            )

    return for_each_increment(orders_df, process_batch, checkpoint, trigger_interval)


def _apply_count_changes(counts_table: Table, changes_df: DataFrame) -> DataFrame:
    group_columns = ("order_hour_of_day", "order_dow")
    sign = F.when(is_added(), 1).otherwise(-1)
    deltas_df = changes_df.select(
        *group_columns,
        sign.alias("order_count"),
        (sign * F.col("is_first_order")).alias("first_orders"),
    )
    if counts_table.exists():
        deltas_df = deltas_df.unionByName(counts_table.read())
    sums = [F.sum(name).alias(name) for name in ("order_count", "first_orders")]
    return deltas_df.groupBy(*group_columns).agg(*sums).filter(F.col("order_count") > 0)
