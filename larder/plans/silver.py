"""Bronze to silver: quarantine invalid rows and load the valid ones.

Batch order, not arrival order, determines which row is kept for each key. Dimensions are small, so
they are upserted and fully rewritten. For orders, only files containing an updated row are
rewritten. Order lines are appended, and rewritten only when a late-arriving file from an older
batch supersedes a stored line. Loads are idempotent, regardless of source.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame

from larder.entities import LINES, ORDERS, PRODUCTS, Entity
from larder.operators.merge import find_new_rows, supersedes, upsert, upsert_changes
from larder.operators.narrowing import prefilter_by_key
from larder.plans import line_index
from larder.plans.cleaning import clean, get_rejected_rows, get_tie_breaker_columns
from larder.plans.lakehouse import Lakehouse
from larder.session import run_concurrently
from larder.sources.scratch import materialize, scratch_scope
from larder.sources.tables import Increment

_BRONZE_SOURCE = "bronze"


def load(
    house: Lakehouse,
    bronze: Mapping[Entity, DataFrame],
    increment: Increment,
    keep_rejects: bool = True,
) -> None:
    """Load one increment of bronze rows, processing the given entities concurrently."""
    steps = (store, quarantine) if keep_rejects else (store,)
    jobs = [
        partial(step, house, entity, df, increment)
        for step in steps
        for entity, df in bronze.items()
    ]
    run_concurrently(house.spark, *jobs)


def is_current(house: Lakehouse, entity: Entity) -> bool:
    """Return whether silver and quarantine are up to date with this lakehouse's bronze table."""
    table = house.silver(entity)
    latest = _get_latest_increment(house, entity)
    return (
        not table.needs(latest)
        and table.exists()
        and not house.quarantine(entity).needs(latest)
    )


def promote(
    house: Lakehouse,
    entity: Entity,
    rebuild: bool = False,
    keep_new_columns: bool = False,
    first_in_ties: Sequence[str] = (),
) -> None:
    """Incrementally update silver and quarantine from unprocessed bronze loads.

    Args:
        rebuild: fully refresh a dimension or the orders table from all of bronze instead.
        keep_new_columns: allow schema evolution by keeping columns outside the declared schema.
        first_in_ties: new columns to compare first. New columns are the final tie-breakers, and
            those not listed here follow in name order.
    """
    bronze_table = house.bronze(entity)
    silver_table = house.silver(entity)
    quarantine_table = house.quarantine(entity)
    increment = _get_latest_increment(house, entity)
    bronze_df = bronze_table.read(
        -1 if rebuild else silver_table.progress(_BRONZE_SOURCE),
        merge_schema=keep_new_columns,
    )
    new_columns = sorted(set(bronze_df.columns) - set(bronze_table.columns))
    extra = [
        name
        for name in dict.fromkeys([*first_in_ties, *new_columns])
        if name in new_columns
    ]

    def write_silver() -> None:
        if rebuild and entity is not LINES:
            silver_table.overwrite(
                silver_table.arrange(
                    clean(entity, exclude_withdrawn_deliveries(house, bronze_df), extra)
                ),
                increment,
            )
        else:
            store(house, entity, bronze_df, increment, extra)

    def write_quarantine() -> None:
        if quarantine_table.sources() - {_BRONZE_SOURCE}:
            quarantine(house, entity, bronze_table.read(), increment)
        elif quarantine_table.needs(increment):
            unprocessed_df = bronze_table.read(
                after=quarantine_table.progress(_BRONZE_SOURCE)
            )
            quarantine_table.append(
                get_rejected_rows(entity, unprocessed_df).hint("rebalance"), increment
            )

    run_concurrently(house.spark, write_silver, write_quarantine)


def quarantine(
    house: Lakehouse, entity: Entity, bronze: DataFrame, increment: Increment
) -> None:
    """Append rejected rows to quarantine, excluding occurrences that were already quarantined."""
    table = house.quarantine(entity)
    rejected_df = get_rejected_rows(entity, bronze)
    if not table.needs(increment):
        return
    if table.exists():
        existing_df = table.read()
        if entity is PRODUCTS:
            existing_df = existing_df.union(
                house.released().read().select(*table.columns)
            )
        rejected_df = rejected_df.exceptAll(existing_df)
    # Rejected rows are sparse, so rebalance to avoid writing one small file per scan task.
    table.append(rejected_df.hint("rebalance"), increment)


def store(
    house: Lakehouse,
    entity: Entity,
    bronze: DataFrame,
    increment: Increment,
    extra: Sequence[str] = (),
) -> None:
    """Write an increment's valid rows to silver, with the declared and ``extra`` columns."""
    table = house.silver(entity)
    if (exists := table.exists()) and not table.needs(increment):
        return
    bronze = exclude_withdrawn_deliveries(house, bronze)
    cleaned_df = clean(entity, bronze, extra)
    keys = list(entity.keys)
    update_condition = supersedes(
        [*get_tie_breaker_columns(entity), *extra], newest=entity is not LINES
    )
    with scratch_scope():
        if entity is LINES:
            _write_order_lines(house, bronze, cleaned_df, update_condition, increment)
        elif not exists:
            table.overwrite(table.arrange(cleaned_df), increment)
        elif entity is ORDERS:
            target_df = prefilter_by_key(table.locate(), bronze, "order_id")
            table.apply(
                materialize(
                    upsert_changes(target_df, cleaned_df, keys, update_condition)
                ),
                keys,
                increment,
            )
        else:
            merged_df = upsert(
                table.read(merge_schema=True), cleaned_df, keys, update_condition
            )
            table.overwrite(merged_df.drop("merge_action"), increment)


def exclude_withdrawn_deliveries(house: Lakehouse, bronze: DataFrame) -> DataFrame:
    """Filter out rows that belong to withdrawn deliveries."""
    withdrawals = house.withdrawals()
    return (
        bronze.join(withdrawals.read(), "batch_id", "anti")
        if withdrawals.exists()
        else bronze
    )


def _write_order_lines(
    house: Lakehouse,
    bronze: DataFrame,
    cleaned_df: DataFrame,
    update_condition: Column,
    increment: Increment,
) -> None:
    table = house.silver(LINES)
    if not table.exists():
        update_index = partial(line_index.enter, house, bronze, table.last_load() + 1)
        table.append(cleaned_df, increment, alongside=[update_index])
        return
    # Materialize the incoming orders: the index scans them repeatedly and needs no line-level data.
    orders_df = materialize(bronze.select("order_id", "batch_id").distinct())
    if (stored_lines := line_index.look_up(house, orders_df)).all_older:
        update_index = partial(
            line_index.enter, house, orders_df, table.last_load() + 1
        )
        table.append(
            find_new_rows(cleaned_df, stored_lines.rows, LINES.keys),
            increment,
            alongside=[update_index],
        )
    else:
        changes_df = materialize(
            upsert_changes(stored_lines.rows, cleaned_df, LINES.keys, update_condition)
        )
        line_index.enter(house, changes_df, table.last_load() + 1)
        table.apply(changes_df, LINES.keys, increment)


def _get_latest_increment(house: Lakehouse, entity: Entity) -> Increment:
    return Increment(_BRONZE_SOURCE, house.bronze(entity).last_load())
