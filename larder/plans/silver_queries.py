"""Run the silver loads on a data folder: all earlier deliveries first, then the latest one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.entities import AISLES, DEPARTMENTS, LINES, ORDERS, PRODUCTS, Entity
from larder.operators.merge import differs, find_new_rows, upsert
from larder.operators.narrowing import prefilter_by_key
from larder.plans import bronze, history, silver
from larder.plans.cleaning import clean
from larder.plans.lakehouse import Lakehouse
from larder.session import map_concurrently
from larder.sources.dataset import Dataset
from larder.sources.scratch import materialize


def silver_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aisle with its latest name, trimmed and lowercased."""
    return _load_in_two_steps(Dataset(spark, data_dir), AISLES).drop("batch_id")


def silver_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department with its latest name, trimmed and lowercased."""
    return _load_in_two_steps(Dataset(spark, data_dir), DEPARTMENTS).drop("batch_id")


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid row per product, with integer keys. Invalid rows are quarantined."""
    return _load_in_two_steps(Dataset(spark, data_dir), PRODUCTS)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per order, with a first-order flag and the weekday name.

    Nulls in ``days_since_prior_order`` are filled.
    """
    house = Lakehouse.temporary(spark)
    silver.load(
        house, {ORDERS: Dataset(spark, data_dir).bronze(ORDERS)}, history.FIRST_LOAD
    )
    return house.silver(ORDERS).read()


def silver_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest version of each order line, loaded by appending new keys only."""
    return _load_in_two_steps(Dataset(spark, data_dir), LINES)


def silver_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver orders with ``order_channel`` after loading with schema evolution enabled."""
    house, landing = history.create_lakehouse_and_landing(
        Dataset(spark, data_dir), [ORDERS, PRODUCTS]
    )

    def load_with_schema_evolution(entity: Entity) -> None:
        silver.promote(house, entity)
        bronze.ingest(house, landing, entity)
        silver.promote(
            house, entity, keep_new_columns=True, first_in_ties=["order_channel"]
        )

    map_concurrently(spark, load_with_schema_evolution, [ORDERS, PRODUCTS])
    orders_df = house.silver(ORDERS).read(merge_schema=True)
    channel = (
        F.col("order_channel") if "order_channel" in orders_df.columns else F.lit(None)
    )
    return orders_df.select(
        *ORDERS.silver_columns, channel.cast("string").alias("order_channel")
    )


def products_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all product rows and return the quarantined ones with their rejection flags."""
    house = Lakehouse.temporary(spark)
    products_df = Dataset(spark, data_dir).bronze(PRODUCTS)
    silver.quarantine(house, PRODUCTS, products_df, history.FIRST_LOAD)
    return house.quarantine(PRODUCTS).read()


def order_products_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines the latest delivery would insert: those with previously unseen keys."""
    earlier, latest = history.split_last_delivery(
        {LINES: Dataset(spark, data_dir).bronze(LINES)}
    )
    existing_df = prefilter_by_key(earlier[LINES], latest[LINES], "order_id")
    return find_new_rows(clean(LINES, latest[LINES]), existing_df, LINES.keys)


def products_conditional_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest product delivery, updating only rows whose values changed.

    ``merge_action`` records the outcome for each row.
    """
    earlier, latest = history.split_last_delivery(
        {PRODUCTS: Dataset(spark, data_dir).bronze(PRODUCTS)}
    )
    table = Lakehouse.temporary(spark).silver(PRODUCTS)
    table.overwrite(clean(PRODUCTS, earlier[PRODUCTS]))
    has_changed = differs(["product_name", "aisle_id", "department_id"])
    source_df = clean(PRODUCTS, latest[PRODUCTS])
    merged_df = materialize(upsert(table.read(), source_df, PRODUCTS.keys, has_changed))
    table.overwrite(merged_df.drop("merge_action"))
    return merged_df.drop("load_date")


def _load_in_two_steps(data: Dataset, entity: Entity) -> DataFrame:
    house = Lakehouse.temporary(data.spark)
    earlier, latest = history.split_last_delivery({entity: data.bronze(entity)})
    silver.load(house, earlier, history.FIRST_LOAD)
    silver.load(house, latest, history.SECOND_LOAD)
    return house.silver(entity).read()
