"""Bronze ingestion and maintenance queries that run against a data directory."""

from itertools import groupby
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.entities import AISLES, DEPARTMENTS, LINES, ORDERS, PRODUCTS, Entity
from larder.operators.dedup import latest_by_key
from larder.operators.layout import repartition_evenly
from larder.plans import bronze, history
from larder.plans.cleaning import get_valid_rows
from larder.plans.lakehouse import Lakehouse
from larder.sources.dataset import Dataset
from larder.sources.scratch import create_scratch_folder
from larder.sources.tables import Table


def ingest_aisles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every record of the aisle files into a new bronze table, adding load metadata."""
    return _ingest(Dataset(spark, data_dir), AISLES)


def ingest_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the department files into a new bronze table."""
    return _ingest(Dataset(spark, data_dir), DEPARTMENTS)


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the product files into a new bronze table, keeping foreign keys as strings."""
    return _ingest(Dataset(spark, data_dir), PRODUCTS)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order files into a new bronze table, regardless of their column order."""
    return _ingest(Dataset(spark, data_dir), ORDERS)


def ingest_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the order-line files into a new bronze table."""
    return _ingest(Dataset(spark, data_dir), LINES)


def orders_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by batch and ``order_channel``, a column present only in the newest order files.

    Each batch is appended with its own schema, without rewriting existing files.
    """
    lakehouse, landing = history.create_lakehouse_and_landing(
        Dataset(spark, data_dir), [ORDERS]
    )
    paths = [file.path for file in landing.listing(ORDERS).collect()]
    pending_files = (
        bronze.get_pending_files(lakehouse, ORDERS, landing.scan(paths))
        if paths
        else []
    )
    batch_key = attrgetter("batch_id")
    for _, batch in groupby(sorted(pending_files, key=batch_key), key=batch_key):
        files = list(batch)
        bronze.append_files(
            lakehouse, ORDERS, files, landing.scan([file.path for file in files])
        )
    orders_df = lakehouse.bronze(ORDERS).read(merge_schema=True)
    if "order_channel" not in orders_df.columns:
        orders_df = orders_df.withColumn("order_channel", F.lit(None).cast("string"))
    return orders_df.groupBy("batch_id", "order_channel").agg(
        F.count("*").alias("row_count")
    )


def orders_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the raw orders by load date, then deduplicate only the latest partition."""
    table = _create_date_partitioned_table(spark, ORDERS)
    table.overwrite(table.arrange(Dataset(spark, data_dir).bronze(ORDERS)))
    orders_df = table.read()
    latest_df = orders_df.filter(
        F.col("load_date") == orders_df.agg(F.max("load_date")).first()[0]
    )
    table.overwrite_partitions(
        latest_by_key(get_valid_rows(ORDERS, latest_df), ORDERS.keys)
    )
    return table.read()


def bronze_compact_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact raw order lines into evenly sized files by load date and return counts per date."""
    table = _create_date_partitioned_table(spark, LINES)
    table.overwrite(
        repartition_evenly(Dataset(spark, data_dir).bronze(LINES), "load_date")
    )
    line_counts_df = table.read().groupBy("load_date", "batch_id", "order_id").count()
    return line_counts_df.groupBy("load_date").agg(
        F.sum("count").alias("row_count"),
        F.count_distinct("batch_id").alias("batch_count"),
        F.count_distinct("order_id").alias("order_count"),
    )


def _ingest(data: Dataset, entity: Entity) -> DataFrame:
    lakehouse = Lakehouse.temporary(data.spark)
    bronze.ingest(lakehouse, history.filled_landing(data, [entity]), entity)
    return lakehouse.bronze(entity).read().drop("file_name")


def _create_date_partitioned_table(spark: SparkSession, entity: Entity) -> Table:
    path = f"{create_scratch_folder(spark, 'by-date')}/{entity.name}"
    return Table(spark, path, entity.bronze_columns, partition_by="load_date")
