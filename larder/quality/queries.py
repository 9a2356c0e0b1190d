"""Run the data quality reports on a data folder."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from larder.entities import ENTITIES, LINES, ORDERS, PRODUCTS, LOAD_METADATA_COLUMNS
from larder.operators.combine import union_with_source_label
from larder.operators.dedup import count_duplicates
from larder.plans import history
from larder.plans.lakehouse import Lakehouse
from larder.plans.publish import (
    BUSINESS_COLUMN_NAMES,
    BUSINESS_TABLE_NAMES,
    publish_silver,
)
from larder.quality import audits, deliveries, dictionaries, reconciliation, rules
from larder.quality.profile import describe_columns, profile_tables, list_schemas
from larder.sources.dataset import Dataset


def bronze_profile_report(
    spark: SparkSession, data_dir: str, run_ts: datetime = datetime(2026, 1, 2)
) -> DataFrame:
    """Write a report of row, duplicate and column counts per bronze table, plus a schema report."""
    tables = _read_bronze_without_load_metadata(Dataset(spark, data_dir))
    house = Lakehouse.temporary(spark)
    house.store_report("bronze_columns", list_schemas(tables).coalesce(1))
    return house.store_report(
        "bronze_profile", profile_tables(tables, "bronze", run_ts)
    )


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min and max of every source column."""
    return describe_columns(
        _read_bronze_without_load_metadata(Dataset(spark, data_dir))
    )


def order_products_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw order lines with their occurrence counts across all loads."""
    return count_duplicates(
        Dataset(spark, data_dir).bronze(LINES), LINES.source_columns
    )


def product_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw name variants for each product id."""
    products_df = Dataset(spark, data_dir).bronze(PRODUCTS)
    return rules.find_name_variants(products_df, "product_id", "product_name")


def landing_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column types that schema inference would assign to each landing file."""
    data = Dataset(spark, data_dir)
    return deliveries.infer_types(data.landing_files(), data.landing_lines())


def landing_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return landing lines that do not match their header or declared types."""
    data = Dataset(spark, data_dir)
    malformed_df = deliveries.find_malformed_lines(
        data.landing_files(), data.landing_lines()
    )
    return Lakehouse.temporary(spark).store_quarantined(
        "landing_lines", malformed_df.hint("rebalance")
    )


def landing_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing files that duplicate an earlier file under a different name."""
    data = Dataset(spark, data_dir)
    return deliveries.find_resent_files(data.landing_files(), data.landing_lines())


def dictionary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bronze schemas with their dictionaries, writing malformed dictionaries to a report."""
    data = Dataset(spark, data_dir)
    dictionaries_df = data.data_dictionaries()
    malformed_df = dictionaries.find_malformed_dictionaries(dictionaries_df)
    Lakehouse.temporary(spark).store_report("unreadable_dictionaries", malformed_df)
    return dictionaries.detect_schema_drift(
        dictionaries_df, data.bronze_as_stored(), "bronze"
    )


def dictionary_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze values that do not match the type declared in their data dictionary."""
    data = Dataset(spark, data_dir)
    return dictionaries.count_type_mismatches(
        data.data_dictionaries(), data.bronze_as_stored(), "bronze"
    )


def silver_business_publish(
    spark: SparkSession,
    data_dir: str,
    tables: Mapping[str, str] = BUSINESS_TABLE_NAMES,
    names: Mapping[str, str] = BUSINESS_COLUMN_NAMES,
) -> DataFrame:
    """Publish all silver tables with business names and audit them against their dictionaries."""
    data = Dataset(spark, data_dir)
    house = history.create_lakehouse_with_silver(data)
    dictionaries_df = data.data_dictionaries()
    published_tables = publish_silver(house, tables, names)
    house.store_report(
        "unreadable_dictionaries",
        dictionaries.find_malformed_dictionaries(dictionaries_df),
    )
    return dictionaries.audit_renamed_tables(
        dictionaries_df, published_tables, "silver", tables, names
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that violate each documented key and value range constraint."""
    tables = Dataset(spark, data_dir).bronze_tables()
    return union_with_source_label(
        {e.name: rules.count_violations(e, df) for e, df in tables.items()}
    )


def merge_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate keys that would conflict in a plain merge, per table and delivery."""
    tables = Dataset(spark, data_dir).bronze_tables()
    return union_with_source_label(
        {e.name: rules.count_key_conflicts(e, df) for e, df in tables.items()}
    )


def delivery_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with new keys, new values or no new data, per table and delivery."""
    tables = Dataset(spark, data_dir).bronze_tables()
    return union_with_source_label(
        {e.name: rules.count_changes_by_delivery(e, df) for e, df in tables.items()}
    )


def fact_dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines missing from the fact table, with the reason each was dropped."""
    return reconciliation.find_dropped_lines(Dataset(spark, data_dir).bronze_tables())


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each table's row counts across the bronze, silver and gold layers."""
    return reconciliation.reconcile(Dataset(spark, data_dir).bronze_tables())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many days order lines arrive before or after their order."""
    data = Dataset(spark, data_dir)
    return audits.compute_arrival_lags(data.bronze(ORDERS), data.bronze(LINES))


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose order numbers have gaps or duplicates, or contradict ``is_first_order``."""
    return audits.find_invalid_order_sequences(
        history.build_cleaned_view(Dataset(spark, data_dir), ORDERS)
    )


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose ``reordered`` flag does not match the user's purchase history."""
    return audits.find_inconsistent_reorder_flags(
        history.build_silver_view(Dataset(spark, data_dir))
    )


def _read_bronze_without_load_metadata(data: Dataset) -> dict[str, DataFrame]:
    return {
        entity.name: data.bronze(entity).drop(*LOAD_METADATA_COLUMNS)
        for entity in ENTITIES
    }
