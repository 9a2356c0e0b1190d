"""Row-count reconciliation between the bronze tables and the fact table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.entities import (
    AISLES,
    DEPARTMENTS,
    ENTITIES,
    LINES,
    ORDERS,
    PRODUCTS,
    Entity,
)
from larder.functions.values import total
from larder.operators.combine import union_with_source_label
from larder.operators.joins import repartition_for_aggregation, join_lookup
from larder.plans.cleaning import is_rejected
from larder.plans.fact import SilverTables


def find_dropped_lines(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the order lines dropped by the fact table's inner joins.

    ``reason`` is the first that applies of ``no_order``, ``no_product``, ``invalid_product``,
    ``no_department`` and ``no_aisle``.
    """
    silver = SilverTables.from_bronze(bronze)
    lines_with_orders = silver.with_orders(
        silver.lines.select(*LINES.keys), "load_date", how="left"
    )
    joined_df = join_lookup(
        lines_with_orders,
        _get_product_drop_reasons(silver, bronze[PRODUCTS]).withColumn(
            "delivered", F.lit(True)
        ),
        PRODUCTS.keys,
        "left",
        bound=bronze[PRODUCTS].select("product_id"),
        skew_like=bronze[LINES],
    )
    reason = (
        F.when(F.isnull("load_date"), "no_order")
        .when(F.isnull("delivered"), "no_product")
        .otherwise(F.col("fault"))
    )
    return joined_df.select(*LINES.keys, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def reconcile(bronze: Mapping[Entity, DataFrame]) -> DataFrame:
    """Break down each table's bronze row count into rejected, superseded and silver rows.

    ``used_in_fact`` counts the silver rows that contribute to at least one fact row.
    """
    outcome_counts = union_with_source_label(
        {
            entity.name: _count_row_outcomes(entity, bronze[entity])
            for entity in ENTITIES
        }
    )
    return outcome_counts.join(
        _count_used_in_fact(SilverTables.from_bronze(bronze)), "table_name"
    )


def _get_product_drop_reasons(
    silver: SilverTables, raw_products: DataFrame
) -> DataFrame:
    """Return each bronze product with the reason (``fault``) the fact table excludes it, if any."""
    products_df = silver.products
    for key, dimension_df in (
        ("department_id", silver.departments),
        ("aisle_id", silver.aisles),
    ):
        known_keys = dimension_df.select(key, F.lit(True).alias(f"known_{key}"))
        products_df = join_lookup(
            products_df, known_keys, [key], "left", spread_by=PRODUCTS.keys
        )
    reason = (
        F.when(F.isnull("batch_id"), "invalid_product")
        .when(F.isnull("known_department_id"), "no_department")
        .when(F.isnull("known_aisle_id"), "no_aisle")
    )
    product_ids = raw_products.select("product_id").distinct()
    return product_ids.join(products_df, "product_id", "left").select(
        "product_id", reason.alias("fault")
    )


def _count_row_outcomes(entity: Entity, df: DataFrame) -> DataFrame:
    rejected = F.col("rejected")
    valid_counts = (
        repartition_for_aggregation(df.filter(~is_rejected(entity)), entity.keys[:1])
        .groupBy(*entity.keys)
        .count()
    )
    rejected_counts = df.filter(is_rejected(entity)).groupBy().count()
    counts = valid_counts.select("count", F.lit(False).alias("rejected")).union(
        rejected_counts.select("count", F.lit(True))
    )
    return counts.agg(
        total("count").alias("bronze_rows"),
        total(F.when(rejected, F.col("count"))).alias("rejected_rows"),
        total(F.when(~rejected, F.col("count") - 1)).alias("superseded_rows"),
        F.count_if(~rejected).alias("silver_rows"),
    )


def _count_used_in_fact(silver: SilverTables) -> DataFrame:
    """Count the rows of each silver table that contribute to the fact table.

    Grouping sets on order and product produce all five counts in a single pass over the joins.
    """
    product_columns = ["product_id", "aisle_id", "department_id"]
    fact_df = silver.fact("order_id", *product_columns)
    grouped_df = fact_df.groupingSets(
        [["order_id"], product_columns], *fact_df.columns
    ).count()
    is_order = F.col("order_id").isNotNull()
    subtotals = grouped_df.groupBy("aisle_id", "department_id").agg(
        F.count("product_id").alias("products"),
        F.count("order_id").alias("orders"),
        F.sum(F.when(is_order, F.col("count"))).alias("lines"),
    )
    counts = subtotals.agg(
        F.count_distinct("aisle_id").alias(AISLES.name),
        F.count_distinct("department_id").alias(DEPARTMENTS.name),
        total("products").alias(PRODUCTS.name),
        total("orders").alias(ORDERS.name),
        total("lines").alias(LINES.name),
    )
    return counts.unpivot([], counts.columns, "table_name", "used_in_fact")
