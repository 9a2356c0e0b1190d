"""Consistency audits across related source tables and columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.entities import LINES, ORDERS
from larder.functions.values import flag
from larder.operators.joins import join_lookup
from larder.plans.cleaning import get_valid_rows
from larder.plans.fact import SilverTables
from larder.sources.scratch import materialize


def compute_arrival_lags(
    raw_orders_df: DataFrame, raw_lines_df: DataFrame
) -> DataFrame:
    """Count lines and orders by the lag in days from an order's first load to its line's.

    The lag is negative if the line arrived first, and null if the order never arrived. Its range
    determines the lookback window that an incremental load needs.
    """
    grouped_orders = get_valid_rows(ORDERS, raw_orders_df).groupBy("order_id")
    grouped_lines = get_valid_rows(LINES, raw_lines_df).groupBy(*LINES.keys)
    # Pre-aggregate so the join sees one row per order and date, regardless of line count.
    arrivals_df = (
        grouped_lines.agg(F.min("load_date").alias("arrived"))
        .groupBy("order_id", "arrived")
        .count()
    )
    return (
        arrivals_df.join(
            grouped_orders.agg(F.min("load_date").alias("ordered")), "order_id", "left"
        )
        .groupBy(F.datediff("arrived", "ordered").alias("lag_days"))
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


def find_invalid_order_sequences(orders_df: DataFrame) -> DataFrame:
    """Return users with invalid, duplicate or missing order numbers, or first-order mismatches."""
    valid_number = F.when(F.col("order_number") >= 1, F.col("order_number"))
    distinct_count = F.count_distinct(valid_number)
    violation_counts = {
        "bad_numbers": F.count("*") - F.count(valid_number),
        "repeated_numbers": F.count(valid_number) - distinct_count,
        "missing_numbers": F.coalesce(F.max(valid_number), F.lit(0)) - distinct_count,
        "first_order_mismatches": F.count_if(
            (valid_number == 1) != (F.col("is_first_order") == 1)
        ),
    }
    return (
        orders_df.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            *(count.alias(name) for name, count in violation_counts.items())
        )
        .filter(F.greatest(*violation_counts) > 0)
    )


def find_inconsistent_reorder_flags(silver: SilverTables) -> DataFrame:
    """Return order lines whose ``reordered`` flag does not match the user's purchase history."""
    join_keys = ["user_id", "product_id"]
    purchases_df = materialize(
        silver.with_orders(silver.lines, "user_id", "order_number")
        .dropna(subset=["user_id", "order_number"])
        .select(*join_keys, "order_id", "order_number", "reordered")
    )
    first_purchases_df = purchases_df.groupBy(*join_keys).agg(
        F.min("order_number").alias("first_number")
    )
    expected_flag = flag(F.col("order_number") > F.col("first_number"))
    return (
        join_lookup(purchases_df, first_purchases_df, join_keys, spread_by=["order_id"])
        .filter(~F.col("reordered").eqNullSafe(expected_flag))
        .select(
            *LINES.keys, "user_id", "reordered", expected_flag.alias("expected_flag")
        )
    )
