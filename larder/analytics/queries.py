"""Sales, customer and basket reports, run on the bronze history in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from larder.analytics import customers, sales, sketches
from larder.analytics.catalogue import (
    join_lines_to_product_versions,
    build_product_versions,
)
from larder.entities import GOLD_COLUMNS, LINES, ORDERS, PRODUCTS
from larder.plans.fact import build_sales_aggregates
from larder.plans.history import build_cleaned_view, build_silver_view
from larder.plans.lakehouse import Lakehouse
from larder.sources.dataset import Dataset


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 best-selling products with their reorder rates."""
    return sales.get_best_sellers(
        _load_product_sales(spark, data_dir).select(*GOLD_COLUMNS["product_sales"])
    )


def top_products_per_aisle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best sellers per aisle with their share of aisle sales."""
    return sales.get_best_sellers_per_aisle(_load_product_sales(spark, data_dir))


def product_sales_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sold products by sales, with cumulative share to show sales concentration."""
    return sales.compute_sales_concentration(_load_product_sales(spark, data_dir))


def peak_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours and the three busiest weekdays."""
    return sales.get_peak_times(
        _load_fact(spark, data_dir, "order_hour_of_day", "order_dow")
    )


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by department and aisle, with department subtotals and a grand total."""
    columns = ("order_id", "user_id", "department", "aisle", "reordered")
    return sales.compute_category_rollup(_load_fact(spark, data_dir, *columns))


def basket_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by basket size."""
    return sales.compute_basket_size_distribution(
        _load_fact(spark, data_dir, "order_id")
    )


def reorder_rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the reorder rate by cart position, hour, weekday and days since the prior order."""
    return sales.compute_reorder_rate_by_factor(
        build_silver_view(Dataset(spark, data_dir))
    )


def user_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's order count, line count, mean basket size and reorder rate."""
    return customers.compute_purchase_frequency(
        _load_fact(spark, data_dir, "order_id", "user_id", "reordered")
    )


def order_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many users reach each order count, and the share who order again."""
    return customers.compute_retention_curve(
        build_cleaned_view(Dataset(spark, data_dir), ORDERS)
    )


def user_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize purchase history per user and product, as input for buy-again lists."""
    return customers.build_purchase_history(build_silver_view(Dataset(spark, data_dir)))


def product_repurchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median days until the same user buys a product again."""
    return customers.compute_repurchase_intervals(
        build_silver_view(Dataset(spark, data_dir))
    )


def consecutive_basket_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each basket with the same user's previous one."""
    return customers.compute_basket_overlap(build_silver_view(Dataset(spark, data_dir)))


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each product's name, aisle and department."""
    return build_product_versions(Dataset(spark, data_dir).bronze(PRODUCTS))


def sales_by_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its product version as of the line's first batch."""
    dataset = Dataset(spark, data_dir)
    return join_lines_to_product_versions(
        dataset.bronze(LINES), dataset.bronze(PRODUCTS)
    )


def approx_product_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct buyers per product."""
    return sketches.estimate_product_buyers(build_silver_view(Dataset(spark, data_dir)))


def approx_basket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of basket size for each weekday."""
    return sketches.estimate_basket_quantiles(
        _load_fact(spark, data_dir, "order_id", "order_dow")
    )


def approx_hot_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of raw order lines and would skew a load."""
    return sketches.find_heavy_hitters(
        Dataset(spark, data_dir).bronze(LINES), "product_id"
    )


def approx_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct users by load date from stored sketches."""
    daily = sketches.build_daily_user_sketches(Dataset(spark, data_dir).bronze(ORDERS))
    return sketches.estimate_user_reach(
        Lakehouse.temporary(spark).store_report("user_sketches", daily)
    )


def _load_fact(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return build_silver_view(Dataset(spark, data_dir)).fact(*columns)


def _load_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_silver_view(Dataset(spark, data_dir)).per_product(
        *build_sales_aggregates()
    )
