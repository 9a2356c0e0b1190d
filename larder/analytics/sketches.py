"""Approximate aggregates from fixed-size sketches that are built per task and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.values import total
from larder.plans.fact import SilverTables
from larder.sources.scratch import materialize

# HyperLogLog with 2**k registers has a standard error of about 1.04 / sqrt(2**k).
PRODUCT_SKETCH_BITS = 12
REACH_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def estimate_product_buyers(silver: SilverTables) -> DataFrame:
    """Compute exact sales and approximate distinct buyers for each product in the fact table."""
    buyers = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", PRODUCT_SKETCH_BITS))
    totals = silver.per_product(
        F.count("*").alias("total_sales"), buyers.alias("buyers_estimate")
    )
    return totals.select("product_id", "total_sales", "buyers_estimate")


def estimate_basket_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact order count and approximate basket size percentiles per weekday."""
    fractions = [percentile / 100 for percentile in percentiles]
    per_weekday = (
        fact.groupBy("order_id", "order_dow")
        .count()
        .groupBy("order_dow")
        .agg(
            F.count("*").alias("order_count"),
            F.percentile_approx("count", fractions, QUANTILE_ACCURACY).alias("sizes"),
        )
    )
    percentile_sizes = F.explode(F.map_from_arrays(F.lit(list(percentiles)), "sizes"))
    return per_weekday.select(
        "*", percentile_sizes.alias("percent_point", "basket_size")
    ).select("order_dow", "percent_point", "order_count", "basket_size")


def find_heavy_hitters(df: DataFrame, key: str, min_share: float = 0.005) -> DataFrame:
    """Find keys that would skew a load: those with at least ``min_share`` of the non-null-key rows.

    A single scan partially aggregates the keys in each task before the shuffle; counts are exact.
    """
    counts = materialize(
        df.select(key).dropna().groupBy(key).count().toDF(key, "rows_estimate")
    )
    (total_rows,) = counts.agg(total("rows_estimate")).first()
    counts_with_total = counts.withColumn(
        "total_rows", F.lit(total_rows).cast("bigint")
    )
    return counts_with_total.filter(
        F.try_divide("rows_estimate", "total_rows") >= min_share
    )


def build_daily_user_sketches(raw_orders: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of users (at most 16 KB) per load date."""
    return raw_orders.groupBy("load_date").agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg("user_id", REACH_SKETCH_BITS).alias("users"),
    )


def estimate_user_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct users by load date, using only the daily sketches."""
    cumulative_sketch = F.hll_union_agg("users").over(Window.orderBy("load_date"))
    return sketches.select(
        "load_date",
        "row_count",
        F.hll_sketch_estimate("users").alias("users_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("users_to_date_estimate"),
    )
