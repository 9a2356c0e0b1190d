"""Sales reports by product, time and basket, built on the fact and product sales tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.values import valid_gap_days
from larder.operators.joins import join_lookup, salt_bucket_count, estimate_task_count
from larder.operators.ordered import add_window_columns, top_n_per_group
from larder.plans.fact import SilverTables, basket_size, demand_by_time
from larder.sources.scratch import materialize


def get_best_sellers(sales: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top products by sales with their ``sales_rank``, breaking ties by lowest id."""
    top_products = sales.orderBy(*_sales_sort_order()).limit(top_n)
    return top_products.withColumn(
        "sales_rank", F.row_number().over(Window.orderBy(*_sales_sort_order()))
    )


def get_best_sellers_per_aisle(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top products by sales in each ``aisle``, with their share of aisle sales."""
    # A null aisle is a group too; wrapping the join key in a struct makes the join null-safe.
    sales = materialize(
        sales.select("aisle", "product_id", "product_name", "total_sales")
    )
    sales = sales.withColumn("shelf", F.struct("aisle"))
    aisle_totals = sales.groupBy("shelf").agg(F.sum("total_sales").alias("aisle_sales"))
    top_products = top_n_per_group(
        sales, ["aisle"], _sales_sort_order(), top_n, "sales_rank"
    )
    return join_lookup(top_products, aisle_totals, ["shelf"]).select(
        "aisle",
        "sales_rank",
        "product_id",
        "product_name",
        "total_sales",
        (F.col("total_sales") / F.col("aisle_sales")).alias("aisle_share"),
    )


def compute_sales_concentration(sales: DataFrame) -> DataFrame:
    """Rank all sold products by sales, with their cumulative share of order lines."""
    sales = sales.select("product_id", "total_sales")
    ranked = add_window_columns(
        sales.withColumn("shortfall", -F.col("total_sales")),
        keys=[],
        order_by=["shortfall", "product_id"],
        running={"sales_rank": F.lit(1), "cumulative_sales": F.col("total_sales")},
        overall={"all_sales": F.col("total_sales")},
    )
    share = F.col("cumulative_sales") / F.col("all_sales")
    return ranked.withColumn("cumulative_share", share).drop("shortfall", "all_sales")


def get_peak_times(fact: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the busiest hours and weekdays, with their share of lines that have a valid value."""
    hour = F.col("order_hour_of_day")
    weekday = F.col("order_dow")
    time_units = [
        F.when(hour.between(0, 23), hour).alias("hour"),
        F.when(weekday.between(0, 6), weekday).alias("weekday"),
    ]
    counts = (
        demand_by_time(fact)
        .unpivot("line_count", time_units, "time_unit", "time_value")
        .dropna()
        .groupBy("time_unit", "time_value")
        .agg(F.sum("line_count").alias("line_count"))
    )
    share = F.col("line_count") / F.sum("line_count").over(
        Window.partitionBy("time_unit")
    )
    sort_order = [F.desc("line_count"), "time_value"]
    return top_n_per_group(
        counts.withColumn("line_share", share),
        ["time_unit"],
        sort_order,
        top_n,
        "peak_rank",
    ).select("time_unit", "peak_rank", "time_value", "line_count", "line_share")


def compute_category_rollup(fact: DataFrame) -> DataFrame:
    """Roll up line, order and buyer counts and reorder rate by aisle, by department and in total.

    An order has one buyer, so a single shuffle by buyer gives both exact distinct counts at all
    three levels. Skewed buyers are salted to spread their orders across tasks.
    """
    fact = materialize(fact)
    group_keys = ["rollup_level", "department", "aisle"]
    levels = {
        "aisle": "department, aisle",
        "department": "department, NULL",
        "total": "NULL, NULL",
    }
    num_tasks = estimate_task_count(fact, (len(levels) - 1) * fact.count())
    salt_buckets = salt_bucket_count(fact, ["user_id"], num_tasks)
    salted_key = ["user_id", "part"]
    partitioned = fact.withColumn(
        "part", F.pmod(F.hash("order_id"), salt_buckets)
    ).repartition(num_tasks, *salted_key)
    # Use stack(): grouping sets would lose the output partitioning and trigger another shuffle.
    stack_args = ", ".join(f"'{level}', {columns}" for level, columns in levels.items())
    lines = partitioned.selectExpr(
        *salted_key,
        "order_id",
        "reordered",
        f"stack({len(levels)}, {stack_args}) AS ({', '.join(group_keys)})",
    )
    per_order = lines.groupBy(*salted_key, "order_id", *group_keys).agg(
        F.count("*").alias("lines"),
        F.sum("reordered").alias("flag_sum"),
        F.count("reordered").alias("flags"),
    )
    sums = [F.sum(name).alias(name) for name in ("lines", "flag_sum", "flags")]
    per_user = per_order.groupBy(*salted_key, *group_keys).agg(
        F.count("*").alias("orders"), *sums
    )
    subtotals = per_user.groupBy(
        *group_keys, F.when(salt_buckets > 1, F.col("user_id")).alias("busy")
    ).agg(F.count("user_id").alias("users"), F.sum("orders").alias("orders"), *sums)
    return subtotals.groupBy(*group_keys).agg(
        F.sum("lines").alias("line_count"),
        F.sum("orders").alias("order_count"),
        F.sum(F.expr("if(busy IS NULL, users, 1)")).alias("user_count"),
        F.try_divide(F.sum("flag_sum"), F.sum("flags")).alias("reorder_rate"),
    )


def compute_basket_size_distribution(fact: DataFrame) -> DataFrame:
    """Count orders by basket size, with each size's share and cumulative share of orders.

    The unpartitioned windows run over the histogram, which stays small: n lines give fewer than
    ``sqrt(2n)`` distinct sizes.
    """
    by_size = basket_size(fact).groupBy(F.col("line_count").alias("basket_size"))
    order_count = F.sum("order_count")
    total_orders = order_count.over(Window.partitionBy())
    return by_size.agg(F.count("*").alias("order_count")).withColumns(
        {
            "order_share": F.col("order_count") / total_orders,
            "cumulative_share": order_count.over(Window.orderBy("basket_size"))
            / total_orders,
        }
    )


def compute_reorder_rate_by_factor(silver: SilverTables) -> DataFrame:
    """Compute line count and reorder rate by cart position, hour, weekday and whole gap days."""
    lines = silver.with_orders(
        silver.lines,
        "order_hour_of_day",
        "order_dow",
        "days_since_prior_order",
        "is_first_order",
    )
    factors = [
        F.col("add_to_cart_order").alias("cart_position"),
        F.col("order_hour_of_day").alias("hour"),
        F.col("order_dow").alias("weekday"),
        F.floor(valid_gap_days()).cast("int").alias("gap_days"),
    ]
    return (
        lines.unpivot("reordered", factors, "factor", "factor_value")
        .groupBy("factor", "factor_value")
        .agg(F.count("*").alias("line_count"), F.avg("reordered").alias("reorder_rate"))
    )


def _sales_sort_order() -> list[Column]:
    return [F.desc("total_sales"), F.asc("product_id")]
