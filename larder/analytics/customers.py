"""Customer purchase behaviour and how it changes across orders.

A user's orders are sorted by ``order_number`` and then ``order_id``; orders with a null user or
order number are excluded from the sequence. A shared walk-in account can hold a large share of all
orders, so to avoid skew no window here spans all of a user's rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.entities import LINES
from larder.functions.values import valid_gap_days
from larder.operators.combine import union_all
from larder.operators.joins import join_lookup
from larder.operators.ordered import add_window_columns
from larder.plans.fact import SilverTables
from larder.sources.scratch import materialize

_USER_KEY = ["user_id"]
_ORDER_SORT_COLUMNS = ["order_number", "order_id"]


def compute_purchase_frequency(fact: DataFrame) -> DataFrame:
    """Compute each user's order count, line count, mean basket size and line-level reorder rate."""
    line_count = F.count("*")
    order_count = F.count_distinct("order_id")
    return (
        fact.dropna(subset=_USER_KEY)
        .groupBy("user_id")
        .agg(
            order_count.alias("order_count"),
            line_count.alias("line_count"),
            (line_count / order_count).alias("mean_basket"),
            F.avg("reordered").alias("reorder_rate"),
        )
    )


def compute_retention_curve(orders: DataFrame) -> DataFrame:
    """Compute how many users stop at or reach each order count, and the share who order again.

    The unpartitioned windows run over the histogram, which stays small: n orders give fewer than
    ``sqrt(2n)`` distinct counts.
    """
    per_user = (
        orders.dropna(subset=_USER_KEY)
        .groupBy("user_id")
        .agg(F.count("*").alias("order_count"))
    )
    histogram = per_user.groupBy("order_count").agg(F.count("*").alias("users_exactly"))
    user_count = F.sum("users_exactly")
    users_at_least = user_count.over(Window.orderBy(F.desc("order_count")))
    return histogram.withColumns(
        {
            "users_at_least": users_at_least,
            "reach_share": users_at_least / user_count.over(Window.partitionBy()),
            "continue_rate": (users_at_least - F.col("users_exactly")) / users_at_least,
        }
    )


def build_purchase_history(silver: SilverTables) -> DataFrame:
    """Compute frequency, first purchase, recency and mean cart position per user and product."""
    orders = _select_sequenced_orders(silver.orders)
    ranked_orders = add_window_columns(
        orders,
        _USER_KEY,
        _ORDER_SORT_COLUMNS,
        running={"position": F.lit(1)},
        overall={"orders": F.lit(1)},
    )
    purchase_count = F.count("*")
    last_position = F.max("position")
    order_count = F.max("orders")
    return (
        silver.look_up(silver.lines, ranked_orders, "order_id", bound=orders)
        .groupBy("user_id", "product_id")
        .agg(
            purchase_count.alias("times_bought"),
            F.min("position").alias("first_position"),
            last_position.alias("last_position"),
            (order_count - last_position).alias("orders_since_last"),
            (purchase_count / order_count).alias("order_share"),
            F.avg("add_to_cart_order").alias("mean_cart_position"),
        )
    )


def compute_repurchase_intervals(
    silver: SilverTables, block_orders: int = 100_000
) -> DataFrame:
    """Compute the mean and exact median days between purchases by the same user, per product.

    Orders have no date, so an order's day is the running sum of its user's known gaps. Each user's
    orders are partitioned into blocks of ``block_orders``, and intervals that cross a block
    boundary are derived from the blocks' first and last days.
    """
    orders = _select_sequenced_orders(
        silver.orders.withColumn("gap", F.coalesce(valid_gap_days(), F.lit(0.0))), "gap"
    )
    dated_orders = add_window_columns(
        orders,
        _USER_KEY,
        _ORDER_SORT_COLUMNS,
        running={"position": F.lit(1), "day": F.col("gap")},
        overall={"orders": F.lit(1)},
    )
    block = F.ceil(F.col("position") / block_orders).alias("block")
    is_split = (F.col("orders") > block_orders).alias("is_split")
    purchases = silver.look_up(silver.lines, dated_orders, "order_id", bound=orders)
    purchases = materialize(
        purchases.select("user_id", "product_id", "day", block, is_split)
    )

    block_window = Window.partitionBy("user_id", "product_id", "block").orderBy("day")
    within_block = purchases.withColumn(
        "days", F.col("day") - F.lag("day").over(block_window)
    )
    cross_block_window = Window.partitionBy("user_id", "product_id").orderBy("block")
    cross_block = (
        purchases.filter("is_split")
        .groupBy("user_id", "product_id", "block")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
        .withColumn(
            "days", F.col("first_day") - F.lag("last_day").over(cross_block_window)
        )
    )
    intervals = union_all(
        df.select("product_id", "days") for df in (within_block, cross_block)
    )
    return _summarize_intervals(
        intervals.dropna().groupBy("product_id", "days").count()
    )


def compute_basket_overlap(silver: SilverTables) -> DataFrame:
    """Compare each basket with the user's previous one: products kept, added and dropped."""
    lines = materialize(silver.lines.select(*LINES.keys))
    orders = _select_sequenced_orders(silver.orders)
    order_pairs = add_window_columns(
        orders.join(
            lines.groupBy("order_id").agg(F.count("*").alias("size")), "order_id"
        ),
        _USER_KEY,
        _ORDER_SORT_COLUMNS,
        previous={
            "previous_order_id": F.col("order_id"),
            "previous_size": F.col("size"),
        },
    )
    order_pairs = materialize(order_pairs.dropna())
    # Semi-join to the previous order on the full line key to avoid collecting baskets into arrays.
    repeated = join_lookup(
        lines, order_pairs.select("order_id", "previous_order_id"), ["order_id"]
    ).join(
        lines.withColumnRenamed("order_id", "previous_order_id"),
        ["previous_order_id", "product_id"],
        "left_semi",
    )
    overlap = F.coalesce("count", F.lit(0))
    size = F.col("size")
    previous_size = F.col("previous_size")
    return order_pairs.join(
        repeated.groupBy("order_id").count(), "order_id", "left"
    ).select(
        "order_id",
        "user_id",
        "previous_order_id",
        overlap.alias("kept"),
        (size - overlap).alias("added"),
        (previous_size - overlap).alias("dropped"),
        (overlap / (size + previous_size - overlap)).alias("jaccard"),
    )


def _select_sequenced_orders(orders: DataFrame, *columns: str) -> DataFrame:
    return orders.select(*_USER_KEY, *_ORDER_SORT_COLUMNS, *columns).dropna(
        subset=_USER_KEY + _ORDER_SORT_COLUMNS
    )


def _summarize_intervals(histogram: DataFrame) -> DataFrame:
    """Compute the count, mean and median of each product's repurchase intervals.

    The median is derived from cumulative counts to avoid collecting a best seller's intervals.
    """
    count, running_count, total_count, days = map(
        F.col, ("count", "reached", "size", "days")
    )
    ranked = add_window_columns(
        histogram,
        ["product_id"],
        ["days"],
        running={"reached": count},
        overall={"size": count},
    )
    lower_median = F.min(F.when(2 * running_count >= total_count, days))
    upper_median = F.min(F.when(2 * running_count > total_count, days))
    return ranked.groupBy("product_id").agg(
        F.sum(count).alias("repurchases"),
        (F.sum(days * count) / F.sum(count)).alias("mean_days"),
        ((lower_median + upper_median) / 2).alias("median_days"),
    )
