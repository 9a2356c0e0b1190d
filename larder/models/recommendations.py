"""Recommendations of products a user has not bought yet, learned from ``prior`` orders.

A product's base score is its number of buyers, boosted by its association with each product in
the user's history. A product with no such association keeps its base score, so a user's top
products are all either associated with their history or near the top of the popularity ranking.
Scoring only those candidates gives the exact top N over the whole catalogue, without a cross join
of users and products.
"""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from larder.analytics.baskets import basket_count, directed_pairs, product_pairs
from larder.operators.combine import union_all
from larder.operators.joins import join_lookup, salt_bucket_count, estimate_task_count
from larder.operators.ordered import add_window_columns, top_n_per_group
from larder.plans.fact import SilverTables
from larder.sources.scratch import materialize

MIN_GAIN = 0.1
# Pseudo-count of baskets without the other product, to avoid inflated confidence for rare products.
SHRINKAGE = 20
BOOST = 8

_GAIN_SCALE = 10_000
_RANKS_PER_ROW = 1024
_POPULARITY_CUTOFFS = (16, 32, 128, 1024)


def recommend(
    silver: SilverTables,
    top_n: int = 10,
    min_gain: float = MIN_GAIN,
    boost: float = BOOST,
) -> DataFrame:
    """Return the ``top_n`` unpurchased products per user with a history, ranked by ``pick_rank``.

    Args:
        min_gain: how much a product must raise another's probability of being in the basket to
            count as an association. A product's gains sum to less than its mean basket size, so
            it can have only a few associations.
        boost: weight of the summed gains in the multiplier applied to a product's popularity.
    """
    prior_lines = materialize(
        silver.with_orders(silver.lines, "user_id", "eval_set")
        .filter((F.col("eval_set") == "prior") & F.col("user_id").isNotNull())
        .select("order_id", "product_id", "user_id")
    )
    num_tasks = estimate_task_count(prior_lines)
    salt = F.pmod(
        F.hash("product_id"), salt_bucket_count(prior_lines, ["user_id"], num_tasks)
    )

    def group_by_user_and_product(df: DataFrame) -> GroupedData:
        partitioned = df.withColumn("part", salt).repartition(
            num_tasks, "user_id", "part"
        )
        return partitioned.groupBy("user_id", "part", "product_id")

    history = materialize(
        group_by_user_and_product(prior_lines).count().select("user_id", "product_id")
    )
    popularity = materialize(_rank_by_popularity(history))

    associations = materialize(_compute_association_gains(prior_lines, min_gain))
    matched = join_lookup(history, associations, ["product_id"], spread_by=["user_id"])
    associated = matched.select(
        "user_id", F.col("other_id").alias("product_id"), "gain"
    )
    purchased = history.withColumn("owned", F.lit(True))
    candidates = (
        group_by_user_and_product(
            union_all(
                [
                    associated,
                    _get_popular_candidates(history, popularity, top_n),
                    purchased,
                ]
            )
        )
        .agg(F.sum("gain").alias("gain"), F.count("owned").alias("owned"))
        .filter(F.col("owned") == 0)
        .drop("part", "owned")
    )
    score = F.col("buyers") * (1 + boost * F.coalesce("gain", F.lit(0)) / _GAIN_SCALE)
    scored = join_lookup(
        candidates, popularity, ["product_id"], spread_by=["user_id"], skew_like=history
    )
    order_by = [F.desc("score"), "product_id"]
    ranked = top_n_per_group(
        scored.withColumn("score", score), ["user_id"], order_by, top_n, "pick_rank"
    )
    return ranked.select("user_id", "pick_rank", "product_id", "score")


def _rank_by_popularity(history: DataFrame) -> DataFrame:
    buyer_counts = history.groupBy("product_id").agg(F.count("*").alias("buyers"))
    unranked = buyer_counts.withColumn("shortfall", -F.col("buyers"))
    ranked = add_window_columns(
        unranked, [], ["shortfall", "product_id"], running={"rank": F.lit(1)}
    )
    return ranked.drop("shortfall")


def _compute_association_gains(prior_lines: DataFrame, min_gain: float) -> DataFrame:
    """Compute pair gains as scaled integers, so that sums and ties do not depend on row order."""
    confidence = F.col("pair_orders") / (F.col("orders") + SHRINKAGE)
    gain = confidence - F.col("other_orders") / max(basket_count(prior_lines), 1)
    strong_pairs = directed_pairs(product_pairs(prior_lines)).filter(gain >= min_gain)
    return strong_pairs.select(
        "product_id", "other_id", F.floor(gain * _GAIN_SCALE).alias("gain")
    )


def _get_popular_candidates(
    history: DataFrame, popularity: DataFrame, top_n: int
) -> DataFrame:
    """Return enough of the most popular products per user to include ``top_n`` unpurchased ones."""
    depth, first_rank = F.col("depth"), F.col("first")
    # Only purchases ranked within a cutoff can displace candidates within that cutoff.
    required_depths = {
        cutoff: F.count_if(F.col("rank") <= cutoff) + top_n
        for cutoff in _POPULARITY_CUTOFFS
    }
    valid_depths = (
        F.when(required <= cutoff, required)
        for cutoff, required in required_depths.items()
    )
    top_products = popularity.filter(F.col("rank") <= max(_POPULARITY_CUTOFFS))
    # Explode the ranks in two steps, so that a very large history is distributed across tasks.
    rank_blocks = (
        history.join(F.broadcast(top_products), "product_id", "left")
        .groupBy("user_id")
        .agg(F.coalesce(*valid_depths, F.count("*") + top_n).alias("depth"))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), depth, F.lit(_RANKS_PER_ROW)))
        )
        .repartition("user_id", "first")
    )
    rank = F.explode(
        F.sequence(first_rank, F.least(first_rank + _RANKS_PER_ROW - 1, depth))
    )
    user_ranks = rank_blocks.select("user_id", rank.alias("rank"))
    return join_lookup(user_ranks, popularity, ["rank"]).select("user_id", "product_id")
