"""Prediction of which previously bought products will be in a user's next order.

A user's target is their ``train`` or ``test`` order with the highest ID. All features come from
``prior`` orders, so the target basket is used only for the label. One user in five is held out of
training to evaluate the model on unseen users.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.values import flag
from larder.models.holdout import is_held_out
from larder.operators.dedup import count_duplicates
from larder.operators.joins import join_lookup
from larder.plans.fact import SilverTables
from larder.sources.scratch import materialize


def predict_reorders(silver: SilverTables) -> DataFrame:
    """Predict the reorder ``probability`` per previously bought product, for users with a target.

    ``label`` indicates whether a ``train`` target contains the product, and is null for ``test``.
    """
    users = materialize(_get_users_with_target(silver.orders))
    purchases = join_lookup(
        materialize(_aggregate_purchases(silver, users)), users, ["user_id"]
    )
    examples = purchases.select(
        "user_id",
        "product_id",
        F.when(F.col("target.eval_set") == "train", F.col("in_target")).alias("label"),
        "times",
        "prior_orders",
        _orders_since("first_number").alias("since_first"),
        _orders_since("last_number").alias("since_last"),
    )
    # These small counts have few distinct combinations. Deduplicating and weighting by frequency
    # gives the same model from a training set that barely grows with the data.
    train_df = examples.filter(F.col("label").isNotNull() & ~is_held_out("user_id"))
    train_df = materialize(count_duplicates(train_df.drop("user_id", "product_id")))

    if train_df.select("label").distinct().count() < 2:
        # A classifier needs two classes, so fall back to the product's share of prior orders.
        scored = examples.withColumn("probability", _smoothed_order_share())
    else:
        classifier = LogisticRegression(
            regParam=1e-3, maxIter=30, tol=1e-4, weightCol="copies"
        )
        scored = classifier.fit(_with_features(train_df)).transform(
            _with_features(examples)
        )
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    return scored.select("user_id", "product_id", "label", "probability")


def _get_users_with_target(orders: DataFrame) -> DataFrame:
    is_prior = F.col("eval_set") == "prior"
    target_candidate = F.when(
        F.col("eval_set").isin("train", "test"), F.struct("order_id", "eval_set")
    )
    users = orders.groupBy("user_id").agg(
        F.max(target_candidate).alias("target"),
        F.count_if(is_prior).alias("prior_orders"),
        F.max(F.when(is_prior, F.col("order_number"))).alias("latest_number"),
    )
    return users.dropna(subset=["user_id", "target"])


def _aggregate_purchases(silver: SilverTables, users: DataFrame) -> DataFrame:
    """Aggregate prior purchases per user and product: count, first and last order, target flag."""
    is_prior = F.col("eval_set") == "prior"
    order_number = F.col("order_number")
    orders = silver.orders.select(
        "order_id", "user_id", is_prior.alias("is_prior"), order_number
    )
    relevant_orders = (
        join_lookup(orders, users.select("user_id", "target"), ["user_id"])
        .withColumn("is_target", F.col("order_id") == F.col("target.order_id"))
        .filter(F.col("is_prior") | F.col("is_target"))
        .drop("target")
    )
    prior_order_number = F.when(F.col("is_prior"), order_number)
    return (
        silver.look_up(silver.lines, relevant_orders, "order_id", bound=orders)
        .groupBy("user_id", "product_id")
        .agg(
            F.count_if("is_prior").alias("times"),
            F.min(prior_order_number).alias("first_number"),
            F.max(prior_order_number).alias("last_number"),
            F.max(flag(F.col("is_target"))).alias("in_target"),
        )
        .filter(F.col("times") > 0)
    )


def _smoothed_order_share() -> Column:
    """Return the share of the user's orders containing the product, smoothed to avoid 0 and 1."""
    return F.col("times") / (F.col("prior_orders") + 1)


def _orders_since(order_number_col: str) -> Column:
    """Count the orders since the given one, clamped because order numbers have nulls and gaps."""
    distance = F.col("latest_number").cast("bigint") - F.col(order_number_col)
    return F.least(F.greatest(distance, F.lit(0)), F.col("prior_orders"))


def _with_features(examples: DataFrame) -> DataFrame:
    purchase_opportunities = F.greatest(F.col("since_first") + 1, F.col("times"))
    features = F.array(
        F.log(_smoothed_order_share() / (1 - _smoothed_order_share())),
        F.col("times") / (purchase_opportunities + 1),
        F.log("times"),
        F.log("prior_orders"),
        F.log1p("since_last"),
    )
    return examples.withColumn("features", array_to_vector(features))
