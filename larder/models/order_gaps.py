"""Predict the number of days until a user's next order."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.values import MAX_GAP_DAYS, valid_gap_days
from larder.operators.joins import join_lookup
from larder.sources.scratch import materialize


def predict_gaps(orders: DataFrame) -> DataFrame:
    """Return the actual and predicted gap for each ``train`` and ``test`` order that has a user.

    A user's baseline is the mean of their ``prior`` gaps, smoothed by counting the mean ``train``
    gap as one extra observation to avoid overfitting short histories. A ridge regression on the
    ``train`` orders then predicts the residual from that baseline. ``test`` gaps are never used for
    fitting. If there are no ``train`` gaps, the prediction falls back to the baseline.
    """
    target_orders = materialize(_with_history(orders))
    is_training = (F.col("eval_set") == "train") & F.col("actual_days").isNotNull()
    train_count, mean_gap = (
        target_orders.filter(is_training)
        .agg(F.count("*"), F.avg("actual_days"))
        .first()
    )

    baseline = (F.col("gap_sum") + (mean_gap or 0.0)) / (F.col("gaps") + 1)
    features = {
        "habit": baseline,
        "latest_swing": F.coalesce(F.col("latest_gap") - baseline, F.lit(0.0)),
        "tenure": F.log1p("gaps"),
    }
    examples = target_orders.withColumns(
        {**features, "label": F.col("actual_days") - baseline}
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    if train_count:
        scored_df = (
            LinearRegression(regParam=1.0)
            .fit(examples.filter(is_training))
            .transform(examples)
        )
    else:
        scored_df = examples.withColumn("prediction", F.lit(0.0))

    days = F.least(
        F.greatest(baseline + F.col("prediction"), F.lit(0.0)), F.lit(MAX_GAP_DAYS)
    )
    return scored_df.select(
        "order_id", "user_id", "eval_set", "actual_days", days.alias("predicted_days")
    )


def _with_history(orders: DataFrame) -> DataFrame:
    user_orders = orders.dropna(subset=["user_id"]).withColumn("gap", valid_gap_days())
    history = (
        user_orders.filter((F.col("eval_set") == "prior") & F.col("gap").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count("*").alias("gaps"),
            F.sum("gap").alias("gap_sum"),
            F.max_by("gap", F.struct("order_number", "order_id")).alias("latest_gap"),
        )
    )
    target_orders = user_orders.filter(F.col("eval_set").isin("train", "test")).select(
        "order_id", "user_id", "eval_set", F.col("gap").alias("actual_days")
    )
    return join_lookup(target_orders, history, ["user_id"], "left").fillna(
        0, ["gaps", "gap_sum"]
    )
