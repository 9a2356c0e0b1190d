"""Entry points that train and apply each model on the bronze history in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from larder.entities import LINES, ORDERS, PRODUCTS
from larder.models.departments import suggest_departments
from larder.models.order_gaps import predict_gaps
from larder.models.recommendations import recommend
from larder.models.reorders import predict_reorders
from larder.models.segments import segment_users
from larder.plans.history import build_cleaned_view, build_silver_view
from larder.sources.dataset import Dataset


def reorder_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each previously bought product is in a user's next order."""
    return predict_reorders(build_silver_view(Dataset(spark, data_dir)))


def next_order_gap_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of days until each user's next order."""
    return predict_gaps(build_cleaned_view(Dataset(spark, data_dir), ORDERS))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into eight segments by the departments they buy from."""
    return segment_users(
        build_silver_view(Dataset(spark, data_dir)).fact("user_id", "department")
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each user that they have not bought yet."""
    return recommend(build_silver_view(Dataset(spark, data_dir)))


def department_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's current department and the department predicted from its name."""
    return suggest_departments(Dataset(spark, data_dir).bronze(PRODUCTS))
