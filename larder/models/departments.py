"""Suggest a product's department from its name, to repair rejected rows and flag misclassifications.

Each word votes for the most common department among the training names that contain it. The vote's
weight grows steeply with that department's share, so one discriminative word outweighs generic
words like "mild" or "500". The model is a table of words, so it may be as large as the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.entities import PRODUCTS
from larder.models.holdout import is_held_out
from larder.operators.dedup import latest_by_key
from larder.operators.joins import join_lookup
from larder.plans.cleaning import clean
from larder.sources.scratch import materialize

VOTE_SHARPNESS = 6

# Scale votes to integers so that their sums and any ties do not depend on row order.
_VOTE_SCALE = 10**12


def suggest_departments(raw_products: DataFrame) -> DataFrame:
    """Return every product with its name, valid department (if any) and suggested department.

    Names with no known words fall back to the most common department.
    """
    products = materialize(_get_all_products(raw_products))
    is_training = F.col("department_id").isNotNull() & ~is_held_out("product_id")
    words = F.array_distinct(
        F.regexp_extract_all(F.lower("product_name"), F.lit(r"\S+"), 0)
    )
    product_words = products.select(
        "product_id", "department_id", F.explode(words).alias("word")
    )

    word_votes = materialize(_compute_word_votes(product_words.filter(is_training)))
    product_votes = join_lookup(
        product_words.drop("department_id"), word_votes, ["word"]
    )
    scores = product_votes.groupBy("product_id", "department_id").agg(
        F.sum("vote").alias("count")
    )
    predictions = _get_top_departments(scores, "product_id").select(
        "product_id", "leader"
    )

    fallback = _get_top_departments(
        products.filter(is_training).groupBy("department_id").count()
    ).first()
    suggestion = F.coalesce("leader", F.lit(fallback.leader)).alias(
        "suggested_department_id"
    )
    return products.join(predictions, "product_id", "left").select(
        *products.columns, suggestion
    )


def _get_all_products(raw_products: DataFrame) -> DataFrame:
    """Return the silver products, plus products with only rejected rows under their latest name."""
    valid_df = clean(PRODUCTS, raw_products).select(
        "product_id", "product_name", "department_id"
    )
    names_df = raw_products.select("product_id", "product_name", "batch_id")
    rejected_df = latest_by_key(
        names_df.dropna(subset=["product_id"]), PRODUCTS.keys
    ).join(valid_df, "product_id", "left_anti")
    return valid_df.unionByName(rejected_df.drop("batch_id"), allowMissingColumns=True)


def _get_top_departments(counts: DataFrame, *keys: str) -> DataFrame:
    """Return each key's top department (smallest id on a tie), its count and the total count."""
    return counts.groupBy(*keys).agg(
        F.min_by("department_id", F.struct(-F.col("count"), "department_id")).alias(
            "leader"
        ),
        F.max("count").alias("leading"),
        F.sum("count").alias("all"),
    )


def _compute_word_votes(training_words: DataFrame) -> DataFrame:
    top_departments = _get_top_departments(
        training_words.groupBy("word", "department_id").count(), "word"
    )
    # Smooth by adding 1 to the denominator, so a word seen only once does not get full confidence.
    share = F.col("leading") / (F.col("all") + 1)
    vote = F.ceil(share**VOTE_SHARPNESS * _VOTE_SCALE).alias("vote")
    return top_departments.select("word", F.col("leader").alias("department_id"), vote)
