"""Data quality checks of raw rows against the documented keys and value ranges."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.entities import LINES, ORDERS, Entity
from larder.functions.values import any_null, any_of
from larder.operators.combine import union_with_source_label
from larder.operators.joins import join_lookup
from larder.sources.scratch import materialize


def get_value_rules(entity: Entity) -> dict[str, Column]:
    """Return validation predicates by column name. A false or null result is a violation."""
    if entity is ORDERS:
        gap_days = F.col("days_since_prior_order")
        return {
            "user_id": F.col("user_id").isNotNull(),
            "eval_set": F.col("eval_set").isin("prior", "train", "test"),
            "order_number": F.col("order_number") >= 1,
            "order_dow": F.col("order_dow").between(0, 6),
            "order_hour_of_day": F.col("order_hour_of_day").between(0, 23),
            "days_since_prior_order": gap_days.isNull()
            | ((gap_days >= 0) & (gap_days < math.inf)),
        }
    if entity is LINES:
        return {
            "add_to_cart_order": F.col("add_to_cart_order") >= 1,
            "reordered": F.col("reordered").isin(0, 1),
        }
    return {}


def count_violations(entity: Entity, df: DataFrame) -> DataFrame:
    """Count the rows violating each rule: ``null_key``, ``duplicate_key`` and the value rules."""
    non_null_key_count = F.count_if(~any_null(entity.keys))
    counts = {
        "null_key": F.count("*") - non_null_key_count,
        "duplicate_key": non_null_key_count - F.count_distinct(*entity.keys),
    } | {
        name: F.count("*") - F.count_if(rule)
        for name, rule in get_value_rules(entity).items()
    }
    summary_df = df.agg(*(count.alias(name) for name, count in counts.items()))
    return summary_df.unpivot([], list(counts), "rule_name", "violations")


def count_key_conflicts(entity: Entity, df: DataFrame) -> DataFrame:
    """Count the distinct keys, duplicate keys and keys with conflicting values in each batch.

    Unless its source is deduplicated first, a merge would match a duplicate key's target row
    more than once.
    """

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    value_columns = [name for name in entity.source_columns if name not in entity.keys]
    per_key_df = df.groupBy("batch_id", *entity.keys).agg(
        (F.count("*") > 1).alias("repeated"),
        any_of(map(has_conflict, value_columns)).alias("conflicting"),
    )
    has_key = ~any_null(entity.keys)
    return per_key_df.groupBy("batch_id").agg(
        F.count_if(has_key).alias("key_count"),
        F.count_if(has_key & F.col("repeated")).alias("repeated_keys"),
        F.count_if(has_key & F.col("conflicting")).alias("conflicting_keys"),
    )


def count_changes_by_delivery(entity: Entity, df: DataFrame) -> DataFrame:
    """Count the new keys, new values for existing keys and duplicate rows in each batch.

    A batch with only duplicates is a redelivery. Rows with a null in any key column are excluded.
    """
    keyed_df = df.filter(~any_null(entity.keys))
    first_seen = F.min("batch_id").alias("batch_id")
    versions_df = keyed_df.groupBy(*entity.source_columns).agg(first_seen)
    keys_df = versions_df.groupBy(*entity.keys).agg(first_seen)
    tables = {"row": keyed_df, "version": versions_df, "key": keys_df}
    batch_ids_by_kind = {
        kind: table.select("batch_id") for kind, table in tables.items()
    }
    row_count, version_count, key_count = (
        F.count_if(F.col("kind") == kind) for kind in tables
    )
    events_df = union_with_source_label(batch_ids_by_kind, "kind")
    return events_df.groupBy("batch_id").agg(
        key_count.alias("new_keys"),
        (version_count - key_count).alias("new_values"),
        (row_count - version_count).alias("repeats"),
    )


def find_name_variants(df: DataFrame, key_column: str, name_column: str) -> DataFrame:
    """Return each distinct name per key, with its batch range and the key's number of variants."""
    # Null keys form a group too; wrapping the key in a struct makes the join null-safe.
    join_key = F.struct(key_column).alias("_group")
    variants_df = materialize(
        df.groupBy(key_column, name_column).agg(
            F.count("*").alias("row_count"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
        )
    ).select("*", join_key)
    variant_counts = variants_df.groupBy("_group").agg(F.count("*").alias("variants"))
    return join_lookup(variants_df, variant_counts, ["_group"]).drop("_group")
