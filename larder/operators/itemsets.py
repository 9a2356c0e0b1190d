"""Frequent itemset mining that extends itemsets by one item per iteration.

MLlib's FP-growth merges all baskets containing an item into one in-memory tree, which grows with
the data. Here each iteration is an ordinary aggregation that combines map-side and can spill. The
state has one row per frequent itemset and distinct basket suffix (``tail``). An item is pruned
from a suffix as soon as it no longer forms a frequent extension, so subsets are never enumerated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.combine import union_all
from larder.operators.joins import join_lookup
from larder.sources.scratch import materialize, release


def find_frequent_itemsets(group_items: DataFrame, min_groups: int) -> DataFrame:
    """Find all itemsets that occur in at least ``min_groups`` groups.

    Returns each itemset's ``items`` in ascending order and its support count in ``groups``.

    ``group_items`` must be a materialized table of distinct, non-null ``group`` and ``item`` pairs.
    Set the threshold in proportion to the group count, as that bounds the number of frequent items.
    """
    item_counts = group_items.groupBy("item").agg(F.count("*").alias("groups"))
    frequent_items = materialize(item_counts.filter(F.col("groups") >= min_groups))
    itemset_dfs = [frequent_items.select(F.array("item").alias("items"), "groups")]

    # Sort rare items first, so that the most common ones end suffixes instead of starting them.
    items_by_support = F.sort_array(F.collect_list(F.struct("groups", "item")))["item"]
    state = (
        join_lookup(group_items, frequent_items, ["item"])
        .groupBy("group")
        .agg(items_by_support.alias("tail"))
        .select(F.slice("tail", 1, 0).alias("items"), "tail", F.lit(1).alias("groups"))
    )
    to_release = []
    while True:
        state = materialize(_extend_itemsets(state))
        release(*to_release)
        to_release = [state]
        extensions = materialize(
            state.withColumn("item", F.explode("tail"))
            .groupBy("items", "item")
            .agg(F.sum("groups").alias("groups"))
            .filter(F.col("groups") >= min_groups)
        )
        if extensions.isEmpty():
            release(state, extensions)
            return union_all(itemset_dfs)
        extended_itemset = F.sort_array(F.array_append("items", F.col("item")))
        itemset_dfs.append(extensions.select(extended_itemset.alias("items"), "groups"))
        extensions_by_itemset = extensions.groupBy("items").agg(
            F.collect_list("item").alias("viable")
        )
        state = join_lookup(state, extensions_by_itemset, ["items"]).withColumn(
            "tail", F.filter("tail", lambda item: F.array_contains("viable", item))
        )


def _extend_itemsets(state: DataFrame) -> DataFrame:
    """Extend each itemset by each suffix item but the last; later items form the new suffix."""
    tail_length = F.size("tail")
    exploded_items = F.posexplode(F.slice("tail", 1, tail_length - 1)).alias(
        "index", "item"
    )
    return (
        state.filter(tail_length > 1)
        .select("items", "tail", "groups", exploded_items)
        .groupBy(
            F.array_append("items", F.col("item")).alias("items"),
            F.slice("tail", F.col("index") + 2, tail_length).alias("tail"),
        )
        .agg(F.sum("groups").alias("groups"))
    )
