"""Cross-group candidate pair generation with prefix and positional filtering (Xiao et al., 2008).

This provides an exact search of oversized LSH buckets. With each set's shingles sorted by ascending
document frequency, two similar sets must share a rare shingle, and their overlap is bounded by the
number of shingles from that position on. Texts that only share a frequent passage are therefore
not paired. Neither are texts that are already in the same group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import join_lookup
from larder.sources.scratch import materialize


def find_cross_group_candidates(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return a superset of the cross-group pairs with at least ``percent`` Jaccard similarity.

    ``shingle_sets`` must have the columns ``node``, ``group``, ``size`` and ``shingles``. Pairs are
    returned as (``node``, ``other``), where ``other`` is the lower id.
    """
    prefixes = materialize(_build_prefixes(shingle_sets, percent))
    # Matching a set of equal or greater size requires more overlap, so a shorter prefix is indexed.
    index_prefixes = prefixes.filter(
        _meets_jaccard_threshold(F.col("rest"), 2 * F.col("size"), percent)
    ).select(
        "shingle",
        F.col("group").alias("other_group"),
        F.col("node").alias("other"),
        F.col("size").alias("other_size"),
        F.col("rest").alias("other_rest"),
    )
    max_overlap = F.least("rest", "other_rest")
    could_match = (F.col("other_size") <= F.col("size")) & _meets_jaccard_threshold(
        max_overlap, F.col("size") + F.col("other_size"), percent
    )

    # Prune against each group's best-case bounds per shingle before joining individual sets.
    group_bounds = index_prefixes.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("other_size"), F.max("other_rest").alias("other_rest")
    )
    candidates = join_lookup(
        prefixes, group_bounds, ["shingle"], bound=prefixes, spread_by=["node"]
    )
    candidates = candidates.filter(
        (F.col("group") != F.col("other_group")) & could_match
    )
    pairs = candidates.drop("other_size", "other_rest").join(
        index_prefixes, ["shingle", "other_group"]
    )
    pair_cols = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return pairs.filter(could_match).select(*pair_cols).distinct()


def _build_prefixes(shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return each set's prefix shingles, with ``rest`` counting the shingles from that position on."""
    exploded = shingle_sets.select(
        "node", "group", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        (F.min("group") < F.max("group")).alias("crosses_groups"),
    )
    cross_group_counts = materialize(
        shingle_stats.filter("crosses_groups").drop("crosses_groups")
    )
    shared_shingles = join_lookup(
        exploded, cross_group_counts, ["shingle"], spread_by=["node"]
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    ranked = shared_shingles.withColumn(
        "rest", F.row_number().over(frequency_window).cast("bigint")
    )
    return ranked.filter(100 * F.col("rest") >= percent * F.col("size")).drop("holders")


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, percent: int
) -> Column:
    return 100 * overlap >= percent * (total_size - overlap)
