"""Graph algorithms on an edge list with integer node IDs.

No step collects a node's neighbours, so a high-degree node is distributed across many tasks.
Intermediate results are materialized to truncate lineage and survive executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_lookup, make_lookup_joiner
from larder.sources.scratch import materialize, release

_CHECKPOINT_INTERVAL = 5


def to_directed_edges(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Expand each undirected edge into two directed edges from ``source`` to ``target``."""
    directions = [
        F.struct(F.col(source).alias("source"), F.col(target).alias("target"))
        for source, target in ((one, other), (other, one))
    ]
    return edges.select(F.inline(F.array(*directions)), "*").drop(one, other)


def connected_components(edges: DataFrame, one: str, other: str) -> DataFrame:
    """Label each connected ``node`` with its ``component``, the smallest reachable node ID.

    The smallest node of each component is omitted from the result. Uses the alternating
    large-star/small-star algorithm (Kiveris et al., 2014), which converges in a logarithmic number
    of iterations even for one long chain.
    """
    current_edges = materialize(
        edges.filter(F.col(one) != F.col(other))
        .select(F.greatest(one, other).alias("high"), F.least(one, other).alias("low"))
        .distinct()
    )
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        large_star_edges = materialize(_large_star(current_edges))
        current_edges = materialize(_small_star(large_star_edges))
        release(previous_edges, large_star_edges)
    return current_edges.select(
        F.col("high").alias("node"), F.col("low").alias("component")
    )


def page_rank(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and degree (``neighbours``) of each ``node``.

    ``edges`` must have ``source``, ``target`` and a positive ``weight``, and contain every edge in
    both directions.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    nodes = materialize(
        edges.groupBy("source").agg(
            F.count("*").alias("neighbours"), F.sum("weight").alias("out")
        )
    )
    uniform_score = 1 / max(nodes.count(), 1)
    join_edges = make_lookup_joiner(
        edges, ["source"], bound=nodes, spread_by=["target"]
    )
    incoming_score = F.sum(F.col("score") * F.col("weight") / F.col("out"))

    scores = nodes.withColumn("score", F.lit(uniform_score))
    for iteration in range(1, iterations + 1):
        # Edges are symmetric, so a node's incoming edges also give its degree and out-weight.
        scores = (
            join_edges(scores, "inner")
            .groupBy(F.col("target").alias("source"))
            .agg(
                F.count("*").alias("neighbours"),
                F.sum("weight").alias("out"),
                ((1 - damping) * uniform_score + damping * incoming_score).alias(
                    "score"
                ),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.select(F.col("source").alias("node"), "neighbours", "score")


def _get_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_lookup(edges, _get_min_neighbours(edges, "high"), ["high"])
    endpoint = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        endpoint.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = (
        to_directed_edges(edges, "high", "low")
        .groupBy("source")
        .agg(F.count("*").alias("degree"), F.min("target").alias("lowest"))
    )
    return nodes.filter(
        (F.col("lowest") < F.col("source")) & (F.col("degree") > 1)
    ).isEmpty()
