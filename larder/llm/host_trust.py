"""Propagate trust and distrust over the host link graph using only built-in Spark functions.

Trust (TrustRank) is personalised PageRank from trusted seeds, on the premise that good hosts rarely
link to bad ones (Gyöngyi et al., 2004). Distrust (Anti-TrustRank) is the same random walk from
blocked seeds over reversed edges, so it reaches hosts that link to bad ones (Krishnan and Raj,
2006). Both walks are computed in the same joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import join_lookup, make_lookup_joiner
from larder.sources.scratch import materialize, release, scratch_scope

_WALK_KEYS = ["trusted", "host"]


def score_hosts(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, steps: int = 20
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores for each ``host`` reached from a seed.

    Each seed starts with unit mass, so adding unrelated seeds does not dilute scores. In each
    iteration a host retains ``1 - damping`` of its incoming mass and splits the rest evenly across
    its edges. Duplicate rows count once; self-loops and rows containing nulls are ignored.

    Args:
        edges: links from a ``source`` host to a ``target`` host.
        seeds: ``host`` and a ``trusted`` flag, false if blocked. A host may appear with both.
    """
    with scratch_scope() as keep:
        transitions = materialize(_moves(edges, damping))
        initial_score = F.lit(1 - damping)
        seed_keys = seeds.select(*_WALK_KEYS).dropna().distinct()
        state = materialize(
            seed_keys.withColumns({"score": initial_score, "arrived": initial_score})
        )
        reachable = transitions.select("trusted", "next").union(
            state.select(*_WALK_KEYS)
        )
        join_transitions = make_lookup_joiner(
            transitions, _WALK_KEYS, bound=reachable, spread_by=["next"]
        )
        for _ in range(steps if transitions.count() else 0):
            contribution = F.col("arrived") * F.col("share")
            messages = join_transitions(state.filter("arrived > 0"), "inner")
            messages = messages.select("trusted", "next", contribution, contribution)
            grouped = (
                state.withColumn("arrived", F.lit(0.0))
                .union(messages)
                .groupBy(*_WALK_KEYS)
            )
            sums = (F.sum(name).alias(name) for name in ("score", "arrived"))
            previous_state, state = state, materialize(grouped.agg(*sums))
            release(previous_state)
        return keep(
            state.groupBy("host").agg(
                F.sum(F.expr("IF(trusted, score, 0)")).alias("trust"),
                F.sum(F.expr("IF(trusted, 0, score)")).alias("distrust"),
            )
        )


def _moves(edges: DataFrame, damping: float) -> DataFrame:
    """Return the damped transition weight (``share``) from ``host`` to ``next`` for both walks."""
    distinct_edges = (
        edges.select("source", "target").filter("source != target").distinct()
    )
    directions = "stack(2, true, source, target, false, target, source)"
    walk_edges = materialize(distinct_edges).selectExpr(
        f"{directions} AS (trusted, host, next)"
    )
    weights = walk_edges.groupBy(*_WALK_KEYS).agg(
        (damping / F.count("*")).alias("share")
    )
    return join_lookup(walk_edges, weights, _WALK_KEYS)
