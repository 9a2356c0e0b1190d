"""Customer segmentation by the departments that users buy from.

Profiles are sparse, so the cost per user scales with the number of departments they buy from
rather than the total number of departments.
"""

import json

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.operators.dedup import count_duplicates
from larder.operators.joins import join_lookup
from larder.operators.ordered import add_window_columns
from larder.sources.scratch import materialize

_MAX_ITERATIONS = 50
_TOLERANCE = 1e-3


def segment_users(fact: DataFrame, segments: int = 8, seed: int = 42) -> DataFrame:
    """Return each user's k-means ``segment`` and ``distance`` from that segment's mean profile.

    A profile is the user's share of order lines per department name, with null as its own
    category. Every segment is non-empty unless there are fewer distinct profiles than segments.
    """
    lines = fact.dropna(subset=["user_id"]).select(
        "user_id", F.struct("department").alias("name")
    )
    counts = materialize(lines.groupBy("user_id", "name").count())
    departments = counts.select("name").distinct()
    department_index = materialize(
        add_window_columns(departments, [], ["name"], running={"number": F.lit(1)})
    )
    profiles = materialize(
        _build_profiles(join_lookup(counts, department_index, ["name"]))
    )
    # Many low-activity users share a few profiles. Deduplicating them into weighted points is
    # cheaper and stops them from dominating the initial cluster centres.
    distinct_profiles = materialize(count_duplicates(profiles, ["shares"]))
    num_features = department_index.count()

    centres = np.zeros((1, num_features))
    if (num_clusters := distinct_profiles.limit(segments).count()) > 1:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=_TOLERANCE
        )
        points = distinct_profiles.withColumn("features", _as_vector(num_features))
        centres = np.array(kmeans.setWeightCol("copies").fit(points).clusterCenters())
    centres, means = reseed_empty_segments(distinct_profiles, centres, num_clusters)
    assigned = profiles.withColumn("segment", _nearest_segment(centres))
    distance = F.sqrt(_squared_distance(_as_literal(means)[F.col("segment")]))
    return assigned.select(
        "user_id", "line_count", "segment", distance.alias("distance")
    )


def reseed_empty_segments(
    profiles: DataFrame, centres: np.ndarray, segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centres and mean profiles of ``segments`` non-empty clusters.

    A missing or empty cluster is reseeded at the profile farthest from its nearest centre, and the
    centres are updated until they converge. Each such step lowers the total squared distance.
    """
    means = _compute_segment_means(profiles, centres)
    converged = len(means) >= segments
    while not converged:
        centres = means
        if len(centres) < segments:
            min_squared_distance = F.array_min(_squared_distances(centres))
            (farthest_profile,) = profiles.agg(
                F.max(F.struct(min_squared_distance, "shares"))["shares"]
            ).first()
            centres = np.vstack([centres, np.zeros(centres.shape[1])])
            for feature_index, share in farthest_profile:
                centres[-1, feature_index] = share
        means = _compute_segment_means(profiles, centres)
        converged = len(means) == segments and abs(means - centres).max() < _TOLERANCE
    return centres, means


def _build_profiles(counts: DataFrame) -> DataFrame:
    """Build each user's ``shares``: a feature index (``slot``) and a ``share`` per department."""
    department_counts = F.sort_array(F.collect_list(F.struct("number", "count")))
    per_user = counts.groupBy("user_id").agg(
        F.sum("count").alias("line_count"), department_counts.alias("all")
    )
    shares_sql = "transform(all, one -> struct(int(one.number - 1) slot, one.count / line_count share))"
    return per_user.select("user_id", "line_count", F.expr(shares_sql).alias("shares"))


def _compute_segment_means(profiles: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Compute the mean user profile of each non-empty segment."""
    assigned = profiles.withColumn("segment", _nearest_segment(centres)).select(
        "*", F.inline("shares")
    )
    totals = assigned.groupBy("segment", "slot").agg(
        F.sum(F.col("share") * F.col("copies"))
    )
    sums = np.zeros_like(centres)
    for segment, feature_index, total in totals.collect():
        sums[segment, feature_index] = total
    # Each user's shares sum to 1, so each row sums to the segment's user count.
    user_counts = sums.sum(axis=1).round()
    return sums[user_counts > 0] / user_counts[user_counts > 0, None]


def _nearest_segment(centres: np.ndarray) -> Column:
    indexed_distances = F.transform(
        _squared_distances(centres), lambda distance, index: F.struct(distance, index)
    )
    return F.array_min(indexed_distances).cast("struct<away: double, segment: int>")[
        "segment"
    ]


def _squared_distances(centres: np.ndarray) -> Column:
    return F.transform(_as_literal(centres), _squared_distance)


def _squared_distance(centre: Column) -> Column:
    """Return the squared Euclidean distance from a sparse profile to ``centre``.

    Sums over the profile's departments, then adds the centre's squared values for all the others.
    """

    def sum_squared_diffs(weight: int) -> Column:
        diffs = F.transform(
            "shares",
            lambda entry: weight * entry["share"] - centre["at"][entry["slot"]],
        )
        return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)

    return sum_squared_diffs(1) + F.greatest(
        centre["square"] - sum_squared_diffs(0), F.lit(0.0)
    )


def _as_literal(centres: np.ndarray) -> Column:
    # Sum in the same order as Spark, so that a profile's distance from itself is exactly 0.
    squared_norms = (np.cumsum([0, *centre * centre])[-1].item() for centre in centres)
    records = [
        {"at": centre.tolist(), "square": squared_norm}
        for centre, squared_norm in zip(centres, squared_norms)
    ]
    return F.from_json(
        F.lit(json.dumps(records)), "array<struct<at: array<double>, square: double>>"
    )


def _as_vector(num_features: int) -> Column:
    """Build an MLlib sparse vector via JSON, since Spark SQL has no function to construct one."""
    vector_struct = F.expr(
        f"struct(0 type, {num_features} size, shares.slot indices, shares.share `values`)"
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
