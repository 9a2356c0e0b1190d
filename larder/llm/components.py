"""Incremental connected components, updated as edges are confirmed."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.tasks import ship_package
from larder.operators.graph import connected_components
from larder.operators.joins import join_lookup, get_shuffle_partitions
from larder.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


class ConnectedComponents:
    """Connected components of the edges added so far, each identified by its minimum node ID."""

    def __init__(self):
        self._members: DataFrame | None = None

    def link(self, edges: DataFrame) -> None:
        """Merge the components connected by each (``node``, ``other``) edge.

        Edges are first contracted locally in partitions of bounded size, using at least the
        shuffle partition count. Distributed star contraction then merges the partial results.
        """
        ship_package(edges.sparkSession)
        edges = edges.select("node", "other")
        edges = materialize(
            edges if self._members is None else edges.union(self._members)
        )
        min_partitions = math.ceil(edges.count() / LINKS_PER_TASK)
        partitioned = edges.repartition(
            max(min_partitions, get_shuffle_partitions(edges))
        )
        contracted = partitioned.mapInArrow(
            _contract_edges, "node bigint, other bigint"
        )
        self._members = connected_components(contracted, "node", "other")

    def name(
        self, df: DataFrame, node: str = "node", output_col: str = "group"
    ) -> DataFrame:
        """Add ``output_col`` with the component ID of each value in the ``node`` column."""
        if self._members is None:
            return df.withColumn(output_col, F.col(node))
        joined = join_lookup(df, self._members.toDF(node, output_col), [node], "left")
        return joined.withColumn(output_col, F.coalesce(output_col, node))

    def apart(self, pairs: DataFrame) -> DataFrame:
        """Return the (``node``, ``other``) pairs whose nodes are in different components."""
        labelled = self.name(self.name(pairs), "other", "other_group")
        return labelled.filter(F.col("group") != F.col("other_group")).select(
            "node", "other"
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one edge per node, pointing to the minimum node reachable within the partition."""
    edges = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edges:
        return
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    yield pa.record_batch({"node": nodes, "other": nodes[parents]})
