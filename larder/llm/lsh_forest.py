"""An LSH forest (Bawa, Condie and Ganesan, 2005), implemented by sorting MinHash signatures.

Each tree reads the signature in a different order. Sorting signatures in that order enumerates the
leaves of the tree's trie, so texts with a long common prefix are adjacent. The first ``root_depth``
labels are full MinHash values, which must all match for two texts to be candidates in that tree.
Deeper labels are one bit each.

A text's region is its shortest prefix shared by at most ``region_size`` texts, so the depth adapts
to the local density of the tree. Its candidates are the other texts in its region and the two that
share its longest prefixes. Leaves are range-partitioned to spread dense buckets across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.minhash import combine_hashes, compute_signatures

LABEL_COLUMNS = {"roots": "array<bigint>", "bits": "bigint", "more_bits": "bigint"}
_BITS = 128
# The Hamming distance filter rejects about one in a million pairs at the similarity threshold.
_DEVIATIONS = 5.5


@dataclass(frozen=True)
class LSHForest:
    """LSH forest parameters and candidate pair generation.

    Two texts with similarity ``s`` share no root with probability ``(1 - s**root_depth)**trees``.
    With the defaults, that is 5e-6 at 0.75 and 5e-8 at 0.8.
    """

    trees: int = 32
    root_depth: int = 4
    region_size: int = 4

    def label(self, shingle_sets: list[np.ndarray]) -> dict:
        """Compute ``LABEL_COLUMNS`` per shingle set: one root per tree and 128 one-bit labels."""
        n_root_hashes = self.trees * self.root_depth
        signatures = compute_signatures(shingle_sets, max(n_root_hashes, _BITS))
        levels = np.split(signatures[:, :n_root_hashes], self.root_depth, axis=1)
        bits = np.packbits(combine_hashes([signatures[:, :_BITS]]) < 0, axis=1).view(
            np.int64
        )
        roots = combine_hashes([np.arange(1, self.trees + 1), *levels])
        return {"roots": list(roots), "bits": bits[:, 0], "more_bits": bits[:, 1]}

    def neighbours(self, nodes: DataFrame, threshold_pct: int) -> DataFrame:
        """Generate candidate pairs from all trees.

        ``nodes`` must have a ``node`` ID, a shingle set ``size`` and the ``LABEL_COLUMNS``.

        Each output row has a ``node`` and either ``other`` or ``root``. ``other`` is a lower node
        ID whose similarity may reach ``threshold_pct``. Rows with ``root`` list the members of
        buckets that were not fully compared, as they are dense or may continue in another batch.
        """
        leaves = nodes.select("*", F.posexplode("roots").alias("tree", "root")).select(
            "root",
            F.expr(
                "shiftleft(bits, 2 * tree) | shiftrightunsigned(bits, -2 * tree)"
            ).alias("path"),
            "node",
            "size",
            "more_bits",
        )
        sort_keys = ["root", "path", "node"]

        def find_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    yield from _LeafBatch(batch).findings(
                        self.region_size, threshold_pct
                    )

        sorted_leaves = leaves.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        return sorted_leaves.mapInArrow(
            find_candidates, "node bigint, other bigint, root bigint"
        )


class _LeafBatch:
    """A batch of consecutive leaves. Pairs are stored as index arrays of shape (2, n)."""

    def __init__(self, batch: pa.RecordBatch):
        self.roots = batch["root"].to_numpy()
        self.nodes = batch["node"].to_numpy()
        self.sizes = batch["size"].to_numpy()
        self.paths = batch["path"].to_numpy().view(np.uint64)
        self.more_bits = batch["more_bits"].to_numpy().view(np.uint64)

    def findings(
        self, region_size: int, threshold_pct: int
    ) -> Iterator[pa.RecordBatch]:
        depths = self._region_depths(region_size)
        is_dense = depths > 0
        pairs = np.hstack(
            [*self._near_pairs(depths, region_size), *self._leader_pairs(is_dense)]
        )
        endpoints = np.sort(
            self.nodes[pairs[:, self._could_match(pairs, threshold_pct)]], axis=0
        )
        yield _build_candidate_batch(node=endpoints[1], other=endpoints[0])
        is_incomplete = (
            is_dense | (self.roots == self.roots[0]) | (self.roots == self.roots[-1])
        )
        yield _build_candidate_batch(
            node=self.nodes[is_incomplete], root=self.roots[is_incomplete]
        )

    def _common_prefixes(self, offset: int) -> np.ndarray:
        """Return common path prefix lengths for leaves ``offset`` apart, or -1 if roots differ."""
        diff_bits = self.paths[offset:] ^ self.paths[:-offset]
        for shift in (1, 2, 4, 8, 16, 32):
            diff_bits |= diff_bits >> shift
        prefix_lengths = 64 - np.bitwise_count(diff_bits).astype(np.int64)
        return np.where(self.roots[offset:] == self.roots[:-offset], prefix_lengths, -1)

    def _region_depths(self, region_size: int) -> np.ndarray:
        """Return 1 + the longest prefix length each leaf shares with ``region_size`` others."""
        prefix_lengths = np.full(len(self.roots) + region_size, -1)
        prefix_lengths[region_size : len(self.roots)] = self._common_prefixes(
            region_size
        )
        return sliding_window_view(prefix_lengths, region_size + 1).max(axis=1) + 1

    def _near_pairs(self, depths: np.ndarray, region_size: int) -> Iterator[np.ndarray]:
        for offset in range(1, max(region_size, 2)):
            min_prefix = depths[:-offset] if offset > 1 else 0
            left = np.flatnonzero(self._common_prefixes(offset) >= min_prefix)
            yield np.stack([left, left + offset])

    def _leader_pairs(self, is_dense: np.ndarray) -> Iterator[np.ndarray]:
        """Pair each leaf in a dense bucket with the bucket's minimum node ID and smallest set.

        Trees mostly pick the same representatives, so few pairs suffice to connect a large cluster.
        """
        members = np.flatnonzero(is_dense)
        roots = self.roots[members]
        nodes = self.nodes[members]
        for sort_key in (nodes, self.sizes[members]):
            ranked = members[np.lexsort((nodes, sort_key, roots))]
            yield np.stack([members, ranked[np.searchsorted(roots, roots)]])

    def _could_match(self, pairs: np.ndarray, threshold_pct: int) -> np.ndarray:
        left, right = pairs
        smaller, larger = np.sort(self.sizes[pairs], axis=0)
        labels = (self.paths, self.more_bits)
        hamming = sum(np.bitwise_count(bits[left] ^ bits[right]) for bits in labels)
        p_diff = (100 - threshold_pct) / 200
        max_hamming = _BITS * p_diff + _DEVIATIONS * np.sqrt(
            _BITS * p_diff * (1 - p_diff)
        )
        return (
            (left != right)
            & (100 * smaller >= threshold_pct * larger)
            & (hamming <= max_hamming)
        )


def _build_candidate_batch(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["node"]), pa.int64())
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in ("node", "other", "root")}
    )
