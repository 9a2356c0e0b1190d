"""Byte-pair encoding (BPE) merges for one word, using a segment tree of adjacent pair ranks."""

from collections.abc import Mapping, Sequence
from itertools import pairwise


class RankTree:
    """A segment tree with one rank per position and the leftmost minimum at the root."""

    __slots__ = ("_leaves", "_nodes")

    def __init__(self, ranks: Sequence[int]):
        # Pack rank and position into one integer so that nodes compare by rank, then position.
        self._leaves = num_leaves = len(ranks)
        self._nodes = nodes = [0] * num_leaves + [
            rank * num_leaves + pos for pos, rank in enumerate(ranks)
        ]
        for node in range(num_leaves - 1, 0, -1):
            left, right = nodes[2 * node], nodes[2 * node + 1]
            nodes[node] = left if left < right else right

    def lowest(self) -> tuple[int, int]:
        """Return the minimum rank and its leftmost position."""
        return divmod(self._nodes[1], self._leaves)

    def update(self, position: int, rank: int) -> None:
        """Set the rank at ``position`` in O(log n) time."""
        nodes = self._nodes
        node = self._leaves + position
        value = rank * self._leaves + position
        while node and nodes[node] != value:
            nodes[node], sibling = value, nodes[node ^ 1]
            if sibling < value:
                value = sibling
            node >>= 1


def merge_pairs(
    symbols: Sequence[int],
    ranks: Mapping[tuple[int, int], int],
    merged_symbols: Sequence[int],
) -> list[int]:
    """Merge the leftmost lowest-ranked pair until no mergeable pair remains, in O(n log n) time.

    Args:
        ranks: rank of each mergeable pair of symbols.
        merged_symbols: symbol produced by each merge, indexed by rank.
    """
    symbols, num_symbols, no_rank = [*symbols, None], len(symbols), len(merged_symbols)
    if num_symbols < 2:
        return symbols[:num_symbols]
    tree = RankTree([ranks.get(pair, no_rank) for pair in pairwise(symbols)])
    prev_pos = list(range(-1, num_symbols))
    next_pos = list(range(1, num_symbols + 1))
    rank, pos = tree.lowest()
    while rank != no_rank:
        right_pos = next_pos[pos]
        before, after = prev_pos[pos], next_pos[right_pos]
        symbols[pos], symbols[right_pos] = merged_symbols[rank], None
        next_pos[pos], prev_pos[after] = after, pos
        tree.update(right_pos, no_rank)
        if before >= 0:
            tree.update(before, ranks.get((symbols[before], symbols[pos]), no_rank))
        tree.update(pos, ranks.get((symbols[pos], symbols[after]), no_rank))
        rank, pos = tree.lowest()
    return [symbol for symbol in symbols if symbol is not None]
