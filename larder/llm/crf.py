"""Batched forward-backward inference for a linear-chain conditional random field (CRF)."""

import numpy as np

from larder.llm.words import lengths_to_offsets


class Posterior:
    """Posterior distribution over token labels, conditioned on each token's full sequence.

    Args:
        scores: emission scores, the sum of each token's feature weights for each label.
        offsets: sequence ``i`` contains the tokens ``offsets[i]:offsets[i + 1]``.
        transitions: transition weights from each label (row) to the next label (column).
    """

    def __init__(
        self, scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
    ):
        self._bounds = offsets
        self._moves = np.exp(transitions - transitions.max())
        self._slots, step_offsets = _build_time_major_index(offsets)
        self._evidence = np.empty_like(scores)
        self._evidence[self._slots] = np.exp(scores - scores.max(axis=1, keepdims=True))

        def get_step_slices(step: int) -> tuple[slice, slice]:
            """Return aligned slices for the previous and current step, longest sequences first."""
            previous_start, start, end = step_offsets[step - 1 : step + 2]
            return slice(previous_start, previous_start + end - start), slice(
                start, end
            )

        steps = range(1, len(step_offsets) - 1)
        ones = np.ones((len(transitions), 1))
        self._forward = self._evidence.copy()
        self._backward = np.ones_like(scores)
        for previous, current in map(get_step_slices, steps):
            message = self._forward[previous] @ self._moves
            self._forward[current] *= message / (message @ ones)
        for previous, current in map(get_step_slices, reversed(steps)):
            message = (
                self._evidence[current] * self._backward[current]
            ) @ self._moves.T
            self._backward[previous] = message / (message @ ones)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        joint = (self._forward * self._backward)[self._slots]
        joint /= joint.sum(axis=1, keepdims=True)
        return joint

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        non_initial = get_non_initial_indices(self._bounds)
        left = self._forward[self._slots[non_initial - 1]]
        right = (self._evidence * self._backward)[self._slots[non_initial]]
        normalizers = ((left @ self._moves) * right).sum(axis=1, keepdims=True)
        return self._moves * ((left / normalizers).T @ right)


def get_non_initial_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all tokens except the first of each sequence."""
    return np.setdiff1d(np.arange(offsets[-1]), offsets)


def _build_time_major_index(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each token's index in time-major order, and the offsets of the time steps."""
    lengths = np.diff(offsets)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    steps = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    step_offsets = lengths_to_offsets(np.bincount(steps))
    return step_offsets[steps] + np.repeat(length_ranks, lengths), step_offsets.tolist()
