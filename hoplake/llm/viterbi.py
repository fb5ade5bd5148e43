"""Batched Viterbi decoding with a uniform penalty for switching labels."""

from collections.abc import Callable
from itertools import count

import numpy as np

from hoplake.llm.arrays import concat_ranges

_STRIDE = 64


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Return the best label per row of ``scores``, which holds sequences of the given lengths."""

    def forward_step(indices: np.ndarray, previous_scores: np.ndarray) -> np.ndarray:
        return _subtract_row_max(
            np.maximum(previous_scores, -switch_penalty) + scores[indices]
        )

    path_scores = _solve_recurrence(_subtract_row_max(scores), lengths, forward_step)[
        ::-1
    ]

    # When backtracking, a path keeps its label unless it switched to it from the top-scoring one.
    best_labels = path_scores.argmax(axis=1)
    keeps_label = path_scores >= -switch_penalty

    def backtrack_step(indices: np.ndarray, next_labels: np.ndarray) -> np.ndarray:
        return np.where(
            keeps_label[indices, next_labels], next_labels, best_labels[indices]
        )

    return _solve_recurrence(best_labels.copy(), lengths[::-1], backtrack_step)[::-1]


def _subtract_row_max(scores: np.ndarray) -> np.ndarray:
    return scores - scores.max(axis=1, keepdims=True)


def _solve_recurrence(
    values: np.ndarray, lengths: np.ndarray, step: Callable[..., np.ndarray]
) -> np.ndarray:
    """Set ``values[i] = step(i, values[i - 1])`` in place for all but each sequence's first row.

    One cursor starts at each stride, using ``values`` as the initial guess, and all advance in
    lockstep. A cursor continues into the next stride until its result matches the stored value.
    Paths converge quickly regardless of their initial state, so even a very long sequence takes few
    steps, and the result is still exact.
    """
    position = concat_ranges(0, lengths)
    has_next = np.append(position[1:] > 0, False)
    cursors = np.flatnonzero(position % _STRIDE == 1)
    for n_steps in count(1):
        if not len(cursors):
            return values
        updated = step(cursors, values[cursors - 1])
        is_active = has_next[cursors]
        if n_steps >= _STRIDE:
            is_active &= (
                (updated != values[cursors]).reshape(len(cursors), -1).any(axis=1)
            )
        values[cursors] = updated
        cursors = cursors[is_active] + 1
