"""Helpers for tasks that process one tile of a matrix too large to materialize."""

import numpy as np


def top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` highest finite scores.

    Ties are broken by lowest column index.
    """
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > threshold
    is_tied = (scores == threshold) & np.isfinite(threshold)
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )
