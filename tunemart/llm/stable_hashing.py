"""Gaussian p-stable LSH tables (Datar et al., 2004) with multiprobe lookup (Lv et al., 2007)."""

import heapq
from functools import lru_cache

import numpy as np

# Slot width, assuming points on the unit sphere.
_SLOT_WIDTH = 3.0
# Number of precomputed candidate perturbations per requested probe; each query picks its best.
_CHOICE = 4


class HashTables:
    """LSH tables whose bucket ids are derived from the slots of ``hashes`` random projections.

    Bucket ids are distinct across tables. With zero hashes, each table has a single bucket. For a
    fixed seed, each additional hash subdivides the existing buckets.
    """

    def __init__(self, dimensions: int, tables: int, hashes: int, seed: int = 0):
        direction_rng, shift_rng, bucket_id_rng = np.random.default_rng(seed).spawn(3)
        self.tables, self.hashes = tables, hashes
        self._directions = (
            direction_rng.normal(size=(hashes * tables, dimensions)).T / _SLOT_WIDTH
        )
        self._shifts = shift_rng.random(hashes * tables)
        # Bucket ids are linear in the slots (mod 2**64), so moving to an adjacent slot is an addition.
        self._steps = bucket_id_rng.integers(1 << 63, size=(tables, hashes))
        self._origins = bucket_id_rng.integers(1 << 63, size=tables)

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket id in each table."""
        slots = np.floor(self._project(points)).astype(np.int64)
        return (slots * self._steps).sum(axis=2) + self._origins

    def probes(self, points: np.ndarray, num_probes: int) -> np.ndarray:
        """Return up to ``num_probes`` bucket ids per point and table, most promising first.

        A perturbation shifts some projections to an adjacent slot. The probability that it finds
        a neighbour decreases with the sum of squared distances to the boundaries it crosses.
        """
        lower_distances = self._project(points) % 1
        distances = np.concatenate([lower_distances, 1 - lower_distances], axis=2)
        boundary_order = np.argsort(distances, axis=2)
        steps = np.concatenate([-self._steps, self._steps], axis=1)[None]
        perturbations = _perturbations(self.hashes, _CHOICE * num_probes).T
        costs = (
            np.take_along_axis(distances, boundary_order, axis=2) ** 2 @ perturbations
        )
        bucket_deltas = (
            np.take_along_axis(steps, boundary_order, axis=2) @ perturbations
        )
        best_probes = np.argsort(costs, axis=2)[:, :, :num_probes]
        return self.buckets(points)[:, :, None] + np.take_along_axis(
            bucket_deltas, best_probes, axis=2
        )

    def _project(self, points: np.ndarray) -> np.ndarray:
        projections = points @ self._directions + self._shifts
        return projections.reshape(len(points), self.hashes, self.tables).swapaxes(1, 2)


@lru_cache
def _perturbations(hashes: int, count: int) -> np.ndarray:
    """Return the perturbation sets with the lowest expected cost.

    Each row is a 0/1 mask over the slot boundaries, ordered from nearest to furthest.
    """
    num_boundaries = 2 * hashes
    valid_sets = [()]
    heap = [(1, (0,))] if hashes else []
    while heap and len(valid_sets) < count:
        _, boundary_set = heapq.heappop(heap)
        # The n-th nearest and n-th furthest boundaries bound the same slot, so never cross both.
        if not any(
            num_boundaries - 1 - boundary in boundary_set for boundary in boundary_set
        ):
            valid_sets.append(boundary_set)
        if (next_boundary := boundary_set[-1] + 1) < num_boundaries:
            for successor in (
                (*boundary_set[:-1], next_boundary),
                (*boundary_set, next_boundary),
            ):
                heapq.heappush(
                    heap,
                    (sum((boundary + 1) ** 2 for boundary in successor), successor),
                )
    return np.array(
        [
            [boundary in boundary_set for boundary in range(num_boundaries)]
            for boundary_set in valid_sets
        ],
        np.int64,
    )
