"""Exact Hamming distance self-join of 64-bit fingerprints using pivot distance tables.

A fingerprint's coordinates are its distances to a fixed set of pivot fingerprints. By the triangle
inequality, a pair can be pruned if any of its coordinates differ by more than the radius. The
exact Hamming distance is computed only for the remaining pairs.

The coordinates also determine the partitioning. Each *local* pivot differs from the zero pivot in
its own two bits, so the delta between these two coordinates depends only on those bits. A matching
pair differs in at most ``radius`` such deltas. If the local pivots are split into ``radius + n``
bands, the pair therefore agrees on ``n`` full bands and shares the *cell* (blocking key) that they
define.
"""

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tunemart.frames import spread
from tunemart.llm.arrays import concat_ranges, run_offsets
from tunemart.llm.tasks import map_partitions
from tunemart.scaling.skew import skew_safe_join

MAX_RADIUS = 16

_LOCAL_PIVOTS = np.uint64(3) << np.arange(0, 64, 2, dtype=np.uint64)
_SCATTERED_PIVOTS = np.random.default_rng(0).integers(1 << 64, size=32, dtype=np.uint64)
# Probability that two unrelated fingerprints have the same delta for a given local pivot.
_CHANCE_AGREEMENT = 3 / 8
_CHANCE_ROWS_PER_CELL = 256
_PAIRS_AT_ONCE = 200_000


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, slice_rows: int = 2048
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connectivity as all pairs within ``radius`` bits.

    ``fingerprints`` must have one row per distinct ``fingerprint``. Each task reduces its matches
    to a spanning forest, so a dense cluster yields about as many edges as it has members. Cells
    larger than ``slice_rows`` are split into slices, and each pair of slices is compared in a task.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The bit distance must lie between 0 and {MAX_RADIUS}")
    with_cells = fingerprints.select(
        "fingerprint",
        explode(_assign_cells(radius, fingerprints.count())).alias("cell"),
    )
    slice_counts = with_cells.groupBy("cell").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    salt = pmod(xxhash64("fingerprint"), "slices")
    other_salt = col("other")
    tile_key = xxhash64("cell", least(salt, other_salt), greatest(salt, other_salt))
    tiled = (
        skew_safe_join(with_cells, slice_counts.filter("slices > 1"), "cell", "left")
        .fillna(1, "slices")
        .withColumn("other", explode(sequence(lit(0), col("slices") - 1)))
        .filter((salt != other_salt) | (col("slices") == 1))
        .select(tile_key.alias("tile"), "fingerprint")
    )

    def build_partition_edges(batches):
        for tile_ids, values in _rebatch_by_tile(batches):
            left, right = find_close_pairs(tile_ids, values, radius)
            yield _spanning_forest(values[left], values[right])

    partitioned = spread(tiled, "tile").sortWithinPartitions("tile")
    return map_partitions(partitioned, build_partition_edges, "a long, b long")


def find_close_pairs(
    tile_ids: np.ndarray, fingerprints: np.ndarray, radius: int
) -> np.ndarray:
    """Return row index pairs of fingerprints that share a tile and are within ``radius`` bits."""
    fingerprints = fingerprints.view(np.uint64)
    distances = np.bitwise_count(fingerprints[:, None] ^ _SCATTERED_PIVOTS).astype(
        np.int8
    )
    matches = [np.zeros((2, 0), np.int64)]
    for candidates in _candidates(tile_ids, distances, radius):
        for start in range(0, candidates.shape[1], _PAIRS_AT_ONCE):
            left, right = pairs = candidates[:, start : start + _PAIRS_AT_ONCE]
            left, right = pairs = pairs[
                :, np.abs(distances[left] - distances[right]).max(axis=1) <= radius
            ]
            matches.append(
                pairs[
                    :,
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= radius,
                ]
            )
    return np.concatenate(matches, axis=1)


def _assign_cells(radius: int, rows: int) -> Column:
    """Build the array of cell keys for a fingerprint.

    Larger tables get more cells, each more selective. This does not affect the join result.
    """
    delta_exprs = [
        f"bit_count(fingerprint ^ {pivot}L) - bit_count(fingerprint)"
        for pivot in _LOCAL_PIVOTS.view(np.int64)
    ]
    for bands_per_key in range(1, 5):
        num_bands = radius + bands_per_key
        if (
            rows * _CHANCE_AGREEMENT ** (len(delta_exprs) * bands_per_key / num_bands)
            <= _CHANCE_ROWS_PER_CELL
        ):
            break
    keys = (
        ", ".join(expr for band in key_bands for expr in delta_exprs[band::num_bands])
        for key_bands in combinations(range(num_bands), bands_per_key)
    )
    return array(*(F.expr(f"xxhash64({i}, {key})") for i, key in enumerate(keys)))


def _candidates(
    tile_ids: np.ndarray, table: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Yield candidate pairs, pruning in bulk by splitting row groups on one coordinate at a time.

    A pair of groups is kept only while all coordinates so far are within ``radius``. It is emitted
    as soon as both groups are single rows, so a tile's full cross product is never materialized.
    """
    group_ids = np.unique(tile_ids, return_inverse=True)[1]
    left = right = np.flatnonzero(np.bincount(group_ids) > 1)
    # A final split on row index, with no distance limit, separates rows with identical coordinates.
    splits = [(column, radius) for column in table.T] + [
        (np.arange(len(tile_ids)), len(tile_ids))
    ]
    stride = 2 * (len(tile_ids) + 64)
    for coordinate, max_distance in splits:
        if not len(left):
            return
        keys, first_row, group_ids, group_sizes = np.unique(
            group_ids * stride + coordinate,
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        pair_idx, left = _find_keys_in_ranges(
            keys, left * stride, (left + 1) * stride - 1
        )
        centre = right[pair_idx] * stride + keys[left] % stride
        pair_idx, right = _find_keys_in_ranges(
            keys, np.maximum(centre - max_distance, keys[left]), centre + max_distance
        )
        left = left[pair_idx]
        both_singletons = (group_sizes[left] == 1) & (group_sizes[right] == 1)
        yield first_row[np.stack([left, right])[:, both_singletons & (left != right)]]
        left = left[~both_singletons]
        right = right[~both_singletons]


def _find_keys_in_ranges(
    keys: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> tuple:
    """Return (range indices, key indices) for the sorted keys within each inclusive range."""
    starts = np.searchsorted(keys, lower_bounds)
    counts = np.searchsorted(keys, upper_bounds, side="right") - starts
    return np.arange(len(lower_bounds)).repeat(counts), concat_ranges(starts, counts)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input so that no tile spans two batches."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, [column.to_numpy() for column in batch.columns]], axis=1
        )
        complete_tiles, buffer = np.split(buffer, [run_offsets(buffer[0])[-2]], axis=1)
        yield complete_tiles
    yield buffer


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    root = np.arange(len(nodes))
    while (edges := edges[:, root[edges[0]] != root[edges[1]]]).size:
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    is_non_root = nodes != nodes[root]
    return {"a": nodes[is_non_root], "b": nodes[root][is_non_root]}
