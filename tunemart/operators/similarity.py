"""Item-item similarity: exact nearest neighbours of each track by Jaccard similarity of its likers.

Tracks are hash-partitioned into blocks. The likes of a block's tracks are its *query* rows. Every
user who likes one of those tracks contributes all of their likes, once, as *candidate* rows. A
block's candidates are split by track into tiles of bounded size. One task counts the shared likers
in a tile and emits only each track's top neighbours, so the full set of pairs is never shuffled.

Neighbours must share at least two likers, so candidate generation can skip each track's most active
liker, who is added to the counts afterwards by lookup. This prevents an account that likes half the
catalogue from making all of those tracks candidates for each other.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tunemart.frames import union_by_name
from tunemart.functions import events as ev
from tunemart.functions.general import sum_or_zero
from tunemart.scaling.ranking import top_per_group
from tunemart.schema import PAIR_KEY
from tunemart.shipping import ship_package
from tunemart.sources.scratch import materialize

MIN_SHARED_USERS = 2
TILE_OFFERS = 1_000_000
PAIRS_AT_ONCE = 500_000

_BLOCK_PAIRS = 25_000_000
_NEIGHBOURS = "item_id long, other_item_id long, shared_users long, similarity double"


def co_liked_tracks(
    events: DataFrame, k: int = 10, block_tracks: int = 32_768
) -> DataFrame:
    """Return each track's ``k`` most similar tracks, among those sharing at least two likers."""
    likes = materialize(events.filter(ev.is_like()).select(*PAIR_KEY).distinct())
    liker_counts_df = likes.groupBy("item_id").agg(count("*").alias("likers"))
    tracks_df = materialize(liker_counts_df.filter(col("likers") >= MIN_SHARED_USERS))
    likes = materialize(likes.dropna().join(tracks_df, "item_id"))

    def find_neighbours(tile: pa.Table) -> pa.Table:
        return _top_k_neighbours(tile, k)

    ship_package(events.sparkSession)
    tiles_df = _partition_into_tiles(likes, math.ceil(tracks_df.count() / block_tracks))
    neighbours_df = tiles_df.groupBy("tile").applyInArrow(find_neighbours, _NEIGHBOURS)
    top_k_df = top_per_group(
        neighbours_df, ["item_id"], [desc("similarity"), "other_item_id"], k
    )
    return top_k_df.select(
        "item_id", "rank", "other_item_id", "shared_users", "similarity"
    )


def _partition_into_tiles(likes: DataFrame, min_blocks: int) -> DataFrame:
    """Replicate each like to every ``tile`` where it is a query (``asks``) or candidate row.

    The result is partitioned by tile, with as many partitions as there are tiles.
    """
    user_counts_df = materialize(likes.groupBy("uid").agg(count("*").alias("liked")))
    estimated_pairs = (
        user_counts_df.selectExpr("sum(pow(liked, 2)) - max(pow(liked, 2))").first()[0]
        or 0
    )
    num_blocks = max(1, min_blocks, math.ceil(estimated_pairs / _BLOCK_PAIRS))
    block_likes_df = likes.withColumn(
        "block", pmod(xxhash64("item_id"), lit(num_blocks))
    )
    user_blocks_df = materialize(
        block_likes_df.select("uid", "block").distinct().join(user_counts_df, "uid")
    )
    tiles_per_block = ceil(F.sum("liked") / TILE_OFFERS).alias("cuts")
    tile_counts_df = materialize(user_blocks_df.groupBy("block").agg(tiles_per_block))
    num_partitions = max(1, tile_counts_df.agg(sum_or_zero("cuts")).first()[0])

    # The join on uid fans out, so size its partition count for the output rather than the input.
    block_users_df = (
        user_blocks_df.drop("liked")
        .join(broadcast(tile_counts_df), "block")
        .repartition(num_partitions, "uid")
    )
    candidates_df = likes.repartition(num_partitions, "uid").join(
        block_users_df.hint("merge"), "uid"
    )
    queries_df = block_likes_df.repartition(num_partitions, "uid").join(
        broadcast(tile_counts_df), "block"
    )
    sides = {
        False: candidates_df.withColumn(
            "cut", pmod(xxhash64("block", "item_id"), "cuts")
        ),
        True: queries_df.withColumn("cut", explode(sequence(lit(0), col("cuts") - 1))),
    }
    columns = (
        f"cut * {num_blocks} + block AS tile",
        "uid",
        "bigint(item_id) AS item_id",
        "likers",
    )
    combined_df = union_by_name(
        *(
            df.selectExpr(f"{is_query} AS asks", *columns)
            for is_query, df in sides.items()
        )
    )
    return combined_df.repartition(num_partitions, "tile")


def _top_k_neighbours(tile: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` candidates for each query track, breaking ties by the lower id."""
    item_ids, first_rows, track = np.unique(
        tile["item_id"], return_index=True, return_inverse=True
    )
    likers = tile["likers"].to_numpy()[first_rows]
    user = np.unique(tile["uid"], return_inverse=True)[1]
    column_names = [field.split()[0] for field in _NEIGHBOURS.split(",")]
    results = []
    for query, candidate, shared_users in _iter_co_like_counts(
        user, track, tile["asks"].to_numpy()
    ):
        similarity = shared_users / (likers[query] + likers[candidate] - shared_users)
        order = np.lexsort((candidate, -similarity, query))
        top_k = order[np.arange(len(query)) - np.searchsorted(query, query) < k]
        columns = [
            item_ids[query[top_k]],
            item_ids[candidate[top_k]],
            shared_users[top_k],
            similarity[top_k],
        ]
        results.append(pa.table(columns, column_names))
    return pa.concat_tables(results)


def _iter_co_like_counts(
    user: np.ndarray, track: np.ndarray, is_query: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (query track, candidate track, shared liker count), sorted by query track."""
    num_tracks = track.max() + 1
    candidate_keys = np.sort(user[~is_query] * num_tracks + track[~is_query])
    candidate_tracks = candidate_keys % num_tracks
    user_counts = np.bincount(user[~is_query], minlength=user.max() + 1)
    user_offsets = user_counts.cumsum() - user_counts

    order = np.lexsort((-user_counts[user[is_query]], track[is_query]))
    user = user[is_query][order]
    track = track[is_query][order]
    is_most_active = np.diff(track, prepend=-1) > 0
    most_active_user = np.zeros(num_tracks, np.int64)
    most_active_user[track[is_most_active]] = user[is_most_active]
    pair_counts = np.where(is_most_active, 0, user_counts[user])

    # Assign all likes of a track to the batch of its first like, so no track spans two batches.
    batch_ids = (pair_counts.cumsum() - pair_counts)[
        np.searchsorted(track, track)
    ] // PAIRS_AT_ONCE
    for batch_rows in np.split(
        np.arange(len(track)), np.flatnonzero(np.diff(batch_ids)) + 1
    ):
        n = pair_counts[batch_rows]
        co_liked = candidate_tracks[
            np.repeat(user_offsets[user[batch_rows]] - n.cumsum() + n, n)
            + np.arange(n.sum())
        ]
        pair_keys, shared_users = np.unique(
            np.repeat(track[batch_rows] * num_tracks, n) + co_liked, return_counts=True
        )
        query, candidate = np.divmod(pair_keys, num_tracks)
        lookup_keys = most_active_user[query] * num_tracks + candidate
        shared_users += (
            candidate_keys[np.searchsorted(candidate_keys, lookup_keys, "right") - 1]
            == lookup_keys
        )
        is_neighbour = (shared_users >= MIN_SHARED_USERS) & (query != candidate)
        yield query[is_neighbour], candidate[is_neighbour], shared_users[is_neighbour]
