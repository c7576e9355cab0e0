"""Personalised track recommendations using implicit-feedback matrix factorisation.

Scoring every track for every user would require a cross join. However, a score is bounded by the
product of the two vector norms, and rarely played tracks have small norms. The catalogue is
therefore split into blocks by descending norm. Each user is scored against the first block, then
only against blocks whose upper bound could improve their top k. The result is exact, and most
users need only the first block.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    sqrt,
    try_divide,
    xxhash64,
)

from tunemart.concurrency import run_concurrently
from tunemart.frames import union_by_name
from tunemart.scaling.ranking import top_per_group, with_rank
from tunemart.scaling.tiles import top_k_indices
from tunemart.schema import PAIR_KEY
from tunemart.shipping import ship_package
from tunemart.sources.scratch import materialize

# ALS uses one block per core, with the user-track pairs per block clamped to this range.
_MIN_BLOCK_PAIRS = 50_000
_MAX_BLOCK_PAIRS = 20_000_000
# Maximum number of scores that a task holds in memory at once.
_MAX_SCORES_IN_MEMORY = 4_000_000
# Norms are quantized into log2 buckets, eight per doubling, rounded so that no block is missed.
_STEPS_PER_DOUBLING, _LOWEST_STEP = 8, -256


def recommend_tracks(
    listens_df: DataFrame,
    k: int = 10,
    factors: int = 10,
    iterations: int = 4,
    confidence: float = 4.0,
    regularisation: float = 0.15,
) -> DataFrame:
    """Train ALS and return each user's top ``k`` tracks among those only others have played."""
    spark = listens_df.sparkSession
    pairs_df = materialize(listens_df.select(*PAIR_KEY).distinct())
    num_pairs = pairs_df.count()
    if num_pairs == 0:
        return pairs_df.selectExpr("uid", "1 AS rank", "item_id", "0D AS score")
    # ALS requires 32-bit ids.
    user_index_df, track_index_df = run_concurrently(
        spark,
        lambda: _build_id_index(pairs_df, "uid", "user"),
        lambda: _build_id_index(pairs_df, "item_id", "track"),
    )
    history_df = materialize(
        pairs_df.join(user_index_df, "uid")
        .join(track_index_df, "item_id")
        .select("user", "track")
    )
    pairs_per_core = num_pairs // spark.sparkContext.defaultParallelism + 1
    num_blocks = math.ceil(
        num_pairs / min(max(pairs_per_core, _MIN_BLOCK_PAIRS), _MAX_BLOCK_PAIRS)
    )
    model = ALS(
        rank=factors,
        maxIter=iterations,
        regParam=regularisation,
        alpha=confidence,
        implicitPrefs=True,
        numUserBlocks=num_blocks,
        numItemBlocks=num_blocks,
        itemCol="track",
        seed=0,
    ).fit(history_df.withColumn("rating", lit(1.0)))
    user_factors_df = model.userFactors.toDF("user", "features")
    track_factors_df = model.itemFactors.toDF("track", "features")
    top_k_df = top_k_unheard_tracks(user_factors_df, track_factors_df, history_df, k)
    return (
        top_k_df.join(user_index_df, "user")
        .join(track_index_df, "track")
        .select("uid", "rank", "item_id", "score")
    )


def top_k_unheard_tracks(
    users_df: DataFrame,
    tracks_df: DataFrame,
    history_df: DataFrame,
    k: int,
    block_tracks: int = 4_096,
    tile_users: int = 20_000,
) -> DataFrame:
    """Return each user's top ``k`` tracks by inner product, excluding those in ``history_df``.

    Each task scores one block of tracks for about ``tile_users`` users.
    """
    ship_package(users_df.sparkSession)
    ranked_tracks_df = with_rank(
        tracks_df.withColumn("length", _feature_norm()), desc("length"), "track"
    )
    block_expr = f"(rank - 1) div {block_tracks} AS block"
    track_blocks_df = ranked_tracks_df.selectExpr(
        "track", "features AS vector", "length", block_expr
    )
    exclusions_df = materialize(
        history_df.join(track_blocks_df.select("track", "block"), "track")
        .groupBy("user", "block")
        .agg(collect_list("track").alias("heard"))
    )

    def score_blocks(user_blocks_df: DataFrame) -> DataFrame:
        slice_counts_df = user_blocks_df.groupBy("block").agg(
            ceil(count("*") / tile_users).alias("slices")
        )
        slices_df = materialize(slice_counts_df)
        queries_df = user_blocks_df.join(exclusions_df, ["user", "block"], "left").join(
            slices_df, "block"
        )
        slice_id = expr("explode(sequence(0, slices - 1))")
        replicated_df = track_blocks_df.join(slices_df, "block").select(
            "block", slice_id, "track", "vector"
        )
        return (
            queries_df.withColumn("slice", pmod(xxhash64("user"), "slices"))
            .groupBy("block", "slice")
            .cogroup(
                replicated_df.toDF("block", "slice", "track", "vector").groupBy(
                    "block", "slice"
                )
            )
            .applyInArrow(
                lambda users, tracks: _score_tile(users, tracks, k),
                "user int, track int, score double",
            )
        )

    def select_top_k(scores_df: DataFrame) -> DataFrame:
        return top_per_group(scores_df, ["user"], [desc("score"), "track"], k)

    first_pass_df = materialize(
        select_top_k(
            score_blocks(users_df.selectExpr("user", "features", "0L AS block"))
        )
    )
    thresholds_df = users_df.join(
        first_pass_df.filter(col("rank") == k), "user", "left"
    )
    min_norms_df = thresholds_df.select(
        "user",
        "features",
        _quantize_norm(try_divide("score", _feature_norm())).alias("step"),
    )
    max_norms_df = (
        track_blocks_df.filter("block > 0")
        .groupBy("block")
        .agg(F.max("length").alias("length"))
    )
    norm_buckets = explode(
        sequence(lit(_LOWEST_STEP), _quantize_norm(col("length") * (1 + 1e-9)))
    )
    remaining_df = materialize(
        min_norms_df.join(
            max_norms_df.select("block", norm_buckets.alias("step")), "step"
        )
    )
    top_k_df = (
        first_pass_df
        if remaining_df.isEmpty()
        else select_top_k(
            union_by_name(first_pass_df, score_blocks(remaining_df.drop("step")))
        )
    )
    return top_k_df.select("user", "rank", "track", "score")


def _build_id_index(pairs_df: DataFrame, id_col: str, index_col: str) -> DataFrame:
    ranked_df = with_rank(pairs_df.groupBy(id_col).count(), desc("count"), id_col)
    return ranked_df.select(id_col, col("rank").cast("int").alias(index_col))


def _feature_norm() -> Column:
    return sqrt(aggregate("features", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _quantize_norm(norm: Column) -> Column:
    """Map a norm to its log-scale bucket. Null and non-positive values get the lowest bucket."""
    return greatest(floor(log2(norm) * _STEPS_PER_DOUBLING), lit(_LOWEST_STEP))


def _score_tile(users: pa.Table, tracks: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` unheard tracks within one block."""

    def to_matrix(vectors: pa.Array) -> np.ndarray:
        return np.asarray(pc.list_flatten(vectors), np.float64).reshape(
            len(vectors), -1
        )

    tracks, results = tracks.sort_by("track"), []
    track_ids = tracks["track"].to_numpy()
    track_vectors = to_matrix(tracks["vector"])
    for batch in users.to_batches(max(_MAX_SCORES_IN_MEMORY // len(track_ids), 1)):
        scores = to_matrix(batch["features"]) @ track_vectors.T
        user_rows = pc.list_parent_indices(batch["heard"])
        heard_ids = pc.list_flatten(batch["heard"])
        scores[user_rows.to_numpy(), np.searchsorted(track_ids, heard_ids)] = -np.inf
        user_idx, track_idx = top_indices = top_k_indices(scores, k)
        columns = {
            "user": batch["user"].take(user_idx),
            "track": track_ids[track_idx],
            "score": scores[top_indices],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)
