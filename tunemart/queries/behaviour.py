"""Queries on user behaviour and the distribution of popularity across the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.functions.events import is_like
from tunemart.operators import (
    audience,
    bots,
    popularity,
    preferences,
    sequences,
    similarity,
)
from tunemart.queries import inputs


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU, WAU, MAU, new users and stickiness for each day."""
    return audience.rolling_active_users(inputs.clean(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    return audience.retention_cohorts(inputs.clean(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly user transitions between segments, based on cumulative likes."""
    return audience.segment_migration(inputs.clean(spark, data_dir))


def standing_like_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each track's content tier with its tier when only active likes are counted."""
    clean_df = inputs.clean(spark, data_dir)
    # Repeated actions do not change the final state, so there is no need to deduplicate them.
    final_state_df = preferences.state_snapshot_latest(preferences.state_bins(clean_df))
    return popularity.standing_like_tiers(clean_df, final_state_df)


def segment_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each segment's organic and recommended listens by content tier."""
    return popularity.segment_tier_matrix(inputs.clean(spark, data_dir))


def popularity_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated listens and likes are on top tracks, organic versus recommended."""
    return popularity.popularity_concentration(inputs.clean(spark, data_dir))


def recommendation_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like and organic replay rates for recommended and organically discovered tracks."""
    return popularity.recommendation_uptake(inputs.clean(spark, data_dir))


def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening sessions with per-session metrics."""
    return sequences.listening_sessions(inputs.clean(spark, data_dir))


def next_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and distinct users for each pair of consecutively played tracks."""
    return sequences.next_track_counts(
        sequences.build_track_transitions(inputs.clean(spark, data_dir))
    )


def track_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score tracks by PageRank over the track transition graph."""
    return sequences.track_flow_rank(
        sequences.build_track_transitions(inputs.clean(spark, data_dir))
    )


def co_liked_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's ten nearest neighbours by shared likers, excluding suspected bots."""
    return similarity.co_liked_tracks(
        bots.filter_non_bot_events(
            inputs.load_binned_events(spark, data_dir), is_like()
        )
    )
