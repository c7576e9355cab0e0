"""Queries on like and dislike state."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.functions.events import is_listen
from tunemart.operators import audit, history, preferences
from tunemart.plans import layers
from tunemart.queries import inputs
from tunemart.schema import LISTEN_COLUMNS
from tunemart.sources import logs, tables
from tunemart.sources.scratch import materialize


def preference_state_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the state transitions along with the daily and latest snapshots."""
    return layers.build_preference_state(
        inputs.create_store_with_clean_layer(spark, data_dir)
    )


def state_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the clean actions to one state per timestamp, dropping those that cancel out."""
    return preferences.state_bins(inputs.clean(spark, data_dir))


def implicit_initial_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the likes and dislikes that were set before the start of the log."""
    return preferences.implicit_initial_states(state_bins(spark, data_dir))


def seeded_state_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all logged and inferred states, each flagged as a change or a repeat."""
    return preferences.seeded_state_log(state_bins(spark, data_dir))


def state_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the state transitions directly from the raw log, without writing any tables."""
    return inputs.transitions(spark, data_dir)


def state_snapshot_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a sparse snapshot of end-of-day states, covering only days with a transition."""
    snapshot_df = preferences.state_snapshot_daily(inputs.transitions(spark, data_dir))
    return inputs.create_store(spark).publish(tables.STATE_DAILY, snapshot_df)


def state_snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest like and dislike state for each user and track."""
    snapshot_df = preferences.state_snapshot_latest(inputs.transitions(spark, data_dir))
    return inputs.create_store(spark).publish(tables.STATE_LATEST, snapshot_df)


def state_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control counts for the transitions and both snapshots."""
    transitions_df = materialize(inputs.transitions(spark, data_dir))
    daily_df = preferences.state_snapshot_daily(transitions_df)
    return audit.state_profile(
        transitions_df, daily_df, preferences.state_snapshot_latest(transitions_df)
    )


def state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity intervals of each like and dislike."""
    return history.state_intervals(inputs.transitions(spark, data_dir))


def state_as_of_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the point-in-time state for each request in the sparse daily snapshot."""
    requests_df = logs.scan_requests(
        spark, inputs.path(data_dir, inputs.STATE_REQUESTS)
    )
    snapshot_df = preferences.state_snapshot_daily(inputs.transitions(spark, data_dir))
    return history.state_as_of(requests_df, snapshot_df)


def listens_with_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each clean listen with the track's like and dislike state just before the listen."""
    store = inputs.create_store_with_clean_layer(spark, data_dir)
    clean_df = store.read(tables.CLEAN)
    transitions_df = store.publish(
        tables.TRANSITIONS, preferences.state_transitions(clean_df)
    )
    return history.with_prior_state(
        clean_df.filter(is_listen()).select(*LISTEN_COLUMNS), transitions_df
    )


def daily_state_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes and dislikes added, removed and active on each day."""
    return history.daily_state_stock(inputs.transitions(spark, data_dir))
