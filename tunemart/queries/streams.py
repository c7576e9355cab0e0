"""Queries that run a streaming job to completion and return its sink table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tunemart.plans.marts import publish_marts
from tunemart.queries import inputs
from tunemart.schema import EVENT_SCHEMA, LIKE_SCHEMA
from tunemart.sources import tables
from tunemart.sources.store import Table, TableStore
from tunemart.streaming import events, metrics, users
from tunemart.streaming.runtime import read_stream


def stream_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each valid delivered event exactly once."""
    stream_df = _read_input_stream(spark, data_dir, inputs.DELIVERIES)
    return _run_stream_to_completion(
        stream_df, events.land_valid_events, events.VALID_EVENTS
    )


def stream_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the offline-sync and bot alerts."""
    stream_df = _read_input_stream(spark, data_dir, inputs.EVENT_LOG)
    return _run_stream_to_completion(
        stream_df, events.raise_velocity_alerts, events.ALERTS
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries and return the daily metrics."""
    stream_df = _read_input_stream(spark, data_dir, inputs.DELIVERIES)
    return _run_stream_to_completion(
        stream_df, metrics.track_daily_metrics, metrics.DAILY_METRICS
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the event log and return the latest like and dislike state."""
    stream_df = _read_input_stream(spark, data_dir, inputs.EVENT_LOG)
    return _run_stream_to_completion(
        stream_df, users.track_latest_state, users.LATEST_STATE
    )


def stream_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the likes-only log and return the user segments."""
    stream_df = _read_input_stream(spark, data_dir, inputs.LIKE_LOG)
    return _run_stream_to_completion(
        stream_df, users.track_user_segments, users.USER_SEGMENTS
    )


def stream_tier_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count delivered listens per hour and tier, using the event log's published content mart."""
    store = inputs.create_store(spark)
    stream_df = _read_input_stream(spark, data_dir, inputs.DELIVERIES)
    raw_df = inputs.raw(spark, data_dir)
    publish_marts(
        store, inputs.clean(spark, data_dir), [tables.CONTENT_MART], log=raw_df
    )
    metrics.track_tier_traffic(
        stream_df, store, store.read(tables.CONTENT_MART)
    ).awaitTermination()
    return store.read(metrics.TIER_TRAFFIC).drop("batch_id")


def _read_input_stream(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    schema = LIKE_SCHEMA if log == inputs.LIKE_LOG else EVENT_SCHEMA
    return read_stream(spark, inputs.path(data_dir, log), schema)


def _run_stream_to_completion(
    stream_df: DataFrame,
    job: Callable[[DataFrame, TableStore], StreamingQuery],
    table: Table,
) -> DataFrame:
    store = inputs.create_store(stream_df.sparkSession)
    job(stream_df, store).awaitTermination()
    return store.read(table)
