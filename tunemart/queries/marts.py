"""Queries that build the marts."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.operators import marts
from tunemart.plans import batch
from tunemart.plans import marts as jobs
from tunemart.queries import inputs
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.sources import tables
from tunemart.sources.store import Table

_SHORT_PERIODS = Rules(period_seconds=jobs.MART_COMMAND_PERIOD_SECONDS)


def raw_to_marts_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline and list the 13 tables it writes."""
    raw_path = inputs.path(data_dir, inputs.EVENT_LOG)
    return batch.run_pipeline(spark, raw_path, inputs.create_store(spark).root).drop(
        "size_mib"
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standalone mart command on the stored clean layer and summarize its four marts."""
    store = inputs.create_store_with_clean_layer(spark, data_dir)
    return jobs.build_marts(spark, store.path(tables.CLEAN), store.root)


def build_like_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three narrow (v1) marts from the likes-only log and return their totals."""
    likes_path = inputs.path(data_dir, inputs.LIKE_LOG)
    return jobs.build_like_marts(spark, likes_path, inputs.create_store(spark).root)


def mart_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the uncleaned deliveries as input for the standalone mart command."""
    return marts.mart_source(
        inputs.read_delivered_events(spark, data_dir), _SHORT_PERIODS
    )


def mart_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily active users, event counts, listening hours and listening quality rates."""
    return _publish_and_read_mart(spark, data_dir, tables.DAILY_MART)


def mart_event_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish event, user and track counts by day, event type and source."""
    return _publish_and_read_mart(spark, data_dir, tables.EVENT_MART)


def mart_user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's activity, listening quality and segment."""
    return _publish_and_read_mart(spark, data_dir, tables.USER_MART)


def mart_content_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each track's popularity, listening quality and tier."""
    return _publish_and_read_mart(spark, data_dir, tables.CONTENT_MART)


def mart_period_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily mart using the mart command's period length of 4 h 48 min."""
    return _publish_and_read_mart(spark, data_dir, tables.DAILY_MART, _SHORT_PERIODS)


def mart_event_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the event mart using the mart command's period length of 4 h 48 min."""
    return _publish_and_read_mart(spark, data_dir, tables.EVENT_MART, _SHORT_PERIODS)


def mart_daily_metrics_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the narrow (v1) daily mart from the likes-only log."""
    return marts.mart_daily_metrics_v1(
        marts.filter_usable_rows(inputs.likes(spark, data_dir))
    )


def mart_user_segments_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the narrow (v1) user mart from the likes-only log."""
    return marts.mart_user_segments_v1(
        marts.filter_usable_rows(inputs.likes(spark, data_dir))
    )


def mart_content_health_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the narrow (v1) content mart from the likes-only log."""
    return marts.mart_content_health_v1(
        marts.filter_usable_rows(inputs.likes(spark, data_dir))
    )


def like_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the event log to like events."""
    return marts.like_events(inputs.raw(spark, data_dir))


def assign_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of like counts and segment per user from the clean events."""
    return marts.user_segments(inputs.clean(spark, data_dir))


def assign_content_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table of like count and tier per track from the clean events."""
    return marts.compute_content_tiers(inputs.clean(spark, data_dir))


def _publish_and_read_mart(
    spark: SparkSession, data_dir: str, mart: Table, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    store = inputs.create_store(spark)
    raw_events = inputs.raw(spark, data_dir)
    jobs.publish_marts(store, inputs.clean(spark, data_dir), [mart], rules, raw_events)
    return store.read(mart)
