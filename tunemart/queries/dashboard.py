"""Queries for the dashboard charts."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.operators import dashboard, marts
from tunemart.plans.marts import publish_marts, refresh_dashboard, monitor_daily_metrics
from tunemart.queries import inputs
from tunemart.sources import tables


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the weekly, audience and catalogue metrics from the published marts in one table."""
    return refresh_dashboard(
        inputs.create_store_with_marts(spark, data_dir, tables.DASHBOARD_MARTS)
    )


def daily_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily mart and check DAU, listens and likes against a prior 30-day baseline."""
    store = inputs.create_store(spark)
    publish_marts(store, inputs.clean(spark, data_dir), [tables.DAILY_MART])
    return monitor_daily_metrics(store)


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly averages of DAU, listening hours and organic share, with their baselines."""
    return dashboard.weekly_trend(
        marts.mart_daily_metrics(inputs.load_mart_input(spark, data_dir))
    )


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user count and share of each segment."""
    return dashboard.segment_shares(marts.user_segments(inputs.clean(spark, data_dir)))


def segment_completion_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of completion rate per segment."""
    users = marts.user_segments(inputs.clean(spark, data_dir), "completion_rate")
    return dashboard.segment_completion_box(users)


def tier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listen share and skip rate of each content tier."""
    tracks = marts.compute_content_tiers(
        inputs.clean(spark, data_dir), "listens", "short_listens"
    )
    return dashboard.tier_stats(tracks)


def dashboard_filter_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact event, user and track counts, cubed by week, event type and source."""
    return dashboard.compute_filter_totals(inputs.clean(spark, data_dir))
