"""Queries that profile the raw logs."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.frames import union_with_labels
from tunemart.operators import cleaning, playback, profiling, sketches
from tunemart.queries import inputs
from tunemart.sources import tables


def event_log_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, null counts, time range and acceptance status of each event source."""
    sources = {
        inputs.EVENT_LOG: inputs.raw(spark, data_dir),
        inputs.DELIVERIES: inputs.read_delivered_events(spark, data_dir),
    }
    reports = {
        name: profiling.intake_report(events) for name, events in sources.items()
    }
    return union_with_labels("source", reports)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's time range and its row, user, track and event type counts."""
    return profiling.dataset_overview(inputs.raw(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the event log."""
    return profiling.null_profile(inputs.raw(spark, data_dir))


def timestamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report misaligned timestamps and the max day index across the event log and deliveries."""
    return profiling.timestamp_profile(inputs.read_combined_log(spark, data_dir))


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event, user and track counts, organic share and mean played ratio per event type."""
    return profiling.event_summary(inputs.raw(spark, data_dir))


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity with 30-day trailing moving averages of events and DAU."""
    return profiling.daily_moving_average(
        profiling.daily_activity(inputs.raw(spark, data_dir))
    )


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily events and DAU with 7-day trailing averages to smooth weekly seasonality."""
    daily = profiling.daily_activity(inputs.raw(spark, data_dir))
    return profiling.daily_moving_average(
        daily.select("time_period", "events", "dau"), rows=7
    )


def daily_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first ten days of activity, excluding ``played_seconds``."""
    daily = profiling.daily_activity(inputs.raw(spark, data_dir))
    return profiling.preview(
        daily, 10, exclude=["played_seconds"], order_by=["time_period"]
    )


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview selected columns of the five earliest events to spot-check derived values."""
    columns = ["uid", "event_type", "time_period", "played_seconds_raw"]
    events = playback.with_playback(inputs.raw(spark, data_dir))
    sort_keys = [events["timestamp"].asc_nulls_last(), *columns]
    return profiling.preview(events, 5, columns, order_by=sort_keys)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per user before cleaning."""
    return profiling.user_activity(inputs.raw(spark, data_dir))


def item_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per track before cleaning."""
    return profiling.item_activity(inputs.raw(spark, data_dir))


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by event count."""
    return profiling.top_users(inputs.raw(spark, data_dir))


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten tracks by listen count."""
    return profiling.top_items(inputs.raw(spark, data_dir))


def listen_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact min, max, median, mean and p99 of played ratio and track length."""
    return playback.listen_profile(inputs.raw(spark, data_dir))


def listen_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short, completed and replayed listen counts, plus raw and capped played hours."""
    return playback.listen_kpis(inputs.raw(spark, data_dir))


def long_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the long-content threshold and the number of listens above it."""
    return playback.long_listens(inputs.raw(spark, data_dir))


def playback_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequency tables of played ratio and track length, flagging values within p99."""
    return playback.playback_distributions(inputs.raw(spark, data_dir))


def ratio_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens by played percentage, for charting."""
    return playback.ratio_distribution(inputs.raw(spark, data_dir))


def length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens by track length up to the 99th percentile, for charting."""
    return playback.length_distribution(inputs.raw(spark, data_dir), up_to_p99=True)


def completion_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens in five played-ratio buckets."""
    return playback.completion_bands(inputs.raw(spark, data_dir))


def approx_audience_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct users and tracks from stored daily sketches."""
    daily = sketches.build_audience_sketches(
        cleaning.drop_invalid(inputs.raw(spark, data_dir))
    )
    stored = inputs.create_store(spark).publish(tables.AUDIENCE_SKETCHES, daily)
    return sketches.roll_up_audience_sketches(stored)


def approx_listen_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly quartiles and 99th percentiles of played ratio and track length."""
    return sketches.estimate_listen_quantiles(
        cleaning.drop_invalid(inputs.raw(spark, data_dir))
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts and tracks that each make up more than 0.1% of the event log."""
    return sketches.find_heavy_hitters(inputs.raw(spark, data_dir))
