"""Queries that run data quality checks on the raw logs."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.operators import enrichment, playback, quality, reconciliation
from tunemart.plans import layers
from tunemart.queries import inputs
from tunemart.sources import tables


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema violations, invalid playback values and exact duplicates."""
    return quality.quality_profile(inputs.raw(spark, data_dir))


def inconsistent_item_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose listens report different track lengths."""
    return quality.inconsistent_item_lengths(inputs.raw(spark, data_dir))


def contradictory_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bins where a user has both an action and its reversal on the same track."""
    return quality.contradictory_bins(inputs.raw(spark, data_dir))


def state_family_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count repeated actions and the action histories that start with a reversal."""
    return quality.state_family_profile(inputs.raw(spark, data_dir))


def burst_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events, tracks and event types per user and timestamp."""
    return quality.burst_bins(inputs.raw(spark, data_dir))


def burst_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize raw event counts per user and five-second bin."""
    return quality.burst_profile(inputs.raw(spark, data_dir))


def top_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest five-second bursts."""
    return quality.top_bursts(inputs.raw(spark, data_dir))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 20 data quality checks and store the results."""
    return layers.build_anomaly_summary(
        inputs.create_store(spark), inputs.raw(spark, data_dir)
    )


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add anomaly flags to every delivered row, using the event log's long-content threshold."""
    length_threshold = playback.length_p99(inputs.raw(spark, data_dir))
    return enrichment.flag_anomalies(
        inputs.read_delivered_events(spark, data_dir), length_threshold
    )


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the deliveries separately so they can be inspected before loading."""
    return enrichment.enrich_events(inputs.read_delivered_events(spark, data_dir))


def enriched_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store deduplicated events with played time and flags, plus a table of the flagged rows."""
    return layers.build_enriched_layer(
        inputs.create_store(spark), inputs.raw(spark, data_dir)
    )


def row_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the deduplicated events that violate a rule or need review."""
    flagged = enrichment.row_anomalies(
        enrichment.enrich_events(inputs.raw(spark, data_dir))
    )
    return inputs.create_store(spark).publish(tables.ROW_ANOMALIES, flagged)


def like_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched likes per day between the event log and the likes-only log."""
    event_log = inputs.raw(spark, data_dir)
    like_log = inputs.likes(spark, data_dir)
    return reconciliation.reconcile_like_logs(event_log, like_log)
