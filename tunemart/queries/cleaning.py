"""Queries that build the clean layer, run its individual steps, and audit the removed rows."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.concurrency import run_concurrently
from tunemart.operators import audit, bots, cleaning, enrichment, playback
from tunemart.plans import layers
from tunemart.queries import inputs
from tunemart.schema import EVENT_COLUMNS
from tunemart.sources import tables
from tunemart.sources.scratch import materialize


def clean_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the validated clean layer with its velocity bins and control totals."""
    return layers.build_clean_layer(
        inputs.create_store(spark), inputs.raw(spark, data_dir)
    )


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean layer from a full rebuild over all delivered batches."""
    return cleaning.clean_events(inputs.read_combined_log(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated event log."""
    return cleaning.dedup_events(inputs.raw(spark, data_dir))


def drop_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log with invalid rows removed."""
    return cleaning.drop_invalid(inputs.raw(spark, data_dir))


def with_playback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the day and played seconds to each row of the event log."""
    return playback.with_playback(inputs.raw(spark, data_dir))


def attach_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each deduplicated valid event to the metrics of its velocity bin."""
    valid_df = materialize(
        cleaning.dedup_events(cleaning.drop_invalid(inputs.raw(spark, data_dir)))
    )
    return cleaning.attach_velocity(valid_df, cleaning.velocity_bins(valid_df))


def flag_bot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid events, flagging those whose user has any bot bin."""
    binned_df = inputs.load_binned_events(spark, data_dir)
    return cleaning.flag_bot_users(
        binned_df.select(*EVENT_COLUMNS), cleaning.bot_users(binned_df)
    )


def velocity_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's five-second bins, classified as normal, offline sync or bot."""
    return inputs.create_store(spark).publish(
        tables.VELOCITY_BINS, inputs.bins(spark, data_dir)
    )


def velocity_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what cleaning would remove and flag for nine threshold pairs, using the stored bins."""
    return audit.velocity_threshold_sweep(velocity_bins(spark, data_dir))


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six control totals of a cleaning run."""
    raw_df = inputs.raw(spark, data_dir)
    summary_df = audit.cleaning_summary(
        raw_df, cleaning.build_binned_log(raw_df).bins()
    )
    return inputs.create_store(spark).publish(tables.CLEANING_SUMMARY, summary_df)


def cleaning_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw row counts by day and quarantine the removed rows."""
    return layers.build_cleaning_ledger(
        inputs.create_store(spark), inputs.raw(spark, data_dir)
    )


def layer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched, velocity, clean and state layers and return their control totals."""
    store = inputs.create_store(spark)
    raw_df = inputs.raw(spark, data_dir)

    def publish_clean_and_state() -> None:
        layers.build_clean_layer(store, raw_df, audited=False)
        layers.build_preference_state(store)

    def publish_enriched() -> None:
        store.publish(tables.ENRICHED, enrichment.enrich_events(raw_df))

    run_concurrently(spark, publish_clean_and_state, publish_enriched)
    return layers.profile_layers(store)


def enriched_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control totals of the enriched layer without publishing it."""
    return audit.enriched_profile(enrichment.enrich_events(inputs.raw(spark, data_dir)))


def velocity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bot bins and offline-sync bins without publishing them."""
    return audit.velocity_profile(inputs.bins(spark, data_dir))


def clean_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the control totals of the clean layer without publishing it."""
    return audit.clean_profile(cleaning.clean_events(inputs.raw(spark, data_dir)))


def suspected_bot_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with bot bursts, each with their most targeted track."""
    return bots.suspected_bot_users(inputs.load_binned_events(spark, data_dir))


def bot_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suspected bots into rings that target the same tracks."""
    return bots.bot_rings(inputs.load_binned_events(spark, data_dir))
