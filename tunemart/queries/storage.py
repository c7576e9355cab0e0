"""Queries that read, write, publish and export tables."""

from pyspark.sql import DataFrame, SparkSession

from tunemart.frames import union_with_labels
from tunemart.operators import cleaning
from tunemart.plans import export
from tunemart.plans.marts import publish_marts, stage_marts
from tunemart.queries import inputs
from tunemart.schema import EVENT_COLUMNS
from tunemart.sources import csv_files, logs, tables
from tunemart.sources import store as storage
from tunemart.sources.scratch import checkpoint, create_scratch_folder


def scan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deliveries with the seven-column event schema, dropping their extra column."""
    return inputs.read_delivered_events(spark, data_dir)


def write_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log as zstd-compressed Parquet and read it back."""
    path = f"{create_scratch_folder(spark, 'copy')}/{inputs.EVENT_LOG}"
    storage.write_layer(inputs.raw(spark, data_dir), path)
    return logs.scan_events(spark, path)


def read_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored clean layer the same way downstream jobs do."""
    return inputs.create_store_with_clean_layer(spark, data_dir).read(tables.CLEAN)


def publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the narrow user mart from the likes-only log, then overwrite it from the event log."""
    store = inputs.create_store(spark)
    for source_df in (inputs.likes(spark, data_dir), inputs.raw(spark, data_dir)):
        publish_marts(store, source_df, [tables.NARROW_USER_MART])
    return store.read(tables.NARROW_USER_MART)


def mart_publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery and return the daily mart visible to readers after each run.

    Run 1 publishes the mart from the event log. Run 2 refreshes it with the deliveries but stops
    before committing, leaving staged output behind. Run 3 is the restart.
    """
    store = inputs.create_store(spark)
    mart = tables.DAILY_MART

    def snapshot_mart() -> DataFrame:
        return checkpoint(
            store.read(mart).select("time_period", "dau", "total_events", "listens")
        )

    publish_marts(store, inputs.clean(spark, data_dir), [mart])
    initial_df = snapshot_mart()
    combined_df = cleaning.clean_rows(inputs.read_combined_log(spark, data_dir))
    stage_marts(store, combined_df, [mart])
    after_failure_df = snapshot_mart()
    publish_marts(store, combined_df, [mart])
    return union_with_labels(
        "run", {1: initial_df, 2: after_failure_df, 3: snapshot_mart()}
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the deliveries, including their edge-case string values, through CSV."""
    events_df = inputs.read_delivered_events(spark, data_dir)
    path = f"{create_scratch_folder(spark, 'export')}/events"
    csv_files.export_csv(events_df, path, EVENT_COLUMNS)
    return csv_files.read_csv(spark, path, events_df.schema)


def export_marts_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four published marts as CSV and return the export report."""
    mart_store = inputs.create_store_with_marts(spark, data_dir)
    export_store = inputs.create_store(spark)
    export.export_marts(mart_store, export_store)
    return export.export_report(mart_store, export_store)


def export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export marts built from only the cleaned deliveries and return the export report."""
    mart_store = inputs.create_store(spark)
    export_store = inputs.create_store(spark)
    delivered_df = inputs.read_delivered_events(spark, data_dir)
    publish_marts(mart_store, cleaning.clean_rows(delivered_df), log=delivered_df)
    export.export_marts(mart_store, export_store)
    return export.export_report(mart_store, export_store)
