"""Log readers and common setup steps shared by the queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tunemart.operators import cleaning, marts, preferences
from tunemart.plans.layers import build_clean_layer
from tunemart.plans.marts import publish_marts
from tunemart.schema import EVENT_COLUMNS
from tunemart.sources import logs, tables
from tunemart.sources.scratch import create_scratch_folder
from tunemart.sources.store import Table, TableStore

EVENT_LOG = "multi_event"
LIKE_LOG = "likes"
DELIVERIES = "event_deliveries"
STATE_REQUESTS = "state_requests"


def path(data_dir: str, name: str) -> str:
    """Return the path of a log's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event log."""
    return logs.scan_events(spark, path(data_dir, EVENT_LOG))


def likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the likes-only log."""
    return logs.scan_interactions(spark, path(data_dir, LIKE_LOG))


def read_delivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events from all deliveries that arrived after the event log's cutoff."""
    return logs.scan_events(spark, path(data_dir, DELIVERIES))


def read_combined_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the event log and all deliveries."""
    return raw(spark, data_dir).unionByName(read_delivered_events(spark, data_dir))


def load_binned_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated valid events from the event log, including those in bot bins."""
    return cleaning.get_binned_events(raw(spark, data_dir))


def bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log's velocity bins, including bot bins."""
    return cleaning.build_binned_log(raw(spark, data_dir)).bins()


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the event log."""
    return cleaning.clean_rows(raw(spark, data_dir))


def load_mart_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean events, prepared for mart aggregation."""
    return marts.mart_source(clean(spark, data_dir))


def transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive like and dislike state transitions from the clean events."""
    return preferences.state_transitions(clean(spark, data_dir))


def create_store(spark: SparkSession) -> TableStore:
    """Create an empty table store in the shared scratch directory."""
    return TableStore(spark, create_scratch_folder(spark, "tables"))


def create_store_with_clean_layer(spark: SparkSession, data_dir: str) -> TableStore:
    """Create a store containing the validated clean layer and its velocity bins."""
    store = create_store(spark)
    build_clean_layer(store, raw(spark, data_dir))
    return store


def create_store_with_marts(
    spark: SparkSession, data_dir: str, mart_tables: Sequence[Table] = tables.MARTS
) -> TableStore:
    """Create a store with the clean events as ``MART_INPUT`` and publish the marts from them."""
    store = create_store(spark)
    events = store.publish(
        tables.MART_INPUT, clean(spark, data_dir).select(*EVENT_COLUMNS)
    )
    publish_marts(store, events, mart_tables)
    return store
