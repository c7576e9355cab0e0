"""Queries that run the validators, mostly on both valid and invalid input for comparison."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tunemart.concurrency import run_concurrently
from tunemart.frames import union_with_labels
from tunemart.operators import (
    cleaning,
    invariants,
    marts,
    playback,
    preferences,
    reconciliation,
)
from tunemart.plans import layers, validation
from tunemart.plans.mart_versions import VERSIONS
from tunemart.queries import inputs
from tunemart.sources import tables
from tunemart.sources.scratch import checkpoint


def validate_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the clean layer invariants on both the stored layer and the raw log."""
    store = inputs.create_store(spark)
    raw_df = inputs.raw(spark, data_dir)
    layer_dfs = {
        "clean": layers.build_clean_layer(store, raw_df, audited=False),
        "raw": playback.with_playback(raw_df),
    }
    bins_df = store.read(tables.VELOCITY_BINS)
    results = {
        name: invariants.validate_clean(df, bins_df) for name, df in layer_dfs.items()
    }
    return union_with_labels("layer", results)


def validate_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the transition invariants on both the stored log and the unnormalized actions."""
    store = inputs.create_store_with_clean_layer(spark, data_dir)
    clean_df = store.read(tables.CLEAN)
    layer_dfs = {
        "transitions": store.publish(
            tables.TRANSITIONS, preferences.state_transitions(clean_df)
        ),
        "actions": preferences.extract_state_actions(clean_df),
    }
    results = {
        name: invariants.validate_transitions(df) for name, df in layer_dfs.items()
    }
    return union_with_labels("layer", results)


def validate_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw log and the clean rows can be used to validate the marts.

    The result includes the control totals of each source.
    """
    source_dfs = {
        inputs.EVENT_LOG: inputs.raw(spark, data_dir),
        inputs.LIKE_LOG: inputs.likes(spark, data_dir),
        "clean": inputs.clean(spark, data_dir),
    }
    results = {name: invariants.validate_source(df) for name, df in source_dfs.items()}
    return union_with_labels("source", results)


def check_mart_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the current marts' existence, size and columns against both versions' contracts."""
    store = inputs.create_store_with_marts(spark, data_dir)
    results = {
        version: validation.check_mart_contracts(store, version) for version in VERSIONS
    }
    return union_with_labels("version", results)


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the published narrow marts with their input and the raw log (14 checks each)."""
    store = inputs.create_store_with_marts(spark, data_dir, tables.NARROW_MARTS)
    published_marts = reconciliation.Marts(
        *(store.read(table) for table in tables.NARROW_MARTS)
    )
    actual_df = checkpoint(reconciliation.mart_totals(published_marts))
    source_dfs = {
        "clean": store.read(tables.MART_INPUT),
        "raw": inputs.raw(spark, data_dir),
    }
    expected_dfs = {
        name: reconciliation.source_totals(df, narrow=True)
        for name, df in source_dfs.items()
    }
    results = {
        name: reconciliation.reconcile_totals(actual_df, expected_dfs[name])
        for name in expected_dfs
    }
    return union_with_labels("source", results)


def validate_segments_and_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the published segment and tier sizes against the mart input and the combined log."""
    store = inputs.create_store_with_marts(
        spark, data_dir, [tables.USER_MART, tables.CONTENT_MART]
    )
    combined_df = cleaning.clean_rows(inputs.read_combined_log(spark, data_dir))
    return validation.audit_labels(
        store, {"same": store.read(tables.MART_INPUT), "grown": combined_df}
    )


def validate_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the segments of the narrow user mart against the likes-only log."""
    likes_df = marts.filter_usable_rows(inputs.likes(spark, data_dir))
    user_count = likes_df.select("uid").distinct().count()
    return reconciliation.validate_segments(
        marts.mart_user_segments_v1(likes_df), user_count
    )


def validate_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the tiers of the narrow content mart against the likes-only log."""
    likes_df = marts.filter_usable_rows(inputs.likes(spark, data_dir))
    track_count = likes_df.select("item_id").distinct().count()
    return reconciliation.validate_tiers(
        marts.mart_content_health_v1(likes_df), track_count
    )


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both mart versions and report their volumes, segment shares and tier sizes."""
    store = inputs.create_store_with_marts(
        spark, data_dir, tables.MARTS + tables.NARROW_MARTS
    )
    source_path = store.path(tables.MART_INPUT)
    validate = partial(validation.validation_report, spark, source_path, store.root)
    reports = run_concurrently(
        spark, *(partial(validate, version) for version in VERSIONS)
    )
    metrics_df = union_with_labels("version", dict(zip(VERSIONS, reports)))
    return metrics_df.filter("metric != 'file_sizes_bytes'")
