"""Cleaning audit: control totals, removed rows and threshold sensitivity analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tunemart.frames import (
    create_literal_df,
    merge_summaries,
    union_by_name,
    union_with_labels,
)
from tunemart.functions import events as ev
from tunemart.functions.general import (
    named,
    explode_rows,
    sum_or_zero,
    sum_if,
    sum_columns,
)
from tunemart.functions.validity import is_invalid
from tunemart.operators.cleaning import get_binned_events, dedup_events
from tunemart.operators.quality import build_row_checks
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.schema import EVENT_COLUMNS

REMOVAL_REASONS = ("duplicate", "invalid", "bot")

_REMOVAL_CHECKS = (
    "missing_core_fields",
    "invalid_is_organic",
    "invalid_event_type",
    "structural_playback_mismatch",
    "negative_played_ratio",
    "negative_track_length",
    "nonpositive_track_length",
    "track_length_over_4h",
)


def enriched_profile(enriched: DataFrame) -> DataFrame:
    """Return one row with the enriched layer's row count and counts of its two review flags."""
    return _count_flags(
        enriched,
        "enriched_rows",
        ratio_over_100="anomaly_ratio_over_100",
        long_track_rows="review_long_track",
    )


def velocity_profile(bins: DataFrame) -> DataFrame:
    """Return one row with the counts of bot bins and offline-sync bins."""
    return _count_flags(
        bins, excluded_bot_bins="is_bot_session", offline_sync_bins="is_offline_sync"
    )


def clean_profile(clean: DataFrame) -> DataFrame:
    """Return one row with the clean layer's row count and the number of rows with each flag."""
    return _count_flags(
        clean,
        "clean_rows",
        offline_sync_rows="is_offline_sync",
        rows_of_suspected_bot_users="is_suspected_bot_user",
        long_content_rows="is_long_content",
        replayed_over_100pct_rows="is_replayed_over_100pct",
    )


def state_profile(
    transitions: DataFrame, daily: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return one row with row counts for the three state tables and counts by transition type."""
    return merge_summaries(
        _count_flags(
            transitions,
            "normalized_transitions",
            synthetic_initial_states="is_synthetic",
            offline_sync_transitions="is_offline_sync",
        ),
        _count_flags(daily, "daily_sparse_rows"),
        _count_flags(latest, "latest_snapshot_rows"),
    )


def count_rows_by_validity(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count invalid rows by all event columns, and valid rows by event type and track length."""
    group_cols = ("event_type", "track_length_seconds")
    invalid_only_cols = {
        c: when(col("is_invalid"), col(c)) for c in EVENT_COLUMNS if c not in group_cols
    }
    flagged = raw.withColumn("is_invalid", is_invalid(rules))
    return flagged.groupBy("is_invalid", *group_cols, *named(invalid_only_cols)).count()


def cleaning_summary(
    raw: DataFrame,
    bins: DataFrame,
    rules: Rules = DEFAULT_RULES,
    row_counts: DataFrame | None = None,
) -> DataFrame:
    """Return the six control totals of a cleaning run as ``metric`` and ``value`` rows.

    ``invalid_rows_removed`` sums overlapping checks over the raw rows, so a row that fails two
    checks counts twice. Use ``cleaning_ledger`` for totals that reconcile. Pass the stored output
    of ``count_rows_by_validity`` as ``row_counts`` to avoid scanning the raw log.
    """
    is_retained = ~col("is_bot_session")
    # The bins already count the distinct valid rows; only the few invalid ones are shuffled.
    if row_counts is None:
        raw_total = _count_flags(raw, "rows")
        invalid = raw.filter(is_invalid(rules)).groupBy(*EVENT_COLUMNS).count()
    else:
        raw_total = _count_flags(row_counts, "rows", copies="count")
        invalid = row_counts.filter("is_invalid")
    row_checks = build_row_checks(rules)
    violation_count = sum_columns(
        sum_if(row_checks[name], "count") for name in _REMOVAL_CHECKS
    )
    totals = merge_summaries(
        raw_total,
        invalid.agg(
            count("*").alias("distinct_invalid"), violation_count.alias("findings")
        ),
        bins.agg(
            sum_or_zero("events_in_5s").alias("distinct_valid"),
            count_if("is_bot_session").alias("bot_bins"),
            sum_if(is_retained, "events_in_5s").alias("clean_rows"),
            F.max(when(is_retained, col("events_in_5s"))).alias("largest_kept"),
        ),
    )
    distinct_rows = col("distinct_valid") + col("distinct_invalid")
    metrics = {
        "raw_rows": col("rows"),
        "exact_duplicates_removed": col("rows") - distinct_rows,
        "invalid_rows_removed": col("findings"),
        "bot_bins_excluded": col("bot_bins"),
        "clean_rows": col("clean_rows"),
        "max_events_in_clean_5s_bin": col("largest_kept"),
    }
    return totals.select(
        explode_rows({"metric": k, "value": v} for k, v in metrics.items())
    )


def find_removed_rows(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each event that cleaning removes, with the ``reason`` and number of ``copies`` removed.

    Extra copies count as duplicates; the remaining copy may also be removed as invalid or as a
    bot row.
    """
    duplicate_counts = raw.groupBy(*EVENT_COLUMNS).agg((count("*") - 1).alias("copies"))
    invalid = dedup_events(raw.filter(is_invalid(rules)))
    bot_events = (
        get_binned_events(raw, rules).filter("is_bot_session").select(*EVENT_COLUMNS)
    )
    removed = {
        "duplicate": duplicate_counts.filter("copies > 0"),
        "invalid": invalid,
        "bot": bot_events,
    }
    return union_with_labels("reason", removed).fillna({"copies": 1})


def cleaning_ledger(
    raw: DataFrame, removed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each period's raw row count with its clean rows and removed rows by reason."""
    entries = union_by_name(
        raw.withColumns({"reason": lit("raw"), "copies": lit(1)}), removed
    )
    counts = {
        f"{reason}_rows": sum_if(col("reason") == reason, "copies")
        for reason in ("raw", *REMOVAL_REASONS)
    }
    removed_count = sum_columns(col(f"{reason}_rows") for reason in REMOVAL_REASONS)
    per_user = (
        entries.groupBy(
            ev.period_index(rules.period_seconds).alias("time_period"), "uid"
        )
        .agg(*named(counts))
        .withColumn("clean_rows", col("raw_rows") - removed_count)
    )
    return per_user.groupBy("time_period").agg(
        *(F.sum(name).alias(name) for name in (*counts, "clean_rows")),
        count("uid").alias("raw_users"),
        count_if(col("clean_rows") > 0).alias("clean_users"),
    )


def velocity_threshold_sweep(
    bins: DataFrame,
    sync_thresholds: Sequence[int] = (10, 20, 40),
    bot_thresholds: Sequence[int] = (50, 100, 200),
) -> DataFrame:
    """Count what cleaning would remove and flag for each pair of sync and bot thresholds."""
    bin_size = col("events_in_5s")
    candidate_bot_uid = when(bin_size > min(bot_thresholds), col("uid")).alias("uid")
    size_histogram = bins.groupBy(bin_size, candidate_bot_uid).agg(
        count("*").alias("bins"), F.sum(bin_size).alias("rows")
    )
    # Add a zero-count row so that every threshold pair appears even when the log is empty.
    size_histogram = union_by_name(
        size_histogram, create_literal_df(bins.sparkSession, [{"bins": 0}])
    )
    threshold_pairs = explode_rows(
        {"sync_threshold": sync, "bot_threshold": bot}
        for sync in sync_thresholds
        for bot in bot_thresholds
    )
    is_bot = bin_size > col("bot_threshold")
    is_sync = ~is_bot & (bin_size > col("sync_threshold"))
    return (
        size_histogram.select("*", threshold_pairs)
        .groupBy("sync_threshold", "bot_threshold")
        .agg(
            sum_if(is_bot, "bins").alias("bot_bins"),
            sum_if(is_bot, "rows").alias("bot_rows"),
            count_distinct(when(is_bot, col("uid"))).alias("bot_users"),
            sum_if(is_sync, "bins").alias("sync_bins"),
            sum_if(is_sync, "rows").alias("sync_rows"),
            sum_if(~is_bot, "rows").alias("clean_rows"),
        )
    )


def _count_flags(
    df: DataFrame,
    total_alias: str | None = None,
    copies: str | None = None,
    **flags: str,
) -> DataFrame:
    """Return one row with the number of rows that have each flag set.

    If ``total_alias`` is given, that column holds the row count, or the sum of the ``copies``
    column for pre-aggregated input.
    """
    counts = (
        {total_alias: sum_or_zero(copies) if copies else count("*")}
        if total_alias
        else {}
    )
    return df.agg(
        *named(counts | {name: count_if(flag) for name, flag in flags.items()})
    )
