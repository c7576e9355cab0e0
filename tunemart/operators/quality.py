"""Data quality checks on the raw log. They report violations without removing any rows."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    format_string,
    isnull,
    least,
    size,
    when,
)

from tunemart.frames import count_rows, merge_summaries, union_by_name
from tunemart.functions import events as ev
from tunemart.functions.general import (
    any_of,
    named,
    ndv,
    explode_rows,
    sum_or_zero,
    sum_if,
)
from tunemart.functions.validity import rejection_flags
from tunemart.operators.cleaning import dedup_events
from tunemart.operators.playback import LENGTH_COLUMN, RATIO_COLUMN, count_long_listens
from tunemart.operators.preferences import is_family, find_timestamp_violations
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.scaling.ranking import (
    nearest_quantile,
    filter_top_k_groups,
    with_cumulative_counts,
)
from tunemart.scaling.user_days import partition_by_user_day
from tunemart.schema import ACTION_TYPES, BIN_KEY, PAIR_KEY, REVERSALS


class QualityCheck(NamedTuple):
    """Metadata for one check in the anomaly summary."""

    category: str
    check: str
    severity: str
    threshold: str | Column
    meaning: str


def build_row_checks(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return predicates for row-level schema and playback violations, keyed by check name."""
    flags = rejection_flags(rules)
    return {
        "missing_core_fields": flags["anomaly_missing_core"],
        "invalid_is_organic": flags["anomaly_invalid_is_organic"],
        "invalid_event_type": flags["anomaly_invalid_event_type"],
        "structural_playback_mismatch": flags["anomaly_playback_structure"],
        # Unlike the rejection flags, these two checks also apply to non-listen events.
        "negative_played_ratio": col(RATIO_COLUMN) < 0,
        "negative_track_length": col(LENGTH_COLUMN) < 0,
        "played_ratio_over_100": ev.is_replayed(),
        "nonpositive_track_length": flags["anomaly_nonpositive_length"],
        "track_length_over_4h": flags["anomaly_hard_length"],
        "played_seconds_over_track_length": ev.played_seconds(capped=False)
        > col(LENGTH_COLUMN),
    }


def count_row_violations(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row with the total row count and violations per check. Counts can overlap."""
    violation_aggs = {
        name: count_if(condition) for name, condition in build_row_checks(rules).items()
    }
    return raw_df.agg(count("*").alias("rows"), *named(violation_aggs))


def quality_profile(
    raw_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    deduplicated_df: DataFrame | None = None,
) -> DataFrame:
    """Extend ``count_row_violations`` with counts of distinct rows and exact duplicates.

    If the deduplicated events are already persisted, as in the enriched layer, pass them as
    ``deduplicated_df`` to avoid the only shuffle.
    """
    unique_count_df = count_rows(
        dedup_events(raw_df, rules) if deduplicated_df is None else deduplicated_df,
        "unique_rows",
    )
    profile_df = merge_summaries(count_row_violations(raw_df, rules), unique_count_df)
    return profile_df.withColumn(
        "exact_duplicate_rows", col("rows") - col("unique_rows")
    )


def inconsistent_item_lengths(raw_df: DataFrame) -> DataFrame:
    """Return tracks whose listens report more than one length. Null counts as a distinct length."""
    lengths_df = (
        raw_df.filter(ev.is_listen()).select("item_id", LENGTH_COLUMN).distinct()
    )
    return (
        lengths_df.groupBy("item_id")
        .agg(count("*").alias("n_lengths"))
        .filter("n_lengths > 1")
    )


def contradictory_bins(raw_df: DataFrame) -> DataFrame:
    """Return the (user, track, timestamp) bins that contain both an action and its reversal."""
    return (
        raw_df.filter(col("event_type").isin(*ACTION_TYPES))
        .groupBy(*PAIR_KEY, "timestamp")
        .agg(
            *(
                bool_or(ev.is_event_type(action)).alias(f"has_{action}")
                for action in ACTION_TYPES
            )
        )
        .filter(
            any_of(
                col(f"has_{action}") & col(f"has_{reversal}")
                for action, reversal in REVERSALS.items()
            )
        )
    )


def state_family_profile(raw_df: DataFrame) -> DataFrame:
    """Count histories that start with a reversal and consecutive repeated actions, per family."""
    return _count_history_violations(raw_df).select(
        explode_rows(
            {
                "family": f"{action}/{reversal}",
                "first_is_reversal": col(f"first_event_is_{reversal}"),
                "repeated_same_transition": col(f"repeated_{action}_state"),
            }
            for action, reversal in REVERSALS.items()
        )
    )


def burst_bins(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count events, distinct tracks and distinct event types per user and timestamp in raw data."""

    def count_distinct_with_null(column: str) -> Column:
        return size(collect_set(column)) + bool_or(isnull(column)).cast("long")

    regular_df, *hot_dfs = partition_by_user_day(
        raw_df.select(*BIN_KEY, "item_id", "event_type"), rules
    )
    regular_bins_df = _aggregate_burst_sizes(
        regular_df.groupBy("timestamp", "uid", "day"), count_distinct_with_null
    )
    bins_df = union_by_name(
        regular_bins_df,
        *(_aggregate_burst_sizes(df.groupBy(*BIN_KEY), ndv) for df in hot_dfs),
    )
    return bins_df.select(*BIN_KEY, "events", "items", "event_types")


def burst_profile(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row of raw burst size statistics, for evaluating the sync and bot thresholds."""
    split_dfs = partition_by_user_day(raw_df.select(*BIN_KEY), rules)
    burst_size = count("*").alias("size")
    bursts_df = union_by_name(
        *(df.groupBy(*BIN_KEY, "day").agg(burst_size) for df in split_dfs)
    )
    # N events yield fewer than sqrt(2N) distinct sizes, so this frequency table is small.
    return with_cumulative_counts(bursts_df.groupBy("size").count(), "size").agg(
        sum_or_zero("count").alias("bins"),
        nearest_quantile("size", rules.burst_quantile).alias("p999"),
        F.max("size").alias("max"),
        sum_if(col("size") > rules.sync_threshold, "count").alias("bins_over_20"),
        sum_if(col("size") > rules.bot_threshold, "count").alias("bins_over_100"),
    )


def top_bursts(raw_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` largest raw bursts. The lower user id wins ties, then the earlier time."""
    top_events_df = filter_top_k_groups(raw_df, BIN_KEY, count("*"), k)
    bursts_df = _aggregate_burst_sizes(top_events_df.groupBy(*BIN_KEY), ndv)
    return bursts_df.orderBy(desc("events"), *BIN_KEY).limit(k)


def anomaly_summary(
    raw_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    deduplicated_df: DataFrame | None = None,
    nonzero_only: bool = False,
) -> DataFrame:
    """Run all twenty checks and return one row per check with its ``candidates`` count.

    Severity ``invalid`` marks errors, ``duplicate`` marks redundant rows, and ``review`` marks
    findings that may be legitimate. See ``quality_profile`` for ``deduplicated_df``.
    """
    check_counts_df = merge_summaries(
        quality_profile(raw_df, rules, deduplicated_df),
        *_profile_track_lengths(raw_df, rules),
        _count_history_violations(raw_df),
        burst_profile(raw_df, rules).select(
            col("bins_over_20").alias("user_bin_over_p999"),
            col("bins_over_100").alias("user_bin_over_100"),
        ),
    )
    summary_df = check_counts_df.select(
        explode_rows(
            {**check._asdict(), "candidates": col(check.check)}
            for check in _build_check_catalogue(rules)
        )
    ).select("category", "check", "severity", "threshold", "candidates", "meaning")
    return summary_df.filter("candidates > 0") if nonzero_only else summary_df


def _aggregate_burst_sizes(
    grouped: GroupedData, count_distinct_fn: Callable[[str], Column]
) -> DataFrame:
    return grouped.agg(
        count("*").alias("events"),
        count_distinct_fn("item_id").alias("items"),
        count_distinct_fn("event_type").alias("event_types"),
    )


def _profile_track_lengths(
    raw_df: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return single-row summaries of long listens and inconsistent tracks from one aggregation."""
    listens_df = raw_df.filter(ev.is_listen())
    lengths_df = listens_df.groupBy("item_id", LENGTH_COLUMN).agg(
        count(LENGTH_COLUMN).alias("count")
    )
    # Spark reuses the aggregation only if both consumers read all of its columns.
    tracks_df = lengths_df.groupBy("item_id").agg(
        ((count("*") > 1) & (F.sum("count") > 0)).alias("inconsistent")
    )
    return (
        count_long_listens(lengths_df, rules).withColumnRenamed(
            "long_listens", "track_length_over_p99"
        ),
        count_rows(tracks_df.filter("inconsistent"), "inconsistent_item_length"),
    )


def _count_history_violations(raw_df: DataFrame) -> DataFrame:
    """Return one row of action sequence violation counts, all derived from one aggregation."""
    bins_df = (
        raw_df.filter(col("event_type").isin(*ACTION_TYPES))
        .groupBy(*PAIR_KEY, "timestamp")
        .agg(
            *(
                count_if(ev.is_event_type(action)).alias(action)
                for action in ACTION_TYPES
            )
        )
    )
    first_conflicting_family = coalesce(
        *(
            when(least(action, reversal) > 0, action)
            for action, reversal in REVERSALS.items()
        )
    )
    family_rows = explode_rows(
        {
            "state_family": action,
            "rows": col(action) + col(reversal),
            "opening": col(action) > 0,
            "closing": col(reversal) == 0,
            "is_first_clash": first_conflicting_family == action,
        }
        for action, reversal in REVERSALS.items()
    )
    states_df = bins_df.select(
        *PAIR_KEY, col("timestamp").alias("state_timestamp"), family_rows
    )
    violation_aggs = {"contradictory_state_bin": count_if("is_first_clash")}
    for action, reversal in REVERSALS.items():
        violation_aggs[f"first_event_is_{reversal}"] = count_if(
            is_family(action) & col("opens_with_reversal")
        )
        violation_aggs[f"repeated_{action}_state"] = sum_if(
            is_family(action), "repeats"
        )
    return find_timestamp_violations(
        states_df.filter("rows > 0"), "is_first_clash"
    ).agg(*named(violation_aggs))


def _build_check_catalogue(rules: Rules) -> list[QualityCheck]:
    """Build the published check catalogue: category, name, severity, threshold and meaning."""
    max_length_label = f"> {rules.max_track_seconds} sec"
    p99_label = format_string("> %d sec", "length_p99")
    sync_label, bot_label = (
        f"> {n} events/5 sec" for n in (rules.sync_threshold, rules.bot_threshold)
    )
    checks_by_category = {
        "schema": [
            (
                "missing_core_fields",
                "invalid",
                "0",
                "No user, track, time, source or type",
            ),
            (
                "invalid_is_organic",
                "invalid",
                "not in {0, 1}",
                "Neither organic nor recommended",
            ),
            (
                "invalid_event_type",
                "invalid",
                "unknown enum",
                "Neither a listen nor an action",
            ),
            (
                "structural_playback_mismatch",
                "invalid",
                "0",
                "Playback values absent or stray",
            ),
        ],
        "playback": [
            (
                "negative_played_ratio",
                "invalid",
                "< 0%",
                "Less than nothing was played",
            ),
            ("negative_track_length", "invalid", "< 0 sec", "A length below zero"),
            (
                "nonpositive_track_length",
                "invalid",
                "<= 0 sec",
                "A listen of an empty track",
            ),
            (
                "track_length_over_4h",
                "invalid",
                max_length_label,
                "Longer than any real track",
            ),
            (
                "played_ratio_over_100",
                "review",
                "> 100%",
                "The listener probably rewound",
            ),
            (
                "played_seconds_over_track_length",
                "review",
                "> track length",
                "Inflates raw hours",
            ),
            (
                "track_length_over_p99",
                "review",
                p99_label,
                "Perhaps a podcast or a mix",
            ),
        ],
        "metadata": [
            (
                "inconsistent_item_length",
                "invalid",
                "> 1 length/item",
                "Listens disagree on it",
            ),
        ],
        "duplicate": [
            (
                "exact_duplicate_rows",
                "duplicate",
                "full row",
                "An event was logged again",
            ),
        ],
        "sequence": [
            (
                "contradictory_state_bin",
                "review",
                "same 5-sec bin",
                "Done and undone at once",
            ),
            (
                "first_event_is_unlike",
                "review",
                "first observed",
                "A like older than the log",
            ),
            (
                "first_event_is_undislike",
                "review",
                "first observed",
                "A dislike older than it",
            ),
            (
                "repeated_like_state",
                "review",
                "same transition twice",
                "Leaves a like unchanged",
            ),
            (
                "repeated_dislike_state",
                "review",
                "same transition twice",
                "Changes no dislike",
            ),
        ],
        "velocity": [
            # Despite its established name, this check uses the sync threshold, not the quantile.
            (
                "user_bin_over_p999",
                "review",
                sync_label,
                "An offline upload or a script",
            ),
            ("user_bin_over_100", "review", bot_label, "Too fast for a person"),
        ],
    }
    return [
        QualityCheck(category, *fields)
        for category, checks in checks_by_category.items()
        for fields in checks
    ]
