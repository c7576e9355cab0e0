"""Single-table invariant checks. Each returns one summary row with a ``passed`` flag."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    rank,
    row_number,
    when,
)

from tunemart.frames import merge_summaries, union_by_name
from tunemart.functions.general import (
    all_of,
    any_of,
    ndv,
    count_nulls,
    null_to_false,
    sum_or_zero,
    sum_if,
)
from tunemart.operators.marts import like_events
from tunemart.operators.preferences import find_history_violations
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.scaling.skew import split_hot_groups
from tunemart.scaling.user_days import repartition_events
from tunemart.schema import BIN_KEY, EVENT_COLUMNS, LIKE_COLUMNS
from tunemart.sources.logs import require_columns

CLEAN_LAYER_CHECKS = (
    "exact_duplicates",
    "bot_rows_remaining",
    "capped_seconds_over_length",
    "negative_played_seconds",
)
TRANSITION_CHECKS = ("repeated_states", "duplicate_transition_keys")

_PLAYBACK_VIOLATIONS = {
    "capped_seconds_over_length": "played_seconds_capped > track_length_seconds",
    "negative_played_seconds": "played_seconds_raw < 0",
}


def validate_clean(
    clean: DataFrame, bins: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check the clean layer for duplicates, bot rows and out-of-range played times.

    Bin sizes are recomputed rather than read from the layer. ``bins`` is the source log's bin
    table, used to detect even a single row left over from a bot burst.
    """
    summary = _recount_bins(clean, bins, rules).agg(
        sum_or_zero("size").alias("rows"),
        sum_or_zero("surplus").alias("exact_duplicates"),
        sum_if(col("is_bot"), "size").alias("bot_rows_remaining"),
        *(sum_or_zero(name).alias(name) for name in _PLAYBACK_VIOLATIONS),
        F.max("size_so_far").alias("max_events_in_bin"),
    )
    within_limit = null_to_false(col("max_events_in_bin") <= rules.bot_threshold)
    passed = within_limit & all_of(col(name) == 0 for name in CLEAN_LAYER_CHECKS)
    return summary.select(
        "rows", *CLEAN_LAYER_CHECKS, "max_events_in_bin", passed.alias("passed")
    )


def validate_transitions(transitions: DataFrame) -> DataFrame:
    """Check that transitions are non-empty, alternate in state, and are unique per key and time."""
    summary = find_history_violations(transitions).agg(
        sum_or_zero("rows").alias("rows"),
        sum_or_zero("repeats").alias("repeated_states"),
        sum_if(col("rows") > 1, "rows").alias("duplicate_transition_keys"),
    )
    passed = (col("rows") > 0) & all_of(col(name) == 0 for name in TRANSITION_CHECKS)
    return summary.withColumn("passed", passed)


def validate_source(source: DataFrame) -> DataFrame:
    """Compute a source log's control totals and check that marts can be reconciled against it.

    The core columns must have no nulls, and ``is_organic`` must have a min of 0 and a max of 1.
    """
    require_columns(source, LIKE_COLUMNS)
    overall_totals = source.agg(
        count("*").alias("interactions"),
        sum_or_zero("is_organic").alias("organic"),
        count_nulls(LIKE_COLUMNS).alias("nulls"),
        F.min("is_organic").alias("organic_min"),
        F.max("is_organic").alias("organic_max"),
    )
    like_totals = like_events(source).agg(
        count("*").alias("like_interactions"),
        sum_or_zero("is_organic").alias("like_organic"),
        ndv("uid").alias("like_users"),
        ndv("item_id").alias("like_items"),
    )
    passed = null_to_false(F.expr("nulls = 0 AND organic_min = 0 AND organic_max = 1"))
    return merge_summaries(overall_totals, like_totals).withColumn("passed", passed)


def _recount_bins(clean: DataFrame, bins: DataFrame, rules: Rules) -> DataFrame:
    """Return per-row counters with the duplicate count, running bin size and bin-level bot flag.

    All counts share one scan and one shuffle by bin. Bins too large for one task are
    pre-aggregated. Nearly all events are distinct, so sorting uses less memory than grouping.
    """
    violation_exprs = (
        f"int({condition}) AS {name}"
        for name, condition in _PLAYBACK_VIOLATIONS.items()
    )
    events = clean.selectExpr(*EVENT_COLUMNS, *violation_exprs)
    regular, hot = split_hot_groups(events, BIN_KEY, rules.hot_group_rows)
    has_violation = any_of(col(name) == 1 for name in _PLAYBACK_VIOLATIONS)
    violation_counters = when(
        has_violation, _build_row_counters("1", "1", _PLAYBACK_VIOLATIONS.keys())
    ).alias("tally")
    parts = [
        regular.select(*EVENT_COLUMNS, violation_counters),
        bins.filter("is_bot_session").select(
            *BIN_KEY, _build_row_counters("NULL", "NULL", is_bot=True)
        ),
    ]
    if hot is not None:
        violation_sums = (F.sum(name).alias(name) for name in _PLAYBACK_VIOLATIONS)
        event_counts = hot.groupBy(*EVENT_COLUMNS).agg(
            count("*").alias("count"), *violation_sums
        )
        bin_counters = _build_row_counters(
            "sum(count)", "count(*)", (f"sum({name})" for name in _PLAYBACK_VIOLATIONS)
        )
        parts.append(event_counts.groupBy(*BIN_KEY).agg(bin_counters))
    # A bot bin's marker row sorts before its events, and duplicate events share the same rank.
    non_key_cols = (name for name in EVENT_COLUMNS if name not in BIN_KEY)
    bin_window = Window.partitionBy("timestamp", "uid").orderBy(
        desc("is_bot"), *non_key_cols
    )
    running_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_duplicate = row_number().over(bin_window) > rank().over(bin_window)
    window_cols = {
        "surplus": col("size") - when(is_duplicate, 0).otherwise(col("distinct_rows")),
        "size_so_far": F.sum("size").over(running_window),
        "is_bot": bool_or("is_bot").over(running_window),
    }
    return (
        repartition_events(union_by_name(*parts), *BIN_KEY, beside="item_id")
        .withColumn("tally", coalesce("tally", _build_row_counters("1", "1")))
        .select(*EVENT_COLUMNS, "tally.*")
        .withColumns(window_cols)
    )


def _build_row_counters(
    size: str,
    distinct_rows: str,
    violations: Iterable[str] = ("0", "0"),
    is_bot: bool = False,
) -> Column:
    """Build the ``tally`` struct of counters that a row contributes to its bin.

    Individual events with no violations, which are nearly all rows, are shuffled with a null
    struct and get their counters afterwards.
    """
    counters = zip(
        ("size", "distinct_rows", *_PLAYBACK_VIOLATIONS),
        (size, distinct_rows, *violations),
    )
    fields = ", ".join(f"bigint({expr}) {name}" for name, expr in counters)
    return F.expr(f"struct({fields}, {is_bot} is_bot)").alias("tally")
