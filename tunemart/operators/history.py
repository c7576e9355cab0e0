"""Point-in-time queries over the preference state history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, last, lead, when

from tunemart.functions.general import all_of, named, null_to_false, explode_rows
from tunemart.operators.preferences import PRE_LOG_TIMESTAMP, is_family
from tunemart.scaling.days import fill_missing_days
from tunemart.scaling.skew import skew_safe_join
from tunemart.scaling.timelines import as_of_join, with_adjacent_value
from tunemart.schema import PAIR_KEY, REVERSALS, STATE_KEY


def state_intervals(transitions: DataFrame) -> DataFrame:
    """Return the validity interval of each like or dislike. ``valid_to`` is null while active.

    ``held_seconds`` is null for open intervals and for those that began before the log.
    """
    time_col = "state_timestamp"
    intervals = with_adjacent_value(
        transitions, STATE_KEY, time_col, time_col, "valid_to", following=True
    )
    duration = when(~col("is_synthetic"), col("valid_to") - col(time_col))
    return intervals.filter("state_value").select(
        *STATE_KEY,
        col(time_col).alias("valid_from"),
        "valid_to",
        "is_synthetic",
        duration.alias("held_seconds"),
    )


def state_as_of(requests: DataFrame, daily_snapshot: DataFrame) -> DataFrame:
    """Look up the state of each requested user-track pair at the end of ``as_of_day``.

    Unknown pairs are neither liked nor disliked, and requests with a null key or day get nulls.
    A pair has at most one interval per day, so the number of days bounds the work per request.
    """
    intervals = _build_daily_intervals(daily_snapshot).withColumnsRenamed(
        {c: f"span_{c}" for c in PAIR_KEY}
    )
    day = col("as_of_day")
    keys_match = all_of(col(name) == col(f"span_{name}") for name in PAIR_KEY)
    in_interval = (day >= col("valid_from_day")) & ~null_to_false(
        day >= col("valid_to_day")
    )
    is_complete = all_of(isnotnull(name) for name in (*PAIR_KEY, "as_of_day"))
    state_cols = {
        name: when(is_complete, null_to_false(name))
        for name in ("is_liked", "is_disliked")
    }
    return skew_safe_join(requests, intervals, keys_match & in_interval, "left").select(
        *requests.columns, *named(state_cols), "last_state_timestamp"
    )


def with_prior_state(events: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add ``was_liked`` and ``was_disliked``: the user's state for the track before each event.

    Transitions at the event's own timestamp are excluded to prevent data leakage.
    """
    state_cols = _pivot_by_family("was", "state_value")
    timestamp = col("state_timestamp").alias("timestamp")
    changes = transitions.select(*PAIR_KEY, timestamp, *named(state_cols))
    joined = as_of_join(events, changes, PAIR_KEY, "timestamp", list(state_cols))
    return joined.fillna(False, list(state_cols))


def daily_state_stock(transitions: DataFrame) -> DataFrame:
    """Count states switched on, switched off and active per family and day, with no missing days."""
    state_value = col("state_value")
    change_counts = {}
    for family in REVERSALS:
        change_counts[f"{family}_on"] = count_if(is_family(family) & state_value)
        change_counts[f"{family}_off"] = count_if(is_family(family) & ~state_value)
    daily = transitions.groupBy(col("valid_from_day").alias("time_period")).agg(
        *named(change_counts)
    )
    per_family = explode_rows(
        {
            "state_family": family,
            "time_period": col("time_period"),
            "switched_on": col(f"{family}_on"),
            "switched_off": col(f"{family}_off"),
        }
        for family in REVERSALS
    )
    running_window = Window.partitionBy("state_family").orderBy("time_period")
    active_count = F.sum(col("switched_on") - col("switched_off")).over(running_window)
    gap_filled = fill_missing_days(daily, list(change_counts), first=PRE_LOG_TIMESTAMP)
    return gap_filled.select(per_family).withColumn("standing", active_count)


def _pivot_by_family(prefix: str, value_col: str) -> dict[str, Column]:
    """Pivot ``value_col`` into one column per family (e.g. ``is_liked``), null for other families."""
    return {
        f"{prefix}_{family}d": when(is_family(family), col(value_col))
        for family in REVERSALS
    }


def _build_daily_intervals(daily_snapshot: DataFrame) -> DataFrame:
    """Build day-level validity intervals per user-track pair, forward-filling both states."""
    state_cols = _pivot_by_family("is", "state_at_end_of_day")
    daily_states = daily_snapshot.groupBy(*PAIR_KEY, "valid_from_day").agg(
        *(F.max(state).alias(name) for name, state in state_cols.items()),
        F.max("last_state_timestamp").alias("last_state_timestamp"),
    )
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy("valid_from_day")
    forward_filled = {
        name: last(name, ignorenulls=True).over(pair_window) for name in state_cols
    }
    return daily_states.withColumns(
        {**forward_filled, "valid_to_day": lead("valid_from_day").over(pair_window)}
    )
