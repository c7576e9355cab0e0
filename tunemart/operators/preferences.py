"""Model likes and dislikes as state, with a transition log and snapshots derived from it.

Each user-track pair has two independent on/off states, one in the ``like`` family and one in the
``dislike`` family. Logged actions can repeat, cancel out within a timestamp, or reverse a state
set before the log began. Transitions are normalized: for each user, track and family they start
with "on" and then alternate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from tunemart.functions import events as ev
from tunemart.functions.general import null_to_false
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.scaling.timelines import with_adjacent_value
from tunemart.schema import ACTION_TYPES, PAIR_KEY, REVERSALS, STATE_KEY

# Sentinel timestamp and day for a state inferred to have been set before the log began.
PRE_LOG_TIMESTAMP = -1

_IMPLICIT_INITIAL_STATE = {
    "state_timestamp": PRE_LOG_TIMESTAMP,
    "valid_from_day": PRE_LOG_TIMESTAMP,
    "state_value": True,
    "is_synthetic": True,
    "is_offline_sync": False,
    "is_change": True,
}


def extract_state_actions(events_df: DataFrame) -> DataFrame:
    """Return action events with their ``state_family`` and the ``state_value`` they set."""
    event_type = col("event_type")
    family = coalesce(
        *(
            when(event_type.isin(action, reversal), action)
            for action, reversal in REVERSALS.items()
        )
    )
    return (
        events_df.filter(event_type.isin(*ACTION_TYPES))
        .withColumns(
            {"state_family": family, "state_value": event_type.isin(*REVERSALS)}
        )
        .withColumnRenamed("timestamp", "state_timestamp")
    )


def state_bins(clean_df: DataFrame) -> DataFrame:
    """Return one state per user, track, family and timestamp, dropping bins that conflict."""
    # The day is redundant in the key, but avoids a shuffle for input partitioned by user and day.
    grouped = extract_state_actions(clean_df).groupBy(
        *STATE_KEY, "state_timestamp", ev.day_index("state_timestamp").alias("day")
    )
    return (
        grouped.agg(
            bool_and("state_value").alias("state_value"),
            bool_or("state_value").alias("any_on"),
            bool_or("is_offline_sync").alias("is_offline_sync"),
        )
        .filter(col("state_value") == col("any_on"))
        .drop("day", "any_on")
    )


def seeded_state_log(bins_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the state bins, prepending a synthetic "on" to histories that start with a reversal.

    ``is_change`` flags rows that differ from the previous state.
    """
    current_value = col("state_value")
    previous_value = col("previous")
    logged_state = struct(
        "state_timestamp",
        ev.period_index(rules.period_seconds, "state_timestamp").alias(
            "valid_from_day"
        ),
        "state_value",
        lit(False).alias("is_synthetic"),
        "is_offline_sync",
        (~previous_value.eqNullSafe(current_value)).alias("is_change"),
    )
    synthetic_state = struct(
        *(lit(value).alias(name) for name, value in _IMPLICIT_INITIAL_STATE.items())
    )
    states = when(
        previous_value.isNull() & ~current_value, array(synthetic_state, logged_state)
    ).otherwise(array(logged_state))
    history_df = with_adjacent_value(
        bins_df, STATE_KEY, "state_timestamp", "state_value", "previous"
    )
    return history_df.select(*STATE_KEY, inline(states))


def implicit_initial_states(bins_df: DataFrame) -> DataFrame:
    """Return the likes and dislikes that predate the log, inferred from their reversals."""
    return seeded_state_log(bins_df).filter("is_synthetic").drop("is_change")


def state_transitions(clean_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the state changes, each labeled with the action that causes it."""
    normalized_event_type = coalesce(
        when(col("state_value"), col("state_family")),
        *(when(is_family(family), reversal) for family, reversal in REVERSALS.items()),
    )
    has_known_order = ~(col("is_synthetic") | col("is_offline_sync"))
    return (
        seeded_state_log(state_bins(clean_df), rules)
        .filter("is_change")
        .drop("is_change")
        .withColumns(
            {
                "normalized_event_type": normalized_event_type,
                "sequence_eligible": has_known_order,
            }
        )
    )


def state_snapshot_daily(transitions_df: DataFrame) -> DataFrame:
    """Return end-of-day states for days with a transition, each valid until the key's next row."""
    return transitions_df.groupBy(*STATE_KEY, "valid_from_day").agg(
        max_by("state_value", "state_timestamp").alias("state_at_end_of_day"),
        F.max("state_timestamp").alias("last_state_timestamp"),
        bool_or("is_synthetic").alias("contains_synthetic_transition"),
        bool_or("is_offline_sync").alias("contains_offline_sync_transition"),
    )


def state_snapshot_latest(transitions_df: DataFrame) -> DataFrame:
    """Return the latest like and dislike state per user and track; both may be true."""

    def get_latest_state(family: str) -> Column:
        family_timestamp = when(is_family(family), col("state_timestamp"))
        return null_to_false(max_by("state_value", family_timestamp))

    return transitions_df.groupBy(*PAIR_KEY).agg(
        get_latest_state("like").alias("is_liked"),
        get_latest_state("dislike").alias("is_disliked"),
        *(
            bool_or(is_family(family)).alias(f"{family}_state_observed")
            for family in REVERSALS
        ),
        F.max("state_timestamp").alias("last_state_timestamp"),
    )


def find_history_violations(states_df: DataFrame) -> DataFrame:
    """Report violations of on/off alternation in a state log, per state key and timestamp.

    Within a timestamp, "on" is ordered first. ``rows`` counts the states at that timestamp,
    ``repeats`` counts those equal to the previous state, and ``opens_with_reversal`` flags a
    history that starts with "off". Null keys are grouped like any other value.
    """
    bins_df = states_df.groupBy(*STATE_KEY, "state_timestamp").agg(
        count("*").alias("rows"),
        bool_or("state_value").alias("opening"),
        bool_and("state_value").alias("closing"),
    )
    return find_timestamp_violations(bins_df)


def find_timestamp_violations(
    bins_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    """Like ``find_history_violations``, for states already aggregated by key and timestamp.

    ``bins_df`` must have the ``rows``, ``opening`` and ``closing`` columns.
    """
    change_count = expr("int(NOT previous <=> opening) + int(opening != closing)")
    return with_adjacent_value(
        bins_df, STATE_KEY, "state_timestamp", "closing", "previous"
    ).select(
        "state_family",
        "rows",
        *passthrough_columns,
        (col("rows") - change_count).alias("repeats"),
        expr("previous IS NULL AND NOT opening").alias("opens_with_reversal"),
    )


def is_family(family: str) -> Column:
    """Return a predicate that matches rows in the given state family."""
    return col("state_family") == family
