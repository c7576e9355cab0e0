"""Event validation predicates and the eight rejection rules."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tunemart.functions.events import IS_LISTEN
from tunemart.rules import Rules
from tunemart.schema import ACTION_TYPES, CORE_COLUMNS, EVENT_TYPES, LIKE_COLUMNS

_KNOWN_TYPE = f"event_type IN {EVENT_TYPES}"
_KNOWN_SOURCE = "is_organic IN (0, 1)"
_HAS_REQUIRED_FIELDS = " AND ".join(
    [*(f"{name} IS NOT NULL" for name in LIKE_COLUMNS), _KNOWN_SOURCE]
)
_NO_PLAYBACK = "played_ratio_pct IS NULL AND track_length_seconds IS NULL"
_FULL_PLAYBACK = "played_ratio_pct IS NOT NULL AND track_length_seconds IS NOT NULL"


def has_known_type() -> Column:
    """Match listens and the four action types."""
    return expr(_KNOWN_TYPE)


def has_required_fields() -> Column:
    """Match rows with the user, item, timestamp and valid source flag that the marts require."""
    return expr(_HAS_REQUIRED_FIELDS)


def is_valid(rules: Rules) -> Column:
    """Match events with no rejection flag set, in a form that allows Parquet predicate pushdown."""
    playback_in_range = f"""played_ratio_pct >= 0
        AND track_length_seconds >= 1 AND track_length_seconds <= {rules.max_track_seconds}"""
    valid_listen = f"{IS_LISTEN} AND {playback_in_range}"
    valid_action = f"event_type IN {ACTION_TYPES} AND {_NO_PLAYBACK}"
    return expr(f"{_HAS_REQUIRED_FIELDS} AND ({valid_listen} OR {valid_action})")


def is_invalid(rules: Rules) -> Column:
    """Match events for which ``is_valid`` is false or null."""
    return ~is_valid(rules).eqNullSafe(True)


def rejection_flags(rules: Rules) -> dict[str, Column]:
    """Return the eight rejection rules by flag name. A flag is null if nulls leave it undecided."""
    conditions = {
        "anomaly_missing_core": " OR ".join(f"{name} IS NULL" for name in CORE_COLUMNS),
        "anomaly_playback_structure": (
            f"{IS_LISTEN} AND NOT ({_FULL_PLAYBACK}) OR NOT {IS_LISTEN} AND NOT ({_NO_PLAYBACK})"
        ),
        "anomaly_invalid_is_organic": f"NOT {_KNOWN_SOURCE}",
        "anomaly_invalid_event_type": f"NOT {_KNOWN_TYPE}",
        "anomaly_negative_ratio": f"{IS_LISTEN} AND played_ratio_pct < 0",
        "anomaly_negative_length": f"{IS_LISTEN} AND track_length_seconds < 0",
        "anomaly_nonpositive_length": f"{IS_LISTEN} AND track_length_seconds <= 0",
        "anomaly_hard_length": f"{IS_LISTEN} AND track_length_seconds > {rules.max_track_seconds}",
    }
    return {name: expr(condition) for name, condition in conditions.items()}
