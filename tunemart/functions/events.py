"""Column expressions for event classification, time bucketing and playback duration.

Definitions used by aggregates are SQL strings, so each aggregate is parsed in a single JVM call.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from tunemart.rules import SECONDS_PER_DAY, SECONDS_PER_WEEK, Rules
from tunemart.schema import EVENT_TYPES

IS_LISTEN = "event_type = 'listen'"
EVENT_TYPES_ARRAY = f"array{EVENT_TYPES}"
# One-based index of the event type in EVENT_TYPES.
EVENT_TYPE_CODE = f"int(array_position({EVENT_TYPES_ARRAY}, event_type))"

# Played percentage of a listen, raw and clamped to 0..100. Both are null for other event types.
# Clamping uses CASE to preserve nulls, which least(greatest()) would not do.
RAW_RATIO = f"if({IS_LISTEN}, played_ratio_pct, NULL)"
CAPPED_RATIO = f"""if({IS_LISTEN}, CASE WHEN played_ratio_pct > 100 THEN 100
    WHEN played_ratio_pct < 0 THEN 0 ELSE played_ratio_pct END, NULL)"""

# Played time in centiseconds. These are integers stored as doubles, so sums cannot overflow and
# are independent of row order up to 2^53. Sum first, then divide once.
RAW_CENTISECONDS = f"double(track_length_seconds) * {RAW_RATIO}"
CAPPED_CENTISECONDS = f"double(track_length_seconds) * {CAPPED_RATIO}"


def short_listen_sql(rules: Rules) -> str:
    """Return a SQL predicate for skipped listens, played less than ``rules.short_pct``."""
    return f"{IS_LISTEN} AND played_ratio_pct < {rules.short_pct}"


def completed_listen_sql(rules: Rules) -> str:
    """Return a SQL predicate for completed listens, played at least ``rules.completed_pct``."""
    return f"{IS_LISTEN} AND played_ratio_pct >= {rules.completed_pct}"


def period_index(period_seconds: int, time_column: str = "timestamp") -> Column:
    """Return the index of the fixed-length period that contains the timestamp."""
    return expr(f"floor(`{time_column}` / {period_seconds})")


def day_index(time_column: str = "timestamp") -> Column:
    """Return whole days since the log's epoch. Timestamps are relative, not calendar dates."""
    return period_index(SECONDS_PER_DAY, time_column)


def week_index(time_column: str = "timestamp") -> Column:
    """Return whole weeks since the log's epoch."""
    return period_index(SECONDS_PER_WEEK, time_column)


def is_off_grid(rules: Rules) -> Column:
    """Match timestamps not aligned to ``rules.tick_seconds``, which suggests a wrong time unit."""
    return expr(f"timestamp % {rules.tick_seconds} != 0")


def is_event_type(event_type: str) -> Column:
    """Match events of the given type. The comparison is case- and whitespace-sensitive."""
    return col("event_type") == event_type


def is_listen() -> Column:
    """Match listen events."""
    return expr(IS_LISTEN)


def is_like() -> Column:
    """Match like events."""
    return is_event_type("like")


def is_organic() -> Column:
    """Match events where the user found the track without a recommendation."""
    return col("is_organic") == 1


def is_recommended() -> Column:
    """Match events where the service recommended the track."""
    return col("is_organic") == 0


def is_short(rules: Rules) -> Column:
    """Match skipped listens, played less than ``rules.short_pct``."""
    return expr(short_listen_sql(rules))


def is_completed(rules: Rules) -> Column:
    """Match completed listens, played at least ``rules.completed_pct``."""
    return expr(completed_listen_sql(rules))


def is_replayed() -> Column:
    """Match listens played more than 100%, which happens when the user rewinds."""
    return expr(f"{IS_LISTEN} AND played_ratio_pct > 100")


def is_longer_than(seconds: int | None) -> Column:
    """Match listens of tracks longer than ``seconds``."""
    return is_listen() & (col("track_length_seconds") > lit(seconds))


def played_seconds(capped: bool = True) -> Column:
    """Return a listen's played time in seconds, or null for other event types."""
    return expr(f"{CAPPED_CENTISECONDS if capped else RAW_CENTISECONDS} / 100")
