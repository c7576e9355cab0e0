"""Definitions of the tables written by the batch jobs."""

from tunemart.schema import BIN_KEY, EVENT_COLUMNS, PAIR_KEY, STATE_KEY
from tunemart.sources.store import Table

_STATE_DAILY_KEY = (*STATE_KEY, "valid_from_day")
_EVENT_MART_KEY = ("time_period", "event_type", "is_organic")

ENRICHED = Table("multi_event_enriched", key=EVENT_COLUMNS)
ROW_ANOMALIES = Table("multi_event_row_anomalies", key=EVENT_COLUMNS)
ANOMALY_SUMMARY = Table(
    "multi_event_anomaly_summary", ("-candidates", "check"), key=("check",)
)
VELOCITY_BINS = Table("multi_event_velocity_bins", key=BIN_KEY)
CLEAN = Table("multi_event_clean", key=EVENT_COLUMNS)
CLEANING_SUMMARY = Table("multi_event_cleaning_summary", key=("metric",))
TRANSITIONS = Table(
    "state_transitions_clean", key=(*STATE_KEY, "state_timestamp"), patched=True
)
STATE_DAILY = Table(
    "state_snapshot_daily_sparse", _STATE_DAILY_KEY, key=_STATE_DAILY_KEY, patched=True
)
STATE_LATEST = Table("state_snapshot_latest", key=PAIR_KEY, patched=True)
STATE_TABLES = (TRANSITIONS, STATE_DAILY, STATE_LATEST)
LAYER_TABLES = (
    ENRICHED,
    ROW_ANOMALIES,
    ANOMALY_SUMMARY,
    VELOCITY_BINS,
    CLEAN,
    CLEANING_SUMMARY,
    *STATE_TABLES,
)

DAILY_MART = Table("mart_daily_metrics", ("time_period",), key=("time_period",))
EVENT_MART = Table("mart_event_daily", _EVENT_MART_KEY, key=_EVENT_MART_KEY)
USER_MART = Table("mart_user_segments", ("uid",), key=("uid",))
CONTENT_MART = Table(
    "mart_content_health", ("-total_likes", "item_id"), key=("item_id",)
)
MARTS = (DAILY_MART, EVENT_MART, USER_MART, CONTENT_MART)
DASHBOARD_MARTS = (DAILY_MART, USER_MART, CONTENT_MART)

NARROW_DAILY_MART = Table("mart_daily_metrics_v1", DAILY_MART.order)
NARROW_USER_MART = Table("mart_user_segments_v1", USER_MART.order)
NARROW_CONTENT_MART = Table("mart_content_health_v1", CONTENT_MART.order)
NARROW_MARTS = (NARROW_DAILY_MART, NARROW_USER_MART, NARROW_CONTENT_MART)

# Clean events without the clean layer's flag columns, for jobs that only need the marts.
MART_INPUT = Table("mart_input_events")
QUARANTINED_ROWS = Table("multi_event_quarantine")
AUDIENCE_SKETCHES = Table("audience_sketches_daily")

RAW_LOG = Table("multi_event_log").by_week()
QUARANTINED_DELIVERIES = Table("delivery_quarantine", partitioning="delivery_day")
# Statistics used to derive the clean layer's flags, so a merge can avoid a full log scan.
TRACK_LENGTH_COUNTS = Table(
    "multi_event_length_counts", key=("week", "track_length_seconds")
)
SUSPECTED_BOTS = Table("multi_event_suspects", key=("uid",))
LOG_STATS_TABLES = (TRACK_LENGTH_COUNTS, SUSPECTED_BOTS)

# Tables updated incrementally by deliveries, in the layout used for those updates.
INCREMENTAL_TABLES = (VELOCITY_BINS.by_week(), CLEAN.by_week(), *STATE_TABLES, *MARTS)


def get_changelog_table(table: Table) -> Table:
    """Return the changelog table that lists the rows of ``table`` changed by the last merge."""
    return Table(f"{table.name}_changes")
