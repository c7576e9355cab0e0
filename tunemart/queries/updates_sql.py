"""DuckDB SQL equivalents of the queries in ``updates``.

Each incremental update is expressed by comparing full rebuilds from before and after it.
"""

from tunemart.queries import inputs_sql as sql
from tunemart.queries.state_sql import (
    DAILY_SNAPSHOT_FROM_TRANSITIONS,
    LATEST_STATE_FROM_TRANSITIONS,
)

DELIVERY_INTAKE = f"""
WITH gate AS (
    SELECT delivery_day, count(*) AS rows,
        {sql.count("timestamp // 86400 < delivery_day")} AS late_rows,
        {sql.count("timestamp % 5 <> 0")} AS timestamps_not_aligned_to_5s,
        timestamps_not_aligned_to_5s = 0 AS accepted
    FROM event_deliveries GROUP BY delivery_day
),
appended AS (
    SELECT min(delivery_day) AS first_day FROM (
        SELECT delivery_day, {sql.EVENT_SELECT_LIST} FROM event_deliveries JOIN gate USING (delivery_day)
        WHERE accepted
        UNION ALL SELECT NULL, {sql.EVENT_SELECT_LIST} FROM multi_event
    ) GROUP BY {sql.EVENT_SELECT_LIST} HAVING count(delivery_day) = count(*)
)
SELECT *, (SELECT count(*) FROM appended WHERE first_day = delivery_day) AS appended_rows,
    (SELECT count(*) FROM multi_event)
    + (SELECT count(*) FROM appended WHERE first_day <= delivery_day) AS log_rows
FROM gate"""

_FLAG_COLUMNS = "events_in_5s, is_offline_sync, is_suspected_bot_user, is_long_content"

CLEAN_LAYER_MERGE = f"""
WITH earlier AS ({sql.WITH_LAYERS} SELECT {sql.EVENT_SELECT_LIST}, {_FLAG_COLUMNS} FROM clean),
later AS ({sql.WITH_COMBINED_LAYERS} SELECT {sql.EVENT_SELECT_LIST}, {_FLAG_COLUMNS} FROM clean),
differing AS (
    SELECT *, 'insert' AS side FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'delete' FROM (FROM earlier EXCEPT FROM later)
)
SELECT {sql.EVENT_SELECT_LIST}, if(count(*) OVER (PARTITION BY {sql.EVENT_SELECT_LIST}) = 2, 'update', side) AS change,
    {_FLAG_COLUMNS}
FROM differing QUALIFY side = 'insert' OR change = 'delete'"""


def _build_upsert_sql(mart: str, join_key: str, **previous_columns: str) -> str:
    previous_select_list = ", ".join(
        f"earlier.{column} AS previous_{suffix}"
        for suffix, column in previous_columns.items()
    )
    return f"""
    SELECT later.*, {previous_select_list} FROM ({sql.WITH_COMBINED_LAYERS} FROM {mart}) later
    LEFT JOIN ({sql.WITH_LAYERS} FROM {mart}) earlier USING ({join_key})"""


_STATE_KEY = "uid, item_id, state_family"
_EVENT_MART_KEY = "time_period, event_type, is_organic"

DAILY_MART_UPSERT = _build_upsert_sql(
    "daily_mart", "time_period", total_events="total_events"
)

EVENT_MART_UPSERT = _build_upsert_sql("event_mart", _EVENT_MART_KEY, events="events")

USER_MART_UPSERT = _build_upsert_sql(
    "user_mart", "uid", total_events="total_events", segment="segment"
)

CONTENT_MART_UPSERT = _build_upsert_sql(
    "content_mart", "item_id", total_likes="total_likes", tier="content_tier"
)

LATEST_STATE_UPSERT = f"""
SELECT later.*, CASE WHEN earlier.uid IS NULL THEN 'insert' WHEN earlier = later THEN 'same'
    ELSE 'update' END AS change
FROM ({sql.WITH_COMBINED_LAYERS} {LATEST_STATE_FROM_TRANSITIONS}) later
LEFT JOIN ({sql.WITH_LAYERS} {LATEST_STATE_FROM_TRANSITIONS}) earlier USING (uid, item_id)"""

_STATE_HISTORY_ROWS = f"""
SELECT 'state_transitions_clean' AS table_name, {_STATE_KEY}, state_timestamp, valid_from_day,
    state_timestamp AS moment, state_value, is_synthetic, is_offline_sync
FROM transitions
UNION ALL
SELECT 'state_snapshot_daily_sparse', {_STATE_KEY}, last_state_timestamp, valid_from_day,
    valid_from_day, state_at_end_of_day, contains_synthetic_transition,
    contains_offline_sync_transition
FROM ({DAILY_SNAPSHOT_FROM_TRANSITIONS})"""

STATE_HISTORY_MERGE = f"""
WITH earlier AS ({sql.WITH_LAYERS} {_STATE_HISTORY_ROWS}), later AS ({sql.WITH_COMBINED_LAYERS} {_STATE_HISTORY_ROWS}),
differing AS (
    SELECT *, 'insert' AS side FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'delete' FROM (FROM earlier EXCEPT FROM later)
)
SELECT table_name, {_STATE_KEY}, state_timestamp, valid_from_day,
    if(count(*) OVER (PARTITION BY table_name, {_STATE_KEY}, moment) = 2, 'update', side) AS change,
    state_value, is_synthetic, is_offline_sync
FROM differing QUALIFY side = 'insert' OR change = 'delete'"""

_ACCEPTED_LOG = f"""
SELECT {sql.EVENT_SELECT_LIST} FROM multi_event UNION ALL (
    {sql.DELIVERED_EVENTS} WHERE delivery_day NOT IN (
        SELECT delivery_day FROM event_deliveries WHERE timestamp % 5 <> 0)
    EXCEPT SELECT {sql.EVENT_SELECT_LIST} FROM multi_event
)"""
_FLOAT_COLUMN_PATTERN = "^played_(seconds|hours)|^avg_|_rat(e|io)$"
_EXACT_COLUMNS = (
    f"COLUMNS(lambda name: NOT regexp_matches(name, '{_FLOAT_COLUMN_PATTERN}'))"
)
_STATE_DAILY_KEY = f"{_STATE_KEY}, valid_from_day"
_CURATED_ROWS = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, concat_ws(',', {key_columns}) AS key,
    concat_ws(',', *{_EXACT_COLUMNS}) AS content FROM {relation}"""
    for table_name, relation, key_columns in (
        ("multi_event_velocity_bins", "bins", "uid, timestamp"),
        ("multi_event_clean", "clean", sql.EVENT_SELECT_LIST),
        ("state_transitions_clean", "transitions", f"{_STATE_KEY}, state_timestamp"),
        (
            "state_snapshot_daily_sparse",
            f"({DAILY_SNAPSHOT_FROM_TRANSITIONS})",
            _STATE_DAILY_KEY,
        ),
        ("state_snapshot_latest", f"({LATEST_STATE_FROM_TRANSITIONS})", "uid, item_id"),
        ("mart_daily_metrics", "daily_mart", "time_period"),
        ("mart_event_daily", "event_mart", _EVENT_MART_KEY),
        ("mart_user_segments", "user_mart", "uid"),
        ("mart_content_health", "content_mart", "item_id"),
    )
)

DELIVERY_TO_MARTS_RUN = f"""
SELECT table_name, count(earlier.content) AS rows_before, count(later.content) AS rows_after,
    {sql.count("earlier.content IS NULL")} AS inserted,
    {sql.count("earlier.content <> later.content")} AS updated,
    {sql.count("later.content IS NULL")} AS deleted
FROM ({sql.WITH_LAYERS} {_CURATED_ROWS}) earlier
FULL JOIN ({sql.with_layers(_ACCEPTED_LOG)} {_CURATED_ROWS}) later USING (table_name, key)
GROUP BY table_name"""
