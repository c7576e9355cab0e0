"""DuckDB SQL equivalents of the queries in ``cleaning``."""

from tunemart.queries import inputs_sql as sql
from tunemart.queries.quality_sql import ENRICHED_LAYER_BUILD, QUALITY_PROFILE
from tunemart.queries.state_sql import STATE_PROFILE

CLEAN_LAYER_BUILD = f"{sql.WITH_LAYERS} FROM clean"

CLEAN_EVENTS = f"{sql.WITH_COMBINED_LAYERS} FROM clean"

DEDUP_EVENTS = f"SELECT DISTINCT {sql.EVENT_SELECT_LIST} FROM multi_event"

DROP_INVALID = f"SELECT {sql.EVENT_SELECT_LIST} FROM multi_event WHERE {sql.IS_VALID}"

WITH_PLAYBACK = f"""
SELECT {sql.EVENT_SELECT_LIST}, timestamp // 86400 AS time_period, event_type = 'listen' AS is_listen,
    {sql.RAW_SECONDS} AS played_seconds_raw, {sql.CAPPED_SECONDS} AS played_seconds_capped
FROM multi_event"""

ATTACH_VELOCITY = f"{sql.WITH_LAYERS} FROM binned"

FLAG_BOT_USERS = f"""{sql.WITH_LAYERS}
SELECT *, uid IN (SELECT uid FROM bins WHERE is_bot_session) AS is_suspected_bot_user FROM valid"""

VELOCITY_BINS = f"{sql.WITH_LAYERS} FROM bins"

_IS_BOT = "size > bot_threshold"
_IS_SYNC = "size > sync_threshold AND size <= bot_threshold"

VELOCITY_THRESHOLD_SWEEP = f"""{sql.WITH_LAYERS}
SELECT sync_threshold, bot_threshold, {sql.count(_IS_BOT)} AS bot_bins,
    {sql.total("size", _IS_BOT)} AS bot_rows, count(DISTINCT uid) FILTER ({_IS_BOT}) AS bot_users,
    {sql.count(_IS_SYNC)} AS sync_bins, {sql.total("size", _IS_SYNC)} AS sync_rows,
    {sql.total("size", "size <= bot_threshold")} AS clean_rows
FROM (
    SELECT *, unnest([50, 100, 200]) AS bot_threshold FROM (
        SELECT *, unnest([10, 20, 40]) AS sync_threshold
        FROM (SELECT uid, events_in_5s AS size FROM bins UNION ALL SELECT NULL, NULL)
    )
)
GROUP BY sync_threshold, bot_threshold"""

CLEANING_SUMMARY = f"""{sql.WITH_LAYERS}, faults AS ({QUALITY_PROFILE})
SELECT 'raw_rows' AS metric, rows AS value FROM faults
UNION ALL SELECT 'exact_duplicates_removed', exact_duplicate_rows FROM faults
UNION ALL SELECT 'invalid_rows_removed', missing_core_fields + invalid_is_organic
    + invalid_event_type + structural_playback_mismatch + negative_played_ratio
    + negative_track_length + nonpositive_track_length + track_length_over_4h FROM faults
UNION ALL SELECT 'bot_bins_excluded', count(*) FROM bins WHERE is_bot_session
UNION ALL SELECT 'clean_rows', count(*) FROM clean
UNION ALL SELECT 'max_events_in_clean_5s_bin', max(events_in_5s) FROM clean"""

CLEANING_LEDGER = f"""{sql.WITH_LAYERS},
fates AS (
    SELECT uid, timestamp, CASE
        WHEN row_number() OVER (PARTITION BY {sql.EVENT_SELECT_LIST}) > 1 THEN 'duplicate'
        WHEN NOT {sql.IS_VALID} THEN 'invalid' WHEN is_bot_session THEN 'bot' ELSE 'clean'
    END AS fate
    FROM raw LEFT JOIN bins USING (uid, timestamp)
)
SELECT timestamp // 86400 AS time_period, count(*) AS raw_rows,
    {sql.count("fate = 'duplicate'")} AS duplicate_rows,
    {sql.count("fate = 'invalid'")} AS invalid_rows, {sql.count("fate = 'bot'")} AS bot_rows,
    {sql.count("fate = 'clean'")} AS clean_rows, count(DISTINCT uid) AS raw_users,
    count(DISTINCT uid) FILTER (fate = 'clean') AS clean_users
FROM fates GROUP BY 1"""

ENRICHED_PROFILE = f"""
SELECT count(*) AS enriched_rows, {sql.count("anomaly_ratio_over_100")} AS ratio_over_100,
    {sql.count("review_long_track")} AS long_track_rows
FROM ({ENRICHED_LAYER_BUILD})"""

VELOCITY_PROFILE = f"""{sql.WITH_LAYERS}
SELECT {sql.count("is_bot_session")} AS excluded_bot_bins,
    {sql.count("is_offline_sync")} AS offline_sync_bins
FROM bins"""

CLEAN_PROFILE = f"""{sql.WITH_LAYERS}
SELECT count(*) AS clean_rows, {sql.count("is_offline_sync")} AS offline_sync_rows,
    {sql.count("is_suspected_bot_user")} AS rows_of_suspected_bot_users,
    {sql.count("is_long_content")} AS long_content_rows,
    {sql.count("is_replayed_over_100pct")} AS replayed_over_100pct_rows
FROM clean"""

LAYER_PROFILES = f"""
FROM ({ENRICHED_PROFILE}) POSITIONAL JOIN ({VELOCITY_PROFILE})
POSITIONAL JOIN ({CLEAN_PROFILE}) POSITIONAL JOIN ({STATE_PROFILE})"""

SUSPECTED_BOT_USERS = f"""{sql.WITH_LAYERS},
pushed AS (
    SELECT uid, item_id AS top_item_id FROM binned WHERE is_bot_session GROUP BY uid, item_id
    QUALIFY row_number() OVER (PARTITION BY uid ORDER BY count(*) DESC, item_id) = 1
)
SELECT uid, count(DISTINCT timestamp) FILTER (is_bot_session) AS bot_bins,
    {sql.count("is_bot_session")} AS bot_rows, max(events_in_5s) AS largest_bin,
    min(timestamp) FILTER (is_bot_session) AS first_bot_timestamp,
    max(timestamp) FILTER (is_bot_session) AS last_bot_timestamp,
    count(*) - bot_rows AS kept_rows, bot_rows / count(*) AS bot_row_share, top_item_id
FROM binned JOIN pushed USING (uid) GROUP BY uid, top_item_id"""

BOT_RINGS = f"""{sql.WITH_LAYERS},
pushes AS (SELECT uid, item_id, count(*) AS plays FROM binned WHERE is_bot_session GROUP BY ALL),
links AS (SELECT DISTINCT a.uid, b.uid AS other FROM pushes a JOIN pushes b USING (item_id)),
reach AS (
    FROM links UNION SELECT reach.uid, links.other FROM reach JOIN links ON reach.other = links.uid
),
members AS (SELECT uid, min(other) AS ring_id FROM reach GROUP BY uid)
FROM members JOIN (
    SELECT ring_id, count(DISTINCT uid) AS ring_users, count(DISTINCT item_id) AS ring_tracks,
        {sql.total("plays")} AS ring_rows
    FROM members JOIN pushes USING (uid) GROUP BY ring_id
) USING (ring_id)"""
