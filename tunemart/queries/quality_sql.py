"""DuckDB SQL equivalents of the queries in ``quality``."""

from tunemart.queries import inputs_sql as sql

_MISSING_CORE = """uid IS NULL OR item_id IS NULL OR timestamp IS NULL OR is_organic IS NULL
    OR event_type IS NULL"""
_INVALID_PLAYBACK_STRUCTURE = """
    event_type = 'listen' AND (played_ratio_pct IS NULL OR track_length_seconds IS NULL)
    OR event_type <> 'listen' AND coalesce(played_ratio_pct, track_length_seconds) IS NOT NULL"""
_UNKNOWN_TYPE = f"event_type <> 'listen' AND event_type NOT IN {sql.ACTION_TYPES}"
_ANOMALY_FLAGS = f"""{_MISSING_CORE} AS anomaly_missing_core,
    {_INVALID_PLAYBACK_STRUCTURE} AS anomaly_playback_structure,
    is_organic NOT IN (0, 1) AS anomaly_invalid_is_organic,
    {_UNKNOWN_TYPE} AS anomaly_invalid_event_type,
    event_type = 'listen' AND played_ratio_pct < 0 AS anomaly_negative_ratio,
    event_type = 'listen' AND track_length_seconds < 0 AS anomaly_negative_length,
    event_type = 'listen' AND track_length_seconds <= 0 AS anomaly_nonpositive_length,
    event_type = 'listen' AND track_length_seconds > 14400 AS anomaly_hard_length,
    event_type = 'listen' AND played_ratio_pct > 100 AS anomaly_ratio_over_100,
    event_type = 'listen' AND track_length_seconds > (FROM long_limit) AS review_long_track"""
_ENRICHED = f"""
SELECT DISTINCT *, timestamp // 86400 AS time_period, event_type = 'listen' AS is_listen,
    {sql.RAW_SECONDS} AS played_seconds_raw, {sql.CAPPED_SECONDS} AS played_seconds_capped, {_ANOMALY_FLAGS}
FROM raw"""

FLAG_ANOMALIES = (
    f"{sql.WITH_LAYERS} SELECT *, {_ANOMALY_FLAGS} FROM ({sql.DELIVERED_EVENTS})"
)

ENRICH_EVENTS = sql.WITH_DELIVERED_LAYERS + _ENRICHED

ENRICHED_LAYER_BUILD = sql.WITH_LAYERS + _ENRICHED

ROW_ANOMALIES = f"""
FROM ({ENRICHED_LAYER_BUILD})
WHERE NOT {sql.IS_VALID} OR anomaly_ratio_over_100 OR review_long_track"""

QUALITY_PROFILE = f"""
SELECT count(*) AS rows, {sql.count(_MISSING_CORE)} AS missing_core_fields,
    {sql.count("is_organic NOT IN (0, 1)")} AS invalid_is_organic,
    {sql.count(_UNKNOWN_TYPE)} AS invalid_event_type,
    {sql.count(_INVALID_PLAYBACK_STRUCTURE)} AS structural_playback_mismatch,
    {sql.count("played_ratio_pct < 0")} AS negative_played_ratio,
    {sql.count("track_length_seconds < 0")} AS negative_track_length,
    {sql.count_event_type("listen", "played_ratio_pct > 100")} AS played_ratio_over_100,
    {sql.count_event_type("listen", "track_length_seconds <= 0")} AS nonpositive_track_length,
    {sql.count_event_type("listen", "track_length_seconds > 14400")} AS track_length_over_4h,
    {sql.count(f"{sql.RAW_SECONDS} > track_length_seconds")} AS played_seconds_over_track_length,
    count(DISTINCT ({sql.EVENT_SELECT_LIST})) AS unique_rows, count(*) - unique_rows AS exact_duplicate_rows
FROM multi_event"""

INCONSISTENT_ITEM_LENGTHS = f"""
SELECT item_id, {sql.distinct("track_length_seconds")} AS n_lengths
FROM multi_event WHERE event_type = 'listen' GROUP BY item_id HAVING n_lengths > 1"""

CONTRADICTORY_BINS = f"""
SELECT uid, item_id, timestamp, {sql.LIKES} > 0 AS has_like,
    {sql.count_event_type("unlike")} > 0 AS has_unlike, {sql.DISLIKES} > 0 AS has_dislike,
    {sql.count_event_type("undislike")} > 0 AS has_undislike
FROM multi_event GROUP BY uid, item_id, timestamp
HAVING has_like AND has_unlike OR has_dislike AND has_undislike"""

STATE_FAMILY_PROFILE = " UNION ALL ".join(f"""
    SELECT '{action}/un{action}' AS family,
        {sql.count_event_type(f"un{action}", "previous IS NULL")} AS first_is_reversal,
        {sql.count("event_type = previous")} AS repeated_same_transition
    FROM (
        SELECT event_type, lag(event_type) OVER (
            PARTITION BY uid, item_id ORDER BY timestamp NULLS FIRST, event_type) AS previous
        FROM multi_event WHERE event_type IN ('{action}', 'un{action}')
    )""" for action in ("like", "dislike"))

BURST_BINS = f"""
SELECT uid, timestamp, count(*) AS events, {sql.distinct("item_id")} AS items,
    {sql.distinct("event_type")} AS event_types
FROM multi_event GROUP BY uid, timestamp"""

BURST_PROFILE = f"""
SELECT count(*) AS bins, {sql.nearest_quantile("events", 0.999)} AS p999, max(events) AS max,
    {sql.count("events > 20")} AS bins_over_20, {sql.count("events > 100")} AS bins_over_100
FROM ({BURST_BINS})"""

TOP_BURSTS = f"{BURST_BINS} ORDER BY events DESC, uid NULLS FIRST, timestamp NULLS FIRST LIMIT 10"

LIKE_LOG_RECONCILE = f"""
WITH event_log AS (
    SELECT uid, item_id, timestamp, is_organic FROM multi_event WHERE event_type = 'like'
),
like_log AS (SELECT uid, item_id, timestamp, is_organic FROM likes),
sides AS (
    SELECT timestamp, 'event' AS side FROM event_log
    UNION ALL SELECT timestamp, 'like' FROM like_log
    UNION ALL SELECT timestamp, 'both' FROM (FROM event_log INTERSECT ALL FROM like_log)
)
SELECT timestamp // 86400 AS time_period, {sql.count("side = 'event'")} AS event_log_likes,
    {sql.count("side = 'like'")} AS like_log_likes, {sql.count("side = 'both'")} AS matched,
    event_log_likes - matched AS only_in_event_log, like_log_likes - matched AS only_in_like_log
FROM sides GROUP BY 1"""
