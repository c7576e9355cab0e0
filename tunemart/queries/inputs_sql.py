"""Shared DuckDB SQL expressions and layer CTEs used by the ``*_sql`` modules.

This reference SQL defines each result as directly as possible and is not optimized for scale.
Each log must be registered as a view with the same name.
"""

EVENT_SELECT_LIST = "uid, timestamp, item_id, is_organic, played_ratio_pct, track_length_seconds, event_type"
ACTION_TYPES = "('like', 'unlike', 'dislike', 'undislike')"
DELIVERED_EVENTS = f"SELECT {EVENT_SELECT_LIST} FROM event_deliveries"
COMBINED_LOG = (
    f"SELECT {EVENT_SELECT_LIST} FROM multi_event UNION ALL {DELIVERED_EVENTS}"
)

HAS_CORE_FIELDS = "uid IS NOT NULL AND item_id IS NOT NULL AND timestamp IS NOT NULL AND is_organic IN (0, 1)"
IS_VALID = f"""coalesce({HAS_CORE_FIELDS} AND (
    event_type = 'listen' AND played_ratio_pct >= 0 AND track_length_seconds BETWEEN 1 AND 14400
    OR event_type IN {ACTION_TYPES} AND played_ratio_pct IS NULL AND track_length_seconds IS NULL
), false)"""

CAPPED_RATIO = """CASE WHEN event_type = 'listen' AND played_ratio_pct IS NOT NULL
    THEN least(greatest(played_ratio_pct, 0), 100) END"""
CAPPED_SECONDS = f"track_length_seconds::DOUBLE * {CAPPED_RATIO} / 100"
RAW_SECONDS = """CASE WHEN event_type = 'listen'
    THEN track_length_seconds::DOUBLE * played_ratio_pct / 100 END"""
PLAYED_HOURS = f"coalesce(sum({CAPPED_SECONDS}), 0) / 3600"

SEGMENT = """CASE WHEN total_likes < 5 THEN 'Cold'
    WHEN 10 * organic_likes > 7 * total_likes THEN 'Explorer'
    WHEN 10 * organic_likes < 3 * total_likes THEN 'Passive' ELSE 'Mixed' END"""


def count(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def count_event_type(event_type: str, condition: str = "true") -> str:
    """Return SQL that counts the events of the given type matching ``condition``."""
    return count(f"event_type = '{event_type}' AND {condition}")


def distinct(column: str) -> str:
    """Return SQL for a distinct count that treats null as a value."""
    return f"count(DISTINCT [{column}])"


def total(expr: str, condition: str = "true") -> str:
    """Return SQL for an integer sum that defaults to zero when no rows match."""
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)::BIGINT"


def nearest_quantile(column: str, quantile: float) -> str:
    """Return SQL for an exact quantile with nearest interpolation, ignoring nulls."""
    position = f"floor({quantile} * (count({column}) - 1) + 0.5)::BIGINT"
    return f"list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL)[{position} + 1]"


def tier(likes_expr: str = "total_likes") -> str:
    """Return SQL that assigns a content tier by ranking all tracks by like count."""
    rank = f"row_number() OVER (ORDER BY {likes_expr} DESC, item_id)"
    return f"""CASE WHEN {rank} <= (count(*) OVER () + 99) // 100 THEN 'Head'
        WHEN {rank} <= (count(*) OVER () + 4) // 5 THEN 'Torso' ELSE 'Tail' END"""


LISTENS = count_event_type("listen")
LIKES = count_event_type("like")
DISLIKES = count_event_type("dislike")
COMPLETED_LISTENS = count_event_type("listen", "played_ratio_pct >= 90")
SHORT_LISTENS = count_event_type("listen", "played_ratio_pct < 10")
ORGANIC_LISTENS = count_event_type("listen", "is_organic = 1")
ORGANIC_LIKES = count_event_type("like", "is_organic = 1")

_LISTEN_COUNT_AGGS = f"""{COMPLETED_LISTENS} AS completed_listens, {SHORT_LISTENS} AS short_listens,
    {ORGANIC_LISTENS} AS organic_listens"""
_PLAYBACK_AGGS = (
    f"{PLAYED_HOURS} AS played_hours, avg({CAPPED_RATIO}) AS avg_played_ratio_pct"
)


def with_layers(source_query: str) -> str:
    """Return a WITH clause defining the layer and mart CTEs over ``source_query``."""
    return f"""
WITH RECURSIVE raw AS ({source_query}),
raw_listens AS (SELECT * FROM raw WHERE event_type = 'listen'),
long_limit AS (SELECT {nearest_quantile("track_length_seconds", 0.99)} AS p99 FROM raw_listens),
valid AS (SELECT DISTINCT * FROM raw WHERE {IS_VALID}),
bins AS (
    SELECT uid, timestamp, count(*) AS events_in_5s, count(DISTINCT item_id) AS unique_items_in_5s,
        count(DISTINCT event_type) AS event_types_in_5s, count(*) > 100 AS is_bot_session,
        count(*) BETWEEN 21 AND 100 AS is_offline_sync
    FROM valid GROUP BY uid, timestamp
),
binned AS (SELECT * FROM valid JOIN bins USING (uid, timestamp)),
clean AS (
    SELECT *, uid IN (SELECT uid FROM bins WHERE is_bot_session) AS is_suspected_bot_user,
        timestamp // 86400 AS time_period, event_type = 'listen' AS is_listen,
        coalesce(played_ratio_pct > 100, false) AS is_replayed_over_100pct,
        coalesce(track_length_seconds > (FROM long_limit), false) AS is_long_content,
        {RAW_SECONDS} AS played_seconds_raw, {CAPPED_SECONDS} AS played_seconds_capped,
        NOT is_offline_sync AS sequence_eligible
    FROM binned WHERE NOT is_bot_session
),
actions AS (
    SELECT uid, item_id, replace(event_type, 'un', '') AS state_family,
        timestamp AS state_timestamp, event_type NOT LIKE 'un%' AS state_value, is_offline_sync
    FROM clean WHERE NOT is_listen
),
state_bins AS (
    SELECT uid, item_id, state_family, state_timestamp, any_value(state_value) AS state_value,
        any_value(is_offline_sync) AS is_offline_sync
    FROM actions GROUP BY ALL HAVING count(DISTINCT actions.state_value) = 1
),
seeded AS (
    SELECT *, state_value IS DISTINCT FROM lag(state_value) OVER (
        PARTITION BY uid, item_id, state_family ORDER BY state_timestamp) AS is_change
    FROM (
        SELECT uid, item_id, state_family, state_timestamp,
            state_timestamp // 86400 AS valid_from_day, state_value, false AS is_synthetic,
            is_offline_sync
        FROM state_bins
        UNION ALL
        SELECT uid, item_id, state_family, -1, -1, true, true, false FROM state_bins
        GROUP BY uid, item_id, state_family HAVING NOT arg_min(state_value, state_timestamp)
    )
),
transitions AS (
    SELECT * EXCLUDE (is_change),
        if(state_value, '', 'un') || state_family AS normalized_event_type,
        NOT is_synthetic AND NOT is_offline_sync AS sequence_eligible
    FROM seeded WHERE is_change
),
steps AS (
    SELECT uid, item_id, lead(item_id) OVER history AS next_item_id,
        lead(timestamp) OVER history AS next_timestamp
    FROM clean WHERE is_listen AND sequence_eligible
    WINDOW history AS (PARTITION BY uid ORDER BY timestamp, item_id)
    QUALIFY next_timestamp - timestamp <= 1800
),
daily_mart AS ({daily_mart(86400)}),
event_mart AS ({event_mart(86400)}),
user_mart AS (
    SELECT uid, count(*) AS total_events, count(DISTINCT item_id) AS unique_items,
        {LISTENS} AS listens, {LIKES} AS total_likes, {DISLIKES} AS dislikes, {_LISTEN_COUNT_AGGS},
        listens - organic_listens AS algo_listens, {ORGANIC_LIKES} AS organic_likes,
        total_likes - organic_likes AS algo_likes, {_PLAYBACK_AGGS},
        completed_listens / nullif(listens, 0) AS completion_rate,
        organic_listens / nullif(listens, 0) AS organic_listen_ratio, {SEGMENT} AS segment
    FROM clean GROUP BY uid
),
content_mart AS (
    SELECT *, {tier()} AS content_tier FROM (
        SELECT item_id, count(DISTINCT uid) FILTER (is_listen) AS listeners, {LISTENS} AS listens,
            {LIKES} AS total_likes, {DISLIKES} AS dislikes, {_LISTEN_COUNT_AGGS},
            listens - organic_listens AS algo_listens, {_PLAYBACK_AGGS},
            max(track_length_seconds) AS track_length_seconds,
            completed_listens / nullif(listens, 0) AS completion_rate,
            short_listens / nullif(listens, 0) AS short_listen_rate,
            organic_listens / nullif(listens, 0) AS organic_ratio
        FROM clean GROUP BY item_id
    )
)"""


def daily_mart(period_seconds: int) -> str:
    """Return SQL that builds the daily mart from ``clean`` for the given period length."""
    return f"""
    SELECT timestamp // {period_seconds} AS time_period, count(DISTINCT uid) AS dau,
        count(DISTINCT item_id) AS active_items, count(*) AS total_events, {LISTENS} AS listens,
        {LIKES} AS likes, {count_event_type("unlike")} AS unlikes, {DISLIKES} AS dislikes,
        {count_event_type("undislike")} AS undislikes, {_LISTEN_COUNT_AGGS}, {_PLAYBACK_AGGS},
        completed_listens / nullif(listens, 0) AS completion_rate,
        short_listens / nullif(listens, 0) AS short_listen_rate,
        organic_listens / nullif(listens, 0) AS organic_listen_ratio
    FROM clean GROUP BY 1"""


def event_mart(period_seconds: int) -> str:
    """Return SQL that builds the event mart from ``clean`` for the given period length."""
    return f"""
    SELECT timestamp // {period_seconds} AS time_period, event_type, is_organic, count(*) AS events,
        count(DISTINCT uid) AS users, count(DISTINCT item_id) AS items
    FROM clean GROUP BY 1, 2, 3"""


WITH_LAYERS = with_layers(f"SELECT {EVENT_SELECT_LIST} FROM multi_event")
WITH_COMBINED_LAYERS = with_layers(COMBINED_LOG)
WITH_DELIVERED_LAYERS = with_layers(DELIVERED_EVENTS)
