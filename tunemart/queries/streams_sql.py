"""DuckDB SQL batch queries that reproduce the final output of the queries in ``streams``."""

from tunemart.queries import inputs_sql as sql
from tunemart.queries.marts_sql import MART_USER_SEGMENTS_V1, USABLE_LIKES

STREAM_VALID_EVENTS = f"""{sql.WITH_DELIVERED_LAYERS}
SELECT *, timestamp // 86400 AS time_period, {sql.CAPPED_SECONDS} AS played_seconds_capped
FROM valid"""

STREAM_VELOCITY_ALERTS = f"""{sql.WITH_LAYERS}
SELECT uid, timestamp, events_in_5s, unique_items_in_5s,
    if(is_bot_session, 'bot', 'offline_sync') AS alert
FROM bins WHERE events_in_5s > 20"""

STREAM_DAILY_METRICS = f"""{sql.WITH_DELIVERED_LAYERS}
SELECT time_period, dau, total_events, listens, likes, played_hours, completion_rate,
    organic_listen_ratio
FROM daily_mart"""

STREAM_LATEST_STATE = f"""{sql.WITH_LAYERS},
remaining AS (
    SELECT uid, item_id, timestamp, replace(event_type, 'un', '') AS family,
        min(event_type) AS action
    FROM valid WHERE event_type <> 'listen' GROUP BY ALL HAVING count(DISTINCT event_type) = 1
)
SELECT uid, item_id,
    coalesce(arg_max(action, timestamp) FILTER (family = 'like') = 'like', false) AS is_liked,
    coalesce(arg_max(action, timestamp) FILTER (family = 'dislike') = 'dislike', false)
        AS is_disliked,
    max(timestamp) AS last_action_timestamp
FROM remaining GROUP BY uid, item_id"""

STREAM_USER_SEGMENTS = f"""
SELECT uid, total_likes, organic_likes, algo_likes, max(timestamp) AS last_like_timestamp, segment
FROM ({MART_USER_SEGMENTS_V1}) JOIN {USABLE_LIKES} USING (uid) GROUP BY ALL"""

STREAM_TIER_TRAFFIC = f"""{sql.WITH_LAYERS}
SELECT timestamp - timestamp % 3600 AS hour_start, coalesce(content_tier, 'New') AS content_tier,
    count(*) AS listens, {sql.SHORT_LISTENS} AS short_listens,
    {sql.count("is_organic = 0")} AS algo_listens
FROM event_deliveries LEFT JOIN (SELECT item_id, content_tier FROM content_mart) USING (item_id)
WHERE {sql.IS_VALID} AND event_type = 'listen' GROUP BY 1, 2"""
