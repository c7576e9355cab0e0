"""DuckDB SQL equivalents of the queries in ``marts``."""

from tunemart.queries import inputs_sql as sql
from tunemart.queries import quality_sql, state_sql

MART_DAILY_METRICS = f"{sql.WITH_LAYERS} FROM daily_mart"

MART_EVENT_DAILY = f"{sql.WITH_LAYERS} FROM event_mart"

MART_USER_SEGMENTS = f"{sql.WITH_LAYERS} FROM user_mart"

MART_CONTENT_HEALTH = f"{sql.WITH_LAYERS} FROM content_mart"

MART_PERIOD_METRICS = sql.WITH_LAYERS + sql.daily_mart(17280)

MART_EVENT_PERIODS = sql.WITH_LAYERS + sql.event_mart(17280)

MART_SOURCE = f"""
SELECT uid, item_id, timestamp, is_organic, event_type, played_ratio_pct, track_length_seconds,
    timestamp // 17280 AS time_period, event_type = 'listen' AS is_listen,
    ({sql.CAPPED_RATIO})::DOUBLE AS played_ratio_capped_pct,
    {sql.CAPPED_SECONDS} AS played_seconds_capped
FROM event_deliveries
WHERE {sql.HAS_CORE_FIELDS} AND (event_type = 'listen' OR event_type IN {sql.ACTION_TYPES})"""

USABLE_LIKES = f"(FROM likes WHERE {sql.HAS_CORE_FIELDS})"

MART_DAILY_METRICS_V1 = f"""
SELECT timestamp // 86400 AS time_period, count(DISTINCT uid) AS dau,
    count(*) AS total_interactions, avg(is_organic) AS organic_ratio
FROM {USABLE_LIKES} GROUP BY 1"""


def narrow_user_mart(likes_table: str) -> str:
    """Return SQL that builds the narrow (v1) user mart from a table of usable likes."""
    return f"""
    SELECT uid, count(*) AS total_likes, {sql.count("is_organic = 1")} AS organic_likes,
        {sql.count("is_organic = 0")} AS algo_likes, {sql.SEGMENT} AS segment
    FROM {likes_table} GROUP BY uid"""


MART_USER_SEGMENTS_V1 = narrow_user_mart(USABLE_LIKES)

MART_CONTENT_HEALTH_V1 = f"""
SELECT item_id, count(*) AS total_likes, avg(is_organic) AS organic_ratio,
    {sql.tier("count(*)")} AS content_tier
FROM {USABLE_LIKES} GROUP BY item_id"""

LIKE_EVENTS = (
    f"SELECT {sql.EVENT_SELECT_LIST} FROM multi_event WHERE event_type = 'like'"
)

ASSIGN_SEGMENT = (
    f"{sql.WITH_LAYERS} SELECT uid, total_likes, organic_likes, segment FROM user_mart"
)

ASSIGN_CONTENT_TIER = f"""{sql.WITH_LAYERS}
SELECT item_id, total_likes, content_tier FROM content_mart"""

BUILD_MARTS = f"""{sql.WITH_LAYERS}
SELECT mart, rows, width::BIGINT AS columns, (SELECT {sql.LISTENS} FROM clean) AS listens,
    (SELECT {sql.LIKES} FROM clean) AS likes
FROM (VALUES
    ('mart_daily_metrics', (SELECT count(*) FROM ({sql.daily_mart(17280)})), 17),
    ('mart_event_daily', (SELECT count(*) FROM ({sql.event_mart(17280)})), 6),
    ('mart_user_segments', (SELECT count(*) FROM user_mart), 17),
    ('mart_content_health', (SELECT count(*) FROM content_mart), 16)
) AS marts(mart, rows, width)"""

BUILD_LIKE_MARTS = " UNION ALL ".join(
    f"""SELECT '{mart}' AS mart, count(DISTINCT {key}) AS rows, {num_columns}::BIGINT AS columns,
    count(*) AS interactions, {sql.total("is_organic")}::DOUBLE AS organic FROM {USABLE_LIKES}"""
    for mart, key, num_columns in (
        ("mart_daily_metrics_v1", "timestamp // 86400", 4),
        ("mart_user_segments_v1", "uid", 5),
        ("mart_content_health_v1", "item_id", 4),
    )
)

RAW_TO_MARTS_RUN = sql.WITH_LAYERS + " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, {num_columns}::BIGINT AS columns FROM {relation}"
    for name, relation, num_columns in (
        ("multi_event_enriched", "(SELECT DISTINCT * FROM raw)", 21),
        ("multi_event_row_anomalies", f"({quality_sql.ROW_ANOMALIES})", 21),
        ("multi_event_anomaly_summary", "range(20)", 6),
        ("multi_event_velocity_bins", "bins", 7),
        ("multi_event_clean", "clean", 20),
        ("multi_event_cleaning_summary", "range(6)", 2),
        ("state_transitions_clean", "transitions", 10),
        ("state_snapshot_daily_sparse", f"({state_sql.STATE_SNAPSHOT_DAILY})", 8),
        ("state_snapshot_latest", f"({state_sql.LATEST_STATE_FROM_TRANSITIONS})", 7),
        ("mart_daily_metrics", "daily_mart", 17),
        ("mart_event_daily", "event_mart", 6),
        ("mart_user_segments", "user_mart", 17),
        ("mart_content_health", "content_mart", 16),
    )
)
