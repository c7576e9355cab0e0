"""DuckDB SQL equivalents of the queries in ``behaviour``."""

from tunemart.queries import inputs_sql as sql

ROLLING_ACTIVE_USERS = f"""{sql.WITH_LAYERS},
visits AS (
    SELECT DISTINCT uid, time_period AS day, min(time_period) OVER (PARTITION BY uid) AS first_day
    FROM clean
),
days AS (SELECT unnest(generate_series(min(day), max(day))) AS time_period FROM visits)
SELECT time_period, count(DISTINCT uid) FILTER (day = time_period) AS dau,
    count(DISTINCT uid) FILTER (day > time_period - 7) AS wau, count(DISTINCT uid) AS mau,
    count(DISTINCT uid) FILTER (first_day = time_period) AS new_users,
    dau / nullif(mau, 0) AS stickiness
FROM days LEFT JOIN visits ON day BETWEEN time_period - 29 AND time_period GROUP BY time_period"""

RETENTION_COHORTS = f"""{sql.WITH_LAYERS},
cohorts AS (
    SELECT uid, min(timestamp) // 604800 AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM clean GROUP BY uid
)
SELECT cohort_week, timestamp // 604800 - cohort_week AS weeks_since, cohort_users,
    count(DISTINCT uid) AS active_users, active_users / cohort_users AS retention
FROM clean JOIN cohorts USING (uid) GROUP BY 1, 2, 3"""

SEGMENT_MIGRATION = f"""{sql.WITH_LAYERS},
totals AS (
    SELECT DISTINCT uid, timestamp // 604800 AS week, {sql.LIKES} OVER so_far AS total_likes,
        {sql.ORGANIC_LIKES} OVER so_far AS organic_likes
    FROM clean WINDOW so_far AS (PARTITION BY uid ORDER BY timestamp // 604800)
)
SELECT week, from_segment, to_segment, count(*) AS users FROM (
    SELECT week, {sql.SEGMENT} AS to_segment,
        lag(to_segment, 1, 'New') OVER (PARTITION BY uid ORDER BY week) AS from_segment
    FROM totals
) GROUP BY ALL"""

STANDING_LIKE_TIERS = f"""{sql.WITH_LAYERS}
SELECT *, {sql.tier("standing_likes")} AS standing_tier FROM (
    SELECT item_id, total_likes,
        {sql.total("if(state_value, 1, -1)", "state_family = 'like'")} AS standing_likes,
        content_tier
    FROM content_mart LEFT JOIN transitions USING (item_id) GROUP BY ALL
)"""

SEGMENT_TIER_MATRIX = f"""{sql.WITH_LAYERS}
SELECT segment, is_organic, content_tier, count(*) AS listens, count(DISTINCT uid) AS listeners,
    {sql.PLAYED_HOURS} AS played_hours, {sql.SHORT_LISTENS} / count(*) AS skip_rate,
    count(*) / sum(count(*)) OVER (PARTITION BY segment, is_organic) AS listen_share
FROM clean JOIN (SELECT uid, segment FROM user_mart) USING (uid)
JOIN (SELECT item_id, content_tier FROM content_mart) USING (item_id)
WHERE is_listen GROUP BY segment, is_organic, content_tier"""

POPULARITY_CONCENTRATION = f"""{sql.WITH_LAYERS},
ranked AS (
    SELECT event_type, is_organic, count(*) AS x, count(*) OVER traffic AS n,
        sum(x) OVER traffic AS t, row_number() OVER (traffic ORDER BY x DESC, item_id) AS place,
        sum(x) OVER (traffic ORDER BY x DESC, item_id) AS held
    FROM clean WHERE event_type IN ('listen', 'like') GROUP BY event_type, is_organic, item_id
    WINDOW traffic AS (PARTITION BY event_type, is_organic)
)
SELECT event_type, is_organic, n AS tracks, t::BIGINT AS events,
    sum((2 * (n + 1 - place) - n - 1) * x) / (n * t) AS gini,
    sum(x) FILTER (place <= (n + 99) // 100) / t AS top_1pct_share,
    sum(x) FILTER (place <= (n + 4) // 5) / t AS top_20pct_share,
    min(place) FILTER (2 * held >= t) AS tracks_for_half
FROM ranked GROUP BY event_type, is_organic, n, t"""

RECOMMENDATION_UPTAKE = f"""{sql.WITH_LAYERS},
discoveries AS (
    SELECT found, min(is_organic) FILTER (is_listen AND timestamp = found) AS first_is_organic,
        bool_or(event_type = 'like' AND timestamp - found BETWEEN 0 AND 2592000) AS was_liked,
        bool_or(is_listen AND is_organic = 1 AND timestamp - found BETWEEN 1 AND 2592000)
            AS came_back
    FROM (
        SELECT *, min(timestamp) FILTER (is_listen) OVER (PARTITION BY uid, item_id) AS found
        FROM clean
    ) WHERE found IS NOT NULL GROUP BY uid, item_id, found
)
SELECT found // 604800 AS week, first_is_organic, count(*) AS discoveries,
    {sql.count("was_liked")} AS liked, {sql.count("came_back")} AS returned,
    liked / count(*) AS like_rate, returned / count(*) AS return_rate
FROM discoveries GROUP BY 1, 2"""

LISTENING_SESSIONS = f"""{sql.WITH_LAYERS},
numbered AS (
    SELECT *, {sql.count("pause > 1800")} OVER (PARTITION BY uid ORDER BY timestamp) AS session
    FROM (
        SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY uid ORDER BY timestamp) AS pause
        FROM clean WHERE is_listen AND sequence_eligible
    )
)
SELECT uid, min(timestamp) AS session_start, max(timestamp) AS session_end, count(*) AS listens,
    count(DISTINCT item_id) AS unique_items, {sql.SHORT_LISTENS} AS short_listens,
    {sql.ORGANIC_LISTENS} AS organic_listens, sum(played_seconds_capped) AS played_seconds
FROM numbered GROUP BY uid, session"""

NEXT_TRACK_COUNTS = f"""{sql.WITH_LAYERS}
SELECT item_id, next_item_id, count(*) AS transitions, count(DISTINCT uid) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS probability
FROM steps GROUP BY item_id, next_item_id"""

CO_LIKED_TRACKS = f"""{sql.WITH_LAYERS},
liking AS (
    SELECT uid, item_id, count(*) OVER (PARTITION BY item_id) AS likers FROM clean
    WHERE event_type = 'like' AND NOT is_suspected_bot_user GROUP BY uid, item_id
),
neighbours AS (
    SELECT a.item_id, b.item_id AS other_item_id, count(*) AS shared_users,
        count(*) / (a.likers + b.likers - count(*)) AS similarity
    FROM liking a JOIN liking b ON a.uid = b.uid AND a.item_id <> b.item_id
    GROUP BY a.item_id, b.item_id, a.likers, b.likers HAVING count(*) >= 2
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, other_item_id))::INT AS rank,
    other_item_id, shared_users, similarity
FROM neighbours QUALIFY rank <= 10"""
