"""DuckDB SQL equivalents of the queries in ``dashboard``."""

from tunemart.queries import inputs_sql as sql

_SEGMENTS = """(VALUES ('Cold', 1), ('Explorer', 2), ('Mixed', 3), ('Passive', 4))
    AS segments(segment, segment_order)"""

_WEEKLY_METRICS = """
SELECT time_period // 7 AS week, avg(dau) AS dau, avg(played_hours) AS played_hours,
    avg(organic_listen_ratio) AS organic_listen_ratio
FROM daily_mart GROUP BY 1"""

_TIER_METRICS = f"""
SELECT content_tier, list_position(['Head', 'Torso', 'Tail'], content_tier) AS tier_order,
    {sql.total("listens")} AS listens, {sql.total("short_listens")} AS short_listens,
    sum(listens) / nullif((SELECT {sql.LISTENS} FROM clean), 0) AS listen_share,
    sum(short_listens) / nullif(sum(listens), 0) AS skip_rate
FROM content_mart GROUP BY content_tier"""

WEEKLY_TREND = f"""{sql.WITH_LAYERS}
SELECT *, avg(dau) OVER () AS dau_baseline, avg(played_hours) OVER () AS played_hours_baseline,
    avg(organic_listen_ratio) OVER () AS organic_listen_ratio_baseline
FROM ({_WEEKLY_METRICS})"""

SEGMENT_SHARES = f"""{sql.WITH_LAYERS}
SELECT segment, segment_order, count(uid) AS users,
    nullif(count(uid), 0) / (SELECT count(*) FROM user_mart) AS share
FROM {_SEGMENTS} LEFT JOIN user_mart USING (segment) GROUP BY segment, segment_order"""

SEGMENT_COMPLETION_BOX = f"""{sql.WITH_LAYERS},
rates AS (
    SELECT segment, completion_rate AS rate, quantile_cont(rate, 0.25) OVER peers AS q1,
        quantile_cont(rate, 0.5) OVER peers AS median, quantile_cont(rate, 0.75) OVER peers AS q3,
        greatest(q1 - rate, rate - q3) <= 1.5 * (q3 - q1) + 1e-12 AS inside
    FROM user_mart WHERE listens > 0 WINDOW peers AS (PARTITION BY segment)
)
SELECT segment, count(rate) AS users, q1, median, q3,
    least(q1, min(rate) FILTER (inside)) AS whisker_low,
    greatest(q3, max(rate) FILTER (inside)) AS whisker_high, {sql.count("NOT inside")} AS outliers
FROM {_SEGMENTS} LEFT JOIN rates USING (segment) GROUP BY segment, q1, median, q3"""

TIER_STATS = sql.WITH_LAYERS + _TIER_METRICS

DASHBOARD_REFRESH = f"""{sql.WITH_LAYERS}
SELECT 'week' AS panel, week::VARCHAR AS label,
    unnest(['dau', 'played_hours', 'organic_listen_ratio']) AS metric,
    unnest([dau, played_hours, organic_listen_ratio]) AS value
FROM ({_WEEKLY_METRICS})
UNION ALL
SELECT 'segment', segment, unnest(['share', 'median_completion_rate']),
    unnest([count(*) / (SELECT count(*) FROM user_mart), median(completion_rate)])
FROM user_mart GROUP BY segment
UNION ALL
SELECT 'tier', content_tier, unnest(['listen_share', 'skip_rate']),
    unnest([listen_share, skip_rate])
FROM ({_TIER_METRICS})"""

DASHBOARD_FILTER_TOTALS = f"""{sql.WITH_LAYERS}
SELECT week, event_type, is_organic, count(*) AS events, count(DISTINCT uid) AS users,
    count(DISTINCT item_id) AS items
FROM (SELECT *, timestamp // 604800 AS week FROM clean)
GROUP BY CUBE (week, event_type, is_organic) HAVING events > 0"""

DAILY_METRIC_ALERTS = f"""{sql.WITH_LAYERS},
days AS (
    SELECT unnest(range(min(time_period), max(time_period) + 1)) AS time_period FROM daily_mart
),
figures AS (
    SELECT time_period, dau IS NULL AS is_gap, unnest(['dau', 'listens', 'likes']) AS metric,
        coalesce(unnest([dau, listens, likes]), 0) AS value
    FROM days LEFT JOIN daily_mart USING (time_period)
),
rated AS (
    SELECT *, if(count(*) OVER month = 30, median(value::DOUBLE) OVER month, NULL) AS baseline,
        if(count(*) OVER month = 30, list_mad(list(value::DOUBLE) OVER month), NULL) AS spread
    FROM figures
    WINDOW month AS (
        PARTITION BY metric ORDER BY time_period ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT time_period, metric, value, baseline, spread,
    CASE WHEN is_gap THEN 'missing' WHEN baseline IS NULL THEN 'unrated'
        WHEN baseline - value > 5 * greatest(spread, 1) THEN 'low'
        WHEN value - baseline > 5 * greatest(spread, 1) THEN 'high' ELSE 'normal' END AS status
FROM rated"""
