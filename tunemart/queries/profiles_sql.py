"""DuckDB SQL equivalents of the queries in ``profiles``."""

from tunemart.queries import inputs_sql as sql
from tunemart.schema import EVENT_COLUMNS

_LISTEN_ROWS = "(SELECT * FROM multi_event WHERE event_type = 'listen')"
_OVERVIEW_AGGS = f"""count(*) AS rows, {sql.distinct("uid")} AS users,
    {sql.distinct("item_id")} AS items, min(timestamp) AS timestamp_min,
    max(timestamp) AS timestamp_max, {sql.distinct("event_type")} AS event_types"""
_TIMESTAMP_AGGS = f"""{sql.count("timestamp % 5 <> 0")} AS timestamps_not_aligned_to_5s,
    max(timestamp) // 86400 AS max_day_index"""


def _null_count_aggs(prefix: str) -> str:
    return ", ".join(
        f"count(*) - count({name}) AS {prefix}{name}" for name in EVENT_COLUMNS
    )


def _summary_stat_aggs(prefix: str, column: str) -> str:
    return f"""min({column}) AS {prefix}_min, median({column}) AS {prefix}_median,
    avg({column}) AS {prefix}_mean, {sql.nearest_quantile(column, 0.99)} AS {prefix}_p99,
    max({column}) AS {prefix}_max"""


EVENT_LOG_INTAKE = " UNION ALL ".join(
    f"""SELECT '{source}' AS source, {_OVERVIEW_AGGS}, {_null_count_aggs("null_")}, {_TIMESTAMP_AGGS},
    timestamps_not_aligned_to_5s = 0 AS accepted FROM {source}"""
    for source in ("multi_event", "event_deliveries")
)

DATASET_OVERVIEW = f"SELECT {_OVERVIEW_AGGS} FROM multi_event"

NULL_PROFILE = f"SELECT {_null_count_aggs('')} FROM multi_event"

TIMESTAMP_PROFILE = f"SELECT {_TIMESTAMP_AGGS} FROM ({sql.COMBINED_LOG})"

EVENT_SUMMARY = f"""
SELECT event_type, count(*) AS events, {sql.distinct("uid")} AS users,
    {sql.distinct("item_id")} AS items, avg(is_organic) AS organic_share,
    avg(played_ratio_pct) AS avg_played_ratio_pct
FROM multi_event GROUP BY event_type"""

_DAILY_TOTALS = f"""
SELECT timestamp // 86400 AS time_period, count(*) AS events, {sql.distinct("uid")} AS dau,
    avg(is_organic) AS organic_share, {sql.LISTENS} AS listens, {sql.LIKES} AS likes,
    coalesce(sum({sql.CAPPED_SECONDS}), 0) AS played_seconds
FROM multi_event GROUP BY 1"""

DAILY_ACTIVITY = f"""
SELECT *, avg(events) OVER recent AS events_30d, avg(dau) OVER recent AS dau_30d FROM ({_DAILY_TOTALS})
WINDOW recent AS (ORDER BY time_period NULLS FIRST ROWS 29 PRECEDING)"""

DAILY_MOVING_AVERAGE = f"""
SELECT time_period, events, dau, avg(events) OVER recent AS events_7d,
    avg(dau) OVER recent AS dau_7d
FROM ({_DAILY_TOTALS}) WINDOW recent AS (ORDER BY time_period NULLS FIRST ROWS 6 PRECEDING)"""

DAILY_PREVIEW = f"""
SELECT * EXCLUDE (played_seconds) FROM ({_DAILY_TOTALS}) ORDER BY time_period NULLS FIRST LIMIT 10"""

PREVIEW = f"""
SELECT uid, event_type, timestamp // 86400 AS time_period, {sql.RAW_SECONDS} AS played_seconds_raw
FROM multi_event
ORDER BY timestamp NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 4 NULLS FIRST LIMIT 5"""

USER_ACTIVITY = f"""
SELECT uid, count(*) AS events, {sql.distinct("item_id")} AS unique_items,
    {sql.LISTENS} AS listens, {sql.LIKES} AS likes, {sql.DISLIKES} AS dislikes,
    {sql.count("played_ratio_pct >= 90")} AS completed_listens, {sql.PLAYED_HOURS} AS played_hours
FROM multi_event GROUP BY uid"""

ITEM_ACTIVITY = f"""
SELECT item_id, count(*) AS events, {sql.distinct("uid")} AS users, {sql.LISTENS} AS listens,
    {sql.LIKES} AS likes, {sql.DISLIKES} AS dislikes, avg(played_ratio_pct) AS avg_played_ratio_pct,
    max(track_length_seconds) AS track_length_seconds
FROM multi_event GROUP BY item_id"""

TOP_USERS = f"{USER_ACTIVITY} ORDER BY events DESC, uid NULLS FIRST LIMIT 10"

TOP_ITEMS = f"{ITEM_ACTIVITY} ORDER BY listens DESC, item_id NULLS FIRST LIMIT 10"

LISTEN_PROFILE = f"""{sql.WITH_LAYERS}
SELECT {_summary_stat_aggs("ratio", "played_ratio_pct")}, {_summary_stat_aggs("length", "track_length_seconds")},
    {sql.count("track_length_seconds > (FROM long_limit)")} AS long_listens
FROM raw_listens"""

LISTEN_KPIS = f"""
SELECT count(*) AS listens, {sql.SHORT_LISTENS} AS short_listens_lt_10pct,
    {sql.COMPLETED_LISTENS} AS completed_listens_ge_90pct,
    {sql.count("played_ratio_pct > 100")} AS ratio_over_100pct,
    coalesce(sum({sql.RAW_SECONDS}), 0) / 3600 AS raw_played_hours,
    {sql.PLAYED_HOURS} AS capped_played_hours
FROM {_LISTEN_ROWS}"""

LONG_LISTENS = f"SELECT length_p99, long_listens FROM ({LISTEN_PROFILE})"

PLAYBACK_DISTRIBUTIONS = " UNION ALL ".join(
    f"""SELECT '{column}' AS measure, {column}::BIGINT AS value, count(*) AS events,
    {column} <= (SELECT {sql.nearest_quantile(column, 0.99)} FROM {_LISTEN_ROWS}) AS within_p99
    FROM {_LISTEN_ROWS} GROUP BY {column}"""
    for column in ("played_ratio_pct", "track_length_seconds")
)

RATIO_DISTRIBUTION = (
    f"SELECT played_ratio_pct, count(*) AS events FROM {_LISTEN_ROWS} GROUP BY 1"
)

LENGTH_DISTRIBUTION = f"""{sql.WITH_LAYERS}
SELECT track_length_seconds, count(*) AS events FROM raw_listens
WHERE track_length_seconds <= (FROM long_limit) GROUP BY 1"""

COMPLETION_BANDS = f"""
SELECT band, band_order, count(event_type) AS events
FROM (VALUES ('0-9%', 1), ('10-49%', 2), ('50-89%', 3), ('90-100%', 4), ('>100%', 5))
    AS bands(band, band_order)
LEFT JOIN {_LISTEN_ROWS} ON band_order = CASE WHEN played_ratio_pct < 10 THEN 1
    WHEN played_ratio_pct < 50 THEN 2 WHEN played_ratio_pct < 90 THEN 3
    WHEN played_ratio_pct <= 100 THEN 4 ELSE 5 END
GROUP BY band, band_order"""
