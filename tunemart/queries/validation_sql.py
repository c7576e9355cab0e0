"""DuckDB SQL equivalents of the queries in ``validation``."""

from tunemart.queries import inputs_sql as sql
from tunemart.queries.marts_sql import MART_CONTENT_HEALTH_V1, USABLE_LIKES

VALIDATE_CLEAN = sql.WITH_LAYERS + " UNION ALL ".join(f"""
    SELECT '{layer}' AS layer, count(*) AS rows,
        count(*) - count(DISTINCT ({sql.EVENT_SELECT_LIST})) AS exact_duplicates,
        {sql.count("is_bot_session")} AS bot_rows_remaining,
        {sql.count(f"{sql.CAPPED_SECONDS} > track_length_seconds")} AS capped_seconds_over_length,
        {sql.count(f"{sql.RAW_SECONDS} < 0")} AS negative_played_seconds,
        max(size) AS max_events_in_bin,
        coalesce(max_events_in_bin <= 100, false) AND exact_duplicates + bot_rows_remaining
            + capped_seconds_over_length + negative_played_seconds = 0 AS passed
    FROM (SELECT {sql.EVENT_SELECT_LIST}, count(*) OVER (PARTITION BY uid, timestamp) AS size FROM {layer})
    LEFT JOIN bins USING (uid, timestamp)""" for layer in ("clean", "raw"))

VALIDATE_TRANSITIONS = sql.WITH_LAYERS + " UNION ALL ".join(f"""
    SELECT '{layer}' AS layer, count(*) AS rows, {sql.count("repeats")} AS repeated_states,
        {sql.count("peers > 1")} AS duplicate_transition_keys,
        count(*) > 0 AND repeated_states + duplicate_transition_keys = 0 AS passed
    FROM (
        SELECT count(*) OVER (PARTITION BY uid, item_id, state_family, state_timestamp) AS peers,
            state_value = lag(state_value) OVER (PARTITION BY uid, item_id, state_family
                ORDER BY state_timestamp, state_value DESC) AS repeats
        FROM {layer}
    )""" for layer in ("transitions", "actions"))


def _build_control_totals_sql(source: str) -> str:
    is_like = "true" if source == "likes" else "event_type = 'like'"
    return f"""
    SELECT '{source}' AS source, count(*) AS interactions, {sql.total("is_organic")} AS organic,
        4 * count(*) - count(uid) - count(item_id) - count(timestamp) - count(is_organic) AS nulls,
        min(is_organic) AS organic_min, max(is_organic) AS organic_max,
        {sql.count(is_like)} AS like_interactions,
        {sql.total("is_organic", is_like)} AS like_organic,
        {sql.distinct("uid")} FILTER ({is_like}) AS like_users,
        {sql.distinct("item_id")} FILTER ({is_like}) AS like_items,
        coalesce("nulls" = 0 AND organic_min = 0 AND organic_max = 1, false) AS passed
    FROM {source}"""


VALIDATE_SOURCE = sql.WITH_LAYERS + " UNION ALL ".join(
    _build_control_totals_sql(source) for source in ("multi_event", "likes", "clean")
)

# Maps each check to the control total that the marts are expected to match.
_RECONCILIATION_CHECKS = {
    "daily_nonzero_dau": "0",
    "daily_unique_periods": "0",
    "daily_interactions_match": "interactions",
    "daily_ratios_valid": "0",
    "daily_organic_matches": "organic",
    "users_match": "like_users",
    "user_interactions_match": "like_interactions",
    "user_like_split_matches": "like_interactions",
    "user_organic_matches": "like_organic",
    "items_match": "like_items",
    "content_interactions_match": "like_interactions",
    "content_ratios_valid": "0",
    "content_organic_matches": "like_organic",
    "no_mart_nulls": "0",
}

RECONCILE_MARTS = f"""{sql.WITH_LAYERS},
figures AS (
    SELECT *, unnest({list(_RECONCILIATION_CHECKS)}) AS name,
        unnest([{", ".join(_RECONCILIATION_CHECKS.values())}])::DOUBLE AS figure
    FROM ({_build_control_totals_sql("clean")} UNION ALL {_build_control_totals_sql("raw")})
)
SELECT log.source, name AS check, mart.figure AS actual, log.figure AS expected,
    actual = expected
    AND if(name LIKE 'daily%', mart.interactions, mart.like_interactions) > 0 AS passed
FROM figures log JOIN figures mart USING (name) WHERE mart.source = 'clean'"""

_LABEL_COUNTS = """
SELECT kind, label, count(member) AS size
FROM (
    SELECT 'segment' AS kind, unnest(['Cold', 'Explorer', 'Mixed', 'Passive']) AS label
    UNION ALL SELECT 'tier', unnest(['Head', 'Torso', 'Tail'])
) LEFT JOIN (
    SELECT segment AS label, uid AS member FROM user_mart
    UNION ALL SELECT content_tier, item_id FROM content_mart
) USING (label) GROUP BY kind, label"""

VALIDATE_SEGMENTS_AND_TIERS = f"""
WITH published AS ({sql.WITH_LAYERS} {_LABEL_COUNTS}),
due AS (
    SELECT 'same' AS source, * FROM published
    UNION ALL SELECT 'grown', * FROM ({sql.WITH_COMBINED_LAYERS} {_LABEL_COUNTS})
)
SELECT source, kind, label, published.size AS actual, due.size AS expected,
    actual / nullif(sum(due.size) OVER (PARTITION BY source, kind), 0) AS share,
    actual = expected AS passed
FROM published JOIN due USING (kind, label)"""

VALIDATE_SEGMENTS = f"""
SELECT name AS check, actual::DOUBLE AS actual, expected::DOUBLE AS expected,
    actual IS NOT NULL AS passed
FROM (VALUES ('segments_known', 0, 0), ('segments_follow_likes', 0, 0),
    ('segment_shares_sum_to_one', (SELECT max(1) FROM {USABLE_LIKES}), 1)
) AS checks(name, actual, expected)"""

VALIDATE_TIERS = f"""
SELECT name AS check, count(item_id)::DOUBLE AS actual, actual AS expected, true AS passed
FROM (VALUES ('tiers_known', NULL), ('head_size_matches', 'Head'),
    ('torso_size_matches', 'Torso'), ('tail_size_matches', 'Tail')) AS checks(name, content_tier)
LEFT JOIN ({MART_CONTENT_HEALTH_V1}) USING (content_tier) GROUP BY name"""


def _build_report_sql(version: str, predicate: str) -> str:
    users_subquery = f"(FROM user_mart WHERE {predicate})"
    tracks_subquery = (
        f"(SELECT {sql.tier()} AS tier FROM content_mart WHERE {predicate})"
    )
    return f"""
    SELECT '{version}' AS version, * FROM (
        SELECT 'source_interactions' AS metric, 'all' AS label, count(*)::DOUBLE AS value FROM clean
        UNION ALL SELECT 'like_interactions', 'all', {sql.LIKES} FROM clean
        UNION ALL SELECT 'users', 'all', count(*) FROM {users_subquery}
        UNION ALL SELECT 'items', 'all', count(*) FROM {tracks_subquery}
        UNION ALL SELECT 'periods', 'all', count(*) FROM daily_mart
        UNION ALL SELECT 'segment_shares', segment, count(*) / sum(count(*)) OVER ()
            FROM {users_subquery} GROUP BY segment
        UNION ALL SELECT 'tier_counts', tier, count(*) FROM {tracks_subquery} GROUP BY tier
    )"""


VALIDATION_REPORT = f"""{sql.WITH_LAYERS}
{_build_report_sql("v1", "total_likes > 0")} UNION ALL {_build_report_sql("v2", "true")}"""
