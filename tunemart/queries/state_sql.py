"""DuckDB SQL equivalents of the queries in ``state``."""

from tunemart.queries import inputs_sql as sql


def _last_value(state_family: str) -> str:
    return f"""coalesce(arg_max(state_value, state_timestamp)
        FILTER (state_family = '{state_family}'), false)"""


LATEST_STATE_FROM_TRANSITIONS = f"""
SELECT uid, item_id, {_last_value("like")} AS is_liked, {_last_value("dislike")} AS is_disliked,
    bool_or(state_family = 'like') AS like_state_observed,
    bool_or(state_family = 'dislike') AS dislike_state_observed,
    max(state_timestamp) AS last_state_timestamp
FROM transitions GROUP BY uid, item_id"""

STATE_BINS = f"{sql.WITH_LAYERS} FROM state_bins"

SEEDED_STATE_LOG = f"{sql.WITH_LAYERS} FROM seeded"

IMPLICIT_INITIAL_STATES = f"""{sql.WITH_LAYERS}
SELECT * EXCLUDE (is_change) FROM seeded WHERE is_synthetic"""

STATE_TRANSITIONS = f"{sql.WITH_LAYERS} FROM transitions"

PREFERENCE_STATE_BUILD = STATE_TRANSITIONS

DAILY_SNAPSHOT_FROM_TRANSITIONS = """
SELECT uid, item_id, state_family, valid_from_day,
    arg_max(state_value, state_timestamp) AS state_at_end_of_day,
    max(state_timestamp) AS last_state_timestamp,
    valid_from_day = -1 AS contains_synthetic_transition,
    bool_or(is_offline_sync) AS contains_offline_sync_transition
FROM transitions GROUP BY uid, item_id, state_family, valid_from_day"""

STATE_SNAPSHOT_DAILY = sql.WITH_LAYERS + DAILY_SNAPSHOT_FROM_TRANSITIONS

STATE_SNAPSHOT_LATEST = sql.WITH_LAYERS + LATEST_STATE_FROM_TRANSITIONS

STATE_PROFILE = f"""{sql.WITH_LAYERS}
SELECT count(*) AS normalized_transitions, {sql.count("is_synthetic")} AS synthetic_initial_states,
    {sql.count("is_offline_sync")} AS offline_sync_transitions,
    count(DISTINCT (uid, item_id, state_family, valid_from_day)) AS daily_sparse_rows,
    count(DISTINCT (uid, item_id)) AS latest_snapshot_rows
FROM transitions"""

STATE_INTERVALS = f"""{sql.WITH_LAYERS}
SELECT uid, item_id, state_family, state_timestamp AS valid_from,
    lead(state_timestamp) OVER (
        PARTITION BY uid, item_id, state_family ORDER BY state_timestamp) AS valid_to,
    is_synthetic, if(is_synthetic, NULL, valid_to - valid_from) AS held_seconds
FROM transitions QUALIFY state_value"""

_IS_COMPLETE_REQUEST = (
    "r.uid IS NOT NULL AND r.item_id IS NOT NULL AND as_of_day IS NOT NULL"
)

STATE_AS_OF_LOOKUP = f"""{sql.WITH_LAYERS}
SELECT request_id, r.uid, r.item_id, as_of_day,
    if({_IS_COMPLETE_REQUEST}, {_last_value("like")}, NULL) AS is_liked,
    if({_IS_COMPLETE_REQUEST}, {_last_value("dislike")}, NULL) AS is_disliked,
    max(state_timestamp) AS last_state_timestamp
FROM state_requests r LEFT JOIN transitions t
    ON r.uid = t.uid AND r.item_id = t.item_id AND valid_from_day <= as_of_day
GROUP BY 1, 2, 3, 4"""

LISTENS_WITH_STATE = f"""{sql.WITH_LAYERS}
SELECT c.uid, timestamp, c.item_id, is_organic, played_ratio_pct, track_length_seconds,
    {_last_value("like")} AS was_liked, {_last_value("dislike")} AS was_disliked
FROM clean c LEFT JOIN transitions t
    ON c.uid = t.uid AND c.item_id = t.item_id AND state_timestamp < timestamp
WHERE is_listen GROUP BY 1, 2, 3, 4, 5, 6"""

DAILY_STATE_STOCK = f"""{sql.WITH_LAYERS},
days AS (SELECT unnest(generate_series(-1, max(valid_from_day))) AS valid_from_day FROM transitions)
SELECT state_family, valid_from_day AS time_period, {sql.count("state_value")} AS switched_on,
    {sql.count("NOT state_value")} AS switched_off,
    (sum(switched_on - switched_off) OVER (
        PARTITION BY state_family ORDER BY valid_from_day))::BIGINT AS standing
FROM (SELECT unnest(['like', 'dislike']) AS state_family, valid_from_day FROM days)
LEFT JOIN transitions USING (state_family, valid_from_day)
GROUP BY state_family, valid_from_day"""
