"""DuckDB SQL equivalents of the queries in ``storage``.

Paths and file sizes cannot be expressed in SQL.
"""

from tunemart.queries import inputs_sql as sql
from tunemart.queries.marts_sql import narrow_user_mart

SCAN_EVENTS = sql.DELIVERED_EVENTS

EXPORT_CSV = sql.DELIVERED_EVENTS

WRITE_LAYER = f"SELECT {sql.EVENT_SELECT_LIST} FROM multi_event"

READ_LAYER = f"{sql.WITH_LAYERS} FROM clean"

PUBLISH_TABLE = narrow_user_mart(
    f"(FROM multi_event WHERE {sql.HAS_CORE_FIELDS} AND event_type = 'like')"
)

MART_PUBLISH_RESTART = f"""
SELECT unnest(runs) AS run, time_period, dau, total_events, listens FROM (
    SELECT [1, 2] AS runs, * FROM ({sql.WITH_LAYERS} FROM daily_mart)
    UNION ALL SELECT [3], * FROM ({sql.WITH_COMBINED_LAYERS} FROM daily_mart)
)"""
