"""Named event aggregates, defined once so that each measure is consistent across tables."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tunemart.functions import events as ev
from tunemart.rules import SECONDS_PER_HOUR, Rules
from tunemart.schema import EVENT_TYPES

CENTISECONDS_PER_HOUR = 100 * SECONDS_PER_HOUR


def measure(rules: Rules, name: str) -> Column:
    """Return one unaliased aggregate, for use in a larger expression or with a custom alias."""
    return expr(_measure_sql(rules)[name])


def build_measures(rules: Rules, *names: str) -> list[Column]:
    """Return the requested aggregates, each aliased to its measure name."""
    definitions = _measure_sql(rules)
    return [expr(f"{definitions[name]} AS {name}") for name in names]


def additive_measures(rules: Rules) -> dict[str, Column]:
    """Return the aggregates that roll up by summing. ``measures_from_sums`` derives the others."""
    return {name: expr(sql) for name, sql in _additive_measure_sql(rules).items()}


def measures_from_sums(*names: str) -> list[Column]:
    """Compute the requested measures from columns of pre-aggregated ``additive_measures``."""
    derived_sql = _derived_measure_sql(lambda name: name)
    return [expr(derived_sql.get(name, name)).alias(name) for name in names]


def _measure_sql(rules: Rules) -> dict[str, str]:
    sql = _additive_measure_sql(rules)
    return (
        sql
        | _derived_measure_sql(sql.__getitem__)
        | {"organic_share": "avg(is_organic)"}
    )


def _additive_measure_sql(rules: Rules) -> dict[str, str]:
    sql = {
        f"{event_type}s": f"count_if(event_type = '{event_type}')"
        for event_type in EVENT_TYPES
    }
    for event_type in ("listen", "like"):
        sql[f"organic_{event_type}s"] = (
            f"count_if(event_type = '{event_type}' AND is_organic = 1)"
        )
        sql[f"algo_{event_type}s"] = (
            f"count_if(event_type = '{event_type}' AND is_organic = 0)"
        )
    sql["completed_listens"] = f"count_if({ev.completed_listen_sql(rules)})"
    sql["short_listens"] = f"count_if({ev.short_listen_sql(rules)})"
    sql["centiseconds"] = f"coalesce(sum({ev.CAPPED_CENTISECONDS}), 0)"
    sql["raw_centiseconds"] = f"coalesce(sum({ev.RAW_CENTISECONDS}), 0)"
    sql["ratio_total"] = f"sum({ev.CAPPED_RATIO})"
    sql["rated_listens"] = f"count({ev.CAPPED_RATIO})"
    return sql | {"events": "count(*)"}


def _derived_measure_sql(total_sql: Callable[[str], str]) -> dict[str, str]:
    return {
        "total_events": total_sql("events"),
        "total_likes": total_sql("likes"),
        "played_seconds": f"{total_sql('centiseconds')} / 100",
        "played_hours": f"{total_sql('centiseconds')} / {CENTISECONDS_PER_HOUR}",
        "raw_played_hours": f"{total_sql('raw_centiseconds')} / {CENTISECONDS_PER_HOUR}",
        "avg_played_ratio_pct": f"try_divide({total_sql('ratio_total')}, {total_sql('rated_listens')})",
        "completion_rate": f"try_divide({total_sql('completed_listens')}, {total_sql('listens')})",
        "short_listen_rate": f"try_divide({total_sql('short_listens')}, {total_sql('listens')})",
        "organic_listen_ratio": f"try_divide({total_sql('organic_listens')}, {total_sql('listens')})",
    }
