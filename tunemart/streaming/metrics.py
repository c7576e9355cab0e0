"""Streaming jobs that maintain dashboard metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from tunemart.frames import null_safe_semi_join
from tunemart.functions import events as ev
from tunemart.functions.general import safe_divide
from tunemart.functions.measures import CENTISECONDS_PER_HOUR, build_measures
from tunemart.operators import cleaning
from tunemart.rules import DEFAULT_RULES, SECONDS_PER_HOUR, Rules
from tunemart.schema import EVENT_COLUMNS
from tunemart.sources.scratch import materialize
from tunemart.sources.store import Table, TableStore
from tunemart.streaming.runtime import append_to_state, start

_USER_DAY_KEY = ("time_period", "uid")

DAILY_METRICS = Table("live_daily_metrics", order=("time_period",))
_USER_DAILY_METRICS = Table(
    "live_daily_metrics_by_user",
    partitioning="time_period",
    key=_USER_DAY_KEY,
    patched=True,
)
_DAILY_METRICS_STATE = Table("live_daily_metrics_memory", partitioning="time_period")
_DAILY_COUNT_COLUMNS = (
    "total_events",
    "listens",
    "likes",
    "completed_listens",
    "organic_listens",
)

TIER_TRAFFIC = Table("live_tier_traffic")
_TIER_LOOKUP = Table("live_tier_traffic_tiers")
_TRAFFIC_KEY = ("hour_start", "content_tier")
_TRAFFIC_COUNT_COLUMNS = ("listens", "short_listens", "algo_listens")


def track_daily_metrics(
    events: DataFrame,
    store: TableStore,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain daily metrics for the cleaned stream, updating earlier days as late events arrive.

    Subtotals are stored per user and day. Each batch recomputes only the affected user-days,
    which also removes the earlier contribution of any bin that is reclassified as a bot bin.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        history_df, affected_keys_df = append_to_state(
            store, _DAILY_METRICS_STATE, batch_df, _USER_DAY_KEY
        )
        subtotals_df = (
            cleaning.clean_rows(history_df, rules)
            .groupBy(ev.day_index().alias("time_period"), "uid")
            .agg(*build_measures(rules, *_DAILY_COUNT_COLUMNS, "centiseconds"))
        )
        store.upsert(_USER_DAILY_METRICS, subtotals_df, affected_keys_df)
        days_df = materialize(affected_keys_df.select("time_period").distinct())
        user_daily_df = null_safe_semi_join(
            store.read(_USER_DAILY_METRICS, _USER_DAILY_METRICS.parts_of(days_df)),
            days_df,
        )
        store.upsert(DAILY_METRICS, _aggregate_daily_totals(user_daily_df), days_df)

    valid_df = cleaning.drop_invalid(events, rules)
    events_with_day_df = valid_df.select(
        *EVENT_COLUMNS, ev.day_index().alias("time_period")
    )
    return start(events_with_day_df, store, DAILY_METRICS, process_batch, interval)


def track_tier_traffic(
    events: DataFrame,
    store: TableStore,
    content_mart: DataFrame,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Count valid listens per hour and content tier; tracks without a tier default to ``New``.

    Tiers are snapshotted on the first run, so republishing the mart cannot change them partway
    through a time series. Listens are pre-aggregated per track before the tier join to avoid skew
    from popular tracks. Each row stores its latest ``batch_id``, so replayed batches are skipped.
    """
    if not store.exists(_TIER_LOOKUP):
        store.publish(_TIER_LOOKUP, content_mart.select("item_id", "content_tier"))
    tiers_df = store.read(_TIER_LOOKUP)
    sum_aggs = [F.sum(name).alias(name) for name in _TRAFFIC_COUNT_COLUMNS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hour_start = (ev.period_index(SECONDS_PER_HOUR) * SECONDS_PER_HOUR).alias(
            "hour_start"
        )
        traffic_df = (
            batch_df.groupBy(hour_start, "item_id")
            .agg(*build_measures(rules, *_TRAFFIC_COUNT_COLUMNS))
            .join(tiers_df, "item_id", "left")
            .fillna("New", "content_tier")
            .select(
                *_TRAFFIC_KEY,
                *_TRAFFIC_COUNT_COLUMNS,
                lit(batch_id).cast("long").alias("batch_id"),
            )
        )
        store.begin(TIER_TRAFFIC)
        if store.exists(TIER_TRAFFIC):
            existing_df = store.read(TIER_TRAFFIC)
            if not existing_df.filter(col("batch_id") >= batch_id).isEmpty():
                return
            traffic_df = traffic_df.unionByName(existing_df)
        totals_df = traffic_df.groupBy(*_TRAFFIC_KEY).agg(
            *sum_aggs, F.max("batch_id").alias("batch_id")
        )
        store.publish(TIER_TRAFFIC, totals_df)

    listens_df = cleaning.drop_invalid(events, rules).filter(ev.is_listen())
    return start(listens_df, store, TIER_TRAFFIC, process_batch, interval)


def _aggregate_daily_totals(user_daily_df: DataFrame) -> DataFrame:
    return user_daily_df.groupBy("time_period").agg(
        count("*").alias("dau"),
        *(F.sum(name).alias(name) for name in ("total_events", "listens", "likes")),
        (F.sum("centiseconds") / CENTISECONDS_PER_HOUR).alias("played_hours"),
        safe_divide(F.sum("completed_listens"), F.sum("listens")).alias(
            "completion_rate"
        ),
        safe_divide(F.sum("organic_listens"), F.sum("listens")).alias(
            "organic_listen_ratio"
        ),
    )
