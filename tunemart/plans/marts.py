"""Jobs that build and publish the marts, and the dashboard that reads them."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tunemart.concurrency import run_concurrently
from tunemart.frames import count_rows, merge_summaries, union_with_labels
from tunemart.functions import events as ev
from tunemart.functions.general import named, sum_or_zero, sum_if
from tunemart.operators import dashboard, marts, monitoring
from tunemart.plans import gates
from tunemart.rules import SECONDS_PER_DAY, DEFAULT_RULES, Rules
from tunemart.scaling.skew import materialize_key_sample
from tunemart.schema import PAIR_KEY, SEGMENTS
from tunemart.sources import tables
from tunemart.sources.logs import scan_events, scan_interactions
from tunemart.sources.scratch import materialize, scratch_scope
from tunemart.sources.store import Table, TableStore

# Default period of the standalone mart command: the number of five-second ticks in a day. Applied
# to timestamps in seconds, it gives five periods of 4 h 48 min per day.
MART_COMMAND_PERIOD_SECONDS = 17_280

MART_BUILDERS = {
    tables.DAILY_MART: marts.mart_daily_metrics,
    tables.EVENT_MART: marts.mart_event_daily,
    tables.USER_MART: marts.mart_user_segments,
    tables.CONTENT_MART: marts.mart_content_health,
    tables.NARROW_DAILY_MART: marts.mart_daily_metrics_v1,
    tables.NARROW_USER_MART: marts.mart_user_segments_v1,
    tables.NARROW_CONTENT_MART: marts.mart_content_health_v1,
}
_PERIOD_MARTS = (tables.DAILY_MART, tables.EVENT_MART)
_SAMPLING_MARTS = (tables.USER_MART, tables.CONTENT_MART)


@scratch_scope()
def stage_marts(
    store: TableStore,
    events_df: DataFrame,
    mart_tables: Sequence[Table],
    rules: Rules = DEFAULT_RULES,
    log: DataFrame | None = None,
) -> list[DataFrame]:
    """Build marts from the usable events and stage them concurrently, without publishing.

    If ``events_df`` is not materialized, pass its source ``log`` to avoid computing it twice.
    """
    period_totals_df, key_sample_df = _materialize_shared_inputs(
        events_df, mart_tables, rules, log
    )
    shared_args = dict.fromkeys(_PERIOD_MARTS, (period_totals_df,)) | dict.fromkeys(
        _SAMPLING_MARTS, (log, key_sample_df)
    )

    def stage_mart(table: Table) -> DataFrame:
        is_narrow = table in tables.NARROW_MARTS
        source_df = (
            marts.filter_usable_rows(events_df)
            if is_narrow
            else marts.mart_source(events_df, rules)
        )
        mart_df = MART_BUILDERS[table](source_df, rules, *shared_args.get(table, ()))
        is_sorted_by_tiering = "content_tier" in mart_df.columns
        target_table = replace(table, order=()) if is_sorted_by_tiering else table
        return store.stage(target_table, mart_df, period_seconds=rules.period_seconds)

    return run_concurrently(
        store.spark, *(partial(stage_mart, table) for table in mart_tables)
    )


def publish_marts(
    store: TableStore,
    events_df: DataFrame,
    mart_tables: Sequence[Table] = tables.MARTS,
    rules: Rules = DEFAULT_RULES,
    log: DataFrame | None = None,
) -> None:
    """Build and publish marts from events. No mart is replaced until all have been staged."""
    stage_marts(store, events_df, mart_tables, rules, log)
    store.commit(*mart_tables)


def build_marts(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    period_seconds: int = MART_COMMAND_PERIOD_SECONDS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish the four marts from a stored clean layer and return each mart's control totals."""
    store = TableStore(spark, output_dir)
    rules = replace(rules, period_seconds=period_seconds)
    publish_marts(store, scan_events(spark, input_path), tables.MARTS, rules)

    def summarize_mart(mart_df: DataFrame) -> DataFrame:
        listens = total_events(mart_df, "listen")
        likes = total_events(mart_df, "like")
        return summarize_table(mart_df, listens=listens, likes=likes)

    return union_with_labels(
        "mart",
        {table.name: summarize_mart(store.read(table)) for table in tables.MARTS},
    )


def build_like_marts(
    spark: SparkSession, input_path: str, output_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish the three narrow marts from a likes-only or full log and return their totals.

    The marts are committed only if every day has active users and every user is in one segment.
    """
    store = TableStore(spark, output_dir)
    source_df = scan_interactions(spark, input_path)
    daily_df, users_df, _ = stage_marts(store, source_df, tables.NARROW_MARTS, rules)
    _validate_like_marts(
        daily_df, users_df, marts.like_events(marts.filter_usable_rows(source_df))
    )
    store.commit(*tables.NARROW_MARTS)

    def summarize_mart(mart_df: DataFrame) -> DataFrame:
        total_count = col(
            "total_likes" if "total_likes" in mart_df.columns else "total_interactions"
        )
        has_organic_count = "organic_likes" in mart_df.columns
        organic_count = (
            col("organic_likes")
            if has_organic_count
            else col("organic_ratio") * total_count
        )
        return summarize_table(
            mart_df,
            interactions=sum_or_zero(total_count),
            organic=sum_or_zero(organic_count.cast("double")),
        )

    summaries = {
        table.name: summarize_mart(store.read(table)) for table in tables.NARROW_MARTS
    }
    return union_with_labels("mart", summaries)


def get_period_seconds(
    store: TableStore, mart: Table, rules: Rules = DEFAULT_RULES
) -> int:
    """Return the period length from a mart's table properties, falling back to ``rules``."""
    return store.properties(mart).get("period_seconds", rules.period_seconds)


def refresh_dashboard(store: TableStore) -> DataFrame:
    """Compute the dashboard metrics using only the published daily, user and content marts."""
    daily_df = _read_daily_mart(store)
    users_df = store.read(tables.USER_MART)
    content_df = store.read(tables.CONTENT_MART)
    return dashboard.build_dashboard_metrics(daily_df, users_df, content_df)


def monitor_daily_metrics(store: TableStore) -> DataFrame:
    """Return alerts for missing days, drops and spikes in the published daily mart."""
    return monitoring.compute_metric_alerts(_read_daily_mart(store))


def summarize_table(df: DataFrame, **totals: Column) -> DataFrame:
    """Return a single row with the row count, column count and any additional aggregates."""
    column_count = lit(len(df.columns)).cast("long")
    return df.agg(
        count("*").alias("rows"), column_count.alias("columns"), *named(totals)
    )


def total_events(mart_df: DataFrame, event_type: str) -> Column:
    """Return an aggregate expression for total listens or likes in any of the four current marts."""
    if "event_type" in mart_df.columns:
        return sum_if(ev.is_event_type(event_type), "events")
    count_col = f"{event_type}s"
    return sum_or_zero(
        count_col if count_col in mart_df.columns else f"total_{count_col}"
    )


def _materialize_shared_inputs(
    events_df: DataFrame,
    mart_tables: Sequence[Table],
    rules: Rules,
    log: DataFrame | None,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Materialize the period totals and the key sample, each only if two requested marts use it."""
    period_totals_df = key_sample_df = None
    if set(_PERIOD_MARTS) <= set(mart_tables):
        period_totals_df = materialize(
            marts.aggregate_by_period(marts.mart_source(events_df, rules), rules)
        )
    if set(_SAMPLING_MARTS) <= set(mart_tables):
        source_df = marts.mart_source(events_df, rules) if log is None else log
        key_sample_df = materialize_key_sample(
            source_df, PAIR_KEY, rules.hot_group_rows
        )
    return period_totals_df, key_sample_df


def _read_daily_mart(store: TableStore) -> DataFrame:
    """Read the daily mart. Raise if its grain is not one day, since DAU cannot then be derived."""
    period_seconds = get_period_seconds(store, tables.DAILY_MART)
    subject = f"the daily mart, whose periods have {period_seconds} seconds instead of {SECONDS_PER_DAY}"
    gates.raise_if_failed(
        subject, [] if period_seconds == SECONDS_PER_DAY else ["periods_are_days"]
    )
    return store.read(tables.DAILY_MART)


def _validate_like_marts(
    daily_df: DataFrame, users_df: DataFrame, likes_df: DataFrame
) -> None:
    counts = merge_summaries(
        count_rows(daily_df.filter("dau <= 0"), "idle_days"),
        count_rows(users_df.filter(col("segment").isin(*SEGMENTS)), "placed"),
        count_rows(likes_df.select("uid").distinct(), "users"),
    ).first()
    check_results = {
        "daily_nonzero_dau": counts["idle_days"] == 0,
        "segment_shares_sum_to_one": counts["placed"] == counts["users"],
    }
    gates.raise_if_failed(
        "the narrow marts",
        [name for name, passed in check_results.items() if not passed],
    )
