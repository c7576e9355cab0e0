"""Event-level streaming jobs: ingestion and velocity alerts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tunemart.concurrency import run_concurrently
from tunemart.functions.validity import is_invalid
from tunemart.operators import cleaning
from tunemart.operators.increments import unseen_events
from tunemart.operators.playback import with_playback
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.schema import BIN_KEY, EVENT_COLUMNS
from tunemart.sources.scratch import materialize
from tunemart.sources.store import Table, TableStore
from tunemart.streaming.runtime import append_to_state, start

VALID_EVENTS = Table("live_valid_events").by_day()
INVALID_EVENTS = Table("live_invalid_events", partitioning="batch_id")
ALERTS = Table("live_velocity_alerts", key=BIN_KEY, patched=True)
_ALERT_STATE = Table("live_velocity_alerts_memory").by_day()


def land_valid_events(
    events: DataFrame,
    store: TableStore,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Store valid events, deduplicated across all batches, and quarantine invalid rows."""

    def append_valid_events(batch_df: DataFrame) -> None:
        new_df = cleaning.dedup_events(cleaning.drop_invalid(batch_df, rules))
        if store.exists(VALID_EVENTS):
            new_df = materialize(new_df)
            existing_df = store.read_for_update(
                VALID_EVENTS, VALID_EVENTS.parts_of(new_df)
            )
            new_df = unseen_events(new_df, existing_df)
        columns = (*EVENT_COLUMNS, "time_period", "played_seconds_capped")
        store.append(VALID_EVENTS, with_playback(new_df, rules).select(*columns))

    def quarantine_invalid_rows(batch_df: DataFrame, batch_id: int) -> None:
        invalid_df = batch_df.filter(is_invalid(rules)).selectExpr(
            "*", f"{batch_id}L AS batch_id"
        )
        store.upsert(
            INVALID_EVENTS, invalid_df, invalid_df.select("batch_id").distinct()
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            store.spark,
            lambda: append_valid_events(batch_df),
            lambda: quarantine_invalid_rows(batch_df, batch_id),
        )

    return start(events, store, VALID_EVENTS, process_batch, interval)


def raise_velocity_alerts(
    events: DataFrame,
    store: TableStore,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert one alert per bin above the offline sync threshold, updating it as the bin grows."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        history_df, _ = append_to_state(store, _ALERT_STATE, batch_df, BIN_KEY)
        flagged_bins_df = (
            cleaning.build_binned_log(history_df, rules)
            .bins()
            .filter("is_bot_session OR is_offline_sync")
        )
        alert_type = (
            when(col("is_bot_session"), "bot").otherwise("offline_sync").alias("alert")
        )
        count_columns = ("events_in_5s", "unique_items_in_5s")
        # Bins only grow, so alerts never need to be deleted.
        alerts_df = materialize(
            flagged_bins_df.select(*BIN_KEY, *count_columns, alert_type)
        )
        store.upsert(ALERTS, alerts_df, alerts_df.select(*BIN_KEY))

    valid_df = cleaning.drop_invalid(events, rules).select(*EVENT_COLUMNS)
    return start(valid_df, store, ALERTS, process_batch, interval)
