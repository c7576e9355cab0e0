"""Streaming jobs that maintain each user's preferences and segment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tunemart.frames import null_safe_semi_join, union_by_name
from tunemart.functions import events as ev
from tunemart.functions.general import any_of, null_to_false
from tunemart.operators import cleaning, marts, preferences
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.schema import ACTION_TYPES, PAIR_KEY, REVERSALS
from tunemart.sources.scratch import materialize
from tunemart.sources.store import Table, TableStore
from tunemart.streaming.runtime import start

LATEST_STATE = Table("live_state", key=PAIR_KEY, patched=True)
_ACTION_STATE = Table("live_state_memory").by_hash(*PAIR_KEY)
USER_SEGMENTS = Table("live_user_segments", key=("uid",), patched=True)

_ACTION_COLUMNS = (*PAIR_KEY, "timestamp", "event_type")


def track_latest_state(
    events: DataFrame,
    store: TableStore,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each user's current likes and dislikes from valid actions arriving in any order.

    Spark's state store holds the latest timestamp of each of the four action types per user-item
    pair. These determine the state, unless an action and its reversal have the same latest
    timestamp and cancel out. Only then is the pair's full history read from the action table.
    """
    is_tied = null_to_false(
        any_of(col(action) == col(reversal) for action, reversal in REVERSALS.items())
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = materialize(batch_df)
        new_actions_df = batch_df.filter("timestamp IS NOT NULL")
        updated_pairs_df = batch_df.filter("timestamp IS NULL")
        store.append(_ACTION_STATE, new_actions_df.select(*_ACTION_COLUMNS))
        untied_actions_df = updated_pairs_df.filter(~is_tied).unpivot(
            PAIR_KEY, ACTION_TYPES, "event_type", "timestamp"
        )
        tied_keys_df = updated_pairs_df.filter(is_tied).select(*PAIR_KEY)
        tied_history_df = null_safe_semi_join(
            store.read(_ACTION_STATE, _ACTION_STATE.parts_of(tied_keys_df)),
            tied_keys_df,
        )
        history_df = union_by_name(
            untied_actions_df.dropna(), tied_history_df
        ).withColumn("is_offline_sync", lit(False))
        last_action_timestamp = col("last_state_timestamp").alias(
            "last_action_timestamp"
        )
        latest_df = preferences.state_snapshot_latest(
            preferences.state_bins(history_df)
        ).select(*PAIR_KEY, "is_liked", "is_disliked", last_action_timestamp)
        store.upsert(LATEST_STATE, latest_df, updated_pairs_df.select(*PAIR_KEY))

    valid_df = cleaning.drop_invalid(events, rules)
    actions_df = valid_df.filter(~ev.is_listen()).select(*_ACTION_COLUMNS)
    latest_timestamps_df = actions_df.groupBy(*PAIR_KEY).agg(
        *(
            F.max(when(ev.is_event_type(action), col("timestamp"))).alias(action)
            for action in ACTION_TYPES
        )
    )
    combined_df = union_by_name(actions_df, latest_timestamps_df)
    return start(
        combined_df, store, LATEST_STATE, process_batch, interval, output_mode="update"
    )


def track_user_segments(
    likes: DataFrame,
    store: TableStore,
    rules: Rules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain each user's like counts and segment. Repeated likes are not deduplicated.

    Spark's state store holds one row of counts per user, and each batch contains only the users
    whose counts changed.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        segments_df = materialize(marts.assign_segment(batch_df, rules))
        store.upsert(USER_SEGMENTS, segments_df, segments_df.select("uid"))

    like_counts_df = (
        marts.like_events(marts.filter_usable_rows(likes))
        .groupBy("uid")
        .agg(*marts.like_count_aggs(), F.max("timestamp").alias("last_like_timestamp"))
    )
    return start(
        like_counts_df,
        store,
        USER_SEGMENTS,
        process_batch,
        interval,
        output_mode="update",
    )
