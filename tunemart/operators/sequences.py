"""Sequence analysis of listens: sessionization and track-to-track transitions.

Only listens outside offline-sync bins have a reliable order. Windows over listens are partitioned
by user and day, never by user alone, so a very active account does not cause a straggler task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    when,
)

from tunemart.functions import events as ev
from tunemart.functions.general import null_to_false
from tunemart.functions.measures import build_measures
from tunemart.rules import SECONDS_PER_DAY, DEFAULT_RULES, Rules
from tunemart.scaling.graphs import page_rank
from tunemart.scaling.skew import skew_safe_join
from tunemart.sources.scratch import materialize

_SESSION_SUM_COLUMNS = ("listens", "short_listens", "organic_listens", "centiseconds")


def filter_ordered_listens(clean_df: DataFrame) -> DataFrame:
    """Return the listens whose timestamps reflect playback time, excluding offline syncs."""
    return clean_df.filter(ev.is_listen() & ~col("is_offline_sync"))


def build_track_transitions(
    clean_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Pair each listen with the user's next listen, if it occurs within the session gap."""
    gap = rules.session_gap_seconds
    listens_df = filter_ordered_listens(clean_df).select("uid", "timestamp", "item_id")

    def pair_with_next(df: DataFrame, time_bucket: Column) -> DataFrame:
        window = Window.partitionBy("uid", time_bucket).orderBy("timestamp", "item_id")
        lead_cols = {
            f"next_{name}": lead(name).over(window) for name in ("timestamp", "item_id")
        }
        return df.withColumns(lead_cols).filter(f"next_timestamp - timestamp <= {gap}")

    # If a transition crosses midnight, both of its listens are within one session gap of midnight.
    shifted_ts = col("timestamp") + gap
    boundary_df = pair_with_next(
        listens_df.filter(shifted_ts % SECONDS_PER_DAY < 2 * gap),
        floor(shifted_ts / SECONDS_PER_DAY),
    )
    cross_day_df = boundary_df.filter(ev.day_index("next_timestamp") > ev.day_index())
    return pair_with_next(listens_df, ev.day_index()).unionByName(cross_day_df)


def next_track_counts(transitions_df: DataFrame) -> DataFrame:
    """Compute the transition count, distinct users and transition probability per track pair."""
    pairs_df = materialize(
        transitions_df.groupBy("item_id", "next_item_id").agg(
            count("*").alias("transitions"), count_distinct("uid").alias("users")
        )
    )
    totals_df = pairs_df.groupBy("item_id").agg(F.sum("transitions").alias("total"))
    probability = (col("transitions") / col("total")).alias("probability")
    return skew_safe_join(pairs_df, totals_df, "item_id").select(
        *pairs_df.columns, probability
    )


def track_flow_rank(
    transitions_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on track transitions, excluding self-loops, to score popularity without likes."""
    edges_df = (
        transitions_df.filter("item_id != next_item_id")
        .groupBy("item_id", "next_item_id")
        .count()
    )
    ranks_df = page_rank(
        edges_df.toDF("source", "target", "weight"), iterations, damping
    )
    return ranks_df.toDF("item_id", "steps_in", "steps_out", "score")


def listening_sessions(clean_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sessionize each user's listens, splitting on inactivity longer than the session gap.

    Listens are first sessionized within each day. Only partial sessions within one gap of midnight
    can continue across days, so only those are shuffled again to be merged.
    """
    daily_sessions_df = materialize(
        _sessionize_by_day(filter_ordered_listens(clean_df), rules)
    )
    complete_df = daily_sessions_df.filter(isnull("item_id")).drop("day", "item_id")
    merged_df = _merge_partial_sessions(
        daily_sessions_df.filter(isnotnull("item_id")), rules.session_gap_seconds
    )
    return complete_df.unionByName(merged_df).select(
        "uid",
        col("start").alias("session_start"),
        col("end").alias("session_end"),
        "listens",
        "unique_items",
        "short_listens",
        "organic_listens",
        (col("centiseconds") / 100).alias("played_seconds"),
    )


def _sessionize_by_day(listens_df: DataFrame, rules: Rules) -> DataFrame:
    """Sessionize within each day. Sessions that may cross midnight keep one row per ``item_id``."""
    gap = rules.session_gap_seconds
    day_window = Window.partitionBy("uid", "day")
    ordered_window = day_window.orderBy("timestamp")
    dated_df = listens_df.withColumn("day", ev.day_index())
    sessionized_df = _with_run_start(
        dated_df, ordered_window, "timestamp", "timestamp", gap, "start"
    )
    near_day_start = col("start") % SECONDS_PER_DAY < gap
    is_last_session = col("start") == F.max("start").over(day_window)
    near_day_end = is_last_session & (
        F.max("timestamp").over(day_window) % SECONDS_PER_DAY >= SECONDS_PER_DAY - gap
    )
    return (
        sessionized_df.withColumn(
            "border_item", when(near_day_start | near_day_end, col("item_id"))
        )
        .groupBy("uid", "day", "start", "border_item")
        .agg(
            F.max("timestamp").alias("end"),
            count_distinct("item_id").alias("unique_items"),
            *build_measures(rules, *_SESSION_SUM_COLUMNS),
        )
        .withColumnRenamed("border_item", "item_id")
    )


def _merge_partial_sessions(partial_df: DataFrame, gap: int) -> DataFrame:
    """Merge partial sessions. Only their time spans, at most two per user and day, are sorted."""
    spans_df = partial_df.groupBy("uid", "start").agg(F.max("end").alias("end"))
    user_window = Window.partitionBy("uid").orderBy("start")
    session_lookup_df = _with_run_start(
        spans_df, user_window, "start", "end", gap, "session"
    ).drop("end")
    return (
        partial_df.join(session_lookup_df, ["uid", "start"])
        .groupBy("uid", col("session").alias("start"))
        .agg(
            F.max("end").alias("end"),
            count_distinct("item_id").alias("unique_items"),
            *(F.sum(name).alias(name) for name in _SESSION_SUM_COLUMNS),
        )
    )


def _with_run_start(
    df: DataFrame,
    window: WindowSpec,
    start_col: str,
    end_col: str,
    gap: int,
    output_col: str,
) -> DataFrame:
    """Add the start time of each row's run. Inactivity longer than ``gap`` starts a new run."""
    is_same_run = null_to_false(col(start_col) - lag(end_col).over(window) <= gap)
    marked_df = df.withColumn(output_col, when(~is_same_run, col(start_col)))
    return marked_df.withColumn(output_col, F.max(output_col).over(window))
