"""Build the clean layer from the raw log by removing duplicates, invalid rows and bot bursts.

A *bin* is the set of distinct valid events of one user at one timestamp. A large bin is treated
as an offline device uploading its backlog: it is kept, but its events have no reliable order. A
very large bin is treated as a bot burst and dropped; the user's other events are kept and flagged.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, lag, lit

from tunemart.concurrency import run_concurrently
from tunemart.frames import union_by_name
from tunemart.functions import events as ev
from tunemart.functions import packing
from tunemart.functions.general import null_to_false
from tunemart.functions.validity import is_valid
from tunemart.operators.playback import length_p99, with_playback
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.scaling.sizing import is_broadcastable
from tunemart.scaling.skew import split_hot_groups
from tunemart.scaling.user_days import (
    partition_by_user_day,
    repartition_events,
    repartition_packed,
)
from tunemart.schema import BIN_KEY, EVENT_COLUMNS
from tunemart.sources.scratch import materialize

BIN_MEASURES = (
    "events_in_5s",
    "unique_items_in_5s",
    "event_types_in_5s",
    "is_bot_session",
    "is_offline_sync",
)
CLEAN_COLUMNS = (
    *EVENT_COLUMNS,
    *BIN_MEASURES,
    "is_suspected_bot_user",
    "time_period",
    "is_listen",
    "is_replayed_over_100pct",
    "is_long_content",
    "played_seconds_raw",
    "played_seconds_capped",
    "sequence_eligible",
)


@dataclass(frozen=True)
class BinnedLog:
    """The distinct valid events of a log and their bins, as returned by ``build_binned_log``.

    Attributes:
        measured: Events from the shared sort, with ``opens_bin`` marking each bin's first row.
        hot_bins: Bot bins split off before the sort, or None if there were no hot groups.
        hot_events: The events in ``hot_bins``.
    """

    measured: DataFrame
    hot_bins: DataFrame | None = None
    hot_events: DataFrame | None = None

    def computed(self) -> "BinnedLog":
        """Return a materialized copy so that multiple views share one shuffle and sort."""
        return replace(self, measured=materialize(self.measured))

    def events(self) -> DataFrame:
        """Return all events with their bin measures."""
        events = self.measured.drop("opens_bin")
        return (
            events if self.hot_events is None else events.unionByName(self.hot_events)
        )

    def bins(self) -> DataFrame:
        """Return one row per bin with its measures."""
        bins = self.measured.filter("opens_bin").select(*BIN_KEY, *BIN_MEASURES)
        return bins if self.hot_bins is None else bins.unionByName(self.hot_bins)

    def clean_rows(self) -> DataFrame:
        """Return the events outside bot bins, still partitioned by user and day."""
        return self.measured.filter("NOT is_bot_session").drop("opens_bin")


class LogStats(NamedTuple):
    """Log-wide inputs to the clean layer's flags: suspected bots and the long-content threshold."""

    suspects: DataFrame
    long_above: int | None


def dedup_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Deduplicate events on all seven columns, since the log has no primary key."""
    parts = partition_by_user_day(events.select(*EVENT_COLUMNS), rules)
    return union_by_name(*(part.distinct().drop("day") for part in parts))


def drop_invalid(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop events that fail any validity rule."""
    return events.filter(is_valid(rules))


def velocity_bins(valid_events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute bin measures from distinct valid events, aggregating even huge bins in parallel."""
    with_type_mask = valid_events.select(
        *BIN_KEY, "item_id", _bit_mask(ev.EVENT_TYPE_CODE).alias("types")
    )
    return union_by_name(
        *map(_count_bins, partition_by_user_day(with_type_mask, rules))
    ).withColumns(_build_bin_flags(rules))


def attach_velocity(
    valid_events: DataFrame, bins: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left join bin measures onto events. Measures are null if the bin is missing from ``bins``."""
    bins = materialize(bins)
    if is_broadcastable(bins):
        return valid_events.join(bins, list(BIN_KEY), "left")
    regular, hot = split_hot_groups(valid_events, BIN_KEY, rules.hot_group_rows)
    parts = (
        part
        for part in (repartition_events(regular, *BIN_KEY), hot)
        if part is not None
    )
    return union_by_name(
        *(part.join(bins.hint("merge"), list(BIN_KEY), "left") for part in parts)
    )


def build_binned_log(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> BinnedLog:
    """Drop duplicate and invalid rows from a log and compute its bin measures.

    This takes one shuffle by user and day, which downstream steps on the same keys reuse. Skewed
    user-days that are too large for one task first have their duplicates and bot bins removed by
    partial aggregation. That leaves at most ``bot_threshold`` rows per timestamp of the day.
    """
    user_day_key = ["uid", ev.day_index()]
    regular, hot = split_hot_groups(
        raw.select(*EVENT_COLUMNS), user_day_key, rules.hot_group_rows
    )
    regular = drop_invalid(regular, rules)
    if hot is None:
        return BinnedLog(_dedup_and_measure_bins(regular, rules))
    hot_deduped = materialize(drop_invalid(hot, rules).distinct())
    bot_bins = materialize(velocity_bins(hot_deduped, rules).filter("is_bot_session"))
    remaining = regular.unionByName(
        hot_deduped.join(bot_bins, list(BIN_KEY), "left_anti")
    )
    return BinnedLog(
        _dedup_and_measure_bins(remaining, rules),
        bot_bins,
        hot_deduped.join(bot_bins, list(BIN_KEY)),
    )


def get_binned_events(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct valid events with their bin measures, including events in bot bins."""
    return build_binned_log(raw, rules).events()


def clean_rows(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the clean layer's rows with their bin measures but without the other flags.

    This is sufficient for marts and reports, and takes a single pass over the log.
    """
    return build_binned_log(raw, rules).clean_rows()


def bot_users(bins: DataFrame) -> DataFrame:
    """Return users with at least one bot bin, materialized so that joins have size statistics."""
    return materialize(bins.filter("is_bot_session").select("uid").distinct())


def flag_bot_users(events: DataFrame, suspected_bots: DataFrame) -> DataFrame:
    """Add ``is_suspected_bot_user``, true on all events of the users from ``bot_users``."""
    joined = events.join(
        suspected_bots.withColumn("_suspect", lit(True)), "uid", "left"
    )
    return joined.withColumn("is_suspected_bot_user", null_to_false("_suspect")).drop(
        "_suspect"
    )


def with_log_flags(events: DataFrame, stats: LogStats) -> DataFrame:
    """Add ``is_suspected_bot_user`` and ``is_long_content``, which depend on the whole log."""
    flagged = flag_bot_users(events, stats.suspects)
    return flagged.withColumn("is_long_content", ev.is_longer_than(stats.long_above))


def finish_clean_layer(
    rows: DataFrame, stats: LogStats, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add played time and the remaining clean-layer flags to the output of ``clean_rows``."""
    flags = {
        "is_replayed_over_100pct": ev.is_replayed(),
        "sequence_eligible": ~col("is_offline_sync"),
    }
    flagged = with_log_flags(rows, stats).withColumns(flags)
    return with_playback(flagged, rules).select(*CLEAN_COLUMNS)


def clean_events(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the complete clean layer from a raw log."""
    binned_log = build_binned_log(raw, rules)
    suspected_bots, length_threshold = run_concurrently(
        raw.sparkSession,
        lambda: bot_users(binned_log.bins()),
        lambda: length_p99(raw, rules),
    )
    return finish_clean_layer(
        binned_log.clean_rows(), LogStats(suspected_bots, length_threshold), rules
    )


def _dedup_and_measure_bins(valid_events: DataFrame, rules: Rules) -> DataFrame:
    """Deduplicate and measure bins in one sort that makes duplicates and same-track rows adjacent."""
    # Leading with the timestamp lets the sort decide most comparisons on the first column.
    bin_window = Window.partitionBy("timestamp", "uid", "day")
    ordered_window = bin_window.orderBy("item_id", "details")
    packed = valid_events.selectExpr(*BIN_KEY, "item_id", packing.PACK_EXPR)
    deduped = (
        repartition_packed(packed, "uid", ev.day_index(), beside="item_id")
        .withColumn("day", ev.day_index())
        .withColumns(
            {f"last_{c}": lag(c).over(ordered_window) for c in ("item_id", "details")}
        )
        .filter("NOT (item_id <=> last_item_id AND details <=> last_details)")
    )
    type_mask = bit_or(_bit_mask(packing.PACKED_TYPE_CODE)).over(bin_window)
    measures = {
        "events_in_5s": count("*").over(bin_window),
        "unique_items_in_5s": expr("count_if(NOT item_id <=> last_item_id)").over(
            bin_window
        ),
        "event_types_in_5s": bit_count(type_mask).cast("long"),
    }
    columns = (
        *BIN_KEY,
        "item_id",
        *packing.UNPACK_EXPRS,
        *measures,
        "last_item_id IS NULL AS opens_bin",
    )
    return (
        deduped.withColumns(measures)
        .selectExpr(*columns)
        .withColumns(_build_bin_flags(rules))
    )


def _count_bins(events: DataFrame) -> DataFrame:
    per_track = events.groupBy(*BIN_KEY, "day", "item_id").agg(
        count("*").alias("events"), bit_or("types").alias("types")
    )
    bins = per_track.groupBy(*BIN_KEY, "day").agg(
        F.sum("events").alias("events_in_5s"),
        count("*").alias("unique_items_in_5s"),
        bit_count(bit_or("types")).cast("long").alias("event_types_in_5s"),
    )
    return bins.drop("day")


def _bit_mask(position: str) -> Column:
    return expr(f"shiftleft(1, {position})")


def _build_bin_flags(rules: Rules) -> dict[str, Column]:
    is_bot = f"events_in_5s > {rules.bot_threshold}"
    is_sync = f"events_in_5s > {rules.sync_threshold} AND NOT {is_bot}"
    return {"is_bot_session": expr(is_bot), "is_offline_sync": expr(is_sync)}
