"""Dashboard marts aggregated by period, event type, user and track.

The four current marts require a full event log. The three narrower ``_v1`` marts need only
likes, so they also work on the likes-only log.

The user and track marts detect hot keys by sampling their source. If the source is expensive to
compute, pass the persisted ``log`` it derives from, which is then sampled instead.

Marts built together can share scans of the source: the period marts accept the materialized
output of ``aggregate_by_period`` as ``sums``, and the user and track marts accept the output of
``materialize_key_sample`` as ``sample``.
"""

from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    getbit,
    lit,
    row_number,
    stack,
    when,
)

from tunemart.functions import events as ev
from tunemart.functions import packing
from tunemart.functions.general import named, sum_or_zero
from tunemart.functions.labels import segment_of, assign_tier
from tunemart.functions.measures import (
    measures_from_sums,
    build_measures,
    additive_measures,
)
from tunemart.functions.validity import has_known_type, has_required_fields
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.scaling.ranking import with_rank
from tunemart.scaling.sizing import repartition_by_file_size
from tunemart.scaling.skew import lane_of
from tunemart.scaling.user_days import repartition_events
from tunemart.schema import ACTION_TYPES, CORE_COLUMNS, EVENT_TYPES

_ENGAGEMENT_COLUMNS = ("listens", "total_likes", "dislikes")
_LISTEN_COUNT_COLUMNS = ("completed_listens", "short_listens", "organic_listens")
_PLAYBACK_COLUMNS = ("played_hours", "avg_played_ratio_pct")
_TYPE_COUNT_COLUMNS = tuple(f"{event_type}s" for event_type in EVENT_TYPES)
# Maps each category in the event mart to its (event_type, is_organic) pair.
_EVENT_CATEGORIES = {
    f"{'organic' if flag else 'algo'}_{event_type}": (event_type, flag)
    for event_type, flag in product(EVENT_TYPES, (0, 1))
}


def filter_usable_rows(source: DataFrame) -> DataFrame:
    """Return rows valid for the marts, without deduplicating or validating playback values."""
    valid_df = source.filter(has_required_fields())
    return (
        valid_df.filter(has_known_type())
        if "event_type" in source.columns
        else valid_df
    )


def mart_source(events_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Prepare an event table as mart input: filter usable rows, add period and capped playback."""
    return filter_usable_rows(events_df).select(
        *CORE_COLUMNS,
        "played_ratio_pct",
        "track_length_seconds",
        ev.period_index(rules.period_seconds).alias("time_period"),
        ev.is_listen().alias("is_listen"),
        expr(ev.CAPPED_RATIO).cast("double").alias("played_ratio_capped_pct"),
        ev.played_seconds().alias("played_seconds_capped"),
    )


def like_events(source: DataFrame) -> DataFrame:
    """Return the like events. A log without an ``event_type`` column contains only likes."""
    return source.filter(ev.is_like()) if "event_type" in source.columns else source


def assign_segment(users_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add each user's ``segment``, derived from ``total_likes`` and ``organic_likes``."""
    segment = segment_of(col("total_likes"), col("organic_likes"), rules)
    return users_df.withColumn("segment", segment)


def assign_content_tier(
    items_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    by: str = "total_likes",
    name: str = "content_tier",
) -> DataFrame:
    """Sort tracks by popularity and add their tier. The lower id wins ties, even across tiers."""
    ranked_df = with_rank(items_df, desc(by), "item_id")
    tier = assign_tier(col("rank"), col("ranked_rows"), rules)
    return ranked_df.select(*items_df.columns, tier.alias(name))


def aggregate_by_period(source: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the per-period sums, user counts and track counts for the daily and event marts.

    Events are pre-aggregated by user and period. Tracks are counted in a separate pass over fewer
    columns, because a second distinct count in the same aggregation would triple the row count.
    """
    sum_columns = (
        "events",
        *_TYPE_COUNT_COLUMNS,
        *_LISTEN_COUNT_COLUMNS,
        "centiseconds",
        "ratio_total",
        "rated_listens",
    )
    organic_aggs = {
        f"organic_{action}s": count_if(ev.is_event_type(action) & ev.is_organic())
        for action in ACTION_TYPES
    }
    users_df = source.groupBy("time_period", "uid").agg(
        *build_measures(rules, *sum_columns), *named(organic_aggs)
    )
    period_aggs = {"dau": count("uid")} | {
        name: sum_or_zero(name) for name in sum_columns
    }
    for name, (event_type, is_organic) in _EVENT_CATEGORIES.items():
        organic_count = col(f"organic_{event_type}s")
        event_count = (
            organic_count if is_organic else col(f"{event_type}s") - organic_count
        )
        period_aggs |= {
            f"{name}_events": F.sum(event_count),
            f"{name}_users": count_if(event_count > 0),
        }
    totals_df = users_df.groupBy("time_period").agg(*named(period_aggs))
    track_counts_df = _count_distinct_tracks(source, ["time_period"], "active_items")
    return totals_df.join(track_counts_df, "time_period", "left")


def mart_daily_metrics(
    source: DataFrame, rules: Rules = DEFAULT_RULES, sums: DataFrame | None = None
) -> DataFrame:
    """Compute active users, event counts by type, and listening time and quality per period."""
    sums = aggregate_by_period(source, rules) if sums is None else sums
    return _mark_non_nullable(
        sums, "dau", "events", *_TYPE_COUNT_COLUMNS, *_LISTEN_COUNT_COLUMNS
    ).select(
        "time_period",
        "dau",
        "active_items",
        *measures_from_sums(
            "total_events",
            *_TYPE_COUNT_COLUMNS,
            *_LISTEN_COUNT_COLUMNS,
            *_PLAYBACK_COLUMNS,
        ),
        *measures_from_sums(
            "completion_rate", "short_listen_rate", "organic_listen_ratio"
        ),
    )


def mart_event_daily(
    source: DataFrame, rules: Rules = DEFAULT_RULES, sums: DataFrame | None = None
) -> DataFrame:
    """Count events, users and tracks per period, event type and traffic source."""
    sums = aggregate_by_period(source, rules) if sums is None else sums
    count_columns = ["events", "users", "items"]
    stack_args = []
    for name, category in _EVENT_CATEGORIES.items():
        stack_args += [
            *map(lit, category),
            *(f"{name}_{column}" for column in count_columns),
        ]
    stack_expr = stack(lit(len(_EVENT_CATEGORIES)), *stack_args).alias(
        "event_type", "is_organic", *count_columns
    )
    return _mark_non_nullable(
        sums.select("time_period", stack_expr).filter("events > 0"), *count_columns
    )


def mart_user_segments(
    source: DataFrame,
    rules: Rules = DEFAULT_RULES,
    log: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Compute activity, listening quality and segment per user. Reversed likes still count."""
    count_columns = (
        *_ENGAGEMENT_COLUMNS,
        *_LISTEN_COUNT_COLUMNS,
        "algo_listens",
        "organic_likes",
        "algo_likes",
    )
    metric_columns = (
        *count_columns,
        *_PLAYBACK_COLUMNS,
        "completion_rate",
        "organic_listen_ratio",
    )
    sums = _aggregate_by_key(
        source, "uid", "item_id", col("item_id"), rules, log, sample
    )
    unique_items = col("partners").alias("unique_items")
    users_df = sums.select(
        "uid",
        *measures_from_sums("total_events"),
        unique_items,
        *measures_from_sums(*metric_columns),
    )
    return assign_segment(users_df, rules)


def content_figures(
    source: DataFrame,
    rules: Rules = DEFAULT_RULES,
    log: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Compute audience, popularity and listening quality metrics per track."""
    listener_id = when(ev.is_listen(), col("uid"))
    metrics_df = _aggregate_by_key(
        source, "item_id", "uid", listener_id, rules, log, sample
    ).select(
        "item_id",
        col("partners").alias("listeners"),
        *measures_from_sums(
            *_ENGAGEMENT_COLUMNS,
            *_LISTEN_COUNT_COLUMNS,
            "algo_listens",
            *_PLAYBACK_COLUMNS,
        ),
        col("longest").alias("track_length_seconds"),
        *measures_from_sums(
            "completion_rate", "short_listen_rate", "organic_listen_ratio"
        ),
    )
    return metrics_df.withColumnRenamed("organic_listen_ratio", "organic_ratio")


def mart_content_health(
    source: DataFrame,
    rules: Rules = DEFAULT_RULES,
    log: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return the ``content_figures`` metrics and tier of each track, ordered by rank."""
    return assign_content_tier(content_figures(source, rules, log, sample), rules)


def user_segments(
    events_df: DataFrame, *extra_measures: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute likes, segment and ``extra_measures`` per user; cheaper than the user mart."""
    users_df = events_df.groupBy("uid").agg(
        *build_measures(rules, "total_likes", "organic_likes", *extra_measures)
    )
    return assign_segment(users_df, rules)


def compute_content_tiers(
    events_df: DataFrame, *extra_measures: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute likes, tier and ``extra_measures`` per track; cheaper than the content mart."""
    items_df = events_df.groupBy("item_id").agg(
        *build_measures(rules, "total_likes", *extra_measures)
    )
    return assign_content_tier(items_df, rules)


def mart_daily_metrics_v1(source: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute active users, interactions and organic share per period, across all event types."""
    return source.groupBy(
        ev.period_index(rules.period_seconds).alias("time_period")
    ).agg(
        count_distinct("uid").alias("dau"),
        count("*").alias("total_interactions"),
        avg("is_organic").alias("organic_ratio"),
    )


def like_count_aggs() -> list[Column]:
    """Return aggregate expressions that count like events, in total and by traffic source."""
    return [
        count("*").alias("total_likes"),
        count_if(ev.is_organic()).alias("organic_likes"),
        count_if(ev.is_recommended()).alias("algo_likes"),
    ]


def mart_user_segments_v1(source: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute like counts by traffic source and the segment of each user with at least one like."""
    return assign_segment(
        like_events(source).groupBy("uid").agg(*like_count_aggs()), rules
    )


def mart_content_health_v1(
    source: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute like count, organic share and tier per track, considering liked tracks only."""
    items_df = (
        like_events(source)
        .groupBy("item_id")
        .agg(count("*").alias("total_likes"), avg("is_organic").alias("organic_ratio"))
    )
    return assign_content_tier(items_df, rules)


def _mark_non_nullable(df: DataFrame, *count_columns: str) -> DataFrame:
    """Keep count columns non-nullable in the published schema, even after a Parquet round trip."""
    return df.withColumns({name: coalesce(name, lit(0)) for name in count_columns})


def _count_distinct_tracks(
    source: DataFrame, group_columns: list[str], name: str
) -> DataFrame:
    """Count distinct tracks per group, in total and by event category, with bounded task sizes."""
    category_index = expr(f"({ev.EVENT_TYPE_CODE} - 1) * 2 + int(is_organic) AS kind")
    events_df = repartition_by_file_size(
        source.select(*group_columns, category_index, "item_id"),
        *group_columns,
        "item_id",
    )
    tracks_df = events_df.groupBy(*group_columns, "item_id").agg(
        expr("bit_or(shiftleft(1, kind)) AS kinds")
    )
    return tracks_df.groupBy(*group_columns).agg(
        count("item_id").alias(name), *_category_track_count_aggs()
    )


def _category_track_count_aggs() -> list[Column]:
    """Return aggregates that count tracks per event category, using the ``kinds`` bitmask."""
    return [
        F.sum(getbit("kinds", lit(bit_index))).alias(f"{name}_items")
        for bit_index, name in enumerate(_EVENT_CATEGORIES)
    ]


def _aggregate_by_key(
    source: DataFrame,
    key: str,
    secondary_key: str,
    distinct_expr: Column,
    rules: Rules,
    log: DataFrame | None,
    sample: DataFrame | None,
) -> DataFrame:
    """Compute ``additive_measures``, the maximum listened track length and a distinct count per key.

    The maximum is returned as ``longest`` and the distinct count of ``distinct_expr`` as
    ``partners``. ``distinct_expr`` is the value of ``secondary_key``, or null for excluded rows.

    Each value maps to exactly one salt bucket (``lane``), so per-bucket distinct counts are
    additive and partial sums are shuffled per bucket rather than per (key, value) pair. A sorted
    window flags one event per pair, because a distinct aggregate would buffer every sum per pair.
    """
    df_to_sample = source if log is None else log
    salt_fn = partial(
        lane_of, df_to_sample, key, limit=rules.hot_group_rows, sample=sample
    )
    is_first_in_pair = (
        row_number().over(Window.partitionBy("partner", key, "lane").orderBy(key)) == 1
    )
    additive_aggs = additive_measures(rules) | {"partners": count("partner")}
    max_track_length = F.max(when(ev.is_listen(), col("track_length_seconds")))
    return (
        repartition_events(
            source.select(key, secondary_key, *packing.PACKED_COLUMNS),
            key,
            beside=secondary_key,
            lane=salt_fn,
        )
        .withColumn("partner", distinct_expr)
        .withColumn("partner", when(is_first_in_pair, col("partner")))
        .groupBy(key, "lane")
        .agg(*named(additive_aggs), max_track_length.alias("longest"))
        .groupBy(key)
        .agg(
            *(sum_or_zero(name).alias(name) for name in additive_aggs),
            F.max("longest").alias("longest"),
        )
    )
