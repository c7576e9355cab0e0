"""Popularity bias metrics: concentration on top tracks and how recommendations affect it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, count_if, min_by, when

from tunemart.frames import union_by_name
from tunemart.functions import events as ev
from tunemart.functions.general import clip, safe_divide, share_of_total
from tunemart.functions.labels import top_count
from tunemart.functions.measures import CENTISECONDS_PER_HOUR, build_measures
from tunemart.operators.marts import assign_content_tier, assign_segment
from tunemart.rules import SECONDS_PER_DAY, DEFAULT_RULES, Rules
from tunemart.scaling.ranking import with_cumulative_counts
from tunemart.scaling.sizing import repartition_by_file_size
from tunemart.schema import PAIR_KEY
from tunemart.sources.scratch import materialize


def popularity_concentration(
    clean_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the concentration of listens and likes across tracks, per traffic source.

    Tracks with equal event counts are interchangeable, so all metrics derive from a histogram of
    those counts and no per-track ranking is needed. For T events, the histogram has fewer than
    sqrt(2T) buckets.
    """
    group_columns = ["event_type", "is_organic"]
    histogram_df = (
        clean_df.filter(ev.is_listen() | ev.is_like())
        .groupBy(*group_columns, "item_id")
        .agg(count("*").alias("each"))
        .groupBy(*group_columns, "each")
        .count()
    )
    events_per_track, bucket_tracks, tracks_below, total_tracks = (
        col(c) for c in ("each", "count", "rows_before", "rows_total")
    )
    tracks_above = total_tracks - tracks_below - bucket_tracks
    bucket_events = events_per_track * bucket_tracks
    group_window = Window.partitionBy(*group_columns)
    cumulative_df = with_cumulative_counts(
        histogram_df, "each", group_columns
    ).withColumns(
        {
            "half": ceil(F.sum(bucket_events).over(group_window) / 2),
            "mass_above": F.sum(bucket_events).over(
                group_window.orderBy(events_per_track.desc())
            )
            - bucket_events,
        }
    )

    def top_tracks_share(fraction: float) -> Column:
        return F.sum(
            events_per_track
            * clip(top_count(total_tracks, fraction) - tracks_above, 0, bucket_tracks)
        ) / F.sum(bucket_events)

    tracks_needed_for_half = ceil((col("half") - col("mass_above")) / events_per_track)
    return cumulative_df.groupBy(*group_columns).agg(
        F.sum(bucket_tracks).alias("tracks"),
        F.sum(bucket_events).alias("events"),
        (
            F.sum((tracks_below - tracks_above).cast("double") * bucket_events)
            / F.sum(bucket_tracks)
            / F.sum(bucket_events)
        ).alias("gini"),
        top_tracks_share(rules.head_share).alias("top_1pct_share"),
        top_tracks_share(rules.torso_share).alias("top_20pct_share"),
        F.sum(clip(tracks_needed_for_half, 0, bucket_tracks)).alias("tracks_for_half"),
    )


def standing_like_tiers(
    clean_df: DataFrame, latest_state_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign each track two tiers: one by all like events and one by currently active likes."""
    tracks_df = (
        union_by_name(
            clean_df.select("item_id", "event_type"),
            latest_state_df.select("item_id", "is_liked"),
        )
        .groupBy("item_id")
        .agg(
            *build_measures(rules, "total_likes"),
            count_if("is_liked").alias("standing_likes"),
        )
    )
    tiered_df = assign_content_tier(tracks_df, rules)
    return assign_content_tier(
        tiered_df, rules, by="standing_likes", name="standing_tier"
    )


def segment_tier_matrix(clean_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Break down each segment's organic and recommended listening by content tier."""
    additive_columns = ("listens", "short_listens", "centiseconds")
    sum_aggs = [F.sum(name).alias(name) for name in additive_columns]
    # Pre-aggregate by user, track and traffic source to reduce hot-key skew before both joins.
    pair_aggs = build_measures(rules, *additive_columns, "total_likes", "organic_likes")
    pairs_df = materialize(clean_df.groupBy(*PAIR_KEY, "is_organic").agg(*pair_aggs))
    total_likes, organic_likes = (
        F.sum(name).alias(name) for name in ("total_likes", "organic_likes")
    )
    tiers_df = assign_content_tier(pairs_df.groupBy("item_id").agg(total_likes), rules)
    segments_df = assign_segment(
        pairs_df.groupBy("uid").agg(total_likes, organic_likes), rules
    )
    group_columns = ("segment", "is_organic", "content_tier")
    return (
        pairs_df.filter("listens > 0")
        .join(tiers_df.select("item_id", "content_tier"), "item_id")
        .groupBy("uid", "is_organic", "content_tier")
        .agg(*sum_aggs)
        .join(segments_df.select("uid", "segment"), "uid")
        .groupBy(*group_columns)
        .agg(count("*").alias("listeners"), *sum_aggs)
        .select(
            *group_columns,
            "listens",
            "listeners",
            (col("centiseconds") / CENTISECONDS_PER_HOUR).alias("played_hours"),
            safe_divide("short_listens", "listens").alias("skip_rate"),
            share_of_total("listens", "segment", "is_organic").alias("listen_share"),
        )
    )


def recommendation_uptake(clean_df: DataFrame, horizon_days: int = 30) -> DataFrame:
    """Compute like and return rates within ``horizon_days``, per discovery week and traffic source.

    A discovery is a user's first listen of a track; if both sources occur at that timestamp, it
    is attributed to recommendations. A return is a later organic listen.
    """
    pair_day_key = (*PAIR_KEY, "day")
    event_time = col("timestamp")
    events_df = clean_df.filter(ev.is_listen() | ev.is_like()).select(
        *PAIR_KEY,
        ev.day_index().alias("day"),
        "is_organic",
        when(ev.is_listen(), event_time).alias("listen"),
        when(ev.is_like(), event_time).alias("like"),
        when(ev.is_listen() & ev.is_organic(), event_time).alias("return"),
    )
    daily_first_listen = col("found")
    # Pre-aggregate each day as if it were the discovery day, so hot pairs are partitioned by day.
    daily_df = (
        events_df.withColumn(
            "found", F.min("listen").over(Window.partitionBy(*pair_day_key))
        )
        .groupBy(*pair_day_key, "found")
        .agg(
            F.min(when(col("listen") == daily_first_listen, col("is_organic"))).alias(
                "source"
            ),
            F.min(when(col("like") >= daily_first_listen, col("like"))).alias(
                "like_after"
            ),
            F.min(when(col("return") > daily_first_listen, col("return"))).alias(
                "return_after"
            ),
            F.min("like").alias("like_first"),
            F.min("return").alias("return_first"),
        )
    )
    discovery_time = col("discovered")

    def occurred_within_horizon(outcome: str) -> Column:
        first_after_listen = col(f"{outcome}_after")
        first_of_day = col(f"{outcome}_first")
        outcome_time = when(
            daily_first_listen == discovery_time, first_after_listen
        ).when(first_of_day > discovery_time, first_of_day)
        return F.min(outcome_time) - discovery_time <= horizon_days * SECONDS_PER_DAY

    discoveries_df = (
        repartition_by_file_size(daily_df, *PAIR_KEY)
        .withColumn(
            "discovered", F.min(daily_first_listen).over(Window.partitionBy(*PAIR_KEY))
        )
        .filter(discovery_time.isNotNull())
        .groupBy(*PAIR_KEY, "discovered")
        .agg(
            min_by("source", daily_first_listen).alias("first_is_organic"),
            occurred_within_horizon("like").alias("liked"),
            occurred_within_horizon("return").alias("returned"),
        )
    )
    weekly_df = discoveries_df.groupBy(
        ev.week_index("discovered").alias("week"), "first_is_organic"
    ).agg(
        count("*").alias("discoveries"),
        count_if("liked").alias("liked"),
        count_if("returned").alias("returned"),
    )
    return weekly_df.withColumns(
        {
            "like_rate": safe_divide("liked", "discoveries"),
            "return_rate": safe_divide("returned", "discoveries"),
        }
    )
