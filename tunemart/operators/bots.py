"""Bot account analysis. Operators take the output of ``get_binned_events``, including bot bins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    min_by,
    struct,
)

from tunemart.functions.general import safe_divide
from tunemart.operators.cleaning import bot_users
from tunemart.scaling.graphs import connected_components
from tunemart.scaling.skew import skew_safe_join
from tunemart.schema import PAIR_KEY
from tunemart.sources.scratch import materialize


def suspected_bot_users(binned: DataFrame) -> DataFrame:
    """List users with a bot bin for review, with burst statistics and their top track in bursts."""
    bot_only_cols = (
        expr(f"if(is_bot_session, {c}, NULL) AS {c}") for c in ("timestamp", "item_id")
    )
    # A user's non-bot events aggregate into a single row with null timestamp and item_id.
    counts = materialize(
        binned.groupBy("uid", "is_bot_session", *bot_only_cols).count()
    )
    bot_counts = counts.filter("is_bot_session")
    row_count = F.sum("count").alias("rows")
    per_bin = bot_counts.groupBy("uid", "timestamp").agg(row_count)
    per_user = per_bin.groupBy("uid").agg(
        count("*").alias("bot_bins"),
        F.sum("rows").alias("bot_rows"),
        F.max("rows").alias("largest_bin"),
        F.min("timestamp").alias("first_bot_timestamp"),
        F.max("timestamp").alias("last_bot_timestamp"),
    )
    top_item_id = min_by("item_id", struct(-col("rows"), "item_id")).alias(
        "top_item_id"
    )
    top_items = (
        bot_counts.groupBy(*PAIR_KEY).agg(row_count).groupBy("uid").agg(top_item_id)
    )
    non_bot_counts = counts.filter("NOT is_bot_session").select(
        "uid", col("count").alias("kept_rows")
    )
    return (
        per_user.join(non_bot_counts, "uid", "left")
        .fillna(0, "kept_rows")
        .withColumn(
            "bot_row_share", safe_divide("bot_rows", col("bot_rows") + col("kept_rows"))
        )
        .join(top_items, "uid")
    )


def bot_rings(binned: DataFrame) -> DataFrame:
    """Group suspected bots into rings: connected components of users whose bursts share tracks.

    Each user is linked only to the lowest ``uid`` with the same track in a burst. This gives the
    same components as linking every pair, with only one edge per user and track.
    """
    pair_counts = materialize(
        binned.filter("is_bot_session").groupBy(*PAIR_KEY).count()
    )
    min_uid_per_item = pair_counts.groupBy("item_id").agg(F.min("uid").alias("b"))
    edges = skew_safe_join(pair_counts, min_uid_per_item, "item_id").select(
        col("uid").alias("a"), "b"
    )
    components = connected_components(edges).toDF("uid", "ring_id")
    ring_pairs = pair_counts.join(components, "uid", "left").withColumn(
        "ring_id", coalesce("ring_id", "uid")
    )
    ring_stats = ring_pairs.groupBy("ring_id").agg(
        count_distinct("uid").alias("ring_users"),
        count_distinct("item_id").alias("ring_tracks"),
        F.sum("count").alias("ring_rows"),
    )
    ring_members = ring_pairs.select("uid", "ring_id").distinct()
    return skew_safe_join(ring_members, ring_stats, "ring_id").select(
        "uid", *ring_stats.columns
    )


def filter_non_bot_events(binned: DataFrame, condition: Column) -> DataFrame:
    """Return events matching ``condition`` for users with no bot bin, scanning the log once."""
    columns = (
        "uid",
        "timestamp",
        "item_id",
        "played_ratio_pct",
        "event_type",
        "is_bot_session",
    )
    events = materialize(
        binned.filter(condition | col("is_bot_session")).select(*columns)
    )
    return events.join(bot_users(events), "uid", "left_anti")
