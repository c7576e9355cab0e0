"""Column expressions that assign user segments and track popularity tiers."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import ceil, coalesce, lit, when

from tunemart.functions.general import safe_divide
from tunemart.rules import Rules


def segment_of(
    likes: Column, organic_likes: Column, rules: Rules, algo_likes: Column | None = None
) -> Column:
    """Return a user's segment by dominant like source, or Cold below ``rules.min_likes`` likes.

    ``algo_likes`` defaults to ``likes - organic_likes``.
    """

    def is_dominant(source_likes: Column) -> Column:
        return safe_divide(source_likes, likes) > rules.dominance

    source_segment = coalesce(
        when(is_dominant(organic_likes), "Explorer"),
        when(
            is_dominant(likes - organic_likes if algo_likes is None else algo_likes),
            "Passive",
        ),
        lit("Mixed"),
    )
    return when(likes >= rules.min_likes, source_segment).otherwise("Cold")


def top_count(total: Column, share: float) -> Column:
    """Return ``ceil(total * share)``, using decimal arithmetic to avoid floating-point error."""
    return ceil(total * lit(Decimal(str(share)))).cast("long")


def assign_tier(rank: Column, track_count: Column, rules: Rules) -> Column:
    """Return the tier for a one-based popularity rank out of ``track_count`` tracks."""
    return (
        when(rank > top_count(track_count, rules.torso_share), "Tail")
        .when(rank > top_count(track_count, rules.head_share), "Torso")
        .otherwise("Head")
    )


def tier_sizes(track_count: Column, rules: Rules) -> dict[str, Column]:
    """Return the number of tracks in each tier, given the total ``track_count``."""
    head_cutoff = top_count(track_count, rules.head_share)
    torso_cutoff = top_count(track_count, rules.torso_share)
    return {
        "Head": head_cutoff,
        "Torso": torso_cutoff - head_cutoff,
        "Tail": track_count - torso_cutoff,
    }
