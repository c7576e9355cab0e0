"""Aggregations for the dashboard charts."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from tunemart.frames import union_with_labels, fill_missing_labels
from tunemart.functions import events as ev
from tunemart.functions.general import (
    named,
    safe_divide,
    explode_rows,
    share_of_total,
    sum_if,
)
from tunemart.rules import DAYS_PER_WEEK
from tunemart.scaling.ranking import linear_quantile, with_cumulative_counts
from tunemart.schema import EVENT_TYPES, SEGMENTS, TIERS
from tunemart.sources.scratch import checkpoint

TREND_METRICS = ("dau", "played_hours", "organic_listen_ratio")

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
_WHISKER_IQR_MULTIPLIER = 1.5
# Prevents floating-point error from turning a rate exactly on a Tukey fence into an outlier.
_FENCE_TOLERANCE = 1e-12
_RATE_BLOCKS = 4_096


def weekly_trend(daily_mart: DataFrame) -> DataFrame:
    """Average the daily metrics by week, adding the mean over all weeks as each one's baseline."""
    weekly = daily_mart.groupBy(
        ev.period_index(DAYS_PER_WEEK, "time_period").alias("week")
    ).agg(*(avg(name).alias(name) for name in TREND_METRICS))
    global_window = Window.partitionBy()
    return weekly.withColumns(
        {f"{name}_baseline": avg(name).over(global_window) for name in TREND_METRICS}
    )


def segment_shares(user_mart: DataFrame) -> DataFrame:
    """Return the user count and share of all four segments. Empty segments have a null share."""
    segment_counts = (
        user_mart.groupBy("segment")
        .count()
        .withColumn("share", share_of_total("count"))
    )
    return fill_missing_labels(segment_counts, "segment", SEGMENTS).select(
        "segment",
        _display_order("segment", SEGMENTS).alias("segment_order"),
        coalesce("count", lit(0)).alias("users"),
        "share",
    )


def segment_completion_box(user_mart: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics of completion rate per segment, for users with listens."""
    rate_counts = _count_completion_rates(user_mart)
    completion_rate = col("completion_rate")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = _WHISKER_IQR_MULTIPLIER * (q3 - q1) + _FENCE_TOLERANCE
    is_inlier = completion_rate.between(q1 - fence_offset, q3 + fence_offset)
    box_stats = (
        rate_counts.join(broadcast(_compute_quartiles(rate_counts)), "segment")
        .groupBy("segment", *_QUARTILES)
        .agg(
            F.sum("count").alias("users"),
            least(q1, F.min(when(is_inlier, completion_rate))).alias("whisker_low"),
            greatest(q3, F.max(when(is_inlier, completion_rate))).alias("whisker_high"),
            sum_if(~is_inlier, "count").alias("outliers"),
        )
    )
    return (
        fill_missing_labels(box_stats, "segment", SEGMENTS)
        .fillna(0, ["users", "outliers"])
        .select(
            "segment", "users", *_QUARTILES, "whisker_low", "whisker_high", "outliers"
        )
    )


def tier_stats(content_mart: DataFrame) -> DataFrame:
    """Compute each content tier's share of listens and its listen-weighted skip rate."""
    tiers = content_mart.groupBy("content_tier").agg(
        _display_order("content_tier", TIERS).alias("tier_order"),
        *(F.sum(name).alias(name) for name in ("listens", "short_listens")),
    )
    return tiers.withColumns(
        {
            "listen_share": share_of_total("listens"),
            "skip_rate": safe_divide("short_listens", "listens"),
        }
    )


def build_dashboard_metrics(
    daily_mart: DataFrame, user_mart: DataFrame, content_mart: DataFrame
) -> DataFrame:
    """Union the week, segment and tier panels into one long table of ``metric`` and ``value``."""
    medians = _compute_quartiles(_count_completion_rates(user_mart)).select(
        "segment", col("median").alias("median_completion_rate")
    )
    segments = (
        segment_shares(user_mart).filter("users > 0").join(medians, "segment", "left")
    )

    def unpivot_metrics(df: DataFrame, label_col: str, *metrics: str) -> DataFrame:
        label = col(label_col).cast("string").alias("label")
        return df.unpivot([label], list(metrics), "metric", "value")

    panels = {
        "week": unpivot_metrics(weekly_trend(daily_mart), "week", *TREND_METRICS),
        "segment": unpivot_metrics(
            segments, "segment", "share", "median_completion_rate"
        ),
        "tier": unpivot_metrics(
            tier_stats(content_mart), "content_tier", "listen_share", "skip_rate"
        ),
    }
    return union_with_labels("panel", panels)


def compute_filter_totals(clean: DataFrame) -> DataFrame:
    """Compute exact event, user and track counts for every week, type and source filter value.

    Null means "all". A plain cube would run each distinct count over eight grouping sets.
    Instead, each user and track gets a bitmask of the (type, source) cells it occurs in, per week
    and overall. IDs are counted per bitmask, and each filter combination sums the counts of the
    bitmasks that overlap its own.
    """
    cells = list(product(EVENT_TYPES, (0, 1)))
    cell_bit = expr(f"shiftleft(1, 2 * ({ev.EVENT_TYPE_CODE} - 1) + is_organic)")
    id_cols = ("uid", "item_id", "cell")
    bitmasks = (
        clean.select(
            ev.week_index().alias("week"), "uid", "item_id", cell_bit.alias("cell")
        )
        .withColumn("bit", col("cell"))
        .groupingSets(
            [keys for name in id_cols for keys in (["week", name], [name])],
            "week",
            *id_cols,
        )
        .agg(bit_or("bit").alias("seen_in"), count("*").alias("rows"))
    )
    counts = bitmasks.groupBy("week", "seen_in").agg(
        sum_if(isnotnull("cell"), "rows").alias("events"),
        count("uid").alias("users"),
        count("item_id").alias("items"),
    )

    def build_filter_mask(event_type: str | None, source: int | None) -> int:
        matches = (event_type in (None, t) and source in (None, s) for t, s in cells)
        return sum(1 << index for index, is_match in enumerate(matches) if is_match)

    filter_combinations = explode_rows(
        {
            "event_type": event_type,
            "is_organic": source,
            "selected": build_filter_mask(event_type, source),
        }
        for event_type, source in product((*EVENT_TYPES, None), (0, 1, None))
    )
    return (
        counts.select("*", filter_combinations)
        .filter(col("seen_in").bitwiseAND(col("selected")) != 0)
        .groupBy("week", "event_type", "is_organic")
        .agg(*(F.sum(name).alias(name) for name in ("events", "users", "items")))
    )


def _display_order(column: str, labels: tuple[str, ...]) -> Column:
    return array_position(lit(list(labels)), col(column)).cast("int")


def _count_completion_rates(user_mart: DataFrame) -> DataFrame:
    listeners = user_mart.filter(isnotnull("completion_rate"))
    return checkpoint(listeners.groupBy("segment", "completion_rate").count())


def _compute_quartiles(rate_counts: DataFrame) -> DataFrame:
    rate_block = floor(col("completion_rate") * _RATE_BLOCKS)
    quartiles = {
        name: linear_quantile("completion_rate", q) for name, q in _QUARTILES.items()
    }
    cumulative_counts = with_cumulative_counts(
        rate_counts, "completion_rate", ["segment"], rate_block
    )
    return cumulative_counts.groupBy("segment").agg(*named(quartiles))
