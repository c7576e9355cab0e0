"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
)

from tunemart.frames import union_by_name, union_with_labels
from tunemart.functions import events as ev
from tunemart.functions.general import explode_rows
from tunemart.operators.playback import LENGTH_COLUMN, RATIO_COLUMN
from tunemart.rules import DAYS_PER_WEEK

# 2^14 registers give a standard error of 0.8%, in at most 16 KiB per sketch.
_HLL_LG_CONFIG_K = 14
_FIRST_LEVEL_MERGE_GROUPS = 1_024


def build_audience_sketches(valid_df: DataFrame) -> DataFrame:
    """Compute daily event counts and mergeable HyperLogLog sketches of users and tracks."""
    return valid_df.groupBy(ev.day_index().alias("day")).agg(
        count("*").alias("events"),
        hll_sketch_agg("uid", _HLL_LG_CONFIG_K).alias("users"),
        hll_sketch_agg("item_id", _HLL_LG_CONFIG_K).alias("items"),
    )


def roll_up_audience_sketches(sketches_df: DataFrame) -> DataFrame:
    """Roll up daily sketches to event counts and distinct estimates by day, by week and overall."""
    periods = {
        "day": col("day"),
        "week": ev.period_index(DAYS_PER_WEEK, "day"),
        "all": lit(0),
    }
    grains = explode_rows(
        {"grain": grain, "period": period} for grain, period in periods.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(c)).alias(c) for c in ("users", "items")
    )
    return (
        sketches_df.select("*", grains)
        .groupBy("grain", "period")
        .agg(F.sum("events").alias("events"), *estimates)
    )


def estimate_listen_quantiles(
    valid_df: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate weekly percentiles of played ratio and track length, within ``rank_error`` in rank."""
    fractions = [percentile / 100 for percentile in percentiles]
    accuracy = round(1 / rank_error)
    weekly_df = (
        valid_df.filter(ev.is_listen())
        .groupBy(ev.week_index().alias("week"))
        .agg(
            count("*").alias("listens"),
            *(
                percentile_approx(c, fractions, accuracy).alias(c)
                for c in (RATIO_COLUMN, LENGTH_COLUMN)
            ),
        )
    )
    percentile_rows = explode_rows(
        {
            "measure": column,
            "percentile": percentile,
            "listens": col("listens"),
            "value": col(column)[index].cast("long"),
        }
        for column in (RATIO_COLUMN, LENGTH_COLUMN)
        for index, percentile in enumerate(percentiles)
    )
    return weekly_df.select("week", percentile_rows)


def find_heavy_hitters(raw_df: DataFrame, inverse_support: int = 1_000) -> DataFrame:
    """Find users and tracks in more than ``1 / inverse_support`` of rows, with estimated counts.

    A frequent-items sketch with 24 counters per possible heavy hitter has an error below 1/8 of the
    threshold. A cutoff at 3/4 of the threshold therefore gives no false negatives, and no false
    positives below half of the threshold. Only the sketches are shuffled. They are merged in two
    levels so that no single task receives a sketch from every input split.
    """

    def find_frequent_values(column: str) -> DataFrame:
        num_counters = 24 * inverse_support
        sketch = expr(f"approx_top_k_accumulate({column}, {num_counters}) AS sketch")
        combine_sql = f"approx_top_k_combine(sketch, {num_counters})"
        non_null_df = raw_df.filter(isnotnull(column))
        aggs = (sketch, count("*").alias("rows"))
        bucketed_df = non_null_df.withColumn(
            "merger", spark_partition_id() % _FIRST_LEVEL_MERGE_GROUPS
        )
        # Add an empty sketch so the second-level merge has input even when there are no rows.
        sketches_df = union_by_name(
            bucketed_df.groupBy("merger").agg(*aggs), non_null_df.limit(0).agg(*aggs)
        )
        top_k = expr(
            f"approx_top_k_estimate({combine_sql}, {2 * inverse_support}) AS top"
        )
        summary_df = sketches_df.agg(top_k, F.sum("rows").alias("total"))
        estimates_df = summary_df.select(inline("top"), "total").toDF(
            "id", "events", "total_events"
        )
        return estimates_df.filter(
            col("events") > 0.75 * col("total_events") / inverse_support
        )

    return union_with_labels(
        "kind",
        {"user": find_frequent_values("uid"), "track": find_frequent_values("item_id")},
    )
