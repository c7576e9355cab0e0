"""Exact ranks and quantiles that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tunemart.frames import null_safe_semi_join
from tunemart.sources.scratch import checkpoint


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort the rows and add a one-based ``rank`` and the total row count, ``ranked_rows``.

    Rows are numbered within each partition of a distributed sort. The partition sizes, one row
    per task, are then collected to compute partition offsets. ``order_by`` must produce no ties.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_part": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_part").agg(count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (1 + max((row["_part"] for row in partition_stats), default=0))
    total = 0
    for partition_id, row_count, min_row_id in sorted(partition_stats):
        offsets[partition_id] = total + 1 - min_row_id
        total += row_count
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_part]"
    ranked_df = sorted_df.selectExpr(
        "*", f"_serial + {offset_sql} AS rank", f"{total}L AS ranked_rows"
    )
    return ranked_df.drop("_part", "_serial")


def top_per_group(
    df: DataFrame,
    group_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based ``rank``.

    Spark also applies the limit before the shuffle, so a hot group shuffles ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def filter_top_k_groups(
    df: DataFrame, key: Sequence[str], score: Column, k: int
) -> DataFrame:
    """Keep all rows of the top ``k`` groups by aggregate ``score``, breaking ties by lowest key.

    This lets a top-k report compute expensive metrics, such as distinct counts, on only ``k`` groups.
    """
    top_df = (
        df.groupBy(*key)
        .agg(score.alias("_score"))
        .orderBy(desc("_score"), *key)
        .limit(k)
    )
    return null_safe_semi_join(df, broadcast(top_df.select(*key)))


def with_cumulative_counts(
    histogram_df: DataFrame,
    value_col: str,
    group_by: Sequence[str] = (),
    block: Column | None = None,
) -> DataFrame:
    """Add cumulative and total counts to a frequency table.

    ``histogram_df`` has one row per ``group_by`` group and value, with its ``count``. Adds
    ``rows_before``, the total count of all smaller values in the group, and ``rows_total``.

    Unless the cardinality is known to be low, pass ``block``: a non-decreasing function of the
    value. Running totals are then computed within each block and across the block totals.
    """
    if block is None:
        window = Window.partitionBy(*group_by)
        running_total = F.sum("count").over(window.orderBy(value_col))
        return histogram_df.withColumns(
            {
                "rows_before": running_total - col("count"),
                "rows_total": F.sum("count").over(window),
            }
        )
    key = [*group_by, "_block"]
    # A non-nullable join key adds no null filter to either side, so both sides share one scan.
    bucketed_df = histogram_df.withColumn("_block", coalesce(block, lit(0)))
    totals_df = with_cumulative_counts(
        bucketed_df.groupBy(*key).agg(F.sum("count").alias("count")), "_block", group_by
    )
    offset_in_block = F.sum("count").over(
        Window.partitionBy(*key).orderBy(value_col)
    ) - col("count")
    return (
        bucketed_df.withColumn("_inside", offset_in_block)
        .join(totals_df.drop("count"), key)
        .withColumn("rows_before", col("rows_before") + col("_inside"))
        .drop("_block", "_inside")
    )


def nearest_position(quantile: float) -> Column:
    """Return the zero-based sorted position nearest to a quantile, rounding half up."""
    return floor((col("rows_total") - 1) * quantile + 0.5)


def nearest_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate ``with_cumulative_counts`` output to the value nearest to a quantile."""
    return _value_at_position(value_col, nearest_position(quantile))


def linear_quantile(value_col: str, quantile: float) -> Column:
    """Aggregate ``with_cumulative_counts`` output to a linearly interpolated quantile."""
    position = (col("rows_total") - 1) * quantile
    lower = _value_at_position(value_col, floor(position))
    upper = _value_at_position(value_col, ceil(position))
    return lower + (upper.cast("double") - lower) * F.max(position - floor(position))


def _value_at_position(value_col: str, position: Column) -> Column:
    return F.max(when(col("rows_before") <= position, col(value_col)))
