"""Helpers for tables with one row per day, whose size depends on date range, not log volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lag, lit, sequence, when

from tunemart.functions.general import named


def fill_missing_days(
    daily_df: DataFrame, count_columns: Sequence[str], first: int | None = None
) -> DataFrame:
    """Fill gaps in ``time_period`` with rows whose ``count_columns`` are zero.

    The series starts at ``first`` (by default, the earliest period present) and ends at the
    latest period present.
    """
    day = col("time_period")
    day_after_previous = lag(day).over(Window.orderBy(day)) + 1
    range_start = coalesce(day_after_previous, lit(first), day)
    exploded_days = explode(sequence("_start", day))
    filled_df = daily_df.withColumn("_start", range_start).withColumn(
        "_day", exploded_days
    )
    count_exprs = {
        name: when(col("_day") == day, col(name)).otherwise(0) for name in count_columns
    }
    return filled_df.select(col("_day").alias("time_period"), *named(count_exprs))
