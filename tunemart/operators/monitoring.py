"""Detect missing days, drops and spikes in the daily mart, which row-level checks cannot catch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from tunemart.scaling.days import fill_missing_days

MONITORED_METRICS = ("dau", "listens", "likes")


def compute_metric_alerts(
    daily_mart_df: DataFrame, history_days: int = 30, mad_threshold: float = 5
) -> DataFrame:
    """Compare each monitored daily metric with a trailing window of ``history_days`` days.

    ``baseline`` is the window's median and ``spread`` its median absolute deviation (MAD), so both
    are robust to earlier incidents. The status is ``low`` or ``high`` if the value deviates from
    the baseline by more than ``mad_threshold`` times the MAD (floored at 1), ``missing`` if the
    day is absent from the mart, and ``unrated`` if the window is incomplete.
    """
    days_df = fill_missing_days(daily_mart_df, MONITORED_METRICS).withColumn(
        "is_gap", col("dau") == 0
    )
    metrics_df = days_df.unpivot(
        ["time_period", "is_gap"], list(MONITORED_METRICS), "metric", "value"
    )
    trailing_window = (
        Window.partitionBy("metric")
        .orderBy("time_period")
        .rowsBetween(-history_days, -1)
    )

    def array_median(values: Column) -> Column:
        sorted_values = sort_array(values)
        middle_sum = get(sorted_values, (history_days - 1) // 2) + get(
            sorted_values, history_days // 2
        )
        return when(size(values) == history_days, middle_sum / 2)

    abs_deviations = transform("history", lambda value: F.abs(value - col("baseline")))
    deviation = col("value") - col("baseline")
    max_deviation = mad_threshold * greatest("spread", lit(1))
    status = (
        when(col("is_gap"), "missing")
        .when(isnull("baseline"), "unrated")
        .when(deviation < -max_deviation, "low")
        .when(deviation > max_deviation, "high")
        .otherwise("normal")
    )
    return (
        metrics_df.withColumn("history", collect_list("value").over(trailing_window))
        .withColumn("baseline", array_median(col("history")))
        .withColumn("spread", array_median(abs_deviations))
        .select(
            "time_period",
            "metric",
            "value",
            "baseline",
            "spread",
            status.alias("status"),
        )
    )
