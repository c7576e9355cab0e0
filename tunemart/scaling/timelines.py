"""Time-ordered operations per key, partitioned by day to spread hot keys across tasks.

Each day of a key is processed independently. Only one or two rows per day are then shuffled to a
single task, to propagate values across day boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    when,
)

from tunemart.frames import union_by_name
from tunemart.functions.events import day_index
from tunemart.functions.general import any_of
from tunemart.scaling.sizing import repartition_by_file_size
from tunemart.scaling.skew import skew_safe_join


def with_adjacent_value(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_col: str,
    output_col: str,
    following: bool = False,
) -> DataFrame:
    """Add ``output_col``: ``value_col`` from the key's previous row, or next row if ``following``.

    Equivalent to ``lag`` or ``lead`` partitioned by the key. Timestamps must be unique within a
    key. Null keys are treated like any other value, and a null timestamp counts as the earliest.
    """
    order_by = desc(time_col) if following else asc(time_col)
    day_window = Window.partitionBy(*key, day_index(time_col)).orderBy(order_by)
    flagged_df = df.withColumns(
        {
            output_col: lag(value_col).over(day_window),
            "_opens_day": lag(lit(False), default=True).over(day_window),
            "_closes_day": lead(lit(False), default=True).over(day_window),
        }
    )
    # The first and last rows of all days share one partition; other rows stay partitioned by day.
    salt = when(col("_opens_day") | col("_closes_day"), None).otherwise(
        day_index(time_col)
    )
    boundary_window = Window.partitionBy(*key, salt).orderBy(order_by)
    adjacent_value = when(
        col("_opens_day"), lag(value_col).over(boundary_window)
    ).otherwise(col(output_col))
    return flagged_df.withColumn(output_col, adjacent_value).drop(
        "_opens_day", "_closes_day"
    )


def as_of_join(
    probes_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Join each probe row to its key's latest non-null ``value_cols`` strictly before its timestamp.

    ``changes_df`` must have the key, time and value columns. Probes are sorted together with the
    changes of the same day, after one row of start-of-day values, and then forward-filled. This
    avoids a cross product of each key's probes and changes.
    """
    changes_df = changes_df.select(
        *key, time_col, *value_cols, day_index(time_col).alias("_day")
    )
    flagged_probes_df = probes_df.withColumns(
        {"_day": day_index(time_col), "_is_probe": lit(True)}
    )
    day_start_df = _get_carried_forward_values(
        flagged_probes_df, changes_df, key, time_col, value_cols
    )
    fill_window = (
        Window.partitionBy(*key, "_day")
        .orderBy(asc_nulls_first(time_col), asc_nulls_last("_is_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        repartition_by_file_size(
            union_by_name(flagged_probes_df, changes_df, day_start_df), *key, "_day"
        )
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(fill_window)
                for name in value_cols
            }
        )
        .filter("_is_probe")
        .select(*probes_df.columns, *value_cols)
    )


def _get_carried_forward_values(
    probes_df: DataFrame,
    changes_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Return the latest values from prior days, if any, for each key and day with a probe or change."""
    changed_keys_df = changes_df.select(*key).distinct()
    probe_days_df = skew_safe_join(
        probes_df.select(*key, "_day"), changed_keys_df, list(key), "left_semi"
    )
    day_end_values = [
        max_by(c, when(isnotnull(c), col(time_col))).alias(c) for c in value_cols
    ]
    prior_days_window = (
        Window.partitionBy(*key)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name(changes_df, probe_days_df)
        .groupBy(*key, "_day")
        .agg(*day_end_values)
        .withColumns(
            {
                name: last(name, ignorenulls=True).over(prior_days_window)
                for name in value_cols
            }
        )
        .filter(any_of(isnotnull(name) for name in value_cols))
    )
