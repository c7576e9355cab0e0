"""Playback time metrics and exact distributions of played ratio and track length.

The profiles are computed on raw listens, including duplicates and invalid rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from tunemart.frames import union_by_name
from tunemart.functions import events as ev
from tunemart.functions.general import named, explode_rows, sum_if
from tunemart.functions.measures import measure, build_measures
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.scaling.ranking import (
    linear_quantile,
    nearest_position,
    nearest_quantile,
    with_cumulative_counts,
)

RATIO_COLUMN = "played_ratio_pct"
LENGTH_COLUMN = "track_length_seconds"
# Sentinel week index for events with a null timestamp.
UNKNOWN_WEEK = -1

# Maps each completion band to its inclusive upper bound on the played percentage. The last band
# is the catch-all and includes listens with a null percentage.
COMPLETION_BANDS = {
    "0-9%": 9,
    "10-49%": 49,
    "50-89%": 89,
    "90-100%": 100,
    ">100%": None,
}

_VALUE_BLOCK_BITS = 16


def with_playback(events_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the period, a listen flag and played seconds, both raw and capped at the track length."""
    return events_df.withColumns(
        {
            "time_period": ev.period_index(rules.period_seconds),
            "is_listen": ev.is_listen(),
            "played_seconds_raw": ev.played_seconds(capped=False),
            "played_seconds_capped": ev.played_seconds(),
        }
    )


def listen_kpis(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row with short, completed and replayed listen counts and raw and capped hours."""
    return raw_df.filter(ev.is_listen()).agg(
        count("*").alias("listens"),
        measure(rules, "short_listens").alias("short_listens_lt_10pct"),
        measure(rules, "completed_listens").alias("completed_listens_ge_90pct"),
        count_if(ev.is_replayed()).alias("ratio_over_100pct"),
        *build_measures(rules, "raw_played_hours"),
        measure(rules, "played_hours").alias("capped_played_hours"),
    )


def completion_bands(raw_df: DataFrame) -> DataFrame:
    """Count listens per completion band, including empty bands."""
    upper_bounds = [bound for bound in COMPLETION_BANDS.values() if bound is not None]
    band_cases = (
        when(col(RATIO_COLUMN) <= bound, index)
        for index, bound in enumerate(upper_bounds)
    )
    band_index = coalesce(*band_cases, lit(len(upper_bounds)))
    banded_df = raw_df.filter(ev.is_listen()).select(band_index.alias("band"))
    band_counts = array(
        *(count_if(col("band") == index) for index in range(len(COMPLETION_BANDS)))
    )
    return banded_df.agg(band_counts.alias("counts")).select(
        explode_rows(
            {"band": band, "band_order": index + 1, "events": col("counts")[index]}
            for index, band in enumerate(COMPLETION_BANDS)
        )
    )


def playback_distributions(
    raw_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
    columns: Sequence[str] = (RATIO_COLUMN, LENGTH_COLUMN),
) -> DataFrame:
    """Count listens per ``measure`` and ``value``, flagging values within the measure's p99."""
    counts_df = _value_counts(raw_df, columns)
    flagged_df = _with_cumulative_counts(counts_df).select(
        *counts_df.columns, _within_p99(rules).alias("within_p99")
    )
    null_values_df = counts_df.filter(isnull("value"))
    return union_by_name(flagged_df, null_values_df).withColumnRenamed(
        "count", "events"
    )


def ratio_distribution(raw_df: DataFrame) -> DataFrame:
    """Count listens per played percentage, ordered by percentage."""
    return _frequency_table(raw_df, RATIO_COLUMN)


def length_distribution(
    raw_df: DataFrame, rules: Rules = DEFAULT_RULES, up_to_p99: bool = False
) -> DataFrame:
    """Count listens per track length, ordered by length and optionally truncated at the p99."""
    if up_to_p99:
        raw_df = raw_df.filter(col(LENGTH_COLUMN) <= lit(length_p99(raw_df, rules)))
    return _frequency_table(raw_df, LENGTH_COLUMN)


def listen_profile(raw_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one row with the min, median, mean, p99 and max of played ratio and track length.

    The row also includes the number of listens above the p99 track length.
    """
    stat_aggs = {
        "min": F.min("value"),
        "median": linear_quantile("value", 0.5),
        "mean": F.sum(col("value").cast("double") * col("count")) / F.sum("count"),
        "p99": nearest_quantile("value", rules.long_track_quantile),
        "max": F.max("value"),
    }
    stats_df = (
        _with_cumulative_counts(_value_counts(raw_df, (RATIO_COLUMN, LENGTH_COLUMN)))
        .groupBy("measure")
        .agg(*named(stat_aggs), sum_if(~_within_p99(rules), "count").alias("above_p99"))
    )
    pivot_aggs = {
        f"{prefix}_{name}": F.max(when(col("measure") == column, col(name)))
        for prefix, column in (("ratio", RATIO_COLUMN), ("length", LENGTH_COLUMN))
        for name in stat_aggs
    }
    for name in ("ratio_min", "ratio_p99", "ratio_max"):
        pivot_aggs[name] = pivot_aggs[name].cast("int")
    long_listen_count = sum_if(col("measure") == LENGTH_COLUMN, "above_p99")
    return stats_df.agg(*named(pivot_aggs), long_listen_count.alias("long_listens"))


def long_listens(
    raw_df: DataFrame, rules: Rules = DEFAULT_RULES, copies: Column | int = 1
) -> DataFrame:
    """Return one row with the long-content threshold ``length_p99`` and the listen count above it.

    Each input row is weighted by ``copies``.
    """
    listens_df = raw_df.filter(ev.is_listen() & isnotnull(LENGTH_COLUMN))
    return count_long_listens(
        listens_df.select(LENGTH_COLUMN, lit(copies).alias("count")), rules
    )


def count_long_listens(counts_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute ``long_listens`` from listen counts by length. Null lengths need a zero ``count``."""
    grouped = counts_df.groupBy(
        lit(LENGTH_COLUMN).alias("measure"), col(LENGTH_COLUMN).alias("value")
    )
    return _with_cumulative_counts(
        grouped.agg(F.sum("count").alias("count")), "count > 0"
    ).agg(
        nearest_quantile("value", rules.long_track_quantile).alias("length_p99"),
        sum_if(~_within_p99(rules), "count").alias("long_listens"),
    )


def length_p99(
    raw_df: DataFrame, rules: Rules = DEFAULT_RULES, copies: Column | int = 1
) -> int | None:
    """Return the track length threshold for long content, or ``None`` if no listen has a length."""
    return long_listens(raw_df, rules, copies).first()["length_p99"]


def count_listens_by_length(raw_df: DataFrame) -> DataFrame:
    """Count listens per ``week`` and track length, for updating the long-content threshold."""
    listens_df = raw_df.filter(ev.is_listen() & isnotnull(LENGTH_COLUMN))
    return listens_df.groupBy(
        coalesce(ev.week_index(), lit(UNKNOWN_WEEK)).alias("week"), LENGTH_COLUMN
    ).count()


def long_limit(counts_df: DataFrame, rules: Rules = DEFAULT_RULES) -> int | None:
    """Compute ``length_p99`` from the output of ``count_listens_by_length``."""
    return count_long_listens(counts_df, rules).first()["length_p99"]


def _frequency_table(raw_df: DataFrame, column: str) -> DataFrame:
    listens_df = raw_df.filter(ev.is_listen())
    return listens_df.groupBy(column).agg(count("*").alias("events")).orderBy(column)


def _value_counts(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = raw_df.filter(ev.is_listen()).unpivot(
        [], list(columns), "measure", "value"
    )
    return unpivoted_df.groupBy("measure", "value").count()


def _with_cumulative_counts(
    counts_df: DataFrame, condition: str = "value IS NOT NULL"
) -> DataFrame:
    block_id = shiftright("value", _VALUE_BLOCK_BITS)
    return with_cumulative_counts(
        counts_df.filter(condition), "value", ["measure"], block_id
    )


def _within_p99(rules: Rules) -> Column:
    return col("rows_before") <= nearest_position(rules.long_track_quantile)
