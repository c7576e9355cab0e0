"""Audience metrics: active users, cohort retention and segment migration.

Each operator first aggregates to one row per user per day or week. The per-user window partitions
are therefore bounded by the date range, regardless of how active a user is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, lead, least, lit, sequence

from tunemart.functions import events as ev
from tunemart.functions.general import named, safe_divide, sum_if
from tunemart.functions.labels import segment_of
from tunemart.functions.measures import build_measures
from tunemart.rules import DEFAULT_RULES, Rules
from tunemart.scaling.days import fill_missing_days

# Lookback window, in days, for each active-user metric.
ACTIVITY_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(clean_df: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU and MAU for every day, along with new users and stickiness.

    On any day, a user is counted once, via their most recent active day. Each active day is
    carried forward until the next, so plain sums replace thirty overlapping distinct counts.
    """
    day = col("day")
    user_window = Window.partitionBy("uid").orderBy(day)
    carry_forward_days = least(
        lead(day).over(user_window) - day, lit(max(ACTIVITY_WINDOW_DAYS.values()))
    )
    visit_counts_df = (
        clean_df.select("uid", ev.day_index().alias("day"))
        .distinct()
        .select(
            day,
            carry_forward_days.alias("days"),
            lag(day).over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "days", "is_first")
        .count()
    )
    age = col("age")
    metrics = {
        name: sum_if(age < window_days, "count")
        for name, window_days in ACTIVITY_WINDOW_DAYS.items()
    }
    metrics["new_users"] = sum_if((age == 0) & col("is_first"), "count")
    daily_df = (
        visit_counts_df.withColumn("last_day", F.max(day).over(Window.partitionBy()))
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
        .filter(day + age <= col("last_day"))
        .groupBy((day + age).alias("time_period"))
        .agg(*named(metrics))
    )
    return fill_missing_days(daily_df, list(metrics)).withColumn(
        "stickiness", safe_divide("dau", "mau")
    )


def retention_cohorts(clean_df: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    cohort_activity_df = (
        clean_df.select("uid", ev.week_index().alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("uid")))
        .groupBy("cohort_week", (col("week") - col("cohort_week")).alias("weeks_since"))
        .agg(count("*").alias("active_users"))
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohort_activity_df.select(
        "cohort_week", "weeks_since", cohort_users.alias("cohort_users"), "active_users"
    ).withColumn("retention", safe_divide("active_users", "cohort_users"))


def segment_migration(clean_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count weekly segment transitions of active users. First-time users come from ``New``."""
    cumulative_window = Window.partitionBy("uid").orderBy("week")
    like_cols = ("total_likes", "organic_likes")
    return (
        clean_df.groupBy("uid", ev.week_index().alias("week"))
        .agg(*build_measures(rules, *like_cols))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in like_cols})
        .withColumn(
            "to_segment", segment_of(col("total_likes"), col("organic_likes"), rules)
        )
        .withColumn(
            "from_segment", lag("to_segment", default="New").over(cumulative_window)
        )
        .groupBy("week", "from_segment", "to_segment")
        .agg(count("*").alias("users"))
    )
