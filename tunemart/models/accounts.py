"""Anomaly scoring for automated or shared accounts that stay below the fixed burst thresholds.

Each account is described by a few signals that are high only for abnormal behaviour. Each signal's
baseline is estimated from quantiles over all accounts, which makes it robust to outliers. An
account's score measures how far its signals exceed those baselines.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from tunemart.functions import events as ev
from tunemart.functions.general import named, sum_or_zero, sum_columns
from tunemart.functions.measures import build_measures
from tunemart.rules import DEFAULT_RULES, SECONDS_PER_HOUR, Rules
from tunemart.sources.scratch import materialize

AUTOMATION_SIGNALS = (
    "metronome_rate",
    "same_cutoff_rate",
    "loop_rate",
    "crowded_rate",
    "action_rate",
    "upload_rate",
)
SHARING_SIGNALS = ("overlap_rate", "day_coverage", "playback_load")
SIGNALS = (*AUTOMATION_SIGNALS, *SHARING_SIGNALS)

# Smoothing priors added to the denominators, so a brief anomaly does not flag an account.
_PRIOR_EVENTS = 30
_PRIOR_DAYS = 3
# Occasional offline syncs are normal, so this many are excluded from the upload rate.
_UPLOAD_ALLOWANCE = 2
# A human rarely generates this many events in one 5-second bin.
_CROWDED_BIN_THRESHOLD = 5
# A listen counts as overlapping if the previous one had more than this much playback remaining.
_OVERLAP_TOLERANCE_SECONDS = 30
# Lower bound on the spread, for signals that are almost always zero.
_MIN_SPREAD = 0.02
# Z-score of the 95th percentile of a normal distribution.
_P95_Z_SCORE = 1.645


class SignalBaseline(NamedTuple):
    """A signal's median and a robust estimate of its standard deviation."""

    centre: float
    spread: float


def compute_account_signals(
    clean_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute activity counts and signals per account. Event rates are shares of all its events.

    * ``metronome_rate``: listens that repeat the previous interval between listens exactly.
    * ``same_cutoff_rate``: partial listens that stop at the same percentage as the previous one.
    * ``loop_rate``: consecutive listens of the same track.
    * ``overlap_rate``: listens that start while the previous one is still playing.
    * ``crowded_rate``: events in high-volume bins that are below the offline-sync threshold.
    * ``action_rate``: non-listen events, which like farms generate without listening.
    * ``upload_rate``: offline-sync bins per active day, a way to stay just under the bot threshold.
    * ``day_coverage``: the share of clock hours with a listen, on active days.
    * ``playback_load``: played time as a share of the active days; below 1 for a single listener.
    """
    flags = {
        **_build_listen_flags(rules),
        "crowded_rate": (col("events_in_5s") >= _CROWDED_BIN_THRESHOLD)
        & ~col("is_offline_sync"),
        "action_rate": ~ev.is_listen(),
    }
    is_ordered_listen = ev.is_listen() & ~col("is_offline_sync")
    hour_of_day = (ev.period_index(SECONDS_PER_HOUR) % 24).cast("int")
    hour_bit = when(is_ordered_listen, call_function("shiftleft", lit(1), hour_of_day))
    daily_df = (
        clean_df.withColumns(
            {"day": ev.day_index(), "is_ordered_listen": is_ordered_listen}
        )
        .withColumns(flags)
        .groupBy("uid", "day")
        .agg(
            *build_measures(rules, "events", "played_hours"),
            *(count_if(name).alias(name) for name in flags),
            bit_count(bit_or(hour_bit)).alias("hours"),
            expr("sum(if(is_offline_sync, 1 / events_in_5s, 0)) AS uploads"),
        )
    )
    events = F.sum("events")
    active_days = count("*")
    excess_uploads = greatest(F.round(F.sum("uploads")) - _UPLOAD_ALLOWANCE, lit(0))
    return daily_df.groupBy("uid").agg(
        events.alias("events"),
        active_days.alias("active_days"),
        *((F.sum(name) / (events + _PRIOR_EVENTS)).alias(name) for name in flags),
        (excess_uploads / (active_days + _PRIOR_DAYS)).alias("upload_rate"),
        (sum_or_zero("hours") / 24 / (active_days + _PRIOR_DAYS)).alias("day_coverage"),
        (F.sum("played_hours") / 24 / (active_days + _PRIOR_DAYS)).alias(
            "playback_load"
        ),
    )


def fit_baselines(signals_df: DataFrame) -> dict[str, SignalBaseline]:
    """Estimate each signal's baseline from its median and 95th percentile over all accounts."""
    quantile_exprs = {name: percentile_approx(name, [0.5, 0.95]) for name in SIGNALS}
    quantiles = signals_df.agg(*named(quantile_exprs)).first()
    baselines = {}
    for name in SIGNALS:
        median, p95 = quantiles[name] or (0.0, 0.0)
        baselines[name] = SignalBaseline(
            median, max((p95 - median) / _P95_Z_SCORE, _MIN_SPREAD)
        )
    return baselines


def score_accounts(
    signals_df: DataFrame,
    baselines: dict[str, SignalBaseline],
    score_threshold: float = 6.0,
) -> DataFrame:
    """Add anomaly scores (L2 norms of positive z-scores), the top signal and a suspicious flag."""
    z_scores = {
        name: greatest((col(name) - baseline.centre) / baseline.spread, lit(0.0))
        for name, baseline in baselines.items()
    }

    def l2_norm(names: tuple[str, ...]) -> Column:
        return sqrt(sum_columns(z_scores[name] ** 2 for name in names))

    labelled_scores = (
        struct(z_score.alias("by"), lit(name).alias("name"))
        for name, z_score in z_scores.items()
    )
    top_signal = greatest(*labelled_scores)
    return signals_df.withColumns(
        {
            "automation_score": l2_norm(AUTOMATION_SIGNALS),
            "sharing_score": l2_norm(SHARING_SIGNALS),
            "anomaly_score": l2_norm(SIGNALS),
            "main_signal": when(top_signal["by"] > 0, top_signal["name"]),
            "is_suspicious": l2_norm(SIGNALS) > score_threshold,
        }
    )


def account_anomaly_scores(
    clean_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Fit signal baselines on all accounts and score each account against them."""
    signals_df = materialize(compute_account_signals(clean_df, rules))
    return score_accounts(signals_df, fit_baselines(signals_df))


def _build_listen_flags(rules: Rules) -> dict[str, Column]:
    """Build flags comparing each reliably ordered listen with the user's previous ones that day."""
    user_day_window = Window.partitionBy("uid", "day", "is_ordered_listen").orderBy(
        "timestamp", "item_id", "played_ratio_pct", "track_length_seconds"
    )

    def lag(column: Column, offset: int = 1) -> Column:
        return F.lag(column, offset).over(user_day_window)

    timestamp = col("timestamp")
    ratio = col("played_ratio_pct")
    track = col("item_id")
    interval = timestamp - lag(timestamp)
    is_partial = ~ev.is_short(rules) & ~ev.is_completed(rules)
    flags = {
        "metronome_rate": (interval > 0)
        & (interval == lag(timestamp) - lag(timestamp, 2)),
        "same_cutoff_rate": is_partial & (ratio == lag(ratio)),
        "loop_rate": track == lag(track),
        "overlap_rate": lag(ev.played_seconds()) - interval
        > _OVERLAP_TOLERANCE_SECONDS,
    }
    return {name: col("is_ordered_listen") & flag for name, flag in flags.items()}
