"""Configurable thresholds for cleaning, user segments and content tiers."""

from dataclasses import dataclass

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
DAYS_PER_WEEK = 7
SECONDS_PER_WEEK = DAYS_PER_WEEK * SECONDS_PER_DAY


@dataclass(frozen=True)
class Rules:
    """Business thresholds. Operators accept an instance and default to ``DEFAULT_RULES``.

    Attributes:
        period_seconds: Length of a ``time_period``.
        tick_seconds: Timestamps are expected to be multiples of this value.
        max_track_seconds: Maximum track length for a valid listen.
        sync_threshold: Event count above which a bin (one user, one timestamp) is an offline sync.
        bot_threshold: Event count above which a bin is treated as a bot burst and removed.
        short_pct: Played percentage below which a listen counts as short (skipped).
        completed_pct: Minimum played percentage for a listen to count as completed.
        long_track_quantile: Track length quantile above which a listen counts as long content.
        burst_quantile: Bin size quantile reported in the burst profile.
        min_likes: Users with fewer likes are assigned to the Cold segment.
        dominance: Share of a user's likes that one source must exceed for Explorer or Passive.
        head_share: Share of tracks, ranked by likes descending, in the Head tier.
        torso_share: Cumulative share of tracks in the Head and Torso tiers.
        session_gap_seconds: Maximum gap between consecutive listens in the same session.
        hot_group_rows: Row count above which a user-day is treated as a hot key, so that its
            deduplication and bot filtering are distributed across tasks. A single task sorts the
            remaining rows, at most ``bot_threshold`` per timestamp. This only tunes execution and
            never affects results.
    """

    period_seconds: int = SECONDS_PER_DAY
    tick_seconds: int = 5
    max_track_seconds: int = 14_400
    sync_threshold: int = 20
    bot_threshold: int = 100
    short_pct: int = 10
    completed_pct: int = 90
    long_track_quantile: float = 0.99
    burst_quantile: float = 0.999
    min_likes: int = 5
    dominance: float = 0.7
    head_share: float = 0.01
    torso_share: float = 0.20
    session_gap_seconds: int = 1_800
    hot_group_rows: int = 50_000

    def __post_init__(self) -> None:
        if min(self.period_seconds, self.tick_seconds, self.hot_group_rows) < 1:
            raise ValueError(
                "period_seconds, tick_seconds and hot_group_rows must be positive"
            )
        if not 0 < self.max_track_seconds < 2**28:
            raise ValueError("max_track_seconds must be positive and below 2^28")
        if self.sync_threshold > self.bot_threshold:
            raise ValueError("sync_threshold must not exceed bot_threshold")
        if not 0 < self.head_share <= self.torso_share <= 1:
            raise ValueError(
                "tier shares must satisfy 0 < head_share <= torso_share <= 1"
            )
        if not 0 <= 2 * self.session_gap_seconds <= SECONDS_PER_DAY:
            raise ValueError("session_gap_seconds must lie between 0 and half a day")


DEFAULT_RULES = Rules()
