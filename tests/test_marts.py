from collections import Counter

import pytest

from tests.compare import rows
from tests.samples import make_action, listen
from tunemart.operators import dashboard, marts, popularity


def test_segment_boundaries(frame):
    expected = {
        (0, 0): "Cold",
        (4, 4): "Cold",
        (5, 5): "Explorer",
        (10, 7): "Mixed",
        (10, 3): "Mixed",
        (10, 2): "Passive",
        (10**12, 7 * 10**11 + 1): "Explorer",
    }
    users_df = marts.assign_segment(
        frame(expected, "total_likes long, organic_likes long")
    )
    assert {row[:2]: row[2] for row in rows(users_df)} == expected


@pytest.mark.parametrize(
    ("tracks", "head", "torso"),
    [(1, 1, 0), (5, 1, 0), (6, 1, 1), (101, 2, 19), (700, 7, 133)],
)
def test_tiers_round_up_and_break_ties_by_id(frame, tracks, head, torso):
    tied_df = frame(
        [(n, 3) for n in reversed(range(tracks))], "item_id long, total_likes long"
    )
    tiers = [
        tier
        for _, tier in rows(
            marts.assign_content_tier(tied_df), "item_id", "content_tier"
        )
    ]
    assert tiers == list(
        Counter(Head=head, Torso=torso, Tail=tracks - head - torso).elements()
    )


def test_track_without_listens_has_zero_hours_and_null_rates(frame):
    [track] = marts.mart_content_health(
        marts.mart_source(frame([make_action("like")]))
    ).collect()
    assert (track["listeners"], track["played_hours"], track["content_tier"]) == (
        0,
        0.0,
        "Head",
    )
    assert list(track).count(None) == 5


def test_narrow_marts_from_full_log_count_only_likes_per_user(frame):
    events_df = frame(
        [make_action("like"), make_action("unlike"), listen(), listen(uid=2, organic=0)]
    )
    assert rows(marts.mart_user_segments_v1(events_df)) == [(1, 1, 1, 0, "Cold")]
    assert rows(marts.mart_daily_metrics_v1(events_df)) == [(0, 2, 4, 0.75)]


def test_weekly_baseline_weights_weeks_equally(frame):
    daily_rows = [(day, 10 if day < 7 else 30, 0.0, None) for day in range(8)]
    schema = (
        "time_period long, dau long, played_hours double, organic_listen_ratio double"
    )
    trend_df = dashboard.weekly_trend(frame(daily_rows, schema))
    assert rows(trend_df, "week", "dau", "dau_baseline") == [
        (0, 10.0, 20.0),
        (1, 30.0, 20.0),
    ]


def test_box_plot_statistics(frame):
    users = [("Cold", rate) for rate in (0.1, 0.2, 0.3, 0.4, 1.0, None)]
    mart_df = frame(users, "segment string, completion_rate double")
    box_stats = rows(dashboard.segment_completion_box(mart_df))
    assert box_stats[0] == ("Cold", 5, 0.2, 0.3, 0.4, 0.1, 0.4, 1)
    assert box_stats[1] == ("Explorer", 0, None, None, None, None, None, 0)


def test_skip_rate_is_weighted_by_listens(frame):
    schema = "content_tier string, listens long, short_listens long"
    tracks_df = frame([("Tail", 1, 1), ("Tail", 99, 9)], schema)
    assert rows(dashboard.tier_stats(tracks_df), "skip_rate") == [(0.1,)]


def test_uniform_popularity_has_zero_concentration(frame):
    concentration_df = popularity.popularity_concentration(
        frame([listen(item=n) for n in range(10)])
    )
    assert rows(concentration_df) == [("listen", 1, 10, 10, 0.0, 0.1, 0.2, 5)]
