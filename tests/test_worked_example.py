"""Test the queries against hand-computed results for a small synthetic event log."""

from functools import partial

import pytest

from tests.compare import rows
from tests.samples import DAY, WEEK, Logs, make_action, listen, write_data_folder
from tunemart.concurrency import run_concurrently
from tunemart.operators import cleaning, monitoring
from tunemart.queries.catalogue import QUERIES

EVENTS = [
    # User 1 has a duplicate listen, a like and unlike at the same timestamp, and a fifth like in
    # the second week.
    *[listen(1, 0, 10, ratio=90, length=360)] * 2,
    listen(1, 5, 20, ratio=9, length=400, organic=0),
    make_action("like", 1, 10, 10),
    make_action("like", 1, 15, 10),
    make_action("like", 1, DAY, 20),
    make_action("unlike", 1, DAY, 20),
    make_action("like", 1, WEEK, 10),
    make_action("like", 1, WEEK + 5, 20),
    make_action("unlike", 1, 8 * DAY, 10),
    # User 2 rewinds just before midnight and has an undislike with no preceding dislike.
    listen(2, DAY - 5, 10, ratio=150, length=720, organic=0),
    make_action("undislike", 2, DAY, 20),
    # User 3 exceeds the bot threshold by one event.
    *(listen(3, 2 * DAY, 30, ratio=ratio, length=36) for ratio in range(101)),
    # Two invalid rows.
    listen(None, None, 10, ratio=-5, length=None),
    make_action("Like", 4, 7, None, organic=2),
]
LIKES = [(1, 10, 10, 1), (1, 10, 10, 1), (9, 10, None, 1)]

TRACKS = [
    (None, 1, 1, 0, 0, 0, None, None),
    (10, 8, 3, 4, 3, 0, 81.25, 720),
    (20, 5, 2, 1, 2, 0, 9.0, 400),
    (30, 101, 1, 101, 0, 0, 50.0, 36),
]
RATIO = "played_ratio_pct"
LENGTH = "track_length_seconds"

EXPECTED = {
    "event_log_intake": [
        (
            "event_deliveries",
            0,
            0,
            0,
            None,
            None,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            0,
            None,
            True,
        ),
        ("multi_event", 115, 5, 4, 0, 8 * DAY, 5, 1, 1, 1, 0, 9, 10, 0, 1, 8, False),
    ],
    "event_summary": [
        ("Like", 1, 1, 1, 2.0, None),
        ("like", 5, 1, 2, 1.0, None),
        ("listen", 106, 4, 3, 104 / 106, 5_384 / 106),
        ("undislike", 1, 1, 1, 1.0, None),
        ("unlike", 2, 1, 2, 1.0, None),
    ],
    "listen_kpis": [(106, 12, 14, 1, 3_582 / 3_600, 3_222 / 3_600)],
    "item_activity": TRACKS,
    "top_items": TRACKS,
    "top_bursts": [
        (None, None, 1, 1, 1),
        (1, 0, 2, 1, 1),
        *((1, ts, 1, 1, 1) for ts in (5, 10, 15)),
        (1, DAY, 2, 1, 2),
        *((1, ts, 1, 1, 1) for ts in (WEEK, WEEK + 5, 8 * DAY)),
        (3, 2 * DAY, 101, 1, 1),
    ],
    "burst_profile": [(13, 101, 101, 1, 1)],
    "playback_distributions": [
        (RATIO, -5, 1, True),
        *((RATIO, ratio, {9: 2, 90: 3}.get(ratio, 1), True) for ratio in range(101)),
        (RATIO, 150, 1, False),
        (LENGTH, None, 1, None),
        (LENGTH, 36, 101, True),
        (LENGTH, 360, 2, True),
        (LENGTH, 400, 1, True),
        (LENGTH, 720, 1, False),
    ],
    "quality_profile": [(115, 2, 1, 1, 1, 1, 0, 1, 0, 0, 1, 114, 1)],
    "anomaly_summary": [
        ("contradictory_state_bin", 1),
        ("exact_duplicate_rows", 1),
        ("first_event_is_undislike", 1),
        ("inconsistent_item_length", 1),
        ("invalid_event_type", 1),
        ("invalid_is_organic", 1),
        ("missing_core_fields", 2),
        ("negative_played_ratio", 1),
        ("played_ratio_over_100", 1),
        ("played_seconds_over_track_length", 1),
        ("repeated_like_state", 2),
        ("structural_playback_mismatch", 1),
        ("track_length_over_p99", 1),
        ("user_bin_over_100", 1),
        ("user_bin_over_p999", 1),
    ],
    "inconsistent_item_lengths": [(10, 3)],
    "contradictory_bins": [(1, 20, DAY, True, True, False, False)],
    "state_family_profile": [("dislike/undislike", 1, 0), ("like/unlike", 0, 2)],
    "cleaning_summary": [
        ("bot_bins_excluded", 1),
        ("clean_rows", 11),
        ("exact_duplicates_removed", 1),
        ("invalid_rows_removed", 6),
        ("max_events_in_clean_5s_bin", 2),
        ("raw_rows", 115),
    ],
    "velocity_threshold_sweep": [
        (
            sync_limit,
            bot_limit,
            *((0, 0, 0, 1, 101, 112) if bot_limit == 200 else (1, 101, 1, 0, 0, 11)),
        )
        for sync_limit in (10, 20, 40)
        for bot_limit in (50, 100, 200)
    ],
    "layer_profiles": [(114, 1, 1, 1, 0, 11, 0, 0, 1, 1, 5, 1, 0, 5, 3)],
    "suspected_bot_users": [(3, 1, 101, 101, 2 * DAY, 2 * DAY, 0, 1.0, 30)],
    "like_log_reconcile": [
        (None, 0, 1, 0, 0, 1),
        (0, 2, 2, 1, 1, 1),
        (1, 1, 0, 0, 1, 0),
        (7, 2, 0, 0, 2, 0),
    ],
    "daily_state_stock": [
        ("dislike", -1, 1, 0, 1),
        ("dislike", 0, 0, 0, 1),
        ("dislike", 1, 0, 1, 0),
        *(("dislike", day, 0, 0, 0) for day in range(2, 9)),
        ("like", -1, 0, 0, 0),
        ("like", 0, 1, 0, 1),
        *(("like", day, 0, 0, 1) for day in range(1, 7)),
        ("like", 7, 1, 0, 2),
        ("like", 8, 0, 1, 1),
    ],
    "mart_event_daily": [
        (0, "like", 1, 2, 1, 1),
        (0, "listen", 0, 2, 2, 2),
        (0, "listen", 1, 1, 1, 1),
        *(
            (1, event_type, 1, 1, 1, 1)
            for event_type in ("like", "undislike", "unlike")
        ),
        (7, "like", 1, 2, 1, 2),
        (8, "unlike", 1, 1, 1, 1),
    ],
    "segment_shares": [
        ("Cold", 1, 1, 0.5),
        ("Explorer", 2, 1, 0.5),
        ("Mixed", 3, 0, None),
        ("Passive", 4, 0, None),
    ],
    "dashboard_refresh": [
        ("segment", "Cold", "median_completion_rate", 1.0),
        ("segment", "Cold", "share", 0.5),
        ("segment", "Explorer", "median_completion_rate", 0.5),
        ("segment", "Explorer", "share", 0.5),
        ("tier", "Head", "listen_share", 2 / 3),
        ("tier", "Head", "skip_rate", 0.0),
        ("tier", "Tail", "listen_share", 1 / 3),
        ("tier", "Tail", "skip_rate", 1.0),
        ("week", "0", "dau", 2.0),
        ("week", "0", "organic_listen_ratio", 1 / 3),
        ("week", "0", "played_hours", 0.15),
        ("week", "1", "dau", 1.0),
        ("week", "1", "organic_listen_ratio", None),
        ("week", "1", "played_hours", 0.0),
    ],
    "dashboard_filter_totals": [
        (None, None, None, 11, 2, 2),
        (None, None, 0, 2, 2, 2),
        (None, None, 1, 9, 2, 2),
        *((None, "like", source, 5, 1, 2) for source in (None, 1)),
        (None, "listen", None, 3, 2, 2),
        (None, "listen", 0, 2, 2, 2),
        (None, "listen", 1, 1, 1, 1),
        *((None, "undislike", source, 1, 1, 1) for source in (None, 1)),
        *((None, "unlike", source, 2, 1, 2) for source in (None, 1)),
        *((1, None, source, 3, 1, 2) for source in (None, 1)),
        *((1, "like", source, 2, 1, 2) for source in (None, 1)),
        *((1, "unlike", source, 1, 1, 1) for source in (None, 1)),
    ],
    "rolling_active_users": [
        (0, 2, 2, 2, 2, 1.0),
        (1, 2, 2, 2, 0, 1.0),
        *((day, 0, 2, 2, 0, 0.0) for day in range(2, 7)),
        (7, 1, 2, 2, 0, 0.5),
        (8, 1, 1, 2, 0, 0.5),
    ],
    "retention_cohorts": [(0, 0, 2, 2, 1.0), (0, 1, 2, 1, 0.5)],
    "segment_migration": [(0, "New", "Cold", 2), (1, "Cold", "Explorer", 1)],
    "standing_like_tiers": [(10, 3, 0, "Head", "Tail"), (20, 2, 1, "Tail", "Head")],
    "segment_tier_matrix": [
        ("Cold", 0, "Head", 1, 1, 0.2, 0.0, 1.0),
        ("Explorer", 0, "Tail", 1, 1, 0.01, 1.0, 1.0),
        ("Explorer", 1, "Head", 1, 1, 0.09, 0.0, 1.0),
    ],
}

# These two queries return long results, so only a subset of each is compared.
RESULT_SELECTORS = {
    "anomaly_summary": lambda df: df.filter("candidates > 0").select(
        "check", "candidates"
    ),
    "dashboard_filter_totals": lambda df: df.filter("week IS NULL OR week = 1"),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_data_folder(
        tmp_path_factory.mktemp("example"), Logs(EVENTS, LIKES, [], [])
    )

    def run_query(name):
        return rows(
            QUERIES[name](spark, data_dir).transform(
                RESULT_SELECTORS.get(name, lambda df: df)
            )
        )

    return dict(
        zip(
            EXPECTED,
            run_concurrently(spark, *(partial(run_query, name) for name in EXPECTED)),
        )
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_result(results, name):
    def approx_if_float(value):
        return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value

    assert results[name] == [tuple(map(approx_if_float, row)) for row in EXPECTED[name]]


def test_attach_velocity_keeps_events_without_matching_bin(frame):
    events_df = frame([listen(at=0), listen(at=5)])
    result_df = cleaning.attach_velocity(
        events_df, cleaning.velocity_bins(frame([listen(at=0)]))
    )
    assert rows(result_df, "timestamp", "events_in_5s") == [(0, 1), (5, None)]


def test_metric_alerts_only_beyond_five_deviations(frame):
    baseline_rows = [(day, 50, 98 + day % 2 * 4, 20) for day in range(30)]
    daily_rows = [*baseline_rows, (30, 44, 110, 26), (32, 50, 100, 20)]
    mart_df = frame(daily_rows, "time_period long, dau long, listens long, likes long")
    alerts_df = monitoring.compute_metric_alerts(mart_df)
    assert rows(alerts_df.filter("time_period = 30")) == [
        (30, "dau", 44, 50.0, 0.0, "low"),
        (30, "likes", 26, 20.0, 0.0, "high"),
        (30, "listens", 110, 100.0, 2.0, "normal"),
    ]
    other_days_df = alerts_df.filter("time_period IN (29, 31, 32) AND metric = 'dau'")
    statuses = rows(other_days_df, "time_period", "status")
    assert statuses == [(29, "unrated"), (31, "missing"), (32, "normal")]
