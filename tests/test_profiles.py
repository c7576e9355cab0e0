import pytest

from tests.compare import rows, run_sql
from tests.samples import make_action, listen
from tunemart.operators import playback
from tunemart.operators.quality import anomaly_summary
from tunemart.queries import profiles_sql, quality, quality_sql


def test_played_seconds_are_capped_and_preserve_nulls(frame):
    events = frame(
        [listen(1, ratio=150), listen(2, ratio=None), make_action("like", 3)]
    )
    played = playback.with_playback(events)
    assert rows(played, "uid", "played_seconds_raw", "played_seconds_capped") == [
        (1, 300.0, 200.0),
        (2, None, None),
        (3, None, None),
    ]


def test_completion_band_boundaries(frame):
    log = frame(
        [listen(ratio=ratio) for ratio in (9, 10, 49, 50, 89, 90, 100, 101, None)]
    )
    counts = rows(playback.completion_bands(log), "band_order", "events")
    assert counts == [(1, 1), (2, 2), (3, 2), (4, 2), (5, 2)]


@pytest.mark.parametrize(
    ("n", "p99", "median"), [(60, 59, 30.5), (51, 51, 26.0), (1, 1, 1.0)]
)
def test_p99_uses_nearest_interpolation_rounding_half_up(frame, n, p99, median):
    profile = playback.listen_profile(frame([listen(length=i + 1) for i in range(n)]))
    assert rows(profile, "length_p99", "length_median", "long_listens") == [
        (p99, median, n - p99)
    ]


def test_anomaly_summary_matches_individual_checks(spark, odd_dir):
    def fetch_rows(statement):
        return run_sql(statement, odd_dir).to_pylist()

    [expected], [bursts] = fetch_rows(quality_sql.QUALITY_PROFILE), fetch_rows(
        quality_sql.BURST_PROFILE
    )
    [length_stats] = fetch_rows(profiles_sql.LONG_LISTENS)
    likes, dislikes = fetch_rows(
        f"{quality_sql.STATE_FAMILY_PROFILE} ORDER BY family DESC"
    )
    del expected["rows"], expected["unique_rows"]
    expected |= {
        "track_length_over_p99": length_stats["long_listens"],
        "inconsistent_item_length": len(
            fetch_rows(quality_sql.INCONSISTENT_ITEM_LENGTHS)
        ),
        "contradictory_state_bin": len(fetch_rows(quality_sql.CONTRADICTORY_BINS)),
        "first_event_is_unlike": likes["first_is_reversal"],
        "first_event_is_undislike": dislikes["first_is_reversal"],
        "repeated_like_state": likes["repeated_same_transition"],
        "repeated_dislike_state": dislikes["repeated_same_transition"],
        "user_bin_over_p999": bursts["bins_over_20"],
        "user_bin_over_100": bursts["bins_over_100"],
    }
    summary = quality.anomaly_summary(spark, odd_dir).collect()
    assert {row["check"]: row["candidates"] for row in summary} == expected
    assert [row["candidates"] for row in summary] == sorted(
        expected.values(), reverse=True
    )
    assert min(expected.values()) > 0
    assert f"> {length_stats['length_p99']} sec" in [
        row["threshold"] for row in summary
    ]
    assert [row["severity"] for row in summary].count("invalid") == 9


def test_anomaly_summary_can_omit_zero_count_checks(frame):
    summary = anomaly_summary(frame([listen(), listen()]), nonzero_only=True)
    assert rows(summary, "check", "candidates") == [("exact_duplicate_rows", 1)]
