import pytest

from tests.compare import rows
from tests.samples import DAY, make_action, make_listen_burst, listen
from tunemart.operators import cleaning, history, preferences
from tunemart.schema import REQUEST_SCHEMA

# Each case lists the logged actions, the expected transitions, and the final (liked, disliked).
HISTORIES = {
    "plain": ("like@10 unlike@20", "like@10 unlike@20", (False, False)),
    "repeat": ("like@10 like@20", "like@10", (True, False)),
    "repeat days later": ("like@10 like@864000", "like@10", (True, False)),
    "reversal first": ("unlike@10", "like@-1 unlike@10", (False, False)),
    "contradiction": ("like@10 unlike@10", "", None),
    "contradiction first": (
        "like@10 unlike@10 unlike@20",
        "like@-1 unlike@20",
        (False, False),
    ),
    "both families": ("like@10 dislike@10", "dislike@10 like@10", (True, True)),
    "other family": (
        "like@10 undislike@20",
        "dislike@-1 like@10 undislike@20",
        (True, False),
    ),
}


@pytest.fixture
def transitions_of(frame):
    def build(spec, *other_events):
        actions = (token.split("@") for token in spec.split())
        events = [make_action(event_type, at=int(ts)) for event_type, ts in actions]
        return preferences.state_transitions(
            cleaning.clean_rows(frame([*events, *other_events]))
        )

    return build


@pytest.mark.parametrize(
    ("logged", "expected", "final"), HISTORIES.values(), ids=HISTORIES
)
def test_histories_are_normalised(transitions_of, logged, expected, final):
    transitions = transitions_of(logged)
    actual = rows(transitions, "state_timestamp", "normalized_event_type")
    assert [f"{event_type}@{ts}" for ts, event_type in actual] == expected.split()
    latest = rows(
        preferences.state_snapshot_latest(transitions), "is_liked", "is_disliked"
    )
    assert latest == ([final] if final else [])


def test_actions_in_bot_bins_are_ignored(transitions_of):
    transitions = transitions_of("like@10 unlike@20", *make_listen_burst(100, at=10))
    assert rows(transitions, "state_timestamp", "is_synthetic") == [
        (-1, True),
        (20, False),
    ]


def test_daily_snapshot_includes_day_with_no_net_change(transitions_of):
    snapshot = preferences.state_snapshot_daily(
        transitions_of("like@10 unlike@86400 like@86405")
    )
    assert rows(snapshot, "valid_from_day", "state_at_end_of_day") == [
        (0, True),
        (1, True),
    ]


def test_interval_duration_is_null_unless_both_bounds_are_known(transitions_of):
    intervals = history.state_intervals(
        transitions_of("unlike@10 like@20 unlike@900020 like@900030")
    )
    assert rows(intervals, "valid_from", "valid_to", "held_seconds") == [
        (-1, 10, None),
        (20, 900_020, 900_000),
        (900_030, None, None),
    ]


def test_prior_state_uses_only_strictly_earlier_transitions(frame, transitions_of):
    listens = frame([listen(at=ts) for ts in (5, 10, 15, 3 * DAY, 5 * DAY, 6 * DAY)])
    enriched = history.with_prior_state(
        listens, transitions_of(f"like@10 unlike@{5 * DAY}")
    )
    liked = [liked for _, liked in rows(enriched, "timestamp", "was_liked")]
    assert liked == [False, False, True, True, True, False]


def test_as_of_lookup_returns_end_of_day_state(frame, transitions_of):
    snapshot = preferences.state_snapshot_daily(
        transitions_of(f"unlike@{2 * DAY} dislike@5")
    )
    lookup_keys = [
        (1, 1, -2),
        (1, 1, -1),
        (1, 1, 1),
        (1, 1, 2),
        (1, 9, 2),
        (1, None, 2),
    ]
    requests = frame([(n, *key) for n, key in enumerate(lookup_keys)], REQUEST_SCHEMA)
    assert [row[4:] for row in rows(history.state_as_of(requests, snapshot))] == [
        (False, False, None),
        (True, False, -1),
        (True, True, 5),
        (False, True, 2 * DAY),
        (False, False, None),
        (None, None, None),
    ]
