from itertools import product

import pytest

from tests.compare import assert_tables_equal, rows
from tests.samples import (
    DAY,
    Event,
    make_action,
    make_listen_burst,
    listen,
    generate_edge_case_logs,
)
from tunemart import DEFAULT_RULES, Rules
from tunemart.functions.general import any_of
from tunemart.functions.validity import rejection_flags, is_invalid
from tunemart.operators import audit, cleaning
from tunemart.schema import EVENT_COLUMNS


def test_classifies_bins_at_threshold_boundaries(frame):
    events_df = frame(
        [
            event
            for size in (20, 21, 100, 101)
            for event in make_listen_burst(size, uid=size)
        ]
    )
    bins_df = cleaning.build_binned_log(events_df).bins()
    assert rows(bins_df, "events_in_5s", "is_offline_sync", "is_bot_session") == [
        (20, False, False),
        (21, True, False),
        (100, True, False),
        (101, False, True),
    ]


def test_duplicates_and_invalid_rows_do_not_count_toward_bot_threshold(frame):
    events_df = frame(
        [*make_listen_burst(100), listen(item=1_000), listen(item=5, length=0)]
    )
    assert rows(cleaning.clean_rows(events_df), "events_in_5s") == [(100,)] * 100


def test_drops_bot_burst_but_keeps_other_events_of_same_user(frame):
    events_df = frame(
        [*make_listen_burst(101, at=9 * DAY), listen(at=5), listen(uid=2)]
    )
    flags = rows(
        cleaning.clean_events(events_df),
        "uid",
        "is_suspected_bot_user",
        "sequence_eligible",
    )
    assert flags == [(1, True, True), (2, False, True)]


def test_track_lengths_are_valid_from_one_second_to_four_hours(frame):
    events_df = frame([listen(length=length) for length in (0, 1, 14_400, 14_401)])
    assert rows(cleaning.drop_invalid(events_df), "track_length_seconds") == [
        (1,),
        (14_400,),
    ]


def test_is_invalid_matches_rejection_flags(frame):
    column_values = (
        [1, None],
        [0, None],
        [1, None],
        [0, 2, None],
        [0, -1, None],
        [1, 0, 14_401, None],
    )
    events_df = frame(
        [
            Event(*row)
            for row in product(*column_values, ["listen", "unlike", "Like", None])
        ]
    )
    invalid_df = events_df.filter(is_invalid(DEFAULT_RULES))
    assert_tables_equal(
        invalid_df, events_df.filter(any_of(rejection_flags(DEFAULT_RULES).values()))
    )
    assert (
        events_df.count() - invalid_df.count()
        == cleaning.drop_invalid(events_df).count()
        == 2
    )


def test_cleaning_preserves_extreme_values(frame):
    events = [
        listen(
            uid=-(2**63),
            at=2**32 - 1,
            item=2**63 - 1,
            ratio=2**31 - 1,
            length=2**28 - 1,
        ),
        listen(ratio=0, length=1, organic=0),
        make_action("undislike", uid=2),
    ]
    clean_df = cleaning.clean_rows(frame(events), Rules(max_track_seconds=2**28 - 1))
    assert rows(clean_df, *EVENT_COLUMNS) == events


@pytest.mark.parametrize("hot_group_rows", [1, 20, 60])
def test_skew_handling_matches_default_path(frame, hot_group_rows):
    events_df = frame(
        generate_edge_case_logs(seed=2).events
        + [listen(uid=50)] * 500
        + make_listen_burst(500, uid=51)
    )
    skew_handled = cleaning.build_binned_log(
        events_df, Rules(hot_group_rows=hot_group_rows)
    )
    baseline = cleaning.build_binned_log(events_df)
    assert baseline.hot_bins is None and not skew_handled.hot_bins.isEmpty()
    assert_tables_equal(skew_handled.events(), baseline.events())
    assert_tables_equal(skew_handled.bins(), baseline.bins())
    assert_tables_equal(skew_handled.clean_rows(), baseline.clean_rows())


def test_cleaning_is_independent_of_input_order_partitioning_and_duplicates(frame):
    events = generate_edge_case_logs(seed=3).events
    reordered_df = frame(events[::-1] + events).repartition(5)
    assert_tables_equal(
        cleaning.clean_rows(reordered_df), cleaning.clean_rows(frame(events))
    )


def test_thresholds_are_configurable(frame):
    events_df = frame(
        make_listen_burst(2, uid=1)
        + make_listen_burst(3, uid=2)
        + make_listen_burst(4, uid=3)
    )
    clean_df = cleaning.clean_rows(events_df, Rules(sync_threshold=2, bot_threshold=3))
    assert set(rows(clean_df, "uid", "is_offline_sync")) == {(1, False), (2, True)}


@pytest.mark.parametrize(
    "settings",
    [
        {"period_seconds": 0},
        {"sync_threshold": 101},
        {"head_share": 0.3},
        {"max_track_seconds": 0},
    ],
)
def test_rejects_invalid_rules(settings):
    with pytest.raises(ValueError):
        Rules(**settings)


def test_each_removed_row_has_exactly_one_reason(frame):
    events_df = frame(
        [listen(length=0)] * 3
        + make_listen_burst(101, uid=2)
        + make_listen_burst(1, uid=2)
        + [listen(uid=3)]
    )
    removed_df = audit.find_removed_rows(events_df)
    assert rows(removed_df.groupBy("reason").sum("copies")) == [
        ("bot", 101),
        ("duplicate", 3),
        ("invalid", 1),
    ]
    assert rows(audit.cleaning_ledger(events_df, removed_df)) == [
        (0, 106, 3, 1, 101, 1, 3, 1)
    ]
