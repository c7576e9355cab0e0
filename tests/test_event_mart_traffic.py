"""Test the event mart's distinct track counts, which pack event type and source into one key."""

from itertools import product

from tests.compare import rows
from tests.samples import make_action
from tests.traffic import sum_shuffle_metric, generate_listens
from tunemart import Rules
from tunemart.operators import marts
from tunemart.schema import EVENT_TYPES


def test_event_mart_stays_within_shuffle_budget(frame):
    events = generate_listens(catalogue=100_000)
    mart_df = marts.mart_event_daily(marts.mart_source(frame(events).coalesce(1)))
    assert sum_shuffle_metric(mart_df) < 8.2 * len(events)


def test_counts_distinct_tracks_per_period_type_and_source(frame):
    group_keys = list(product((-1, 0, 2**32 - 1), EVENT_TYPES, (0, 1)))
    events = [
        make_action(event_type, 1, ts, item, organic)
        for ts, event_type, organic in group_keys
        for item in (1, 2, 2)
    ]
    mart_df = marts.mart_event_daily(
        marts.mart_source(frame(events), Rules(period_seconds=1))
    )
    assert rows(mart_df) == sorted((*key, 3, 1, 2) for key in group_keys)
