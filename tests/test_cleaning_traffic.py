"""Test that cleaning keeps shuffle bytes per event low and encodes values losslessly."""

from itertools import product

from tests.compare import assert_tables_equal
from tests.samples import listen
from tests.traffic import sum_shuffle_metric, generate_listens
from tunemart.operators import cleaning
from tunemart.scaling.user_days import repartition_events
from tunemart.schema import EVENT_COLUMNS

BOUNDARY_IDS = (-(2**63), -(2**32), -1, 0, 2**31, 2**32 - 1, 2**32, 2**63 - 1)


def test_cleaning_stays_within_shuffle_budget(frame):
    events = generate_listens()
    assert sum_shuffle_metric(
        cleaning.clean_rows(frame(events).coalesce(1))
    ) < 13 * len(events)


def test_cleaning_preserves_boundary_ids_and_playback_values(frame):
    combinations = product(
        BOUNDARY_IDS, (0, 2**16 - 1, 2**16, 2**31 - 1), (1, 2**12 - 1, 2**12, 14_400)
    )
    events_df = frame(
        [listen(item, 0, item, ratio, length) for item, ratio, length in combinations]
    )
    assert_tables_equal(
        cleaning.clean_rows(events_df.union(events_df)).select(*EVENT_COLUMNS),
        events_df,
    )


def test_interleaving_preserves_edge_case_values(frame):
    # Synthetic corrupt values.
    ratios = (None, -1, 2**31 - 1)
    lengths = (None, 0, 2**28 - 1, 2**28)
    combinations = product(
        (None, *BOUNDARY_IDS), (None, 1), ratios, lengths, (None, "listen", "undislike")
    )
    events_df = frame([(None, 5, *row) for row in combinations])
    assert_tables_equal(
        repartition_events(events_df, "uid", beside="item_id"), events_df
    )
