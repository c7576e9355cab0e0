"""Test that clean layer validation and audit metrics share scans of the events."""

import pytest

from tests.compare import assert_tables_equal, rows
from tests.samples import listen, generate_edge_case_logs
from tests.traffic import count_scans
from tunemart import Rules
from tunemart.operators import audit, cleaning, invariants, playback
from tunemart.plans import layers
from tunemart.schema import EVENT_SCHEMA
from tunemart.sources import tables

BINS_SCHEMA = "uid long, timestamp long, is_bot_session boolean"
EVENTS_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in EVENT_SCHEMA
)
PLAYED_EVENTS_DDL = (
    f"{EVENTS_DDL}, played_seconds_raw double, played_seconds_capped double"
)


def test_audited_build_scans_edge_case_log_three_times(store, frame, passes_over):
    raw_df = frame(generate_edge_case_logs(seed=5).events)
    instrumented_df, get_scan_count = passes_over(raw_df)
    assert_tables_equal(
        layers.build_clean_layer(store, instrumented_df), cleaning.clean_events(raw_df)
    )
    summary_df = audit.cleaning_summary(raw_df, store.read(tables.VELOCITY_BINS))
    assert_tables_equal(store.read(tables.CLEANING_SUMMARY), summary_df)
    assert get_scan_count() == 3


def test_validation_scans_clean_layer_once(store, frame):
    clean_df = store.publish(tables.CLEAN, playback.with_playback(frame([listen()])))
    assert count_scans(invariants.validate_clean(clean_df, frame([], BINS_SCHEMA))) == 1


@pytest.mark.parametrize(
    "hot_group_rows", [50_000, 2], ids=["ordinary bins", "a hot bin"]
)
def test_validation_counts_violations_on_duplicates_and_null_keys(
    frame, hot_group_rows
):
    # Synthetic out-of-range playback durations.
    duplicate_rows = [
        (*listen(), *played_seconds)
        for played_seconds in ((1, 1), (-1, 201), (-1, 201), (None, 201))
    ]
    null_key_rows = [(*[None] * 7, -1, None)] * 2
    clean_df = frame(duplicate_rows + null_key_rows, PLAYED_EVENTS_DDL)
    bins_df = frame([(None, None, True)], BINS_SCHEMA)
    result_df = invariants.validate_clean(
        clean_df, bins_df, Rules(hot_group_rows=hot_group_rows)
    )
    assert rows(result_df) == [(6, 4, 2, 3, 4, 4, False)]


def test_empty_layer_has_no_violations_and_null_max_bin_size(frame):
    result_df = invariants.validate_clean(
        frame([], PLAYED_EVENTS_DDL), frame([(1, 0, True)], BINS_SCHEMA)
    )
    assert rows(result_df) == [(0, 0, 0, 0, 0, None, False)]
