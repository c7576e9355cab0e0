"""Test that each validator accepts valid tables and detects each kind of corruption."""

import shutil
from dataclasses import replace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import expr

from tests.compare import rows
from tests.samples import make_listen_burst, listen
from tunemart import CheckFailedError, MissingColumnsError, Rules
from tunemart.operators import cleaning, invariants, playback
from tunemart.plans import gates
from tunemart.queries import inputs
from tunemart.queries.validation import check_mart_contracts
from tunemart.sources import tables
from tunemart.sources.scratch import checkpoint

STATES_SCHEMA = "uid long, item_id long, state_family string, state_timestamp long, state_value boolean"

# Maps each check to the (mart, column, SQL expression) corruption that must make it fail.
CORRUPTIONS = {
    "daily_nonzero_dau": ("daily", "dau", "0"),
    "daily_unique_periods": ("daily", "time_period", "time_period div 2"),
    "user_interactions_match": ("users", "total_likes", "total_likes + 1"),
    "user_like_split_matches": ("users", "algo_likes", "algo_likes + 1"),
    "user_organic_matches": ("users", "organic_likes", "0"),
    "users_match": ("users", "uid", "uid div 2"),
    "items_match": ("content", "item_id", "item_id div 2"),
    "content_interactions_match": ("content", "total_likes", "0"),
    "content_ratios_valid": ("content", "organic_ratio", "-0.1"),
    "content_organic_matches": ("content", "organic_ratio", "organic_ratio * 0.9999"),
    "no_mart_nulls": ("content", "organic_ratio", "double(NULL)"),
}
NARROW_CORRUPTIONS = CORRUPTIONS | {
    "daily_interactions_match": ("daily", "total_interactions", "1"),
    "daily_ratios_valid": ("daily", "organic_ratio", "1.1"),
    "daily_organic_matches": ("daily", "organic_ratio", "0.0"),
}
CURRENT_CORRUPTIONS = CORRUPTIONS | {
    "daily_interactions_match": ("daily", "total_events", "1"),
    "daily_ratios_valid": ("daily", "short_listen_rate", "1.1"),
    "daily_organic_matches": ("daily", "organic_listens", "0"),
}


@pytest.fixture(scope="module")
def published(spark, odd_dir):
    return inputs.create_store_with_marts(
        spark, odd_dir, tables.MARTS + tables.NARROW_MARTS
    )


@pytest.fixture
def copy(published, store):
    """Return an isolated copy of the published store that a test can safely corrupt."""
    shutil.copytree(urlparse(published.root).path, store.root)
    return store


def overwrite_columns(store, table, **columns):
    overrides = {name: expr(sql) for name, sql in columns.items()}
    store.publish(table, store.read(table).withColumns(overrides))


def test_current_marts_pass_v2_contract_and_fail_v1(spark, odd_dir, published):
    report = check_mart_contracts(spark, odd_dir).collect()
    row_counts = {table.name: published.read(table).count() for table in tables.MARTS}
    assert all(
        row["rows"] == row_counts[row["mart"]] and row["size_bytes"] > 0
        for row in report
    )
    actual = [
        (r.version, r.missing_columns, r.unexpected_columns, r.passed) for r in report
    ]
    assert sorted(actual) == [
        *[("v1", 0, 12, False)] * 2,
        ("v1", 2, 15, False),
        *[("v2", 0, 0, True)] * 4,
    ]


def test_validate_source_raises_on_missing_core_columns(frame):
    with pytest.raises(MissingColumnsError, match="is_organic, uid"):
        invariants.validate_source(frame([]).drop("uid", "is_organic"))


def test_clean_layer_gate_reports_all_failed_checks(frame):
    raw_df = frame(
        [
            *make_listen_burst(101),
            listen(uid=2),
            listen(uid=2),
            listen(uid=3, ratio=50, length=-4),
        ]
    )
    bins_df = cleaning.build_binned_log(raw_df).bins()
    with pytest.raises(CheckFailedError) as exc_info:
        gates.require_clean_layer(playback.with_playback(raw_df), bins_df)
    assert exc_info.value.checks == sorted(
        [*invariants.CLEAN_LAYER_CHECKS, "max_events_in_bin"]
    )
    with pytest.raises(CheckFailedError, match="bot_rows_remaining"):
        gates.require_clean_layer(
            playback.with_playback(frame(make_listen_burst(1))), bins_df
        )


def test_transition_gate_counts_both_rows_of_duplicate_key(frame):
    transitions = [(5, True), (5, False), (9, False)]
    states_df = frame(
        [(1, 1, "like", ts, value) for ts, value in transitions], STATES_SCHEMA
    )
    assert rows(invariants.validate_transitions(states_df)) == [(3, 1, 2, False)]
    with pytest.raises(
        CheckFailedError, match="duplicate_transition_keys, repeated_states"
    ):
        gates.require_alternating_states(states_df)


@pytest.mark.parametrize(
    "hot_group_rows", [50_000, 5], ids=["ordinary bins", "a hot bin"]
)
def test_validate_clean_recounts_normal_and_skewed_bins(frame, hot_group_rows):
    large_bin = [
        (1, 10, item_id, 1, None, None, "like") for item_id in [*range(8), 0, 0, 1]
    ]
    small_bins = [(2, 10, None, None, None, None, None)] * 2 + [
        (None, 5, 3, 1, None, None, "like")
    ] * 3
    playback_exprs = "0D AS played_seconds_raw", "0D AS played_seconds_capped"
    clean_df = frame(large_bin + small_bins).selectExpr("*", *playback_exprs)
    bin_rows = [(1, 10, True), (1, 10, True), (2, 10, False), (9, 0, True)]
    bins_df = frame(bin_rows, "uid long, timestamp long, is_bot_session boolean")
    report_df = invariants.validate_clean(
        clean_df, bins_df, Rules(hot_group_rows=hot_group_rows)
    )
    assert rows(report_df) == [(16, 6, 11, 0, 0, 11, False)]
