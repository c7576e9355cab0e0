"""Test that marts built together share scans of the events."""

import pytest

from tests.compare import assert_tables_equal, rows
from tests.samples import DAY, make_action, listen, generate_edge_case_logs, write_log
from tunemart import Rules
from tunemart.operators import marts
from tunemart.plans.marts import MART_BUILDERS, stage_marts
from tunemart.scaling import sizing, skew
from tunemart.schema import PAIR_KEY
from tunemart.sources import tables
from tunemart.sources.scratch import materialize


@pytest.fixture
def large_log(spark, tmp_path, monkeypatch):
    """Return a Parquet-backed event log, with TASK_BYTES lowered to trigger sampling."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 4_096)
    return spark.read.parquet(
        write_log(tmp_path / "log.parquet", generate_edge_case_logs(seed=3).events)
    )


def test_four_marts_take_five_scans_and_match_standalone_builds(
    store, large_log, passes_over
):
    rules = Rules(hot_group_rows=50)
    instrumented_df, get_scan_count = passes_over(large_log)
    staged_marts = stage_marts(store, instrumented_df, tables.MARTS, rules)
    for table, mart_df in zip(tables.MARTS, staged_marts):
        assert_tables_equal(
            mart_df, MART_BUILDERS[table](marts.mart_source(large_log), rules)
        )
    assert get_scan_count() == 5


@pytest.mark.parametrize(("key", "other"), [PAIR_KEY, PAIR_KEY[::-1]])
def test_shared_sample_salts_same_hot_keys(large_log, key, other):
    sample_df = skew.materialize_key_sample(large_log, PAIR_KEY, limit=50)
    salted_df = large_log.select(
        key, skew.lane_of(large_log, key, other, 50, sample_df)
    )
    assert rows(salted_df) == rows(
        large_log.select(key, skew.lane_of(large_log, key, other, 50))
    )
    assert any(salt for key_value, salt in rows(salted_df) if key_value is not None)


@pytest.mark.parametrize(
    ("table", "counts"), [(tables.DAILY_MART, 10), (tables.EVENT_MART, 3)]
)
def test_materialized_aggregates_keep_count_columns_non_nullable(frame, table, counts):
    source_df = marts.mart_source(frame([listen()]))
    mart_df = MART_BUILDERS[table](
        source_df, sums=materialize(marts.aggregate_by_period(source_df))
    )
    assert mart_df.schema == MART_BUILDERS[table](source_df).schema
    assert sum(not field.nullable for field in mart_df.schema) == counts


def test_period_marts_count_duplicates_and_skip_invalid_rows(store, frame):
    # Synthetic corrupt rows.
    invalid_events = [
        listen(None),
        listen(at=None),
        listen(item=None),
        listen(organic=2),
        make_action("Like"),
    ]
    valid_events = [
        listen(),
        listen(),
        listen(2, organic=0),
        make_action("unlike"),
        listen(1, DAY, 1, None),
    ]
    daily_mart_df, event_mart_df = stage_marts(
        store, frame(valid_events + invalid_events), tables.MARTS[:2]
    )
    columns = (
        "time_period",
        "dau",
        "active_items",
        "total_events",
        "avg_played_ratio_pct",
    )
    assert rows(daily_mart_df, *columns) == [(0, 2, 1, 4, 100.0), (1, 1, 1, 1, None)]
    assert rows(event_mart_df) == [
        (0, "listen", 0, 1, 1, 1),
        (0, "listen", 1, 2, 1, 1),
        (0, "unlike", 1, 1, 1, 1),
        (1, "listen", 1, 1, 1, 1),
    ]
    assert all(
        mart_df.isEmpty() for mart_df in stage_marts(store, frame([]), tables.MARTS[:2])
    )
