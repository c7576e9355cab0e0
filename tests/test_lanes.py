"""Test that only hot user and track keys are salted, and that salting does not change the marts."""

import os
import re

import pytest

from tests.compare import assert_tables_equal, rows
from tests.samples import listen, generate_edge_case_logs, write_log
from tunemart import Rules
from tunemart.operators import marts
from tunemart.scaling import sizing, skew

parametrize_marts = pytest.mark.parametrize(
    "build", [marts.mart_user_segments, marts.content_figures]
)


@pytest.fixture
def stored(spark, tmp_path, monkeypatch):
    """Return a factory for Parquet-backed event logs, patching TASK_BYTES to size them at 11 tasks."""

    def write_and_read(events):
        path = write_log(tmp_path / "log.parquet", events)
        monkeypatch.setattr(sizing, "TASK_BYTES", os.path.getsize(path) // 11 + 1)
        return spark.read.parquet(path)

    return write_and_read


def test_only_hot_users_are_salted(stored):
    event_counts = {1: 400, 2: 15, 3: 15}
    events_df = stored(
        [
            listen(uid, item=item)
            for uid, num_events in event_counts.items()
            for item in range(num_events)
        ]
    )
    salts_df = events_df.select(
        "uid", skew.lane_of(events_df, "uid", "item_id", limit=20)
    ).distinct()
    assert rows(salts_df.groupBy("uid").count()) == [(1, 32), (2, 1), (3, 1)]


@parametrize_marts
def test_metrics_do_not_depend_on_which_keys_are_salted(
    stored, frame, many_partitions, build
):
    events = generate_edge_case_logs(seed=2).events
    events_df = stored(events)
    expected_df = build(marts.mart_source(frame(events)))
    for sample_df in (None, events_df.filter("uid % 2 = 0")):
        assert_tables_equal(
            build(marts.mart_source(events_df), Rules(hot_group_rows=20), sample_df),
            expected_df,
        )


@parametrize_marts
@pytest.mark.parametrize("rules", [Rules(), Rules(hot_group_rows=20)])
def test_plan_does_not_aggregate_per_user_track_pair(stored, capsys, build, rules):
    build(
        marts.mart_source(stored(generate_edge_case_logs(seed=2).events)), rules
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2
    assert (
        max(keys.count("#") for keys in re.findall(r"Aggregate\(keys=\[(.*?)\]", plan))
        == 2
    )
