"""Test the large-table code paths on small inputs by lowering the size thresholds."""

import os
import re
from itertools import product

import pytest

from tests.compare import assert_tables_equal, rows
from tests.samples import WEEK, listen, generate_edge_case_logs, write_log
from tunemart import Rules
from tunemart.operators import cleaning, invariants, marts, quality, sequences
from tunemart.operators.popularity import recommendation_uptake
from tunemart.plans.marts import MART_BUILDERS
from tunemart.scaling import sizing
from tunemart.scaling.timelines import as_of_join
from tunemart.scaling.user_days import repartition_events
from tunemart.sources import tables

NUM_TASKS = 11
parametrize_hot_group_rules = pytest.mark.parametrize(
    "rules", [Rules(), Rules(hot_group_rows=20)]
)


@pytest.fixture
def large_log(spark, tmp_path, monkeypatch):
    """Return a Parquet-backed log, with ``TASK_BYTES`` lowered so it needs ``NUM_TASKS`` tasks."""
    path = write_log(
        tmp_path / "100% odd" / "log.parquet", generate_edge_case_logs(seed=2).events
    )
    monkeypatch.setattr(sizing, "TASK_BYTES", os.path.getsize(path) // NUM_TASKS + 1)
    return spark.read.parquet(path)


def get_sized_shuffle_keys(plan):
    """Return the first partitioning key of each repartition into ``NUM_TASKS`` partitions."""
    return sorted(
        re.findall(
            rf"Exchange hashpartitioning\((\w+)#.*, {NUM_TASKS}\), REPARTITION", plan
        )
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


def test_sessionization_partitions_scale_with_input_size(frame, large_log, plan_of):
    sessions = sequences.listening_sessions(cleaning.clean_rows(large_log))
    in_memory = cleaning.clean_rows(frame(large_log.collect()))
    assert get_sized_shuffle_keys(plan_of(cleaning.clean_rows(large_log))) == ["uid"]
    assert_tables_equal(sessions, sequences.listening_sessions(in_memory))


def test_packing_preserves_edge_case_values(frame):
    # Synthetic corrupt values.
    ratios = (None, -1, 0, 2**31 - 1)
    lengths = (None, -1, 0, 2**28 - 1, 2**28)
    values = product(
        (None, 0, 1, 2), ratios, lengths, (None, "listen", "undislike", "Like")
    )
    events = frame([(None, 5, n, *row) for n, row in enumerate(values)])
    assert_tables_equal(repartition_events(events, "item_id"), events)


@parametrize_hot_group_rules
def test_deduplication_uses_one_sized_shuffle(large_log, plan_of, rules):
    deduplicated = cleaning.dedup_events(large_log, rules)
    assert plan_of(deduplicated).count("REPARTITION_BY_NUM") == 1
    assert_tables_equal(deduplicated, large_log.distinct())


def test_upsert_rewrites_large_partitions_individually(store, frame, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 1)
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", 1)
    table = tables.CLEAN.by_week()
    existing = [
        listen(uid, week * WEEK, ratio=None) for week in range(4) for uid in (1, 2)
    ]
    deleted = existing[:3]
    inserted = [listen(3, 2 * WEEK), listen(3, 9 * WEEK)]
    store.publish(table, frame(existing))
    store.upsert(table, frame(inserted), frame(deleted + inserted))
    assert rows(store.read(table)) == sorted(existing[3:] + inserted)
    assert rows(store.read(table, [0, 2])) == [*existing[4:6], inserted[0]]


def test_validation_recounts_packed_rows_with_sized_shuffle(frame, large_log, plan_of):
    clean_df = large_log.selectExpr(
        "*", "0D AS played_seconds_raw", "0D AS played_seconds_capped"
    )
    bins = cleaning.build_binned_log(frame(large_log.collect())).bins()
    report = invariants.validate_clean(clean_df, bins)
    assert get_sized_shuffle_keys(plan_of(report)) == ["uid"]
    assert_tables_equal(
        report, invariants.validate_clean(clean_df, bins, Rules(hot_group_rows=20))
    )


@pytest.mark.parametrize(
    "build", [*(MART_BUILDERS[m] for m in tables.MARTS[:3]), marts.content_figures]
)
def test_mart_distinct_counts_use_one_sized_shuffle(large_log, plan_of, build):
    plan = plan_of(build(marts.mart_source(large_log)))
    assert len(get_sized_shuffle_keys(plan)) == 1 and "Expand" not in plan


def test_burst_bins_use_one_shuffle_and_no_expand(large_log, plan_of):
    bursts = quality.burst_bins(large_log)
    plan = plan_of(bursts)
    assert plan.count("Exchange") == 1 and "Expand" not in plan
    assert_tables_equal(bursts, quality.burst_bins(large_log, Rules(hot_group_rows=1)))


def test_recommendation_uptake_partitions_scale_with_input_size(large_log, plan_of):
    uptake = recommendation_uptake(cleaning.clean_rows(large_log))
    assert get_sized_shuffle_keys(plan_of(uptake)) == ["uid", "uid"]


@parametrize_hot_group_rules
def test_attach_velocity_uses_sized_shuffle_above_broadcast_limit(
    large_log, plan_of, monkeypatch, rules
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", 1)
    valid_df = cleaning.drop_invalid(large_log).distinct()
    enriched = cleaning.attach_velocity(
        valid_df, cleaning.velocity_bins(valid_df, rules), rules
    )
    assert plan_of(enriched).count("REPARTITION_BY_NUM") == 1
    assert_tables_equal(enriched, cleaning.get_binned_events(large_log))


def test_as_of_join_partitions_scale_with_input_size(frame, large_log, plan_of):
    changes = frame([(1, 0, True)], "uid long, timestamp long, state boolean")
    joined = as_of_join(large_log, changes, ["uid"], "timestamp", ["state"])
    [num_partitions] = re.findall(r"_day#\w+, (\d+)\), REPARTITION", plan_of(joined))
    assert int(num_partitions) >= NUM_TASKS
