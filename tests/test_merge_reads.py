"""Test that merges avoid redundant reads of the changed keys, event log and clean layer."""

import pytest

from tests.compare import assert_tables_equal, rows
from tests.samples import WEEK, make_action, listen
from tunemart.frames import not_matching
from tunemart.scaling import sizing
from tunemart.sources import tables

WEEKLY_CLEAN_TABLE = tables.CLEAN.by_week()


@pytest.fixture
def large_parts(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_BYTES", 1)


def test_each_rewritten_partition_reads_only_its_own_keys(
    spark, store, frame, large_parts, monkeypatch
):
    key_counts = []

    def not_matching_spy(existing_df, keys_df):
        key_counts.append(spark.read.parquet(*keys_df.inputFiles()).count())
        return not_matching(existing_df, keys_df)

    monkeypatch.setattr("tunemart.sources.store.not_matching", not_matching_spy)
    deleted_rows, retained_rows = (
        [listen(uid, week * WEEK) for week in range(3)] for uid in (1, 2)
    )
    store.publish(WEEKLY_CLEAN_TABLE, frame(deleted_rows + retained_rows))
    store.upsert(WEEKLY_CLEAN_TABLE, frame([]), frame(deleted_rows))
    assert (rows(store.read(WEEKLY_CLEAN_TABLE)), key_counts) == (
        retained_rows,
        [1, 1, 1],
    )


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [listen(at=9 * WEEK)],
        [listen(None), listen(at=None), listen(at=None), make_action("like")],
    ],
    ids=["none", "only a new part", "nulls and repeats"],
)
def test_upsert_with_edge_case_keys_replaces_only_matching_rows(
    store, frame, large_parts, keys
):
    existing_rows = [
        listen(),
        listen(None),
        listen(at=None),
        listen(2, None),
        make_action("like"),
    ] * 2
    store.publish(WEEKLY_CLEAN_TABLE, frame(existing_rows))
    store.upsert(WEEKLY_CLEAN_TABLE, frame(keys[:1]), frame(keys))
    assert_tables_equal(
        store.read(WEEKLY_CLEAN_TABLE),
        frame([row for row in existing_rows if row not in keys] + keys[:1]),
    )
