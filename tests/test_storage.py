import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_tables_equal, rows
from tests.samples import to_arrow_table, listen
from tests.stops import Stopped, fail_on_nth_move
from tunemart import MissingColumnsError
from tunemart.concurrency import run_concurrently
from tunemart.schema import EVENT_SCHEMA
from tunemart.sources import scratch
from tunemart.sources.logs import scan_events
from tunemart.sources.store import Table, TableStore

UNPARTITIONED_TABLE = Table("plain", order=("-key",))
PARTITIONED_TABLE = Table("parted", partitioning="key div 10")
PATCHED_TABLE = Table("patched", key=("key",), patched=True)
SCHEMA = "key long, value string"


def list_data_files(directory):
    return sorted(Path(directory).rglob("part-*"))


def test_scan_widens_unsigned_columns_and_drops_extra_columns(spark, tmp_path):
    types = ["uint32", "uint32", "uint64", "uint8", "uint16", "uint32", "string"]
    unsigned = to_arrow_table([listen(uid=2**32 - 1)]).cast(
        pa.schema(zip(EVENT_SCHEMA.names, types))
    )
    pq.write_table(
        unsigned.append_column("note", [["extra"]]), tmp_path / "log.parquet"
    )
    events = scan_events(spark, str(tmp_path / "log.parquet"))
    assert events.schema == EVENT_SCHEMA and rows(events) == [listen(uid=2**32 - 1)]


def test_scan_reports_missing_path_and_missing_columns(spark, tmp_path):
    path = tmp_path / "log.parquet"
    with pytest.raises(FileNotFoundError, match="log.parquet"):
        scan_events(spark, str(path))
    pq.write_table(to_arrow_table([]).drop_columns(["uid", "event_type"]), path)
    with pytest.raises(MissingColumnsError, match="event_type, uid"):
        scan_events(spark, str(path))


def test_publish_writes_sorted_zstd_parquet_with_statistics(store, frame):
    store.publish(UNPARTITIONED_TABLE, frame([(1, "a"), (3, None), (2, "")], SCHEMA))
    [file] = list_data_files(store.path(UNPARTITIONED_TABLE))
    column = pq.read_metadata(file).row_group(0).column(0)
    assert (column.compression, column.statistics.max) == ("ZSTD", 3)
    assert pq.read_table(file)["key"].to_pylist() == [3, 2, 1]


def test_failed_write_preserves_table_and_next_write_clears_staging(store, frame):
    store.publish(UNPARTITIONED_TABLE, frame([(1, "old")], SCHEMA))
    with pytest.raises(PySparkException):
        failing_df = store.spark.range(9).selectExpr(
            "id AS key", "string(1 / (id - 8)) AS value"
        )
        store.publish(Table(UNPARTITIONED_TABLE.name), failing_df)
    assert rows(store.read(UNPARTITIONED_TABLE)) == [(1, "old")]
    assert Path(store.staging_path(UNPARTITIONED_TABLE)).exists()

    store.publish(UNPARTITIONED_TABLE, frame([(2, "new")], SCHEMA))
    assert rows(store.read(UNPARTITIONED_TABLE)) == [(2, "new")]
    assert not Path(store.staging_path(UNPARTITIONED_TABLE)).exists()


def test_previous_version_is_retained_for_rollback(store, frame):
    for value in ("old", "new"):
        store.publish(UNPARTITIONED_TABLE, frame([(1, value)], SCHEMA))
    [retired] = list_data_files(Path(store.root, "_retired"))
    assert pq.read_table(retired)["value"].to_pylist() == ["old"]


@pytest.mark.parametrize(("move", "visible"), [(1, "old"), (2, "new")])
def test_interrupted_publish_leaves_complete_version_readable(
    store, frame, move, visible
):
    store.publish(UNPARTITIONED_TABLE, frame([(1, "old")], SCHEMA))
    with pytest.raises(Stopped), fail_on_nth_move(move):
        store.publish(UNPARTITIONED_TABLE, frame([(1, "new")], SCHEMA))
    assert rows(store.read(UNPARTITIONED_TABLE)) == [(1, visible)]
    assert rows(store.read_for_update(UNPARTITIONED_TABLE)) == [(1, "new")]


def test_commit_fails_without_staged_data(store, frame):
    store.publish(UNPARTITIONED_TABLE, frame([(1, "old")], SCHEMA))
    with pytest.raises(FileNotFoundError):
        store.commit(UNPARTITIONED_TABLE)
    assert rows(store.read(UNPARTITIONED_TABLE)) == [(1, "old")]


def test_upsert_rewrites_only_affected_partitions(store, frame):
    store.publish(
        PARTITIONED_TABLE, frame([(1, "a"), (2, "b"), (11, "c"), (21, "d")], SCHEMA)
    )
    unaffected_files = list_data_files(f"{store.path(PARTITIONED_TABLE)}/part=2")
    keys = frame([(1,), (11,), (31,)], "key long")
    store.upsert(
        PARTITIONED_TABLE, frame([(1, "changed"), (31, "added")], SCHEMA), keys
    )
    assert rows(store.read(PARTITIONED_TABLE)) == [
        (1, "changed"),
        (2, "b"),
        (21, "d"),
        (31, "added"),
    ]
    assert (
        list_data_files(f"{store.path(PARTITIONED_TABLE)}/part=2") == unaffected_files
    )


def test_upsert_converts_unpartitioned_table_to_partitioned(store, frame):
    store.publish(Table(PARTITIONED_TABLE.name), frame([(1, "a"), (11, "b")], SCHEMA))
    store.upsert(
        PARTITIONED_TABLE, frame([(1, "changed")], SCHEMA), frame([(1,)], "key long")
    )
    assert rows(store.read(PARTITIONED_TABLE)) == [(1, "changed"), (11, "b")]
    assert store.files.data_names(store.path(PARTITIONED_TABLE)) == ["part=0", "part=1"]


@pytest.mark.parametrize("move", [1, 2, 3, 4, 5])
def test_interrupted_upsert_is_completed_by_next_writer(store, frame, move):
    store.publish(PARTITIONED_TABLE, frame([(1, "a"), (2, "b"), (11, "c")], SCHEMA))
    with pytest.raises(Stopped), fail_on_nth_move(move):
        store.upsert(
            PARTITIONED_TABLE,
            frame([(1, "changed")], SCHEMA),
            frame([(1,), (11,)], "key long"),
        )
    for read in (store.read, store.read_for_update):
        assert rows(read(PARTITIONED_TABLE)) == [(1, "changed"), (2, "b")]


@pytest.mark.parametrize("move", [1, 2, 3])
def test_interrupted_append_writes_rows_exactly_once(store, frame, move):
    store.append(PARTITIONED_TABLE, frame([(1, "a")], SCHEMA))
    with pytest.raises(Stopped), fail_on_nth_move(move):
        store.append(PARTITIONED_TABLE, frame([(2, "b"), (11, "c")], SCHEMA))
    for read in (store.read, store.read_for_update):
        assert rows(read(PARTITIONED_TABLE), "key") == [(1,), (2,), (11,)]


def count_stored_rows(directory):
    return sum(pq.read_metadata(file).num_rows for file in list_data_files(directory))


def numbered(spark, start, stop, step=1, salt=0):
    return spark.range(start, stop, step, 1).selectExpr(
        "id key", f"md5(string(id + {salt})) value"
    )


def test_small_upsert_writes_only_changed_rows(spark, store):
    store.publish(PATCHED_TABLE, numbered(spark, 0, 50_000))
    batch = numbered(spark, 0, 50_000, step=500, salt=1)
    store.upsert(PATCHED_TABLE, batch.filter("key > 0"), batch.select("key"))
    assert count_stored_rows(store.root) == 50_100
    assert store.read(PATCHED_TABLE).count() == 49_999
    assert store.read(PATCHED_TABLE).intersect(batch).count() == 99
    store.compact(PATCHED_TABLE)
    assert spark.read.parquet(store.path(PATCHED_TABLE)).intersect(batch).count() == 99


@pytest.mark.parametrize(("move", "last"), [(1, 7), (3, 8)])
def test_latest_patch_takes_precedence_after_interrupted_merge(
    spark, store, frame, move, last
):
    def write_patch(n):
        keys = frame([(None,), (n,)], "key long")
        store.upsert(PATCHED_TABLE, frame([(None, str(n))], SCHEMA), keys)

    def read_patched_rows():
        return rows(
            store.read(PATCHED_TABLE).filter("key IS NULL OR key BETWEEN 1 AND 7")
        )

    store.publish(PATCHED_TABLE, numbered(spark, 0, 5_000))
    with pytest.raises(Stopped), fail_on_nth_move(7 + move):
        for n in range(1, 9):
            write_patch(n)
    assert read_patched_rows() == [(None, str(last))]
    write_patch(9)
    assert read_patched_rows() == [(None, "9")]


def test_writer_deletes_only_its_own_old_versions(spark, store):
    TableStore(spark, store.root).publish(PATCHED_TABLE, numbered(spark, 0, 1_000))
    for salt in range(1, 6):
        batch = numbered(spark, 0, 1_000, salt=salt)
        store.upsert(PATCHED_TABLE, batch, batch.select("key"))
    assert_tables_equal(store.read(PATCHED_TABLE), batch)
    oldest, _ = sorted(Path(store.root, "_retired", PATCHED_TABLE.name).iterdir())
    assert_tables_equal(spark.read.parquet(str(oldest)), numbered(spark, 0, 1_000))


def test_interleaved_version_from_another_writer_is_retained(spark, store, frame):
    other_store = TableStore(spark, store.root)
    for version, writer in enumerate([store, other_store, store, store, store]):
        writer.publish(UNPARTITIONED_TABLE, frame([(version, "a")], SCHEMA))
    retired = list_data_files(Path(store.root, "_retired"))
    assert [pq.read_table(file)["key"][0].as_py() for file in retired] == [0, 1, 3]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    [file] = scratch.materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
    assert spark.conf.get(scratch.CHECKPOINT_DIR_KEY) in file


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_dir = scratch.create_scratch_folder(spark, "before")
    with scratch.scratch_scope():
        [scoped_dir] = run_concurrently(
            spark, lambda: scratch.create_scratch_folder(spark, "within")
        )
        assert Path(scoped_dir).exists()
    assert Path(outer_dir).exists() and not Path(scoped_dir).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_KEY):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
