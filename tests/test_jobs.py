"""End-to-end tests for the batch jobs, mostly run through the CLI."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_tables_equal, rows, run_sql, read_query_sql
from tests.samples import (
    make_action,
    listen,
    generate_edge_case_logs,
    write_data_folder,
    write_log,
)
from tests.stops import Stopped, fail_on_nth_move
from tunemart import CheckFailedError, cli
from tunemart.operators import cleaning
from tunemart.plans import layers, marts
from tunemart.queries import inputs
from tunemart.sources import tables
from tunemart.sources.store import TableStore

QUERY_BY_TABLE = {
    tables.ENRICHED: "enriched_layer_build",
    tables.ROW_ANOMALIES: "row_anomalies",
    tables.VELOCITY_BINS: "velocity_bins",
    tables.CLEAN: "clean_layer_build",
    tables.CLEANING_SUMMARY: "cleaning_summary",
    tables.TRANSITIONS: "state_transitions",
    tables.STATE_DAILY: "state_snapshot_daily",
    **{table: table.name for table in (tables.STATE_LATEST, *tables.MARTS)},
}


@pytest.fixture(scope="module")
def finished(spark, odd_dir, tmp_path_factory):
    """Return the output store of a batch job that crashed while publishing marts and was rerun."""
    store = TableStore(spark, str(tmp_path_factory.mktemp("batch")))
    command = [
        "run",
        "--input",
        inputs.path(odd_dir, inputs.EVENT_LOG),
        "--output-dir",
        store.root,
    ]
    with pytest.raises(Stopped), fail_on_nth_move(1, involving=tables.USER_MART.name):
        cli.main(command)
    assert cli.main(command) == 0
    return store


@pytest.mark.parametrize("table", QUERY_BY_TABLE, ids=lambda table: table.name)
def test_batch_output_matches_reference_sql(finished, odd_dir, table):
    assert_tables_equal(
        finished.read(table), run_sql(read_query_sql(QUERY_BY_TABLE[table]), odd_dir)
    )


def test_batch_cleans_up_staging_directory(finished):
    assert list(Path(finished.root, "_staging").iterdir()) == []


def test_validate_dashboard_and_export_commands_print_reports(
    finished, tmp_path, capsys
):
    clean_path = finished.path(tables.CLEAN)
    marts_args = ["--marts-dir", finished.root]
    assert cli.main(["validate", "--input", clean_path, *marts_args]) == 0
    assert cli.main(["dashboard", *marts_args]) == 0
    assert cli.main(["export", *marts_args, "--output-dir", str(tmp_path)]) == 0
    stdout = capsys.readouterr().out
    assert all(
        name in stdout for name in ("file_sizes_bytes", "skip_rate", "csv_size_mib")
    )


def test_misaligned_timestamp_fails_batch_before_any_write(spark, tmp_path, capsys):
    log_path = write_log(tmp_path / "raw.parquet", [listen(at=7)])
    output_dir = tmp_path / "out"
    assert cli.main(["run", "--input", log_path, "--output-dir", str(output_dir)]) == 1
    assert "timestamps_not_aligned_to_5s" in capsys.readouterr().err
    assert not output_dir.exists()


def test_clean_layer_is_not_published_when_validation_fails(store, frame, monkeypatch):
    original_finish = cleaning.finish_clean_layer
    monkeypatch.setattr(
        cleaning,
        "finish_clean_layer",
        lambda *args: original_finish(*args).union(original_finish(*args)),
    )
    with pytest.raises(CheckFailedError, match="exact_duplicates"):
        layers.build_clean_layer(store, frame([listen()]))
    assert not store.exists(tables.CLEAN)


def test_build_marts_skips_invalid_rows_and_accepts_custom_period(store, tmp_path):
    events = [
        listen(at=0),
        listen(at=3_600),
        listen(uid=None),
        listen(organic=2),
        make_action("skip"),
    ]
    path_args = [
        "--input",
        write_log(tmp_path / "log.parquet", events),
        "--output-dir",
        store.root,
    ]
    command = [
        "--rule",
        "completed_pct=101",
        "build-marts",
        *path_args,
        "--period-seconds=3600",
    ]
    assert cli.main(command) == 0
    daily_rows = rows(
        store.read(tables.DAILY_MART),
        "time_period",
        "total_events",
        "completed_listens",
    )
    assert daily_rows == [(0, 1, 0), (1, 1, 0)]


def test_builds_narrow_marts_from_full_log(spark, store, tmp_path):
    log_path = write_log(
        tmp_path / "log.parquet", [listen(), make_action("like"), make_action("LIKE")]
    )
    report = marts.build_like_marts(spark, log_path, store.root)
    assert [row[3] for row in rows(report)] == [1, 2, 1]


def test_dashboard_fails_when_marts_are_missing(store):
    with pytest.raises(FileNotFoundError, match="mart_daily_metrics"):
        marts.refresh_dashboard(store)


def test_query_command_saves_result(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "saved")
    assert (
        cli.main(["query", "top_users", "--data-dir", odd_dir, "--save", output_path])
        == 0
    )
    assert_tables_equal(
        spark.read.parquet(output_path), run_sql(read_query_sql("top_users"), odd_dir)
    )


def test_incremental_deliveries_match_full_rebuild(spark, finished, store, odd_dir):
    shutil.copytree(finished.root, store.root)
    log_path, deliveries_path = (
        inputs.path(odd_dir, name) for name in (inputs.EVENT_LOG, inputs.DELIVERIES)
    )
    command = [
        "deliver",
        "--input",
        deliveries_path,
        "--output-dir",
        store.root,
        "--start-from",
        log_path,
    ]
    assert cli.main(command) == 0
    accepted_df = (
        spark.read.parquet(deliveries_path)
        .filter("delivery_day != 303")
        .drop("delivery_day")
    )
    rebuilt_df = cleaning.clean_rows(
        inputs.raw(spark, odd_dir).unionByName(accepted_df)
    )
    assert_tables_equal(store.read(tables.CLEAN).select(rebuilt_df.columns), rebuilt_df)
    assert (
        sum(n for (n,) in rows(store.read(tables.DAILY_MART), "total_events"))
        == rebuilt_df.count()
    )
    input_args = ["--input", store.path(tables.CLEAN)]
    assert cli.main(["validate", *input_args, "--marts-dir", store.root]) == 0

    output_args = ["--output-dir", store.root]
    assert cli.main(["compact", *output_args]) == 0
    upserted_tables = {
        t: spark.read.parquet(store.path(t)).toArrow()
        for t in tables.STATE_TABLES + tables.MARTS
    }
    assert cli.main(["build-state", *output_args]) == 0
    assert (
        cli.main(["build-marts", *input_args, *output_args, "--period-seconds=86400"])
        == 0
    )
    for table, upserted in upserted_tables.items():
        assert_tables_equal(upserted, store.read(table))


def count_changes(table, before, after):
    def index_by_key(snapshot):
        without_doubles = snapshot.select(
            [field.name for field in snapshot.schema if field.type != "double"]
        )
        return {
            tuple(row[name] for name in table.key): row
            for row in without_doubles.to_pylist()
        }

    old = index_by_key(before)
    new = index_by_key(after)
    updated_count = sum(old[key] != new[key] for key in old.keys() & new)
    return (
        table.name,
        len(old),
        len(new),
        len(new.keys() - old),
        updated_count,
        len(old.keys() - new),
    )


def test_rejects_narrow_marts_with_unknown_user_segment(
    spark, store, tmp_path, monkeypatch
):
    table = tables.NARROW_USER_MART
    original_builder = marts.MART_BUILDERS[tables.NARROW_USER_MART]
    monkeypatch.setitem(
        marts.MART_BUILDERS,
        table,
        lambda *args: original_builder(*args).replace("Cold", "Chilly"),
    )
    log_path = write_log(tmp_path / "log.parquet", [make_action("like")])
    with pytest.raises(CheckFailedError, match="segment_shares_sum_to_one"):
        marts.build_like_marts(spark, log_path, store.root)
    assert not any(map(store.exists, tables.NARROW_MARTS))


def test_content_mart_is_written_in_rank_order(store, frame, many_partitions):
    likes = [
        make_action("like", uid, item=item)
        for item in range(40)
        for uid in range(1 + item % 3)
    ]
    marts.publish_marts(store, frame(likes), [tables.CONTENT_MART])
    files = sorted(Path(store.path(tables.CONTENT_MART)).glob("part-*"))
    item_ids = [
        item for file in files for item in pq.read_table(file)["item_id"].to_pylist()
    ]
    assert len(files) > 1 and item_ids == [
        *range(2, 40, 3),
        *range(1, 40, 3),
        *range(0, 40, 3),
    ]


def test_long_report_is_not_truncated(finished, capsys):
    assert cli.main(["alerts", "--marts-dir", finished.root]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1 + 3 * 272
