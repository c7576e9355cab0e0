"""Test that streaming results match batch results across micro-batch splits and crashes."""

import random
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_tables_equal, rows, run_sql, read_query_sql
from tests.samples import (
    DAY,
    make_listen_burst,
    listen,
    generate_edge_case_logs,
    write_log,
)
from tests.stops import Stopped
from tunemart import MissingColumnsError
from tunemart.operators import marts
from tunemart.queries import inputs
from tunemart.schema import EVENT_SCHEMA, LIKE_SCHEMA
from tunemart.streaming import events, metrics, runtime, users

LOGS = generate_edge_case_logs(seed=1)
DELIVERED_EVENTS = [row[1:] for row in LOGS.deliveries]
STREAMS = {
    "stream_valid_events": (
        events.land_valid_events,
        events.VALID_EVENTS,
        DELIVERED_EVENTS,
    ),
    "stream_velocity_alerts": (
        events.raise_velocity_alerts,
        events.ALERTS,
        LOGS.events,
    ),
    "stream_daily_metrics": (
        metrics.track_daily_metrics,
        metrics.DAILY_METRICS,
        DELIVERED_EVENTS,
    ),
    "stream_tier_traffic": (
        metrics.track_tier_traffic,
        metrics.TIER_TRAFFIC,
        DELIVERED_EVENTS,
    ),
    "stream_latest_state": (users.track_latest_state, users.LATEST_STATE, LOGS.events),
    "stream_user_segments": (
        users.track_user_segments,
        users.USER_SEGMENTS,
        LOGS.likes,
    ),
}


@contextmanager
def crash_after_batch(job, crash_batch_id):
    """Fail a job after the given micro-batch is written but before its checkpoint commit."""

    def start(stream, store, table, handle_batch, *args, **options):
        def handle_and_crash(batch, batch_id):
            handle_batch(batch, batch_id)
            if batch_id == crash_batch_id:
                raise Stopped

        return runtime.start(stream, store, table, handle_and_crash, *args, **options)

    with (
        patch(f"{job.__module__}.start", start),
        pytest.raises(StreamingQueryException, match="Stopped"),
    ):
        yield


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_result_after_replay(
    spark, store, tmp_path, odd_dir, name
):
    job, table, log = STREAMS[name]
    schema = LIKE_SCHEMA if log is LOGS.likes else EVENT_SCHEMA
    shuffled = random.Random(0).sample(log, len(log))
    for file_index in range(2):
        write_log(
            tmp_path / "in" / f"{file_index}.parquet", shuffled[file_index::3], schema
        )
    stream = runtime.read_stream(spark, str(tmp_path / "in"), schema, files_per_batch=1)
    needs_tiers = job is metrics.track_tier_traffic
    tiers = (
        [marts.compute_content_tiers(inputs.clean(spark, odd_dir))]
        if needs_tiers
        else []
    )

    with crash_after_batch(job, 1):
        job(stream, store, *tiers).awaitTermination()
    write_log(tmp_path / "in" / "2.parquet", shuffled[2::3], schema)
    job(stream, store, *tiers).awaitTermination()
    assert_tables_equal(
        store.read(table).drop("batch_id"), run_sql(read_query_sql(name), odd_dir)
    )


def test_invalid_rows_are_quarantined_exactly_once_after_replay(spark, store, tmp_path):
    write_log(
        tmp_path / "in" / "0.parquet",
        [listen(), listen(ratio=None), listen(ratio=None)],
    )
    stream = runtime.read_stream(spark, str(tmp_path / "in"), EVENT_SCHEMA)
    with crash_after_batch(events.land_valid_events, 0):
        events.land_valid_events(stream, store).awaitTermination()
    events.land_valid_events(stream, store).awaitTermination()
    assert store.read(events.VALID_EVENTS).count() == 1
    assert store.read(events.INVALID_EVENTS).count() == 2


def test_daily_metrics_are_retracted_when_late_event_crosses_bot_threshold(
    spark, store, tmp_path
):
    write_log(tmp_path / "in" / "0.parquet", [*make_listen_burst(100), listen(at=DAY)])
    stream = runtime.read_stream(spark, str(tmp_path / "in"), EVENT_SCHEMA)
    query = metrics.track_daily_metrics(stream, store, interval="200 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(store.read(metrics.DAILY_METRICS), "total_events") == [(1,), (100,)]
        late_file = Path(write_log(tmp_path / "1.parquet", [listen(item=2)]))
        late_file.rename(tmp_path / "in" / late_file.name)
        query.processAllAvailable()
        assert rows(store.read(metrics.DAILY_METRICS), "time_period") == [(1,)]
    finally:
        query.stop()


def test_read_stream_rejects_missing_directory_and_missing_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        runtime.read_stream(spark, str(tmp_path / "in"), EVENT_SCHEMA)
    write_log(tmp_path / "in" / "0.parquet", [], LIKE_SCHEMA)
    with pytest.raises(MissingColumnsError, match="event_type"):
        runtime.read_stream(spark, str(tmp_path / "in"), EVENT_SCHEMA)
