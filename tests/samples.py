"""Test events and logs. All IDs and values, including the corrupt ones, are synthetic."""

import random
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import LOGS
from tunemart.queries import inputs
from tunemart.schema import (
    ACTION_TYPES,
    DELIVERY_SCHEMA,
    EVENT_SCHEMA,
    LIKE_SCHEMA,
    REQUEST_SCHEMA,
)

DAY = 86_400
WEEK = 7 * DAY


class Event(NamedTuple):
    uid: int | None
    timestamp: int | None
    item_id: int | None
    is_organic: int | None
    played_ratio_pct: int | None
    track_length_seconds: int | None
    event_type: str | None


class Logs(NamedTuple):
    events: list
    likes: list
    deliveries: list
    requests: list


def listen(uid=1, at=0, item=1, ratio=100, length=200, organic=1):
    return Event(uid, at, item, organic, ratio, length, "listen")


def make_action(event_type, uid=1, at=0, item=1, organic=1):
    return Event(uid, at, item, organic, None, None, event_type)


def make_listen_burst(size, uid=1, at=0, first_item=1_000):
    """Return listens of distinct tracks that share one user and timestamp."""
    return [listen(uid, at, first_item + n) for n in range(size)]


def to_arrow_table(rows, schema=EVENT_SCHEMA) -> pa.Table:
    schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_log(path: Path, rows, schema=EVENT_SCHEMA) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def write_data_folder(data_dir: Path, logs: Logs) -> str:
    schemas = (EVENT_SCHEMA, LIKE_SCHEMA, DELIVERY_SCHEMA, REQUEST_SCHEMA)
    for name, rows, schema in zip(LOGS, logs, schemas):
        write_log(Path(inputs.path(str(data_dir), name)), rows, schema)
    return str(data_dir)


_USERS = [-7, 0, 1, 2, 3, 2**40, 2**63 - 1]
_TRACKS = [-(2**63), 0, 5, 6, 7, 8, 9, 2**33, 2**62]
_DAYS = [0, 1, 2, 3, 6, 7, 30, 31, 33, 100, 269, 270, 271]
# Times around midnight, and exactly or just over a session gap apart.
_TIMES = [0, 5, 1_795, 1_800, 1_805, 3_605, 43_200, 84_595, 84_600, 86_395]
_CORRUPTIONS = {
    "uid": [None],
    "timestamp": [None],
    "item_id": [None],
    "is_organic": [None, 2, -1],
    "played_ratio_pct": [None, -1, 0, 2**31 - 1],
    "track_length_seconds": [None, -5, 0, 14_401, 14_400],
    "event_type": [None, "", "Like", "listen ", 'a,"b"\nc', "null", "like", "listen"],
}


def generate_edge_case_logs(seed: int) -> Logs:
    """Generate small logs with many boundary cases, nulls, duplicates, bursts and late-arriving rows."""
    rng = random.Random(seed)

    def generate_event(days):
        uid = rng.choice(_USERS)
        item = rng.choice(_TRACKS)
        timestamp = rng.choice(days) * DAY + rng.choice(_TIMES)
        organic = int(rng.random() < _USERS.index(uid) / (len(_USERS) - 1))
        if rng.random() < 0.45:
            row = make_action(
                rng.choice(("like", *ACTION_TYPES)), uid, timestamp, item, organic
            )
        else:
            ratio = rng.choice([0, 9, 10, 49, 50, 89, 90, 100, 101])
            row = listen(uid, timestamp, item, ratio, rng.randint(1, 600), organic)
        while rng.random() < 0.12:
            column = rng.choice(list(_CORRUPTIONS))
            row = row._replace(**{column: rng.choice(_CORRUPTIONS[column])})
        return row

    events = [generate_event(_DAYS) for _ in range(2_000)]
    for uid, size in enumerate((20, 21, 100, 101, 101, 150), start=10):
        timestamp = (40 + uid) * DAY
        events += [
            *make_listen_burst(size - 1, uid, timestamp, first_item=uid // 2 * 1_000),
            make_action("like", uid, timestamp),
        ]
    events += [
        listen(13, 5),
        make_action("dislike", 20, 150 * DAY, 77),
        listen(length=2**32 - 1),
    ]
    # One session that crosses three day boundaries.
    events += [listen(21, 9 * DAY + 1_800 * n, n % 7) for n in range(40, 150)]
    events += rng.sample(events, 150)

    late_events = [
        generate_event([3, 31, 120, 301, 302]) for _ in range(500)
    ] + rng.sample(events, 60)
    # These events push two bins over their thresholds and shift the long-content threshold.
    late_events += [
        listen(10, 50 * DAY),
        listen(12, 52 * DAY),
        *make_listen_burst(101, 2, 302 * DAY + 10),
    ]
    late_events += [listen(3, 301 * DAY + 5 * n, length=9_000 + n) for n in range(30)]
    deliveries = [
        (rng.randint(301, 304), *row)
        for row in late_events + rng.sample(late_events, 80)
    ]
    deliveries.append((303, *listen(at=302 * DAY + 7)))

    like_events = (row for row in events if row.event_type == "like")
    like_rows = [
        (like.uid, like.item_id, like.timestamp, like.is_organic)
        for like in like_events
    ]
    requests = [
        (n, rng.choice([*_USERS, 99, None]), rng.choice([*_TRACKS, None]), day)
        for n, day in enumerate(rng.choices([*_DAYS, -2, -1, 50, 2**62, None], k=400))
    ]
    rng.shuffle(events)
    return Logs(
        events,
        rng.choices(like_rows, k=300) + [(4, 4, 200 * DAY, 0)],
        deliveries,
        requests,
    )
