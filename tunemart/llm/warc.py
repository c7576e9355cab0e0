"""Deterministic writer and validating reader for WARC 1.1 archives of web pages.

Records are range-partitioned and sorted by page id into shards, and each shard rolls over to a new
file based on compressed size. Each record is a separate gzip member. Headers, record ids and
digests derive from the input rows, never from a clock or random source, so reruns are
byte-identical.
"""

import gzip
import hashlib
import io
import string
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    sha2,
    unhex,
    when,
    xxhash64,
)

from tunemart.frames import union_by_name
from tunemart.llm.files import FILE_FIELDS, SharedFolder
from tunemart.llm.sharding import SHARD_BYTES, Ranges, iter_shards, sort_key
from tunemart.llm.tasks import (
    BATCH_BYTES,
    rows_to_columns,
    map_partitions,
    split_batches,
)
from tunemart.scaling.skew import skew_safe_join
from tunemart.sources.scratch import materialize

TARGET_FILE_BYTES = 16 << 20
EPOCH_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"
_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADER_BYTES = 512
_MANIFEST_FIELDS = f"{FILE_FIELDS}, shard int, sequence int"
_RECORD_FIELDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary, record_id string, refers_to_record string, file string"
)


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    captured_at: str = EPOCH_DATE,
    file_bytes: int = TARGET_FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write one WARC record per (page_id, url, html) row and return the file manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest page id is stored as
    a response and the rest, including exact duplicate rows, as revisit records. A file exceeds
    ``file_bytes`` only if a single record does.

    Null html becomes an empty payload and a null url becomes ``about:blank``. Spaces, control
    characters and non-ASCII characters in urls are percent-encoded. Null ids sort last and extra
    columns are ignored. Empty input produces an empty manifest. Writing to an already committed
    folder raises an error.
    """
    spark = pages.sparkSession
    folder = SharedFolder.at(spark, location)
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    captures_df = (
        pages.select(col("page_id").cast("long"), col("url").cast("string"), payload)
        .withColumn("content", unhex(sha2("payload", 256)))
        .select("*", sort_key("page_id", xxhash64("content")))
    )
    metadata_df = materialize(
        captures_df.select("key", "content", length("payload").alias("size"))
    )
    ranges = Ranges.fit(metadata_df, col("size") + _HEADER_BYTES, shard_bytes)
    # Duplicate marker rows sort just ahead of their pages, which avoids joining the payloads.
    markers_df = _find_duplicate_payloads(
        metadata_df.filter(col("size") >= min_revisit_bytes)
    )
    sorted_df = ranges.sort(
        union_by_name(captures_df, markers_df), "content", isnull("original"), "url"
    )

    def write_shard(partition):
        for shard, batches in iter_shards(partition):
            rows = chain.from_iterable(
                batch.to_pylist() for batch in split_batches(batches, "payload")
            )
            file_records = _assign_records_to_files(
                _serialize_records(rows, captured_at), shard, captured_at, file_bytes
            )
            for sequence, members in groupby(file_records, itemgetter(0)):
                entry = folder.put(
                    _format_file_stem(shard, sequence),
                    "warc.gz",
                    map(itemgetter(1), members),
                )
                yield rows_to_columns([entry | {"shard": shard, "sequence": sequence}])

    manifest_df = map_partitions(sorted_df, write_shard, _MANIFEST_FIELDS)
    folder.commit(
        manifest_df.hint("rebalance").sortWithinPartitions("shard", "sequence")
    )
    return folder.manifest(spark, _MANIFEST_FIELDS)


def read_warc(spark: SparkSession, location: str, payloads: bool = True) -> DataFrame:
    """Read a folder's committed WARC files, returning one row per response or revisit record.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. ``payload``
    is null for revisits, and for all records if ``payloads`` is false. ``refers_to`` is the page
    id of the response that a revisit references. A truncated record or a digest mismatch raises
    an error.
    """
    folder = SharedFolder.at(spark, location)

    def read_files(batches):
        for name in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with folder.open(name) as file:
                rows, buffered_bytes = [], 0
                for headers, block in parse_records(io.BufferedReader(file, 1 << 20)):
                    if headers["WARC-Type"] != "warcinfo":
                        rows.append(
                            _record_to_row(headers, block, payloads) | {"file": name}
                        )
                        buffered_bytes += len(block) + _HEADER_BYTES
                    if buffered_bytes >= BATCH_BYTES:
                        yield rows_to_columns(rows)
                        rows, buffered_bytes = [], 0
                if rows:
                    yield rows_to_columns(rows)

    return map_partitions(
        folder.manifest(spark, _MANIFEST_FIELDS), read_files, _RECORD_FIELDS
    )


def parse_records(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and digest-verified block of each record in a gzipped WARC file."""
    with gzip.open(file) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError("Expected the start of a WARC record")
            lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
            headers = dict(line.decode().split(": ", 1) for line in lines)
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(4) != _HEADER_TERMINATOR
                or _compute_digest(block) != headers["WARC-Block-Digest"]
            ):
                raise ValueError(f"Record {headers['WARC-Record-ID']} is damaged")
            yield headers, block


def _find_duplicate_payloads(metadata_df: DataFrame) -> DataFrame:
    """Map each key with a duplicated content hash to the smallest such key, as ``original``."""
    original_key = when(count("*") > 1, F.min("key")).alias("original")
    duplicates_df = metadata_df.groupBy("content").agg(original_key).dropna()
    return skew_safe_join(metadata_df.drop("size"), duplicates_df, "content").distinct()


def _serialize_records(rows: Iterable[dict], date: str) -> Iterator[bytes]:
    for (page_id, content_hash), group in groupby(
        rows, lambda row: (_id(row["key"]), row["content"])
    ):
        first_row = next(group)
        original_key = first_row["original"]
        for occurrence, row in enumerate(
            group if original_key else chain([first_row], group)
        ):
            payload = row["payload"]
            headers = {
                "WARC-Target-URI": quote(
                    row["url"] or _DEFAULT_URL, safe=string.punctuation
                ),
                "WARC-Page-ID": page_id,
                "WARC-Payload-Digest": _compute_digest(payload),
                "Content-Type": "application/http; msgtype=response",
            }
            record_id = _make_record_id(page_id, content_hash.hex(), occurrence)
            http_header = _HTTP_HEADER_TEMPLATE % len(payload)
            if not original_key or (original_key == row["key"] and occurrence == 0):
                yield _build_gzip_member(
                    "response", record_id, date, headers, http_header + payload
                )
                continue
            headers["WARC-Profile"] = _REVISIT_PROFILE
            headers["WARC-Refers-To"] = _make_record_id(
                _id(original_key), content_hash.hex(), 0
            )
            headers["WARC-Refers-To-Date"] = date
            headers["WARC-Refers-To-Page-ID"] = _id(original_key)
            yield _build_gzip_member("revisit", record_id, date, headers, http_header)


def _assign_records_to_files(
    records: Iterable[bytes], shard: int, date: str, limit: int
) -> Iterator[tuple]:
    """Yield (file sequence number, record) pairs, starting each file with a warcinfo record."""
    sequence, file_size = -1, limit
    for record in records:
        if file_size + len(record) > limit:
            sequence += 1
            warcinfo = _build_gzip_member(
                "warcinfo",
                _make_record_id(
                    _format_file_stem(shard, sequence), _compute_digest(record)
                ),
                date,
                {"Content-Type": "application/warc-fields"},
                b"software: tunemart\r\nformat: WARC File Format 1.1\r\n",
            )
            file_size = len(warcinfo)
            yield sequence, warcinfo
        file_size += len(record)
        yield sequence, record


def _build_gzip_member(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
    } | headers
    fields |= {
        "WARC-Block-Digest": _compute_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    compressor = zlib.compressobj(wbits=16 + zlib.MAX_WBITS)
    record = b"".join(
        [b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, _HEADER_TERMINATOR]
    )
    return compressor.compress(record) + compressor.flush()


def _record_to_row(headers: dict[str, str], block: bytes, with_payload: bool) -> dict:
    http_header, _, payload = block.partition(_HEADER_TERMINATOR)
    is_response = headers["WARC-Type"] == "response"
    digest = headers["WARC-Payload-Digest"]
    if is_response and _compute_digest(payload) != digest:
        raise ValueError(
            f"The payload of record {headers['WARC-Record-ID']} is damaged"
        )
    page_id = headers.get("WARC-Page-ID")
    refers_to = headers.get("WARC-Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_bytes": (
            len(payload) if is_response else int(http_header.rpartition(b" ")[2])
        ),
        "payload_digest": digest.removeprefix("sha1:"),
        "payload": payload if is_response and with_payload else None,
        "record_id": headers["WARC-Record-ID"],
        "refers_to_record": headers.get("WARC-Refers-To"),
    }


def _id(key: dict) -> int | None:
    return None if key["unnamed"] else key["id"]


def _format_file_stem(shard: int, sequence: int) -> str:
    return f"pages-{shard:06}-{sequence:05}"


def _make_record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, '/'.join(map(str, parts)))}>"


def _compute_digest(content: bytes) -> str:
    return "sha1:" + b32encode(hashlib.sha1(content).digest()).decode()
