import gzip
import hashlib
import random
from base64 import b32encode

import pytest
from pyspark.errors import AnalysisException, PythonException

from tests.llm.texts import EDGE_CASE_TEXTS, sort_by_repr, generate_text
from tests.stops import Stopped, fail_on_nth_move
from tunemart.llm.warc import parse_records, read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string"
SMALL_SIZE_LIMITS = {"file_bytes": 6_000, "shard_bytes": 40_000}


@pytest.fixture(scope="module")
def pages():
    """Return synthetic pages, including a URL and an HTML body that attempt header injection."""
    rng = random.Random(0)
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\n",
        *(generate_text(rng, 60) for _ in range(70)),
    ]
    rows = [(n, f"https://example.com/{n}", rng.choice(bodies)) for n in range(-3, 150)]
    edge_cases = [(None, None, rows[9][2]), (5, "a\r\nWARC-Type: é", "same id")]
    edge_cases.append((200, "", generate_text(rng, 9_000)))
    return rng.sample([*rows, rows[0], *edge_cases], len(rows) + 4)


def read_archives(directory):
    return {
        file.name: file.read_bytes() for file in sorted(directory.glob("*.warc.gz"))
    }


@pytest.mark.parametrize("least", [0, 20])
def test_pages_round_trip_as_response_or_revisit_records(
    spark, frame, tmp_path, pages, least
):
    pages_df = frame(pages, PAGES_SCHEMA).selectExpr("*", "1 AS payload", "2 AS shard")
    write_warc(pages_df, str(tmp_path), min_revisit_bytes=least, **SMALL_SIZE_LIMITS)
    expected, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages, key=lambda row: (row[0] is None, row[0])):
        payload = (html or "").encode()
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        if payload in first_id_by_payload and len(payload) >= least:
            expected.append(
                (
                    page_id,
                    "revisit",
                    first_id_by_payload[payload],
                    len(payload),
                    digest,
                    None,
                )
            )
        else:
            first_id_by_payload[payload] = page_id
            expected.append((page_id, "response", None, len(payload), digest, payload))

    records = read_warc(spark, str(tmp_path)).collect()
    assert sort_by_repr((row[0], *row[2:7]) for row in records) == sort_by_repr(
        expected
    )
    records_by_id = {row.record_id: row for row in records}
    assert len(records_by_id) == len(pages)
    for row in records:
        original = records_by_id[row.refers_to_record or row.record_id]
        assert (original.record_type, original.payload_digest) == (
            "response",
            row.payload_digest,
        )
    assert {"about:blank", "a%0D%0AWARC-Type:%20%C3%A9"} < {row.url for row in records}


def test_files_are_sorted_rolled_over_and_identical_after_retry(
    spark, frame, tmp_path, pages
):
    baseline_dir = tmp_path / "first"
    retry_dir = tmp_path / "second copy"
    manifest = write_warc(
        frame(pages, PAGES_SCHEMA), str(baseline_dir), **SMALL_SIZE_LIMITS
    ).collect()
    reordered_df = frame(pages[::-1], PAGES_SCHEMA).repartition(5)
    with pytest.raises(Stopped), fail_on_nth_move(1):
        write_warc(reordered_df, str(retry_dir), **SMALL_SIZE_LIMITS)
    with pytest.raises(AnalysisException):
        read_warc(spark, str(retry_dir))
    write_warc(reordered_df, str(retry_dir), **SMALL_SIZE_LIMITS)
    assert read_archives(baseline_dir) == read_archives(retry_dir) and not list(
        retry_dir.glob("*.open")
    )

    digests = {
        name: hashlib.sha256(data).hexdigest()
        for name, data in read_archives(baseline_dir).items()
    }
    assert {row.file: row.sha256 for row in manifest} == digests
    assert (
        max(row.shard for row in manifest) > 0
        and max(row.sequence for row in manifest) > 0
    )
    page_ids = []
    for name, content in read_archives(baseline_dir).items():
        with open(baseline_dir / name, "rb") as file:
            warcinfo, *records = (headers for headers, _ in parse_records(file))
        assert warcinfo["WARC-Type"] == "warcinfo"
        assert len(content) <= SMALL_SIZE_LIMITS["file_bytes"] or len(records) == 1
        page_ids += [float(headers.get("WARC-Page-ID", "inf")) for headers in records]
    assert page_ids == sorted(page_ids)


def test_reads_only_manifest_files_and_detects_corruption(spark, frame, tmp_path):
    write_warc(frame([(1, "u", "<p>true</p>")], PAGES_SCHEMA), str(tmp_path))
    [(name, content)] = read_archives(tmp_path).items()
    (tmp_path / "stray.warc.gz").write_bytes(content)
    assert read_warc(spark, str(tmp_path)).count() == 1
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"true", b"fake"))
    )
    with pytest.raises(PythonException, match="damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_manifest(spark, frame, tmp_path):
    assert write_warc(frame([], PAGES_SCHEMA), str(tmp_path)).collect() == []
    assert read_warc(spark, str(tmp_path)).collect() == []
