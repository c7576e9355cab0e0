"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002)."""

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct
from xxhash import xxh64_digest

from tunemart.llm.pivots import build_hamming_edges
from tunemart.llm.rows import row_hash, take_rows
from tunemart.llm.tasks import map_texts
from tunemart.scaling.graphs import connected_components
from tunemart.scaling.skew import skew_safe_join
from tunemart.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_SHINGLE_BATCH_SIZE = 60_000


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bitwise majority of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Repeated shingles count
    each time, and tied bits are zero. A text with fewer than ``shingle_words`` words is a single
    shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def compute_fingerprints(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``fingerprint`` of each full text, treating null as empty."""

    def fingerprint_batch(texts):
        raw_texts = texts.cast("binary").fill_null(b"").to_pylist()
        return {"fingerprint": [fingerprint(text, shingle_words) for text in raw_texts]}

    return map_texts(docs, fingerprint_batch, "fingerprint long", keep)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. The result is exact. Null and empty texts
    have fingerprint zero and are matched like any other. Duplicate rows are preserved. Rows with
    a null id are assigned to a component, but ``component_id`` is null only if all of its ids are
    null. Other columns are ignored.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    with_root = materialize(_with_component_root(unique_fingerprints, max_distance))
    component_ids = with_root.groupBy("root").agg(F.min("first").alias("component_id"))
    assignments = skew_safe_join(with_root, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return skew_safe_join(fingerprints, assignments, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unchanged row per component: the one with the smallest id, nulls last."""
    hashed_docs = docs.select("doc_id", "text", row_hash(docs).alias("row_hash"))
    fingerprints = compute_fingerprints(
        hashed_docs, shingle_words, keep=("doc_id", "row_hash")
    )
    precedence = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_hash")
    unique_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(precedence).alias("first"))
    )
    representatives = (
        _with_component_root(unique_fingerprints, max_distance)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
    )
    return take_rows(docs, representatives.select("first.*", lit(1).alias("copies")))


def _with_component_root(
    unique_fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Add ``root``, the smallest fingerprint in the component. Expects one row per fingerprint."""
    components = connected_components(
        build_hamming_edges(unique_fingerprints.select("fingerprint"), max_distance)
    )
    joined = unique_fingerprints.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return joined.withColumn("root", coalesce("root", "fingerprint"))
