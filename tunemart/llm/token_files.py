"""Compressed, random-access token id files for training jobs.

A shard's token ids are split into fixed-length chunks. Each chunk is transposed into planes, one
per byte or bit of an id, and each plane is compressed as a separate zstandard frame. A file
contains, in order:

- the frames, in chunk order;
- the chunk index: the end offset of every frame, as little-endian 64-bit integers;
- one ``_DOCUMENT_DTYPE`` record per document;
- a JSON footer with the layout and counts, the footer length in four bytes, and ``_MAGIC``.
"""

import json
import os
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, xxhash64

from tunemart.llm.arrays import lengths_to_offsets, run_offsets
from tunemart.llm.files import FILE_FIELDS, SharedFolder
from tunemart.llm.sharding import SHARD_BYTES, Ranges, iter_shards, sort_key
from tunemart.llm.tasks import rows_to_columns, map_partitions, split_batches
from tunemart.llm.tokenizer import shared_encoder
from tunemart.llm.words import unflatten

CHUNK_IDS = 1 << 17

_MAGIC = b"TOKPLAN1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("unnamed", "?"), ("n_tokens", "<i8")])
_SHARD_FIELDS = f"{FILE_FIELDS}, shard int, documents long, tokens long"
_MANIFEST_FIELDS = f"{_SHARD_FIELDS}, start long"
_IDS_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class TokenFileLayout:
    """Chunk layout: ``chunk_ids`` ids of ``id_bytes`` each, in ``"byte"`` or ``"bit"`` planes."""

    id_bytes: int
    planes: str
    chunk_ids: int

    def __post_init__(self):
        if self.planes not in ("byte", "bit"):
            raise ValueError(f"Planes are 'byte' or 'bit', not {self.planes!r}")

    @property
    def planes_per_chunk(self) -> int:
        """The number of planes, and therefore frames, per chunk."""
        return self.id_bytes * (8 if self.planes == "bit" else 1)

    def transpose(self, ids: np.ndarray) -> list[bytes]:
        """Split a chunk of token ids into planes, least significant first."""
        planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T[: self.id_bytes]
        if self.planes == "bit":
            planes = [
                np.packbits(plane & 1 << bit) for plane in planes for bit in range(8)
            ]
        return [np.ascontiguousarray(plane).tobytes() for plane in planes]

    def restore(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct a chunk's ``count`` token ids from its planes."""
        ids = np.zeros(count, "<u4")
        for plane_index, plane in enumerate(planes):
            values = np.frombuffer(plane, np.uint8)
            if self.planes == "bit":
                ids |= np.unpackbits(values, count=count).astype("<u4") << plane_index
            else:
                ids |= values.astype("<u4") << 8 * plane_index
        return ids


class TokenFile:
    """Random-access reader for the ``documents`` and token ids of an open file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_start = file.size() - 4 - len(_MAGIC)
        trailer = file.read_at(4 + len(_MAGIC), max(trailer_start, 0))
        if trailer[4:] != _MAGIC:
            raise ValueError("Not a complete token file")
        footer_bytes = int.from_bytes(trailer[:4], "little")
        footer = json.loads(file.read_at(footer_bytes, trailer_start - footer_bytes))
        self._layout = TokenFileLayout(**footer["layout"])
        index_data = file.read_at(
            trailer_start - footer_bytes - footer["index_at"], footer["index_at"]
        )
        self._frames = np.append(0, np.frombuffer(index_data, "<i8", footer["frames"]))
        self.documents = np.frombuffer(
            index_data, _DOCUMENT_DTYPE, offset=8 * footer["frames"]
        )
        self._tokens = int(self.documents["n_tokens"].sum())

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the chunks that contain them."""
        chunk_size = self._layout.chunk_ids
        chunks = map(
            self._chunk,
            range(start // chunk_size, -(-min(stop, self._tokens) // chunk_size)),
        )
        return np.concatenate([np.zeros(0, "<u4"), *chunks])[start % chunk_size :][
            : stop - start
        ]

    def _chunk(self, chunk_index: int) -> np.ndarray:
        num_planes = self._layout.planes_per_chunk
        chunk_size = self._layout.chunk_ids
        offsets = self._frames[
            chunk_index * num_planes : (chunk_index + 1) * num_planes + 1
        ]
        compressed, offsets = (
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]),
            offsets - offsets[0],
        )
        planes = [
            zstandard.decompress(compressed[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        return self._layout.restore(
            planes, min(chunk_size, self._tokens - chunk_index * chunk_size)
        )


def write_tokens(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_id: int,
    by_word: bool = False,
    planes: str = "byte",
    chunk_ids: int = CHUNK_IDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id`` and write the token ids in ``doc_id`` order.

    Returns the manifest, with one row per file. A null or empty text is written as ``eos_id``
    alone. Null ids sort last, rows sharing an id are ordered by text hash, and duplicate rows are
    preserved. Empty input produces an empty manifest. Other columns are ignored. Fails if the
    output folder is already committed. See ``Encoder`` for ``by_word``.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(shared_encoder(tokenizer_json, by_word).highest_id, eos_id)
    layout = TokenFileLayout(-(-max_token_id.bit_length() // 8), planes, chunk_ids)
    folder = SharedFolder.at(spark, location)

    def encode_batches(batches, doc_records):
        # Each task has one core, so a tokenizer thread pool would only waste memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = shared_encoder(tokenizer_json, by_word)
        for batch in split_batches(batches, "text"):
            ids, offsets = encoder.encode(batch["text"])
            doc_records.append(_document_records(batch["key"], np.diff(offsets) + 1))
            yield np.insert(ids, offsets[1:], eos_id)

    def write_shard(partition):
        for shard, batches in iter_shards(partition):
            doc_records = []
            parts = _serialize_file(
                encode_batches(batches, doc_records), doc_records, layout
            )
            entry = folder.put(f"tokens-{shard:06}", "planes", parts)
            lengths = np.concatenate(doc_records)["n_tokens"]
            shard_stats = {
                "shard": shard,
                "documents": len(lengths),
                "tokens": lengths.sum(),
            }
            yield rows_to_columns([entry | shard_stats])

    text = coalesce(col("text").cast("string"), lit(""))
    keyed_docs = docs.select(sort_key("doc_id", xxhash64(text)), text.alias("text"))
    ranges = Ranges.fit(
        keyed_docs, octet_length("text") + _DOCUMENT_DTYPE.itemsize, shard_bytes
    )
    files = map_partitions(ranges.sort(keyed_docs), write_shard, _SHARD_FIELDS)
    # There is only one row per shard, so an unpartitioned window is safe.
    start_offset = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    folder.commit(files.withColumn("start", start_offset))
    return folder.manifest(spark, _MANIFEST_FIELDS)


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    The ids are little-endian unsigned 32-bit integers. A corrupt plane fails checksum validation.
    """
    folder = SharedFolder.at(spark, location)

    def read_files(batches):
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with folder.open(entry["file"]) as file:
                yield from _read_documents(TokenFile(file), entry["start"])

    schema_ddl = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        folder.manifest(spark, _MANIFEST_FIELDS), read_files, schema_ddl
    )


def _document_records(keys: pa.StructArray, lengths: np.ndarray) -> np.ndarray:
    doc_ids, null_mask = (
        keys.field(name).to_numpy(zero_copy_only=False) for name in ("id", "unnamed")
    )
    return np.rec.fromarrays([doc_ids, null_mask, lengths], _DOCUMENT_DTYPE)


def _serialize_file(
    id_batches: Iterable[np.ndarray], doc_records: list, layout: TokenFileLayout
) -> Iterator[bytes]:
    """Yield the file's bytes. ``doc_records`` is read only after ``id_batches`` is exhausted."""
    compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
    frame_sizes = []
    for chunk in _iter_chunks(id_batches, layout.chunk_ids):
        for frame in map(compressor.compress, layout.transpose(chunk)):
            frame_sizes.append(len(frame))
            yield frame
    yield np.cumsum(frame_sizes, dtype="<i8").tobytes()
    yield from (records.tobytes() for records in doc_records)
    metadata = {
        "layout": asdict(layout),
        "frames": len(frame_sizes),
        "index_at": sum(frame_sizes),
    }
    footer = json.dumps(metadata).encode()
    yield footer + len(footer).to_bytes(4, "little") + _MAGIC


def _iter_chunks(
    id_batches: Iterable[np.ndarray], chunk_size: int
) -> Iterator[np.ndarray]:
    buffer = np.zeros(0, "<u4")
    for ids in id_batches:
        buffer = np.concatenate([buffer, ids])
        *full_chunks, buffer = np.split(
            buffer, range(chunk_size, len(buffer) + 1, chunk_size)
        )
        yield from full_chunks
    if len(buffer):
        yield buffer


def _read_documents(file: TokenFile, base_offset: int) -> Iterator[dict]:
    doc_offsets = lengths_to_offsets(file.documents["n_tokens"])
    batch_offsets = run_offsets(doc_offsets[:-1] // _IDS_PER_BATCH)
    for start, end in zip(batch_offsets, batch_offsets[1:]):
        doc_records = file.documents[start:end]
        offsets = doc_offsets[start : end + 1]
        ids = unflatten(file.ids(offsets[0], offsets[-1]), 4 * (offsets - offsets[0]))
        yield {
            "doc_id": pa.array(
                doc_records["doc_id"].copy(), mask=doc_records["unnamed"].copy()
            ),
            "start": offsets[:-1] + base_offset,
            "n_tokens": np.diff(offsets),
            "ids": ids.cast(pa.binary()),
        }
