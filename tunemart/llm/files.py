"""Direct file I/O from Spark tasks, with manifest-based commits.

Each file is written under a temporary name and then renamed to include its content hash. Writes
are therefore idempotent: a retried task produces the same name and bytes. A file is committed
only once its folder's manifest lists it, and the manifest is published with a single rename
after all tasks finish.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tunemart.sources.filesystem import FileSystem

FILE_FIELDS = "file string, file_bytes long, sha256 string"

_MANIFEST = "manifest"


@dataclass(frozen=True)
class SharedFolder:
    """A folder on HDFS, S3, GCS or a shared mount that both Spark and pyarrow can access."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "SharedFolder":
        """Return the folder at ``location``, resolved to a fully qualified URI as Spark would."""
        return cls(FileSystem(spark, location).qualified(location))

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in the folder for random-access reads."""
        filesystem, folder = self._locate()
        return filesystem.open_input_file(f"{folder}/{name}")

    def parquet_batches(self) -> Iterator[pa.RecordBatch]:
        """Stream the folder's Parquet files as record batches."""
        filesystem, folder = self._locate()
        for entry in filesystem.get_file_info(fs.FileSelector(folder)):
            if entry.extension == "parquet":
                with filesystem.open_input_file(entry.path) as file:
                    yield from pq.ParquetFile(file).iter_batches(
                        10_000, use_threads=False
                    )

    def put(self, stem: str, extension: str, chunks: Iterable[bytes]) -> dict:
        """Stream byte chunks into a new file and return its metadata as a ``FILE_FIELDS`` row."""
        filesystem, folder = self._locate()
        filesystem.create_dir(folder)
        temp_path = f"{folder}/_{stem}-{uuid4().hex}.open"
        digest = hashlib.sha256()
        size = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            for chunk in chunks:
                digest.update(chunk)
                size += file.write(chunk)
        name = f"{stem}-{digest.hexdigest()[:16]}.{extension}"
        if filesystem.get_file_info(f"{folder}/{name}").is_file:
            filesystem.delete_file(temp_path)
        else:
            filesystem.move(temp_path, f"{folder}/{name}")
        return {"file": name, "file_bytes": size, "sha256": digest.hexdigest()}

    def commit(self, files_df: DataFrame) -> None:
        """Run the job that writes and lists the files, then publish the list as the manifest."""
        filesystem = FileSystem(files_df.sparkSession, self.uri)
        manifest_path = f"{self.uri}/{_MANIFEST}"
        if filesystem.exists(manifest_path):
            raise FileExistsError(f"{self.uri} already holds committed files")
        staging_path = f"{self.uri}/_{_MANIFEST}-{uuid4().hex}"
        files_df.write.json(staging_path)
        filesystem.move(staging_path, manifest_path)

    def manifest(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the manifest of committed files into as many partitions as there are files."""
        files_df = spark.read.schema(schema).json(
            f"{self.uri}/{_MANIFEST}", mode="FAILFAST"
        )
        return files_df.repartition(max(files_df.count(), 1))

    def _locate(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(
            quote(self.uri.replace("s3a://", "s3://", 1), safe=":/@")
        )
