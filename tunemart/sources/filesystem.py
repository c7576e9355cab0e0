"""File operations on any Hadoop-compatible storage: HDFS, an object store or a local disk."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file rather than a directory. The path must exist."""
        return self._fs.getFileStatus(self._path(path)).isFile()

    def data_names(self, directory: str) -> list[str]:
        """List a directory's entry names in sorted order, excluding hidden and metadata entries."""
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_bytes(self, path: str) -> int:
        """Return the total size in bytes of the files at or under the path."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def touch(self, path: str) -> None:
        """Create an empty file."""
        self._fs.createNewFile(self._path(path))

    def write(self, path: str, content: bytes) -> None:
        """Write a small file. The path must not already exist."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def remove_own(self, path: str) -> None:
        """Recursively delete a path. Use only on paths that the caller created during this run."""
        self._fs.delete(self._path(path), True)

    def qualified(self, path: str) -> str:
        """Qualify the path with its scheme and authority, so it resolves the same on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self._fs.mkdirs(self._path(target).getParent())
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")


class TemporaryFolder(FileSystem):
    """A uniquely named directory that is deleted on ``discard`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(spark, parent_dir)
        self.location = f"{parent_dir}/{prefix}-{uuid4().hex}"
        self._own = self._path(self.location)
        self._fs.mkdirs(self._own)
        self._fs.deleteOnExit(self._own)

    def discard(self) -> None:
        """Delete the temporary directory and its contents."""
        self.remove_own(self.location)
        self._fs.cancelDeleteOnExit(self._own)
