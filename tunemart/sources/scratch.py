"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tunemart.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_checkpoint_dir_lock = Lock()
_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset, and then gets a local one.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = checkpoint_dir or tempfile.mkdtemp(prefix="tunemart-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared directory that is deleted when the current scope or application ends."""
    temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), prefix)
    _scoped_folders.get([]).append(temp_dir)
    return temp_dir.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so long-running loops do not leak them."""
    temp_dirs: list[TemporaryFolder] = []
    token = _scoped_folders.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch Parquet table and reading it back.

    Downstream plans get column pruning and accurate size statistics. Spark therefore broadcasts
    the table in a join if it is under the session's broadcast threshold, and shuffles it otherwise.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'intermediate')}/rows"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage, preserving partitioning and order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
