"""Broadcast limits and partition sizing that bound driver and task memory at any table size."""

import math
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame

from tunemart.sources.filesystem import FileSystem

MAX_BROADCAST_KEYS = 100_000
# About a million events in Parquet, which one task can sort and aggregate in memory.
TASK_BYTES = 8 << 20


def is_broadcastable(keys_df: DataFrame) -> bool:
    """Return whether a materialized key table is small enough to broadcast."""
    return keys_df.count() <= MAX_BROADCAST_KEYS


def with_join_hint(keys_df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a materialized key table that is too large to broadcast.

    By default, Spark decides from the file size. A key that takes five bytes on disk takes
    about a hundred in the hash table that the driver builds.
    """
    return keys_df if is_broadcastable(keys_df) else keys_df.hint("merge")


def estimate_num_partitions(rows: DataFrame) -> int:
    """Estimate a partition count from the size of the input files, without reading any data."""
    filesystems, total_bytes = {}, 0
    for uri in rows.inputFiles():
        if (fs_key := urlsplit(uri)[:2]) not in filesystems:
            filesystems[fs_key] = FileSystem(rows.sparkSession, unquote(uri))
        total_bytes += filesystems[fs_key].size_bytes(unquote(uri))
    return math.ceil(total_bytes / TASK_BYTES)


def repartition_by_file_size(rows: DataFrame, *key: Column | str) -> DataFrame:
    """Hash-partition rows by ``key``, scaling the partition count with the input file size.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, but events are many times
    larger in memory. AQE picks the count only if filling the cores already gives enough partitions.
    """
    spark = rows.sparkSession
    num_partitions = estimate_num_partitions(rows)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return rows.repartition(*key)
    return rows.repartition(num_partitions, *key)
