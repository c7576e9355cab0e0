"""Deterministic range partitioning.

Spark's range partitioner derives its boundaries from a random sample of each input partition, so
they vary between runs. This module samples rows by key hash instead, weighted by row size. The
same rows therefore produce the same shards, regardless of input partitioning.
"""

import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    floor,
    from_json,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tunemart.scaling.ranking import with_rank
from tunemart.sources.scratch import materialize

SHARD_BYTES = 64 << 20
# Boundaries are embedded in the query plan, so cap their number. Larger corpora get larger shards.
MAX_SHARDS = 100_000

# Enough samples to keep shards within a few percent of their target size.
_SAMPLES_PER_SHARD = 1_024
_KEY_TYPE = "struct<unnamed: boolean, id: long, tie: long>"


def sort_key(id_col: str, tiebreaker: Column) -> Column:
    """Build a key that sorts by integer id, nulls last, then by a hash that can split hot keys."""
    id_value = coalesce(col(id_col).cast("long"), lit(0))
    return struct(isnull(id_col), id_value, tiebreaker).cast(_KEY_TYPE).alias("key")


def iter_shards(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield the shard id and batches of a sorted partition, or nothing if it is empty."""
    return groupby(batches, lambda batch: batch["shard"][0].as_py())


@dataclass(frozen=True)
class Ranges:
    """Range partition boundaries: the starting key of every shard except the first."""

    limits: Sequence[dict]

    @classmethod
    def fit(cls, df: DataFrame, row_size: Column, shard_bytes: int) -> "Ranges":
        """Compute ``sort_key`` boundaries so ``row_size`` sums to about ``shard_bytes`` per shard."""
        bytes_per_sample = max(shard_bytes // _SAMPLES_PER_SHARD, 1)
        # Sample each row once per bytes_per_sample of its size; the key hash rounds up or down.
        sample_count = floor(
            (row_size + pmod(xxhash64("key"), lit(bytes_per_sample))) / bytes_per_sample
        ).alias("draws")
        sampled_keys = df.select("key", sample_count).filter("draws > 0").distinct()
        sample = materialize(sampled_keys).selectExpr(
            "key", "explode(sequence(1, draws)) AS draw"
        )
        stride = greatest(
            lit(_SAMPLES_PER_SHARD), ceil(col("ranked_rows") / MAX_SHARDS)
        )
        boundaries = with_rank(sample, "key", "draw").filter(col("rank") % stride == 0)
        return cls(
            [key.asDict() for (key,) in sorted(set(boundaries.select("key").collect()))]
        )

    def sort(self, df: DataFrame, *tiebreakers: Column | str) -> DataFrame:
        """Add a ``shard`` column and repartition into one key-sorted partition per shard."""
        boundaries = from_json(lit(json.dumps(self.limits)), f"array<{_KEY_TYPE}>")
        steps = [1 << bit for bit in range(len(self.limits).bit_length(), -1, -1)]

        def binary_search_step(index, step):
            should_advance = try_element_at(boundaries, index + step) <= col("key")
            return when(should_advance, index + step).otherwise(index)

        with_shard = df.withColumn(
            "shard", aggregate(lit(steps), lit(0), binary_search_step)
        )
        partitioned = with_shard.repartitionById(len(self.limits) + 1, "shard")
        return partitioned.sortWithinPartitions("key", *tiebreakers)
