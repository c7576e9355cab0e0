"""Data skew handling: hot key detection, salting and skew-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnull, lit, pmod, when, xxhash64

from tunemart.scaling.sizing import estimate_num_partitions
from tunemart.sources.scratch import materialize

# Expected number of sampled rows for a group at the size limit; sets the sampling fraction.
SAMPLED_ROWS_AT_LIMIT = 20
_MIN_SALT_BUCKETS = 32
# Salt at most this many keys per task. Any less frequent key fills under an eighth of a task.
_HOT_KEYS_PER_TASK = 8


def split_hot_groups(
    rows: DataFrame, key: Sequence[Column | str], limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular groups and hot groups of more than approximately ``limit`` rows.

    Group sizes are estimated from a sample of the key columns. The estimate affects only routing:
    every row ends up in exactly one of the two DataFrames, along with the rest of its group. The
    second DataFrame is ``None`` if there are no hot groups.
    """
    hashed_df = rows.withColumn("_group", xxhash64(*key))
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / limit)
    sample = hashed_df.select("_group").sample(fraction=fraction, seed=0)
    hot_keys_df = (
        sample.groupBy("_group")
        .count()
        .filter(f"count > {limit * fraction}")
        .drop("count")
    )
    if hot_keys_df.isEmpty():
        return rows, None
    # Materialize so that both joins see the same keys and Spark can broadcast a small key set.
    hot_keys_df = materialize(hot_keys_df)
    regular_df, hot_df = (
        hashed_df.join(hot_keys_df, "_group", how) for how in ("left_anti", "left_semi")
    )
    return regular_df.drop("_group"), hot_df.drop("_group")


def materialize_key_sample(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Materialize a key sample to share across ``lane_of`` calls, or return ``None`` if not needed."""
    return (
        materialize(_sample_keys(rows, keys, limit))
        if estimate_num_partitions(rows) > 1
        else None
    )


def lane_of(
    rows: DataFrame,
    key: str,
    other: Column | str,
    limit: int,
    sample: DataFrame | None = None,
) -> Column:
    """Return a salt that spreads keys with more than approximately ``limit`` rows across tasks.

    The salt is hashed from ``other`` for hot and null keys, and is 0 for the rest, which are not
    split. As in ``split_hot_groups``, the sample affects only routing. Small inputs are not
    sampled, and all of their rows are salted.
    """
    num_partitions = estimate_num_partitions(rows)
    salt = pmod(xxhash64(other), lit(max(num_partitions, _MIN_SALT_BUCKETS)))
    if num_partitions <= 1:
        return salt
    sample = _sample_keys(rows, [key], limit) if sample is None else sample
    counts_df = (
        sample.groupBy(key)
        .count()
        .filter(col("count") > min(limit, SAMPLED_ROWS_AT_LIMIT))
    )
    sorted_counts_df = counts_df.orderBy(desc("count"), key)
    hot_keys = [
        row[key] for row in sorted_counts_df.take(_HOT_KEYS_PER_TASK * num_partitions)
    ]
    return when(col(key).isin(hot_keys) | isnull(key), salt).otherwise(0)


def skew_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows to a derived lookup table with few rows per key.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not true
    of a table just aggregated or windowed by the join key. Materializing the table fixes that.
    It also gives Spark the table's size, so a small one is broadcast and ``rows`` is not shuffled.
    """
    return rows.join(materialize(lookup_df), on, how)


def _sample_keys(rows: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    return rows.select(*keys).sample(
        fraction=min(1.0, SAMPLED_ROWS_AT_LIMIT / limit), seed=0
    )
