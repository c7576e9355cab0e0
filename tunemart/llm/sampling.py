"""Deterministic, bounded-size sampling that is independent of partitioning and row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

_HASH_RANGE = 1 << 62


def draw(df: DataFrame, sample_size: int, *hash_cols: Column | str) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows with the lowest hash of ``hash_cols``.

    The hash is added as the ``lot`` column. A plain top-k would collect ``sample_size`` rows from
    every task, so the rows are counted first and prefiltered by a hash threshold. Only the few
    that are likely to be selected get shuffled.
    """
    fraction = min((2 * sample_size + 100) / max(df.count(), 1), 1)
    hashed = df.withColumn("lot", pmod(xxhash64(*hash_cols), lit(_HASH_RANGE)))
    return (
        hashed.filter(col("lot") < int(fraction * _HASH_RANGE))
        .distinct()
        .orderBy("lot")
        .limit(sample_size)
    )
