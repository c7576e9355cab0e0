"""Shuffle a full event log once, bit-packed and into enough partitions, for high-cardinality work.

When nearly every event is its own group, map-side aggregation does not shrink the shuffle. It
only makes each task buffer its entire input and spill to disk.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tunemart.functions import packing
from tunemart.functions.events import day_index
from tunemart.rules import Rules
from tunemart.scaling.sizing import repartition_by_file_size
from tunemart.scaling.skew import split_hot_groups

SaltFunction = Callable[[Column | str], Column]


def repartition_packed(
    packed_df: DataFrame,
    *key: Column | str,
    beside: str | None = None,
    lane: SaltFunction | None = None
) -> DataFrame:
    """Repartition by file size, interleaving ``details`` with the ID column ``beside`` for the shuffle.

    An ID that is not a ``bigint`` is shuffled unchanged. The key must not reference the ID, except
    through ``lane``: a salt function of the ID, whose result is appended to the partition key and
    added as the ``lane`` column.
    """
    shuffle_df, restored_cols = packed_df, {}
    if dict(packed_df.dtypes).get(beside) == "bigint":
        shuffle_df = packed_df.withColumns(packing.interleave_halves(beside)).drop(
            beside, "details"
        )
        restored_cols = packing.deinterleave_halves(beside)
    salt_cols = {"lane": lane(restored_cols.get(beside, beside))} if lane else {}
    repartitioned_df = repartition_by_file_size(shuffle_df, *key, *salt_cols.values())
    return repartitioned_df.withColumns(restored_cols | salt_cols).select(
        *packed_df.columns, *salt_cols
    )


def repartition_events(
    events_df: DataFrame,
    *key: Column | str,
    beside: str | None = None,
    lane: SaltFunction | None = None
) -> DataFrame:
    """Repartition by file size, packing the type, source and playback columns for the shuffle.

    Events are packed only if all of those columns are present. ``beside`` and ``lane`` work as in
    ``repartition_packed``, and apply only to packed events.
    """
    dtypes = dict(events_df.dtypes)
    if not set(packing.PACKED_COLUMNS) <= set(dtypes):
        return repartition_by_file_size(events_df, *key)
    packed_df = events_df.selectExpr("*", *packing.PACK_WITH_FALLBACK).drop(
        *packing.PACKED_COLUMNS
    )
    unpacked_cols = {
        name: expr(sql).cast(dtypes[name])
        for name, sql in packing.UNPACK_WITH_FALLBACK.items()
    }
    repartitioned_df = repartition_packed(
        packed_df, *key, beside=beside, lane=lane
    ).withColumns(unpacked_cols)
    return repartitioned_df.select(*events_df.columns, *(["lane"] if lane else []))


def partition_by_user_day(events_df: DataFrame, rules: Rules) -> list[DataFrame]:
    """Add ``day`` and return the events as one or two DataFrames, never splitting a user-day.

    The first is partitioned by ``uid`` and ``day``, so grouping by a key that includes both needs
    no further shuffle. The second, if any, holds the user-days too large for one task, unshuffled.
    """
    regular_df, hot_df = split_hot_groups(
        events_df, ["uid", day_index()], rules.hot_group_rows
    )
    dfs = (repartition_events(regular_df, "uid", day_index(), beside="item_id"), hot_df)
    return [df.withColumn("day", day_index()) for df in dfs if df is not None]
