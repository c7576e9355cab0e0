"""Merge-on-read patches: upserted rows of a keyed table, and tombstones for its deleted keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from tunemart.frames import not_matching, union_with_labels
from tunemart.scaling.ranking import top_per_group

_TOMBSTONE_COLUMN = "_deleted"
# Tiered compaction: every 8th patch merges the previous 7, every 64th the previous 63, and so on.
# Readers open few patches, and a row is rewritten only a few times before the table is compacted.
_COMPACTION_FAN_IN = 8


def build_patch(upserts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Build a patch from the upserts, adding a tombstone for each key without an upserted row."""
    patches = [
        keys_df.withColumn(_TOMBSTONE_COLUMN, lit(True)),
        upserts_df.withColumn(_TOMBSTONE_COLUMN, lit(False)),
    ]
    return merge_patches(patches, keys_df.columns).select(
        *upserts_df.columns, _TOMBSTONE_COLUMN
    )


def merge_patches(patches: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Merge patches, ordered oldest first, keeping the latest record for each key."""
    if len(patches) == 1:
        return patches[0]
    versioned_df = union_with_labels("_number", dict(enumerate(patches)))
    return top_per_group(versioned_df, key, [desc("_number")], 1).drop(
        "_number", "rank"
    )


def apply_patch(
    base_df: DataFrame, patch_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Apply a patch's upserts and deletes to a table.

    ``keys_df`` holds the patch's keys. If it is small, the base table is not shuffled.
    """
    upserts_df = patch_df.filter(~col(_TOMBSTONE_COLUMN)).drop(_TOMBSTONE_COLUMN)
    return not_matching(base_df, keys_df).unionByName(upserts_df)


def read(path: str, base_df: DataFrame) -> DataFrame:
    """Read a patch using the schema of ``base_df`` plus the tombstone column."""
    schema = base_df.withColumn(_TOMBSTONE_COLUMN, lit(False)).schema
    return base_df.sparkSession.read.schema(schema).parquet(path)


def plan_next_patch(names: Sequence[str]) -> tuple[str, list[str]]:
    """Return the name of the next patch and the existing patches to compact into it."""
    ranges = {name: tuple(map(int, name.split("-"))) for name in names}
    last_seq = 1 + max((end for _, end in ranges.values()), default=0)
    length = 1
    while last_seq % (length * _COMPACTION_FAN_IN) == 0:
        length *= _COMPACTION_FAN_IN
    first_seq = last_seq - length + 1
    return f"{first_seq:08}-{last_seq:08}", [
        name for name in sort_patch_names(names) if ranges[name][0] >= first_seq
    ]


def sort_patch_names(names: Sequence[str]) -> list[str]:
    """Sort patch names from oldest to newest."""
    return sorted(names, key=lambda name: name.partition("-")[2])
