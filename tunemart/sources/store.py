"""A store of Parquet tables with atomic commits: readers never see a partial write.

::

    <root>/<table>/                    the published table, plain Parquet
    <root>/<table>/_patches/<a>-<b>/   upserts a through b, until they are compacted
    <root>/_staging/<table>/           a write in progress
    <root>/_retired/<table>/<stamp>/   replaced data, or leftovers from an interrupted run
    <root>/_writers/<table>/           the runs that have written the table, in order

Data is written to staging, committed with a marker file and then moved into place. Before the
marker exists, readers see the old version and the next run clears the staging folder. Afterwards,
they see the new version, reading files not yet moved from staging, and the next run finishes the
move.

Retired data is retained for rollback until its owner expires it. One exception keeps a long run
from filling the disk: data that a store instance wrote itself is deleted once it has been
superseded twice. A table must have only one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from enum import Enum
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, desc, expr

from tunemart.concurrency import run_concurrently
from tunemart.frames import not_matching
from tunemart.rules import SECONDS_PER_DAY, SECONDS_PER_WEEK
from tunemart.scaling import sizing
from tunemart.sources import patches
from tunemart.sources.filesystem import FileSystem
from tunemart.sources.logs import read_parquet
from tunemart.sources.scratch import create_scratch_folder

PARTITION_COLUMN = "part"

_PROPERTIES_FILE = "_properties.json"
# Patches are compacted when their size exceeds this fraction of the base data size.
_COMPACTION_THRESHOLD = 0.5
_MAX_CONCURRENT_PARTITIONS = 4


@dataclass(frozen=True)
class Table:
    """A table's name and storage layout.

    Attributes:
        name: The name of the table's folder.
        order: Sort columns for an unpartitioned table; a ``-`` prefix means descending.
        partitioning: A SQL expression that maps each row to an integer partition. Partitions are
            stored as subfolders, and a write replaces only the affected partitions.
        key: The primary key columns.
        patched: Whether upserts add a patch of changed rows instead of rewriting data
            (merge-on-read). This suits tables where each batch's keys are spread across the whole
            table. External tools see the table as of its last compaction.
    """

    name: str
    order: tuple[str, ...] = ()
    partitioning: str | None = None
    key: tuple[str, ...] = ()
    patched: bool = False

    def sort_columns(self) -> list[Column]:
        """Return ``order`` as sort expressions."""
        return [
            desc(name[1:]) if name.startswith("-") else asc(name) for name in self.order
        ]

    def by_week(self) -> "Table":
        """Return a copy partitioned by week. Rows with a null timestamp go to partition -1."""
        return replace(
            self, partitioning=f"coalesce(timestamp div {SECONDS_PER_WEEK}, -1)"
        )

    def by_day(self) -> "Table":
        """Return a copy partitioned by day."""
        return replace(
            self, partitioning=f"coalesce(timestamp div {SECONDS_PER_DAY}, -1)"
        )

    def by_hash(self, *columns: str, num_partitions: int = 16) -> "Table":
        """Return a copy with a fixed number of hash partitions. Large ones span many files."""
        return replace(
            self, partitioning=f"pmod(xxhash64({', '.join(columns)}), {num_partitions})"
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Sort or rebalance rows for writing. Large partitions get many tasks, small ones one."""
        if self.partitioning:
            partitioned_df = rows.withColumn(PARTITION_COLUMN, expr(self.partitioning))
            return partitioned_df.hint("rebalance", PARTITION_COLUMN).drop(
                PARTITION_COLUMN
            )
        return rows.orderBy(*self.sort_columns()) if self.order else rows

    def parts_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values of ``rows``, sorted."""
        return sorted(
            row[0] for row in rows.selectExpr(self.partitioning).distinct().collect()
        )

    def part_sizes(self, rows: DataFrame) -> dict[int, int]:
        """Return the row count of each non-empty partition."""
        return dict(rows.groupBy(expr(self.partitioning)).count().collect())

    def within(self, rows: DataFrame, partitions: Sequence[int] | None) -> DataFrame:
        """Filter rows to the given partitions, or return all rows if ``partitions`` is ``None``."""
        return (
            rows
            if partitions is None
            else rows.filter(expr(self.partitioning).isin(list(partitions)))
        )


class _CommitAction(Enum):
    """How staged data is applied. Each value is the name of its commit marker file."""

    REPLACE_TABLE = "_REPLACES_TABLE"
    REPLACE_PARTS = "_REPLACES_PARTS"
    ADD_FILES = "_ADDS_FILES"


def _partition_folder_name(part: int | str) -> str:
    return f"{PARTITION_COLUMN}={part}"


def write_layer(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write zstd Parquet with column statistics to a new folder, creating parent folders."""
    rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")


class TableStore:
    """Reads and writes the tables under ``root``, on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.staging_root = f"{self.root}/_staging"
        self.files = FileSystem(spark, self.root)
        self._id = uuid4().hex
        # Per table: the published paths this instance wrote, and its own data that it retired.
        self._written: dict[str, set[str]] = defaultdict(set)
        self._superseded: dict[str, list[str]] = defaultdict(list)

    def path(self, table: Table) -> str:
        """Return the path of the published table."""
        return f"{self.root}/{table.name}"

    def staging_path(self, table: Table) -> str:
        """Return the path where writes to the table are staged."""
        return f"{self.staging_root}/{table.name}"

    def exists(self, table: Table) -> bool:
        """Return whether the table has been published."""
        return self.files.exists(self._readable_path(table))

    def size_bytes(self, table: Table) -> int:
        """Return the stored size of the table in bytes."""
        return self.files.size_bytes(self._readable_path(table))

    def size_mib(self, table: Table) -> float:
        """Return the stored size of the table in MiB, rounded to three decimals."""
        return round(self.size_bytes(table) / 2**20, 3)

    def properties(self, table: Table) -> dict:
        """Return the properties saved when the table was staged. Upserts preserve them."""
        path = f"{self._readable_path(table)}/{_PROPERTIES_FILE}"
        return json.loads(self.files.read(path)) if self.files.exists(path) else {}

    def read(self, table: Table, partitions: Sequence[int] | None = None) -> DataFrame:
        """Read the published table or some partitions. Raises ``FileNotFoundError`` if missing."""
        base_df = self._read_unpatched(table, partitions)
        if patch_names := self._patch_names(table):
            patch_df = table.within(
                self._read_patches(table, patch_names, base_df), partitions
            )
            keys_df = patch_df.select(*table.key)
            # Merging multiple patches requires a shuffle, which gives Spark their actual size.
            keys_df = (
                sizing.with_join_hint(keys_df) if len(patch_names) == 1 else keys_df
            )
            return patches.apply_patch(base_df, patch_df, keys_df)
        return base_df

    def read_for_update(
        self, table: Table, partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the table as its writer, first recovering from any interrupted write."""
        self.begin(table)
        return self.read(table, partitions)

    def publish(self, table: Table, rows: DataFrame) -> DataFrame:
        """Create or replace a table, and return the stored data."""
        self._replace(table, rows, {})
        return self._read_like(rows, self.path(table))

    def stage(self, table: Table, rows: DataFrame, **properties: object) -> DataFrame:
        """Write a new version of a table without publishing it, and return it for inspection."""
        self._write_version(table, rows, properties)
        return self._read_like(rows, self.staging_path(table))

    def begin(self, table: Table) -> str:
        """Finish or roll back any interrupted write, and return the cleared staging path."""
        self._take_over(table)
        staging_path = self.staging_path(table)
        if self.files.exists(staging_path):
            action = self._completed_change(table)
            if action:
                self._apply(table, action, is_own=False)
            else:
                self.files.move(
                    staging_path, f"{self._new_retired_path(table)}-unfinished"
                )
        return staging_path

    def commit(self, *tables: Table) -> None:
        """Publish the version of each table that this store staged."""
        for table in tables:
            self._complete(table, _CommitAction.REPLACE_TABLE)

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a partitioned table without shuffling them or rewriting existing data."""
        self._write(table, rows, self.begin(table))
        self._complete(
            table,
            (
                _CommitAction.ADD_FILES
                if self.exists(table)
                else _CommitAction.REPLACE_TABLE
            ),
        )

    def upsert(self, table: Table, rows: DataFrame, keys_df: DataFrame) -> None:
        """Replace the stored rows that match ``keys_df`` with ``rows``.

        Every key in ``rows`` must be in ``keys_df``; a key without a new row is deleted. A patched
        table gets a new patch and requires all key columns. In any other partitioned table, the
        keys must determine the partition, and only the affected partitions are read and rewritten.
        An unpartitioned table is rewritten in full.
        """
        staging_path = self.begin(table)
        if not self.exists(table):
            self._replace(table, rows, {})
        elif table.patched:
            self._patch(table, patches.build_patch(rows, keys_df), staging_path)
        elif not (table.partitioning and self._part_folders(self.path(table))):
            merged_df = not_matching(self.read(table), keys_df).unionByName(rows)
            self._replace(table, merged_df, self.properties(table))
        elif key_counts := table.part_sizes(keys_df):
            partitions = sorted(key_counts)
            existing_df = self.read(table, partitions)
            if sizing.estimate_num_partitions(existing_df) > _MAX_CONCURRENT_PARTITIONS:
                self._write(
                    table,
                    table.arrange(existing_df.limit(0).unionByName(rows)),
                    staging_path,
                    partitions,
                )
                self._carry_over(table, existing_df, keys_df, key_counts)
            else:
                # Unchanged rows are read by partition, so only the new rows need rebalancing.
                merged_df = not_matching(existing_df, keys_df).unionByName(
                    table.arrange(rows)
                )
                self._write(table, merged_df, staging_path, partitions)
            self._complete(table, _CommitAction.REPLACE_PARTS)

    def compact(self, table: Table) -> None:
        """Merge a table's patches into its base Parquet files."""
        self.begin(table)
        if self._patch_names(table):
            self._replace(table, self.read(table), self.properties(table))

    def is_parted(self, table: Table) -> bool:
        """Return whether the published table is partitioned."""
        return bool(self._part_paths(table))

    def _take_over(self, table: Table) -> None:
        """Register as the table's writer, resetting path ownership if another writer was last."""
        folder = f"{self.root}/_writers/{table.name}"
        writers = self.files.data_names(folder) if self.files.exists(folder) else []
        if not (writers and writers[-1].endswith(self._id)):
            self._written[table.name].clear()
            self.files.touch(f"{folder}/{len(writers):08}-{self._id}")

    def _read_unpatched(
        self, table: Table, partitions: Sequence[int] | None
    ) -> DataFrame:
        has_single_root = self._completed_change(table) in (
            None,
            _CommitAction.REPLACE_TABLE,
        )
        partition_paths = (
            {} if partitions is None and has_single_root else self._part_paths(table)
        )
        if not partition_paths:
            full_df = read_parquet(self.spark, self._readable_path(table)).drop(
                PARTITION_COLUMN
            )
            return table.within(full_df, partitions)
        # List only the requested partitions. If none exists, take the schema from another one.
        folders = (
            partition_paths
            if partitions is None
            else map(_partition_folder_name, partitions)
        )
        selected_paths = [
            path for folder in folders for path in partition_paths.get(folder, [])
        ]
        df = self.spark.read.parquet(
            *(selected_paths or partition_paths[min(partition_paths)])
        )
        return df if selected_paths else df.limit(0)

    def _part_paths(self, table: Table) -> dict[str, list[str]]:
        """Map each partition folder to its paths, including committed data still in staging."""
        path = self._readable_path(table)
        staging_path = self.staging_path(table)
        if not self.files.exists(path):
            return {}
        paths = {folder: [f"{path}/{folder}"] for folder in self._part_folders(path)}
        action = self._completed_change(table)
        if action in (_CommitAction.REPLACE_PARTS, _CommitAction.ADD_FILES):
            for folder in self._part_folders(staging_path):
                retained_paths = (
                    paths.get(folder, []) if action is _CommitAction.ADD_FILES else []
                )
                paths[folder] = [*retained_paths, f"{staging_path}/{folder}"]
        return paths

    def _carry_over(
        self,
        table: Table,
        existing_df: DataFrame,
        keys_df: DataFrame,
        key_counts: Mapping[int, int],
    ) -> None:
        """Copy existing rows that match none of the keys to staging, one job per partition.

        A single write to multiple partitions would sort all their rows. Separate jobs also let a
        partition with few keys avoid a shuffle, however many keys the others have. The keys are
        written partitioned too, so that each job reads only its own.
        """
        table_path = self.path(table)
        staging_path = self.staging_path(table)
        folders = self._part_folders(table_path)
        partitions = sorted(
            part for part in key_counts if _partition_folder_name(part) in folders
        )
        keys_path = f"{create_scratch_folder(self.spark, 'intermediate')}/keys"
        rebalanced_keys_df = table.arrange(table.within(keys_df, partitions))
        partitioned_keys_df = rebalanced_keys_df.withColumn(
            PARTITION_COLUMN, expr(table.partitioning)
        )
        write_layer(partitioned_keys_df, keys_path, [PARTITION_COLUMN])

        def copy_unchanged_rows(part: int) -> None:
            folder = _partition_folder_name(part)
            join_hint = (
                "broadcast"
                if key_counts[part] <= sizing.MAX_BROADCAST_KEYS
                else "merge"
            )
            hinted_keys_df = self._read_like(keys_df, f"{keys_path}/{folder}").hint(
                join_hint
            )
            unchanged_df = not_matching(
                self._read_like(existing_df, f"{table_path}/{folder}"), hinted_keys_df
            )
            unchanged_df.write.parquet(
                f"{staging_path}/{folder}", mode="append", compression="zstd"
            )

        jobs = [partial(copy_unchanged_rows, part) for part in partitions]
        for offset in range(0, len(jobs), _MAX_CONCURRENT_PARTITIONS):
            run_concurrently(
                self.spark, *jobs[offset : offset + _MAX_CONCURRENT_PARTITIONS]
            )

    def _patch(self, table: Table, patch_df: DataFrame, staging_path: str) -> None:
        """Add a patch with a single move, and compact if the patches exceed the size threshold."""
        folder = self._patch_folder(table)
        patch_name, names_to_merge = patches.plan_next_patch(self._patch_names(table))
        if names_to_merge:
            patch_df = patches.merge_patches(
                [self._read_patches(table, names_to_merge, patch_df), patch_df],
                table.key,
            )
        write_layer(patch_df, staging_path)
        self.files.move(staging_path, f"{folder}/{patch_name}")
        self._written[table.name].add(f"{folder}/{patch_name}")
        if names_to_merge:
            self._release_superseded(table)
        for old_name in names_to_merge:
            self._retire(
                table,
                f"{folder}/{old_name}",
                f"{self._new_retired_path(table)}-{old_name}",
            )
        patch_bytes = self.files.size_bytes(folder)
        if patch_bytes > _COMPACTION_THRESHOLD * (self.size_bytes(table) - patch_bytes):
            self.compact(table)

    def _patch_folder(self, table: Table) -> str:
        return f"{self._readable_path(table)}/_patches"

    def _patch_names(self, table: Table) -> list[str]:
        folder = self._patch_folder(table)
        return (
            patches.sort_patch_names(self.files.data_names(folder))
            if self.files.exists(folder)
            else []
        )

    def _read_patches(
        self, table: Table, patch_names: Sequence[str], reference_df: DataFrame
    ) -> DataFrame:
        paths = (f"{self._patch_folder(table)}/{name}" for name in patch_names)
        return patches.merge_patches(
            [patches.read(path, reference_df) for path in paths], table.key
        )

    def _replace(self, table: Table, rows: DataFrame, properties: Mapping) -> None:
        self._write_version(table, rows, properties)
        self.commit(table)

    def _write_version(
        self, table: Table, rows: DataFrame, properties: Mapping
    ) -> None:
        staging_path = self.begin(table)
        self._write(table, table.arrange(rows), staging_path)
        if properties:
            self.files.write(
                f"{staging_path}/{_PROPERTIES_FILE}", json.dumps(properties).encode()
            )

    def _write(
        self, table: Table, rows: DataFrame, path: str, partitions: Sequence[int] = ()
    ) -> None:
        """Write rows in the table's layout. The given ``partitions`` get a file even if empty."""
        if table.partitioning:
            partitioned_df = rows.withColumn(PARTITION_COLUMN, expr(table.partitioning))
            write_layer(partitioned_df, path, [PARTITION_COLUMN])
            written = self._part_folders(path)
            # An empty table still needs one file to preserve its schema.
            for folder in (
                set(
                    map(
                        _partition_folder_name,
                        partitions if partitions or written else [0],
                    )
                )
                - written
            ):
                write_layer(rows.limit(0), f"{path}/{folder}")
        else:
            write_layer(rows, path)
        self._written[table.name].add(path)

    def _read_like(self, rows: DataFrame, path: str) -> DataFrame:
        return self.spark.read.schema(rows.schema).parquet(path).drop(PARTITION_COLUMN)

    def _readable_path(self, table: Table) -> str:
        """Return the table path, or the staging path between the two moves of a replacement."""
        path = self.path(table)
        if (
            not self.files.exists(path)
            and self._completed_change(table) is _CommitAction.REPLACE_TABLE
        ):
            return self.staging_path(table)
        return path

    def _part_folders(self, path: str) -> set[str]:
        return {
            name
            for name in self.files.data_names(path)
            if name.startswith(_partition_folder_name(""))
        }

    def _completed_change(self, table: Table) -> _CommitAction | None:
        staging_path = self.staging_path(table)
        if not self.files.exists(staging_path):
            return None
        return next(
            (
                action
                for action in _CommitAction
                if self.files.exists(f"{staging_path}/{action.value}")
            ),
            None,
        )

    def _complete(self, table: Table, action: _CommitAction) -> None:
        staging_path = self.staging_path(table)
        owned_paths = self._written[table.name]
        if not self.files.exists(staging_path):
            raise FileNotFoundError(f"Nothing is staged for {table.name}")
        is_own = staging_path in owned_paths
        owned_paths.discard(staging_path)
        self.files.touch(f"{staging_path}/{action.value}")
        self._apply(table, action, is_own)

    def _apply(self, table: Table, action: _CommitAction, is_own: bool) -> None:
        """Move staged data into place. Resumable, since only unmoved entries remain in staging."""
        staging_path = self.staging_path(table)
        table_path = self.path(table)
        retired_path = self._new_retired_path(table)
        owned_paths = self._written[table.name]
        self._release_superseded(table)
        if not is_own:
            owned_paths.clear()
        for entry in self._entries(staging_path, action):
            if self.files.exists(table_path + entry):
                self._retire(
                    table, table_path + entry, retired_path + entry.replace("/", "-")
                )
            self.files.move(staging_path + entry, table_path + entry)
            if is_own and action is not _CommitAction.ADD_FILES:
                owned_paths.add(table_path + entry)
        if action is not _CommitAction.REPLACE_TABLE:
            self.files.move(staging_path, f"{retired_path}-emptied")
            if is_own:
                self._superseded[table.name].append(f"{retired_path}-emptied")

    def _entries(self, staging_path: str, action: _CommitAction) -> list[str]:
        """List the relative paths to move: the staging folder, its partitions or their files."""
        if action is _CommitAction.REPLACE_TABLE:
            return [""]
        folders = [f"/{name}" for name in self.files.data_names(staging_path)]
        if action is _CommitAction.REPLACE_PARTS:
            return folders
        return [
            f"{folder}/{name}"
            for folder in folders
            for name in self.files.data_names(staging_path + folder)
        ]

    def _retire(self, table: Table, published_path: str, retired_path: str) -> None:
        owned_paths = self._written[table.name]
        self.files.move(published_path, retired_path)
        if published_path in owned_paths or self.path(table) in owned_paths:
            self._superseded[table.name].append(retired_path)
        owned_paths -= {
            path for path in owned_paths if f"{path}/".startswith(f"{published_path}/")
        }

    def _release_superseded(self, table: Table) -> None:
        """Delete data that this instance both wrote and retired, before it retires more."""
        for path in self._superseded.pop(table.name, []):
            self.files.remove_own(path)

    def _new_retired_path(self, table: Table) -> str:
        return f"{self.root}/_retired/{table.name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
