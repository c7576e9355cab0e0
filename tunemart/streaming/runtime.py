"""Shared source, checkpoint and state helpers for the streaming jobs.

Events can arrive months late and must still be counted, so a watermark cannot be used to expire
state. Event-level state is therefore kept in a partitioned Parquet table, where it uses storage
rather than executor memory. Batch processing is idempotent, so a job that resumes from its
checkpoint neither loses nor double-counts events.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunemart.frames import null_safe_semi_join
from tunemart.sources.filesystem import FileSystem
from tunemart.sources.logs import read_parquet, require_columns
from tunemart.sources.scratch import materialize, scratch_scope
from tunemart.sources.store import Table, TableStore


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a folder of Parquet files, or a single file, as a stream with the given schema."""
    fs = FileSystem(spark, path)
    if not fs.exists(path):
        raise FileNotFoundError(f"Nothing to stream at {path}")
    is_file = fs.is_file(path)
    if is_file or fs.data_names(path):
        # A stream would silently fill a missing column with nulls.
        require_columns(read_parquet(spark, path), schema.names)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts only folders and glob patterns, so pass a single file as a glob.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file else path)


def start(
    stream_df: DataFrame,
    store: TableStore,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start the streaming query that maintains ``table``, checkpointing in the same store.

    With a trigger ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one,
    it processes the available files and terminates.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    return (
        stream_df.writeStream.foreachBatch(process_in_scratch_scope)
        .outputMode(output_mode)
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .option("checkpointLocation", f"{store.root}/_checkpoints/{table.name}")
        .start()
    )


def append_to_state(
    store: TableStore,
    state_table: Table,
    batch_df: DataFrame,
    key_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Append a batch to a state table. Return all stored rows for the batch's keys, and the keys.

    A replayed batch is appended twice, so downstream computations must ignore duplicate rows.
    """
    keys_df = batch_df.select(*key_columns).distinct()
    is_first_batch = not store.exists(state_table)
    store.append(state_table, batch_df)
    if is_first_batch:
        return store.read(state_table), keys_df
    keys_df = materialize(keys_df)
    return (
        null_safe_semi_join(
            store.read(state_table, state_table.parts_of(keys_df)), keys_df
        ),
        keys_df,
    )
