"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tunemart.llm.arrays import lengths_to_offsets, run_offsets
from tunemart.llm.rows import column_named
from tunemart.shipping import ship_package

# Splitting and hashing a batch of text takes about 20 times its size in working memory.
BATCH_BYTES = 2 << 20

Columns = Mapping[str, Sequence]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition through ``func``, which yields the columns declared in ``schema_ddl``."""
    ship_package(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        yield from (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema_ddl: str,
    keep: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the ``keep`` columns, then the ``schema_ddl`` columns that ``func`` computes from ``text``.

    There is no shuffle, so null, duplicate and skewed ids need no special handling. A computed
    column replaces a ``keep`` column of the same name.
    """
    ship_package(docs.sparkSession)
    computed_schema = StructType.fromDDL(schema_ddl)
    passthrough_cols = [
        column_named(name) for name in keep if name.lower() not in computed_schema.names
    ]
    schema = StructType(
        docs.select(*passthrough_cols).schema.fields + computed_schema.fields
    )
    arrow_schema = to_arrow_schema(computed_schema)

    def process_partition(batches):
        for batch in split_batches(batches, "text", batch_bytes):
            computed = pa.RecordBatch.from_pydict(func(batch["text"]), arrow_schema)
            yield pa.RecordBatch.from_arrays(
                batch.columns[1:] + computed.columns, schema.names
            )

    aliased_cols = (
        column.alias(f"kept_{index}") for index, column in enumerate(passthrough_cols)
    )
    return docs.select(
        col("text").cast("string").alias("text"), *aliased_cols
    ).mapInArrow(process_partition, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``batch_bytes`` bytes in ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = run_offsets(lengths_to_offsets(lengths)[:-1] // batch_bytes)
        yield from (
            batch.slice(start, end - start) for start, end in zip(offsets, offsets[1:])
        )
        # Python workers are reused and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def rows_to_columns(rows: Sequence[Mapping]) -> Columns:
    """Convert a non-empty sequence of rows to a mapping of column name to values."""
    return {name: [row[name] for row in rows] for name in rows[0]}
