"""Row identity helpers for documents whose IDs may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    sequence,
    struct,
    xxhash64,
)

from tunemart.scaling.ranking import top_per_group


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def row_hash(docs: DataFrame) -> Column:
    """Hash all columns. Combined with ``doc_id``, this identifies a row up to exact duplicates."""
    columns = [column_named(name) for name in docs.columns]
    return xxhash64(
        *(column.cast("string") for column in columns), *map(isnull, columns)
    )


def take_rows(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` listed in ``selection``, each repeated ``copies`` times.

    ``selection`` has one row per ``doc_id`` and ``row_hash``, with a ``copies`` column. The texts
    are shuffled only once, and exact duplicates are dropped within each task before the shuffle.
    """
    row_struct = struct(*map(column_named, docs.columns))
    keyed = docs.select(_row_join_key(row_hash(docs)), row_struct.alias("document"))
    copy_counts = selection.filter("copies > 0").select(
        _row_join_key(col("row_hash")), "copies"
    )
    return (
        top_per_group(keyed, ["identity"], ["identity"], 1)
        .join(copy_counts, "identity")
        .select("document", explode(sequence(lit(1), "copies")))
        .select("document.*")
    )


def _row_join_key(hash_col: Column) -> Column:
    """Build a non-null join key that needs no cast, so the join reuses the window's shuffle."""
    return concat_ws(":", col("doc_id").cast("string"), hash_col.cast("string")).alias(
        "identity"
    )
