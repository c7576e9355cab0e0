"""DataFrame helpers for unions, joins, diffs and repartitioning."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    lit,
    struct,
    when,
)

from tunemart.functions.general import all_of, explode_rows


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literal rows, such as report labels."""
    return spark.range(0, 1, numPartitions=1).select(explode_rows(rows))


def fill_missing_labels(df: DataFrame, column: str, labels: Sequence[str]) -> DataFrame:
    """Return one row per label, with nulls for missing labels. Expects unique labels in ``df``."""
    labels_df = create_literal_df(
        df.sparkSession, ({column: label} for label in labels)
    )
    return labels_df.join(broadcast(df), column, "left")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(
    column: str, dfs_by_label: Mapping[str | int, DataFrame]
) -> DataFrame:
    """Union DataFrames, adding each one's label as the first column."""
    return union_by_name(
        *(
            df.select(lit(label).alias(column), "*")
            for label, df in dfs_by_label.items()
        )
    )


def merge_summaries(*summary_dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, without a join."""
    unioned_df = union_by_name(*summary_dfs)
    return unioned_df.selectExpr(
        *(f"max(`{name}`) AS `{name}`" for name in unioned_df.columns)
    )


def spread(
    df: DataFrame, *key_columns: str, tasks_worth: int | None = None
) -> DataFrame:
    """Repartition by key to parallelize compute-heavy work on a small input.

    The partition count is explicit because adaptive query execution would coalesce these
    partitions based on their size in bytes. It is ``spark.sql.shuffle.partitions``, capped at
    ``tasks_worth`` when the work is known to need fewer tasks.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        min(num_partitions, tasks_worth or num_partitions), *key_columns
    )


def count_rows(df: DataFrame, output_column: str) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(count("*").alias(output_column))


def with_distinct_count(
    totals_df: DataFrame, pairs_df: DataFrame, output_column: str
) -> DataFrame:
    """Add the distinct value count per key, computed from the (key, value) rows of ``pairs_df``.

    A distinct count inside the aggregation that built ``totals_df`` would shuffle all the other
    measures once per pair. Null is treated as a regular key and a regular value.
    """
    key_column = pairs_df.columns[0]
    counts_df = (
        pairs_df.distinct().groupBy(key_column).count().toDF("_key", output_column)
    )
    joined_df = totals_df.join(
        counts_df, col(key_column).eqNullSafe(col("_key")), "left"
    )
    return joined_df.drop("_key").fillna(0, output_column)


def diff_by_key(
    before_df: DataFrame, after_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the rows that differ between two versions of a keyed table.

    ``change`` is ``insert``, ``update`` or ``delete``. Deleted rows keep their old values.
    ``previous`` holds the full old row as a struct, and is null for inserts.
    """
    columns = after_df.columns
    old_df = before_df.select(struct(*columns).alias("old"))
    new_df = after_df.select(struct(*columns).alias("new"))
    join_condition = all_of(
        col(f"old.{name}").eqNullSafe(col(f"new.{name}")) for name in key_columns
    )
    change_type = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        old_df.join(new_df, join_condition, "full")
        .filter(~col("old").eqNullSafe(col("new")))
        .select(coalesce("new", "old").alias("row"), change_type.alias("change"), "old")
        .select("row.*", "change", col("old").alias("previous"))
    )


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys_df`` on all ``keys_df`` columns, using null-safe equality."""
    return _null_safe_filter_join(df, keys_df, "left_semi")


def not_matching(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Left anti join ``df`` to ``keys_df``; the complement of ``null_safe_semi_join``."""
    return _null_safe_filter_join(df, keys_df, "left_anti")


def _null_safe_filter_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_aliases = {name: f"_key_{name}" for name in keys_df.columns}
    join_condition = all_of(
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    )
    return df.join(keys_df.withColumnsRenamed(key_aliases), join_condition, how)
