"""Readers for the input logs."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tunemart.errors import MissingColumnsError
from tunemart.schema import (
    CORE_SCHEMA,
    DELIVERY_SCHEMA,
    EVENT_SCHEMA,
    LIKE_SCHEMA,
    REQUEST_SCHEMA,
)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file, directory or glob as is. Raise ``FileNotFoundError`` if none is found."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FileNotFoundError(f"No Parquet data at {path}") from error
        raise


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` if any of the columns is missing."""
    missing = set(columns) - set(df.columns)
    if missing:
        raise MissingColumnsError(missing)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the schema's types, widening narrower types and dropping extra columns."""
    require_columns(df, schema.names)
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def scan_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event log, or any layer derived from one, conformed to ``EVENT_SCHEMA``."""
    return conform(read_parquet(spark, path), EVENT_SCHEMA)


def scan_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read a likes-only log or a full event log, keeping ``event_type`` if present."""
    df = read_parquet(spark, path)
    return conform(df, CORE_SCHEMA if "event_type" in df.columns else LIKE_SCHEMA)


def scan_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """Read event batches, with each row's arrival day in ``delivery_day``."""
    return conform(read_parquet(spark, path), DELIVERY_SCHEMA)


def scan_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read point-in-time requests for the state of a user-track pair at the end of a day."""
    return conform(read_parquet(spark, path), REQUEST_SCHEMA)
