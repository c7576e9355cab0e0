"""Helpers for comparing query results with each other and with their reference SQL."""

from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tunemart.queries import inputs
from tunemart.queries.catalogue import QUERIES

LOGS = (inputs.EVENT_LOG, inputs.LIKE_LOG, inputs.DELIVERIES, inputs.STATE_REQUESTS)


def read_query_sql(name: str) -> str | None:
    """Return a query's reference SQL from its sibling ``_sql`` module, or None if there is none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for log in LOGS:
            path = Path(inputs.path(data_dir, log))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {log} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    records = (tuple(row) for row in df.select(*(columns or df.columns)).collect())
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), f"{name} differs"


def _sort_rows(table: DataFrame | pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors do not determine the order."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]
