"""Helpers for comparing Spark results against reference SQL queries."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(path.stem)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` against the input tables in `data_dir` and return an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error can't change the order."""
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    float_keys = [
        f'round("{field.name}", 6)'
        for field in table.schema
        if pa.types.is_floating(field.type)
    ]
    with duckdb.connect() as connection:
        return (
            connection.from_arrow(table)
            .order(", ".join(exact_keys + float_keys))
            .to_arrow_table()
        )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for floats."""
    actual_table, expected_table = (
        _sort_table(t if isinstance(t, pa.Table) else t.toArrow())
        for t in (actual, expected)
    )
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert actual_table.num_rows == expected_table.num_rows
    for name in expected_table.schema.names:
        actual_col, expected_col = actual_table[name], expected_table[name]
        if pa.types.is_floating(expected_col.type):
            is_close = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-11,
                1e-9,
                equal_nan=True,
            )
            is_match = (
                is_close
                & pc.equal(actual_col.is_null(), expected_col.is_null()).to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            is_match = np.array(
                [
                    a == b
                    for a, b in zip(
                        actual_col.to_pylist(), expected_col.to_pylist(), strict=True
                    )
                ]
            )
        mismatches = np.flatnonzero(~is_match)
        assert not mismatches.size, (
            f"{name} differs in {mismatches.size} rows, such as "
            f"{actual_table.take(mismatches[:2]).to_pylist()} instead of {expected_table.take(mismatches[:2]).to_pylist()}"
        )
