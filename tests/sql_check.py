"""Helpers for comparing a job's output with the result of its reference SQL in DuckDB."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from dealertally.sources.schemas import SCHEMAS


def run_sql(sql, source_dir):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def _columns(table):
    return [
        (field.name, str(field.type).replace("large_", "")) for field in table.schema
    ]


def assert_same_rows(actual, expected):
    """Assert that schemas and rows match, ignoring row order and comparing floats within a tolerance."""
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if name in float_columns:
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, (a, b) in enumerate(zip(actual_col, expected_col, strict=True))
                if a != b
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()[0]
                == expected.slice(mismatch_index, 1).to_pylist()[0]
            )
