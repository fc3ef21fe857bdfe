"""Compare results with expected tables, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from glyphmill.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql).arrow())


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, comparing floats within ``tolerance``."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not (pa.types.is_floating(field.type) or pa.types.is_nested(field.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_column(name, actual[name], expected[name], tolerance)


def _assert_same_column(
    name: str, actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls of {name} differ"
    if pa.types.is_list(actual.type):
        lengths = pc.list_value_length(actual), pc.list_value_length(expected)
        assert lengths[0].equals(lengths[1]), f"lengths of {name} differ"
        _assert_same_column(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
        return
    if pa.types.is_timestamp(actual.type):
        expected = expected.cast(actual.type)
    assert actual.type == expected.type, f"{name} is {actual.type}, not {expected.type}"
    if pa.types.is_floating(actual.type):
        values = actual.drop_null().to_numpy(), expected.drop_null().to_numpy()
        np.testing.assert_allclose(
            *values, tolerance, tolerance, equal_nan=False, err_msg=name
        )
    else:
        assert actual.equals(expected), f"values of {name} differ"
