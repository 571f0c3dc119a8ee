"""Compare a DataFrame with the result of a DuckDB query over the same tables."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from minutetally.sources.tables import TABLE_SCHEMAS, table_path


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
        return pa.table(conn.sql(query))


def _strip_time_zones(table: pa.Table) -> pa.Table:
    def normalize_type(dtype: pa.DataType) -> pa.DataType:
        if pa.types.is_list(dtype):
            return pa.list_(dtype.value_type)
        return pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Only floats get a tolerance."""
    tables = [_strip_time_zones(actual.toArrow()), _strip_time_zones(expected)]
    assert tables[0].schema == tables[1].schema
    assert tables[0].num_rows == tables[1].num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if not pa.types.is_floating(field.type) and not pa.types.is_list(field.type)
    ]
    actual_sorted, expected_sorted = (table.sort_by(sort_keys) for table in tables)
    for field in expected_sorted.schema:
        left, right = actual_sorted[field.name], expected_sorted[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null())
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-12
            )
        elif not left.equals(right):
            row_index = next(
                index for index in range(len(left)) if left[index] != right[index]
            )
            pytest.fail(
                f"{actual_sorted.slice(row_index, 1).to_pylist()} != {expected_sorted.slice(row_index, 1).to_pylist()}"
            )
