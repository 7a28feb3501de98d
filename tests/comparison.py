"""Compare query results against DuckDB reference results computed from the same tables."""

from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_sql(statement: str, folder: str) -> pa.Table:
    with TemporaryDirectory() as spill_dir, duckdb.connect(
        config={"temp_directory": spill_dir}
    ) as connection:
        connection.sql("SET memory_limit = '6GB'; SET max_temp_directory_size = '6GB'")
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_list(f.type)
    ]
    sort_keys.sort(
        key=lambda key: pa.types.is_floating(actual.schema.field(key[0]).type)
    )
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(
                pc.list_value_length(right)
            ), f"lengths differ in {name}"
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-7, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(right), f"values differ in {name}"
