"""Compare Spark and DuckDB results, ignoring row order and allowing a tolerance for floating-point sums."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattloom.queries.definitions import load_sql_definition
from wattloom.sources.dataset import TABLE_SCHEMAS


def run_reference_sql(
    name: str, data_dir: str, outer_query: str = "SELECT * FROM result"
) -> pa.Table:
    """Run a SQL definition in DuckDB on the tables in ``data_dir``. ``outer_query`` reads it as the CTE ``result``."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return conn.sql(
            f"WITH result AS ({load_sql_definition(name)}) {outer_query}"
        ).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same column names, types and multiset of rows."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for field in actual.schema:
        left, right = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert left.is_null().equals(right.is_null()), field.name
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=1e-9,
                atol=1e-10,
                err_msg=field.name,
            )
        elif not left.equals(right):
            first_diff = next(
                index for index in range(len(left)) if left[index] != right[index]
            )
            raise AssertionError(
                f"{actual.slice(first_diff, 1).to_pylist()} != {expected.slice(first_diff, 1).to_pylist()}"
            )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_cols = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_floating(field.type)
    }
    rounded_cols = {
        name: pc.round(table[name], 7)
        for name in table.schema.names
        if name not in exact_cols
    }
    sort_keys = pa.table(exact_cols | rounded_cols)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.schema.names]
        )
    )
