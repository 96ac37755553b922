"""Helpers for comparing a DataFrame with the result of a DuckDB query, ignoring row order."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from costloom.sources.schemas import INPUT_SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
            )
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then rounded floats, so floating-point error can't affect order."""
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: pc.round(table[name], 6) for name in float_columns}
    return table.take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"the nulls of {field.name} differ"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-10, atol=1e-8, err_msg=field.name
            )
        else:
            assert actual_col.equals(
                expected_col.cast(field.type)
            ), f"the values of {field.name} differ"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the DataFrame matches the DuckDB query and return the number of rows compared."""
    actual = result_df.toArrow()
    assert_same_rows(actual, run_sql(sql, data_dir))
    return actual.num_rows
