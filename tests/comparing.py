"""Helpers for comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gaugeflow.sources.tables import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and values match the query result, ignoring row order.

    Doubles are compared with a tolerance for rounding error.
    """
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_column_equal(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_column_equal(actual: pa.Array, expected: pa.Array, name: str) -> None:
    assert actual.is_null().equals(expected.is_null()), f"{name}: nulls differ"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"{name}: lengths differ"
        _assert_column_equal(actual.flatten(), expected.flatten(), name)
        return
    if pa.types.is_timestamp(actual.type):
        actual = actual.cast(pa.timestamp("us"))
    assert actual.type == expected.type, f"{name}: {actual.type} is not {expected.type}"
    actual = actual.drop_null()
    expected = expected.drop_null()
    if pa.types.is_float64(actual.type):
        np.testing.assert_allclose(
            actual, expected, rtol=1e-12, atol=1e-9, err_msg=name
        )
    else:
        mismatch_mask = pc.not_equal(actual, expected)
        mismatches = list(
            zip(actual.filter(mismatch_mask)[:5], expected.filter(mismatch_mask)[:5])
        )
        assert not mismatches, name
