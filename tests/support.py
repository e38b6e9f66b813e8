"""Helpers for building test data and comparing Spark results with DuckDB or expected rows."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonemill.operators.token_vectors import TokenVectors, vector_table
from tonemill.sources.tables import SCHEMAS


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def make_token_vectors(spark: SparkSession, matrix: np.ndarray | list) -> TokenVectors:
    matrix = np.asarray(matrix)
    return TokenVectors(spark.createDataFrame(vector_table(matrix)), *matrix.shape)


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Iterable[tuple] | pa.Table
) -> None:
    """Append a Parquet part file to one of the standard tables."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        rows
        if isinstance(rows, pa.Table)
        else make_arrow_table(SCHEMAS[table_name], rows)
    )
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
            )
        return pa.table(connection.sql(statement))


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if pa.types.is_timestamp(column.type):
        return column.cast(pa.int64())
    if pa.types.is_list(column.type):
        return column.cast(pa.list_(column.type.value_type))
    return column


def _sort_table(table: pa.Table) -> pa.Table:
    table = pa.table(
        {name: _normalize_column(table[name]) for name in table.column_names}
    )
    sort_keys = [
        f.name
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_list(f.type)
    ]
    return (
        table.sort_by([(name, "ascending") for name in sort_keys])
        if sort_keys
        else table
    )


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that schemas and rows match, ignoring row order. Non-float, non-list columns must form a unique key."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(
                pc.list_value_length(right)
            ), f"lengths differ in {name}"
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(),
                right.to_numpy(),
                rtol=tolerance,
                atol=1e-13,
                err_msg=name,
            )
        elif not left.equals(right):
            assert left.to_pylist() == right.to_pylist(), f"values differ in {name}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
