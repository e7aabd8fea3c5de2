"""Write, read and compare small tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from sheetpress.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def add_rows(data_dir: Path, table: str, rows: Iterable[tuple]) -> None:
    """Append rows to a table in ``data_dir`` as a single Parquet file."""
    fields = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields])
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def read_stored_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows = sorted(
        collect_tuples(actual) if isinstance(actual, DataFrame) else actual, key=repr
    )
    expected_rows = sorted(expected, key=repr)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not (
            len(actual_row) == len(expected_row)
            and all(map(_values_equal, actual_row, expected_row))
        ):
            assert actual_row == expected_row
    assert len(actual_rows) == len(expected_rows)


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return (
            math.isclose(one, other, abs_tol=1e-12)
            or math.isnan(one)
            and math.isnan(other)
        )
    return one == other
