"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from wharfline.session import as_schema
from wharfline.sources.tables import SCHEMAS

LANDED_AT = datetime(2025, 6, 1, tzinfo=UTC)


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that rows and duplicate counts match, ignoring order and tolerating floating-point rounding error."""
    expected = (
        collect_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else list(expected)
    )
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (collect_rows(actual), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.toArrow()
    return explain_plan(df)


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def run_duckdb_query(source: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in the source directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(query))


def append_source_file(
    source: Path, table: str, rows: Iterable[Sequence] | pa.Table
) -> Path:
    """Append rows to a source table as a new Parquet file and return its path."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(as_schema(SCHEMAS[table]))
        rows = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
    table_dir = source / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows, file_path)
    return file_path


def land_packed(source: Path, files: Mapping[str, str]) -> Path:
    """Append files, given as a path-to-body mapping, to a table-backed landing zone."""
    return append_source_file(
        source,
        "landing_files",
        [(path, LANDED_AT, body) for path, body in files.items()],
    )


def land_in_folder(source: Path, files: Mapping[str, str]) -> None:
    """Write files, given as a path-to-body mapping, to a directory-backed landing zone."""
    for path, body in files.items():
        file_path = source / "landing_files" / path
        file_path.parent.mkdir(parents=True, exist_ok=True)
        file_path.write_bytes(body.encode())


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    return (
        [value is None for value in row],
        exact_values,
        [repr(value) for value in row if isinstance(value, float)],
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
