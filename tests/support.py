"""Shared test helpers."""

import io
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fourmill import settings
from fourmill.sources.filesystem import FileSystem
from fourmill.sources.tables import SCHEMAS

# Low thresholds that force small tables through the code paths for large and skewed data.
TINY_LIMITS = {
    settings.BROADCAST_BYTES.key: 1,
    settings.ROWS_PER_TASK.key: 25,
    settings.POINTS_PER_CELL.key: 40,
    settings.MEMBERS_PER_BLOCK.key: 3,
    settings.INLINE_STOP_WORDS.key: 1,
}


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet and return the directory path.

    Tables are empty unless rows are provided. Requires an active SparkSession.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return _sort_records(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], abs_tol: float = 1e-12
) -> None:
    """Assert that rows match in any order, comparing doubles to nine significant digits."""
    actual_rows = rows(actual)
    expected_rows = _sort_records(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = all(
            _values_match(a, b, abs_tol)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert is_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of a DuckDB query."""
    actual_table = actual.toArrow()
    expected_table = run_duckdb_query(data_dir, sql)
    assert _columns(actual_table) == _columns(
        expected_table
    ), f"{_columns(actual_table)} != {_columns(expected_table)}"
    assert_rows(actual_table, rows(expected_table))


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def write_file(path: Path, lines: Iterable[str]) -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def snapshot_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


class Stop(Exception):
    """Raised to simulate a killed process."""


@contextmanager
def stopping_at_commit(number: int, published: bool = False) -> Iterator[None]:
    """Raise ``Stop`` just before commit record ``number`` is written, or after if ``published``."""
    original_create_text = FileSystem.create_text

    def create_text_or_crash(fs: FileSystem, path: str, text: str) -> None:
        is_target_commit = path.endswith(f"/{number:08d}.json")
        if published or not is_target_commit:
            original_create_text(fs, path, text)
        if is_target_commit:
            raise Stop

    with mock.patch.object(FileSystem, "create_text", create_text_or_crash):
        yield


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _values_match(a: object, b: object, abs_tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=abs_tol)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b


def _sort_records(records: Iterable[tuple]) -> list[tuple]:
    records = [tuple(record) for record in records]
    float_indices = {
        i
        for record in records
        for i, value in enumerate(record)
        if isinstance(value, float)
    }
    sort_indices = (
        sorted(range(len(records[0])), key=float_indices.__contains__)
        if records
        else []
    )
    return sorted(
        records,
        key=lambda record: [(record[i] is not None, record[i]) for i in sort_indices],
    )
