"""Shared test helpers: DuckDB access and order-insensitive result comparison."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from wickmill.folders import Folder
from wickmill.schemas import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    return connection


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    with connect(data_dir) as connection:
        return connection.execute(sql).df()


def _sort_key(row: Sequence) -> tuple:
    non_float_key = tuple(
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    )
    return non_float_key, tuple(
        f"{value:.6e}" for value in row if isinstance(value, float)
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the column names and rows match the DuckDB query result, and return the row count."""
    with connect(data_dir) as connection:
        cursor = connection.execute(sql)
        assert result_df.columns == [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert_same_rows(result_df, expected)
    return len(expected)


def data_files(folder: Folder | Path) -> set[Path]:
    return set(Path(getattr(folder, "path", folder)).rglob("*.parquet"))


@contextmanager
def damaged(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any attempt to read them fails."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(b"?" * len(content))
    try:
        yield
    finally:
        for file, content in original_contents.items():
            file.write_bytes(content)


@contextmanager
def texts_opened() -> Iterator[list[str]]:
    """Record the paths of manifests and other text files read inside the context."""
    paths, original_read_text = [], Folder.read_text

    def read_text_spy(folder: Folder, name: str) -> str:
        paths.append((folder / name).path)
        return original_read_text(folder, name)

    with mock.patch.object(Folder, "read_text", read_text_spy):
        yield paths
