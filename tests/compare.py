"""Helpers for collecting and comparing Spark and DuckDB results."""

import datetime as dt
import math
from pathlib import Path

import duckdb

from moodlake.sources.tables import TABLE_SCHEMAS, get_table_path


def collect_rows(df, *columns) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, with timestamps normalized to UTC."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(data_dir: str, sql: str):
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(get_table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return _to_sorted_rows(run_sql(data_dir, sql))


def assert_rows_equal(df, expected) -> None:
    """Assert that `df` has exactly the expected rows, ignoring order and floating-point error."""
    actual = collect_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert expected.num_rows > 0, "an empty result proves nothing"
    assert_rows_equal(df, _to_sorted_rows(expected))


def get_data_file_mtimes(directory) -> dict[str, int]:
    """Map the relative path of each Parquet file under `directory` to its modification time."""
    paths = Path(directory).rglob("part-*.parquet")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _to_sorted_rows(arrow_table) -> list[tuple]:
    columns = (
        [_to_utc(value) for value in column.to_pylist()]
        for column in arrow_table.columns
    )
    return sorted(zip(*columns), key=_sort_key)


def _to_utc(value):
    if not isinstance(value, dt.datetime):
        return value
    return value.astimezone(dt.UTC) if value.tzinfo else value.replace(tzinfo=dt.UTC)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
