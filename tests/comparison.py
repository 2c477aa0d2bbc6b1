"""Compare a DataFrame with a DuckDB query result over the same Parquet tables."""

import math
from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from hearsift.schema import Table
from hearsift.verification import expand_includes


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query on the tables in `data_dir`, expanding the library's SQL includes."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection.sql(expand_includes(sql)).to_arrow_table()


def assert_matches_sql(result: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the SQL result, ignoring row order."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(expected)
    actual_counts = _row_counts(actual)
    expected_counts = _row_counts(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, (
        f"{len(extra)} surplus rows, such as {extra[:3]}; "
        f"{len(missing)} missing rows, such as {missing[:3]}"
    )


def assert_has_new_ids(df: DataFrame, data_dir: str, table: Table) -> None:
    """Assert that the ids in `df` are unique and greater than every id in the stored table."""
    ids = [row[table.id_column] for row in df.collect()]
    existing_ids = run_sql(data_dir, f"SELECT {table.id_column} FROM {table.name}")[
        0
    ].to_pylist()
    assert len(set(ids)) == len(ids)
    assert min(ids, default=math.inf) > max(existing_ids, default=0)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _row_counts(table: pa.Table) -> Counter:
    def normalize_value(value: object) -> object:
        if isinstance(value, list):
            return tuple(value)
        if isinstance(value, float):
            return float(f"{value:.12g}")
        return value.astimezone(UTC) if isinstance(value, datetime) else value

    return Counter(
        zip(*(map(normalize_value, column.to_pylist()) for column in table.columns))
    )
