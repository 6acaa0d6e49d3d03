"""Test helpers for comparing results, reading output files and building small source folders."""

from __future__ import annotations

import csv
import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealcast.operators.slices import SLICE_ROWS_SETTING
from dealcast.schema import TABLES
from dealcast.session import create_local_dataframe

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: float) -> datetime:
    """Return the timestamp for a day offset, where day 1 is Monday, 2024-01-01."""
    return datetime(2023, 12, 31) + timedelta(days=offset)


def make_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, (dict(zip(names, row)) for row in rows), schema
    )


def cast_columns_to_string(table: pa.Table, *columns: str) -> pa.Table:
    fields = (
        field.with_type(pa.string()) if field.name in columns else field
        for field in table.schema
    )
    return table.cast(pa.schema(fields))


def write_source(
    folder: Path, table: str, records: Sequence[Mapping], part: int = 0
) -> None:
    """Add a part file to a source table. Fields missing from a record are written as null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    write_part(folder, table, pa.Table.from_pylist(list(records), schema), part)


def write_part(folder: Path, table: str, rows: pa.Table, part: int = 0) -> None:
    (folder / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, folder / f"{table}.parquet" / f"part-{part}.parquet")


def read_source(folder: Path | str, table: str) -> pa.Table:
    return pq.read_table(Path(folder) / f"{table}.parquet")


def copy_sources(source: Path | str, target: Path, **overrides: pa.Table) -> str:
    """Copy a source folder to ``target``, replacing the tables given in ``overrides``."""
    for table in TABLES:
        rows = overrides[table] if table in overrides else read_source(source, table)
        write_part(target, table, rows)
    return str(target)


def run_sql(sql: str, source_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(source_dir) / f"{table}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')"
                )
        return pa.table(connection.sql(sql).arrow())


def sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as tuples, sorted by the non-float columns for an engine-independent order."""
    arrow = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(column.to_pylist() for column in arrow.columns))
    sort_key_mask = [not pa.types.is_floating(dtype) for dtype in arrow.schema.types]
    return sorted(
        rows,
        key=lambda row: [
            (value is None, value)
            for value, is_key in zip(row, sort_key_mask)
            if is_key
        ],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and rows match, comparing doubles within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} differs from {expected_row}"


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def read_csv_lines(folder: Path) -> list[list[str]]:
    """Read all records from a folder's CSV part files, including each file's header."""
    records = []
    for part in sorted(folder.glob("part-*.csv")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            records += csv.reader(csv_file)
    return records


def read_csv_records(folder: Path) -> list[dict[str, str]]:
    header, *lines = read_csv_lines(folder)
    return [dict(zip(header, line)) for line in lines if line != header]


def file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of every file under ``folder``, keyed by path."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in folder.rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def simulate_cluster(spark: SparkSession, slice_rows: int = 40):
    """Temporarily configure Spark so that small tables exercise the large-table code paths."""
    return settings(
        spark,
        {SLICE_ROWS_SETTING: slice_rows, "spark.sql.autoBroadcastJoinThreshold": -1},
    )
