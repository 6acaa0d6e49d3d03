"""Read and write Parquet tables, casting source tables to their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dealcast.errors import InputError
from dealcast.schema import ID_COLUMNS, TABLES
from dealcast.sources import files


def table_path(source_dir: str, table: str) -> str:
    """Return the path of a source table, which may be one file or a directory of part files."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def require_columns(rows: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise ``InputError`` if any columns are missing, listing them with ``dataset_name``."""
    present = set(rows.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise InputError(f"{dataset_name} lacks the column(s) {', '.join(missing)}")


def read_as_stored(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table with its stored schema, for jobs that do their own schema validation."""
    path = table_path(source_dir, table)
    if not files.exists(spark, path):
        raise InputError(f"The table {table} is absent: there is no {path}")
    return spark.read.parquet(path)


def conform(rows: DataFrame, table: str, columns: Sequence[str] = ()) -> DataFrame:
    """Select ``columns`` (by default, all declared columns) and cast to the declared types.

    ID columns stored as strings are not cast.
    """
    declared_types = TABLES[table]
    stored_types = dict(rows.dtypes)
    columns = columns or tuple(declared_types)
    require_columns(rows, columns, table)

    def cast_expr(name: str) -> str:
        skip_cast = stored_types[name] == declared_types[name] or (
            name in ID_COLUMNS and stored_types[name] == "string"
        )
        return (
            f"`{name}`"
            if skip_cast
            else f"CAST(`{name}` AS {declared_types[name]}) AS `{name}`"
        )

    return rows.selectExpr(*map(cast_expr, columns))


def read_table(
    spark: SparkSession, source_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read only the requested columns of a source table, cast to their declared types."""
    return conform(read_as_stored(spark, source_dir, table), table, columns)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
