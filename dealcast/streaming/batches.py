"""Read source tables as streams and process them in micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dealcast.sources import files
from dealcast.sources.scratch import scratch_scope
from dealcast.sources.stored import StoredTable
from dealcast.sources.tables import conform, read_as_stored, table_path

# Maximum bytes read from each table per micro-batch. A backlog is split into batches of this size.
BATCH_BYTES_SETTING = "spark.dealcast.stream.batchBytes"
DEFAULT_BATCH_BYTES = 64 * 1024**3

# Version 0 of a stored table is reserved for its initial snapshot, before the stream starts.
FIRST_BATCH_VERSION = 1


def read_stream_as_stored(
    spark: SparkSession, source_dir: str, table: str
) -> DataFrame:
    """Read a source table as a file stream, using its current stored schema."""
    schema = read_as_stored(spark, source_dir, table).schema
    path = table_path(source_dir, table)
    if files.is_file(spark, path):
        # The file stream source accepts a directory or a glob, but not a single file path.
        path = table_path(source_dir, f"{{{table}}}")
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def read_stream(
    spark: SparkSession, source_dir: str, table: str, *columns: str
) -> DataFrame:
    """Streaming equivalent of :func:`dealcast.sources.tables.read_table`."""
    return conform(read_stream_as_stored(spark, source_dir, table), table, columns)


def process_available_batches(
    stream: DataFrame, folder: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Call ``handler`` with each available micro-batch and its version, then stop.

    For an aggregation, a batch contains only the updated groups. Each batch's intermediate tables
    are deleted as soon as it completes.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handler(batch, FIRST_BATCH_VERSION + batch_id)

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(run_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_available_batches(
    aggregation: DataFrame, folder: str, table: StoredTable
) -> DataFrame:
    """Upsert the changed groups of every new batch into the table, and return the table."""

    def write_batch(batch: DataFrame, version: int) -> None:
        if version in table.versions():
            # A replayed batch is already stored, but must still run to rebuild Spark's state.
            batch.write.format("noop").mode("append").save()
        else:
            table.add(batch, version)

    process_available_batches(aggregation, folder, write_batch)
    return table.read_or_empty(aggregation.schema)
