"""Streaming ingestion of raw CSV export lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.session import cached
from dealcast.sources import csv_lines
from dealcast.sources.csv_folder import UNDATED
from dealcast.sources.scratch import resolve_output_folder
from dealcast.sources.stored import StoredTable
from dealcast.streaming.batches import process_available_batches, read_stream

ORDER_COLUMNS = ("id", "account_id", "created_date", "total_amount")


def stream_order_csv_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse incoming order export lines and append the typed records to ``orders``.

    Malformed lines are written to ``quarantine``, as are lines with a null ``created_date``,
    because point-in-time history requires a timestamp.
    """
    lines = read_stream(spark, source_dir, "crm_csv_lines").filter(
        F.col("file_name") == "order.csv"
    )
    declared_columns = csv_lines.export_columns("order.csv")
    parsed = csv_lines.parse_lines(
        lines, {name: declared_columns[name] for name in ORDER_COLUMNS}
    )
    parsed = csv_lines.reject_where(parsed, F.col("created_date").isNull(), UNDATED)

    folder = resolve_output_folder(spark, output_dir, "order-ingest")
    orders = StoredTable(spark, f"{folder}/orders")
    quarantine = StoredTable(spark, f"{folder}/quarantine")
    output_columns = ("line_id", *ORDER_COLUMNS)
    quarantine_columns = (*lines.columns, csv_lines.REASON)

    def write_batch(batch: DataFrame, version: int) -> None:
        with cached(batch):
            orders.add(csv_lines.accepted(batch).select(*output_columns), version)
            quarantine.add(
                csv_lines.rejected(batch).select(*quarantine_columns), version
            )

    process_available_batches(parsed.drop(csv_lines.UNPARSED), folder, write_batch)
    return orders.read_or_empty(parsed.select(*output_columns).schema)
