"""Jobs that ingest CRM CSV exports, from raw lines or whole files, into typed tables."""

from __future__ import annotations

import logging
from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dealcast.errors import InputError
from dealcast.functions.literals import array_literal
from dealcast.functions.scalars import outcome
from dealcast.schema import DEAL_ATTRIBUTES, TARGET
from dealcast.session import run_concurrently, create_local_dataframe
from dealcast.sources import csv_lines, files
from dealcast.sources.csv_folder import ExportFormat, read_export_folder
from dealcast.sources.csv_lines import EXPORTS, REASON, TEXTS, UNPARSED
from dealcast.sources.scratch import materialized, resolve_output_folder
from dealcast.sources.tables import read_table, table_path, write_table

logger = logging.getLogger(__name__)


def load_crm_csv_exports(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the six exports into typed tables and report missing and unparsable values per column.

    Writes one table per export, with the CRM table's name and column types, and writes malformed
    lines to ``quarantine``. The lines are scanned and split once; each table then reads only its
    own partition, and its metrics are collected during the write.
    """
    lines = _read_lines(spark, source_dir, *EXPORTS)
    folder = resolve_output_folder(spark, output_dir, "ingest")
    if files.is_same_location(spark, folder, source_dir):
        raise InputError(
            f"Loading into {source_dir} itself would replace its CRM tables"
        )

    export_index = F.array_position(
        array_literal(EXPORTS, "string"), F.col("file_name")
    ).cast("int")
    columns_by_export = (
        list(csv_lines.export_columns(file_name)) for file_name in EXPORTS
    )
    columns = F.element_at(
        array_literal(columns_by_export, "array<string>"), export_index
    )
    is_malformed = F.col(REASON).isNotNull()
    split = csv_lines.split_lines(lines).select(
        "line_id",
        F.when(~is_malformed, csv_lines.field_texts(columns)).alias(TEXTS),
        F.when(is_malformed, F.struct(*lines.columns, REASON)).alias("line"),
        F.when(is_malformed, 0).otherwise(export_index).alias("part"),
    )
    with materialized(split, partition_by=["part"]) as split:
        rejected_counts, *profiles = run_concurrently(
            spark,
            partial(
                _write_quarantine, split.filter("part = 0").select("line.*"), folder
            ),
            *(
                partial(
                    _load_export,
                    split.filter(F.col("part") == partition),
                    folder,
                    file_name,
                )
                for partition, file_name in enumerate(EXPORTS, 1)
            ),
        )
    records = (
        {
            "file_name": file_name,
            "n_rejected": rejected_counts.get(file_name, 0),
            **column_stats,
        }
        for file_name, profile in zip(EXPORTS, profiles)
        for column_stats in profile
        if column_stats["n_accepted"] or file_name in rejected_counts
    )
    schema = (
        "file_name string, column_name string, n_accepted bigint, n_rejected bigint, "
        "n_missing bigint, n_unparsed bigint"
    )
    return create_local_dataframe(spark, records, schema)


def ingest_opportunity_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the opportunity export into typed, labelled records, regardless of column order.

    Writes the records to ``opportunity_records`` and malformed lines to ``quarantine``.
    """
    lines = _read_lines(spark, source_dir, "opportunity.csv")
    columns = {"id": "bigint", **DEAL_ATTRIBUTES}
    records = csv_lines.accepted(csv_lines.parse_lines(lines, columns)).select(
        "line_id",
        *columns,
        outcome(F.col("stage_name")).alias(TARGET),
        F.size(UNPARSED).alias("n_unparsed"),
    )
    malformed = csv_lines.rejected(csv_lines.split_lines(lines)).select(
        *lines.columns, REASON
    )
    folder = resolve_output_folder(spark, output_dir, "ingest")
    written_df, _ = run_concurrently(
        spark,
        partial(write_table, records, f"{folder}/opportunity_records"),
        partial(_write_quarantine, malformed, folder),
    )
    return written_df


def load_export_folder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    export_format: ExportFormat = ExportFormat(),
    strict: bool = False,
) -> DataFrame:
    """Load a folder of export files and return each file's record counts by status.

    Writes one table per export, named after its CRM table, and writes rejected or excluded
    records to ``quarantine``.
    """
    exports = read_export_folder(spark, data_dir, export_format, strict).tallied()
    folder = resolve_output_folder(spark, output_dir, "ingest")
    run_concurrently(
        spark,
        partial(exports.write_quarantine, folder),
        *(
            partial(
                write_table, exports.table(file_name), table_path(folder, table_name)
            )
            for file_name, table_name in EXPORTS.items()
        ),
    )
    return exports.file_counts()


def _read_lines(spark: SparkSession, source_dir: str, *file_names: str) -> DataFrame:
    lines = read_table(spark, source_dir, "crm_csv_lines")
    return lines.filter(F.col("file_name").isin(*file_names))


def _write_quarantine(malformed: DataFrame, folder: str) -> Counter[str]:
    """Quarantine malformed lines, log the rejection reasons and return the count per export."""
    quarantine = write_table(malformed, f"{folder}/quarantine")
    counts = quarantine.groupBy("file_name", REASON).count().collect()
    totals = Counter()
    for file_name, reason, n_lines in sorted(counts):
        logger.warning("%s: %d line(s) rejected: %s", file_name, n_lines, reason)
        totals[file_name] += n_lines
    return totals


def _load_export(split: DataFrame, folder: str, file_name: str) -> list[dict]:
    """Write one export's table and return the per-column metrics observed during the write."""
    columns = csv_lines.export_columns(file_name)
    observation = Observation()
    typed_df = csv_lines.with_typed_columns(split, columns).select(
        *columns, "line_id", UNPARSED
    )
    unparsed_counts = (F.count_if(F.array_contains(UNPARSED, name)) for name in columns)
    observed_df = typed_df.observe(
        observation,
        F.count("*").alias("n_accepted"),
        *(F.count(name).alias(f"filled {name}") for name in columns),
        *(
            count.alias(f"unparsed {name}")
            for name, count in zip(columns, unparsed_counts)
        ),
    )
    write_table(observed_df, table_path(folder, EXPORTS[file_name]))
    metrics = observation.get
    return [
        {
            "column_name": name,
            "n_accepted": metrics["n_accepted"],
            "n_missing": metrics["n_accepted"]
            - metrics[f"filled {name}"]
            - metrics[f"unparsed {name}"],
            "n_unparsed": metrics[f"unparsed {name}"],
        }
        for name in columns
    ]
