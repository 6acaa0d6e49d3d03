"""Read and write standard CSV: UTF-8, quotes escaped by doubling, whitespace preserved."""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dealcast.errors import InputError
from dealcast.functions.parsing import quotes_whole_fields, unquote
from dealcast.operators.columns import quoted, with_pushdown_barrier
from dealcast.sources.csv_lines import (
    REASON,
    TEXTS,
    reject_where,
    rejected,
    split_lines,
)
from dealcast.sources.csv_records import open_records
from dealcast.sources.scratch import materialize

EXCERPT_CHARS = 80

_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Output file headers for the prediction and leaderboard columns.
PREDICTION_HEADERS = {
    "predicted_class": "Predicted_Class",
    "predicted_label": "Predicted_Label",
    "won_probability": "Won_Probability",
}
LEADERBOARD_HEADERS = {
    "model_name": "ML Model Name",
    "accuracy": "Accuracy",
    "auc": "AUC",
    "precision_won": "Precision",
    "recall_won": "Recall",
    "f1_won": "F1",
    "mcc": "MCC",
    "threshold": "Decision Threshold",
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read multiline CSV with a header into materialized string columns. Empty fields are null.

    A record truncated inside quotes would absorb the records after it, so any malformed record
    fails the entire read.

    Raises:
        InputError: if headers differ between files or contain duplicate names, or if a record has
            an unclosed quote, text after a closing quote, or a different field count from its
            header.
    """
    with open_records(spark, path, multiline=True) as lines:
        headers = [
            header for (header,) in lines.select("header_text").distinct().take(2)
        ]
        if not headers:
            return _read_header_only_csv(spark, path)
        names = [name or f"_c{i}" for i, name in enumerate(next(csv.reader(headers)))]
        if len(headers) > 1 or len({name.lower() for name in names}) < len(names):
            raise InputError(
                f"The files at {path} must share one header of distinct names"
            )

        df = split_lines(lines)
        df = reject_where(
            df, ~quotes_whole_fields(F.col("line_text")), "text after a quote"
        )
        df = reject_where(df, F.size("_fields") < len(names), "fewer fields than names")
        excerpt = F.when(
            F.col(REASON).isNotNull(), F.left("line_text", F.lit(EXCERPT_CHARS))
        )
        unquoted_fields = F.transform("_fields", unquote)
        df = with_pushdown_barrier(df, {TEXTS: unquoted_fields, "excerpt": excerpt})
        field_exprs = (
            f"nullif(get({TEXTS}, {i}), '') AS c{i}" for i in range(len(names))
        )
        parsed_df = materialize(df.selectExpr(REASON, "excerpt", *field_exprs))

    errors = sorted(
        rejected(parsed_df)
        .groupBy(REASON)
        .agg(F.count("*"), F.min("excerpt"))
        .collect()
    )
    if errors:
        details = "; ".join(
            f"{n} with {reason}, such as {text!r}" for reason, n, text in errors
        )
        raise InputError(f"{path} holds damaged records: {details}")
    return parsed_df.selectExpr(
        *(f"c{i} AS {quoted(name)}" for i, name in enumerate(names))
    )


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read :func:`write_csv` output losslessly, distinguishing empty strings from nulls."""
    return spark.read.csv(
        path, schema, header=True, escape='"', multiLine=True, nullValue="\0"
    )


def write_csv(
    df: DataFrame, path: str, header: bool = True, partition_by: Sequence[str] = ()
) -> None:
    """Write a folder of CSV part files, one per task, overwriting any existing output."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(header=header, **_WRITE_OPTIONS).partitionBy(*partition_by).csv(path)


def write_report(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a small report, such as one row per model, as a single part file."""
    write_csv(df.coalesce(1), path, header)


def _read_header_only_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header-only files as an empty DataFrame, failing if an unclosed quote hides records."""
    if spark.read.text(path, recursiveFileLookup=True).isEmpty():
        return spark.range(0).drop("id")
    df = spark.read.csv(path, header=True, escape='"', recursiveFileLookup=True)
    if not df.isEmpty():
        raise InputError(f"The header of {path} has an unclosed quote")
    return df
