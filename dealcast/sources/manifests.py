"""Parse training run manifests from a table of JSON documents.

Manifests may be hand-edited or truncated by failed writes. A document that is not a single complete
JSON object is treated as empty, and a value of the wrong type as missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealcast.operators.columns import with_pushdown_barrier
from dealcast.sources.csv_files import LEADERBOARD_HEADERS

SPLIT_SIZES = ("train_rows", "validation_rows", "test_rows")

_MANIFEST_KEYS = ("features", *SPLIT_SIZES, "winner_by_accuracy", "results")
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_manifests(documents: DataFrame) -> DataFrame:
    """Parse each run's ``body`` into ``readable``, split sizes, winner, features and results."""
    body = F.col("body")
    schema = ", ".join(f"{key} variant" for key in _MANIFEST_KEYS) + ", corrupt string"
    parsed_df = with_pushdown_barrier(
        documents, {"parsed": F.from_json(body, schema, _STRICT_JSON_OPTIONS)}
    )
    is_parsed = F.col("parsed").isNotNull() & F.col("parsed.corrupt").isNull()
    validated_df = parsed_df.withColumn(
        "readable", is_parsed & _is_single_json_value(body)
    )
    document = F.when(F.col("readable"), F.col("parsed"))
    return validated_df.select(
        "run_id",
        "readable",
        *(
            _cast_variant(document[key], "BIGINT", "bigint").alias(key)
            for key in SPLIT_SIZES
        ),
        _cast_variant(document["winner_by_accuracy"], "STRING", "string").alias(
            "winner"
        ),
        _variant_to_array(document["features"]).cast("array<string>").alias("features"),
        F.transform(_variant_to_array(document["results"]), _parse_result).alias(
            "results"
        ),
    )


def extract_saved_thresholds(documents: DataFrame) -> DataFrame:
    """Return ``saved_threshold`` per run and model, taken from the model's first result."""
    results_df = parse_manifests(documents).select(
        "run_id", F.posexplode("results").alias("place", "result")
    )
    return results_df.groupBy(
        "run_id", F.col("result.model_name").alias("model_name")
    ).agg(F.min_by("result.threshold", "place").alias("saved_threshold"))


def _is_single_json_value(body: Column) -> Column:
    """Check that ``body`` is exactly one JSON value.

    Spark's JSON parser ignores trailing content, so the body is wrapped in an array to detect it.
    """
    wrapped_length = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    length_with_sentinel = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]")))
    return wrapped_length.eqNullSafe(1) & length_with_sentinel.eqNullSafe(2)


def _cast_variant(value: Column, type_pattern: str, data_type: str) -> Column:
    return F.when(
        F.schema_of_variant(value).rlike(f"^({type_pattern})"),
        value.try_cast(data_type),
    )


def _variant_to_array(value: Column) -> Column:
    return F.coalesce(value.try_cast("array<variant>"), F.array())


def _parse_result(entry: Column) -> Column:
    name, threshold = (
        F.try_variant_get(entry, f"$['{LEADERBOARD_HEADERS[column]}']", "variant")
        for column in ("model_name", "threshold")
    )
    return F.struct(
        _cast_variant(name, "STRING", "string").alias("model_name"),
        _cast_variant(threshold, "BIGINT|DECIMAL|DOUBLE", "double").alias("threshold"),
    )
