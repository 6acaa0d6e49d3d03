"""Validation of feature data uploaded for training or scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NullType, NumericType, StringType

from dealcast.errors import FeatureError, InputError
from dealcast.functions.metrics import majority_accuracy
from dealcast.functions.scalars import finite_or_null
from dealcast.schema import TARGET, FeatureRoles
from dealcast.sources.tables import require_columns

UPLOAD_ORDER = ("created_date", "row_id")


def require_features(df: DataFrame, roles: FeatureRoles) -> None:
    """Raise ``FeatureError`` listing features that are missing or have the wrong type."""
    types = {field.name: field.dataType for field in df.schema}

    def find_type_mismatches(names: tuple[str, ...], *allowed_types: type) -> list[str]:
        return [
            name
            for name in names
            if not isinstance(types.get(name, NullType()), allowed_types)
        ]

    errors = {
        "absent": [name for name in roles.names if name not in types],
        "not numeric": find_type_mismatches(
            roles.numeric, NumericType, BooleanType, NullType
        ),
        "not text": find_type_mismatches(roles.categorical, StringType, NullType),
    }
    messages = [
        f"{error}: {', '.join(names)}" for error, names in errors.items() if names
    ]
    if messages:
        raise FeatureError(f"Some features cannot be used ({'; '.join(messages)})")


def has_valid_label() -> Column:
    """Return true if the target is 0 or 1, and false (never null) otherwise."""
    return F.coalesce(F.col(TARGET).try_cast("double").isin(0.0, 1.0), F.lit(False))


def require_labels(df: DataFrame) -> None:
    """Raise an error unless the target column exists and contains only 0 or 1."""
    require_columns(df, [TARGET], "The input")
    n_invalid = df.filter(~has_valid_label()).count()
    if n_invalid:
        raise InputError(
            f"{TARGET} must be 0 or 1, but {n_invalid} row(s) hold something else"
        )


def find_rejected_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads with at least one invalid label, with the count in ``n_bad_target``."""
    invalid_df = uploads.filter(~has_valid_label())
    return invalid_df.groupBy("upload_id").agg(F.count("*").alias("n_bad_target"))


def summarize_uploads(uploads: DataFrame, roles: FeatureRoles) -> DataFrame:
    """Return row, class and populated-feature counts, status and majority baseline per upload."""
    require_columns(uploads, [TARGET], "The input")
    require_features(uploads, roles)
    feature_cols = [
        finite_or_null(F.col(name).cast("double")) for name in roles.numeric
    ]
    feature_cols += map(F.col, roles.categorical)
    populated_flags = F.array(
        *(F.bool_or(column.isNotNull()) for column in feature_cols)
    )
    label = F.col(TARGET).try_cast("double")
    is_accepted = F.col("n_bad_target") == 0
    return (
        uploads.groupBy("upload_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(label == 1).alias("n_won"),
            F.count_if(label == 0).alias("n_lost"),
            F.count_if(~has_valid_label()).alias("n_bad_target"),
            F.size(F.array_remove(populated_flags, False)).alias("n_features"),
        )
        .withColumns(
            {
                "accepted": is_accepted,
                "majority_accuracy": F.when(
                    is_accepted, majority_accuracy(F.col("n_won"), F.col("n_lost"))
                ),
            }
        )
    )
