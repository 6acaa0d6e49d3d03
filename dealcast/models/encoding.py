"""Fitted preprocessing that converts raw features into the vector used by every classifier.

Numeric features are median-imputed and standardised; categorical features are mode-imputed and
one-hot encoded. The fitted encoding is a set of constants, so it applies as a single projection in
batch or streaming. Models receive only each category's one-hot index, so row size is independent
of cardinality.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.errors import FittingError
from dealcast.functions.literals import array_literal
from dealcast.functions.scalars import finite_or_null
from dealcast.operators.columns import as_double_array, quoted
from dealcast.operators.statistics import (
    NumericSummary,
    unpivot_categorical,
    summarize_numeric_columns,
)
from dealcast.schema import FeatureRoles
from dealcast.session import run_concurrently
from dealcast.sources import files

# Index assigned to category values that were not in the training data.
UNSEEN_INDEX = -1

# Target number of levels per hash bucket, which keeps lookup cost independent of cardinality.
BUCKET_LEVELS = 8


@dataclass(frozen=True)
class NumericScaling:
    """A numeric feature's fill value, and its mean and standard deviation after imputation."""

    feature: str
    n_missing: int
    fill_value: float
    mean_value: float
    scale_value: float


@dataclass(frozen=True)
class CategoryLevels:
    """A categorical feature's fill value, levels in code point order, and relative frequencies."""

    feature: str
    fill_value: str
    levels: list[str]
    shares: list[float]

    def place(self, offset: int = 0) -> Column:
        """Return the index of the row's level plus ``offset``, or :data:`UNSEEN_INDEX`."""
        n_buckets = math.ceil(len(self.levels) / BUCKET_LEVELS)
        levels = [[] for _ in range(n_buckets)]
        indices = [[UNSEEN_INDEX] for _ in range(n_buckets)]
        for index, level in enumerate(self.levels, offset):
            bucket_id = zlib.crc32(level.encode()) % n_buckets
            levels[bucket_id].append(level)
            indices[bucket_id].append(index)
        value = F.coalesce(
            F.col(quoted(self.feature)).cast("string"), F.lit(self.fill_value)
        )
        bucket = (F.crc32(value) % n_buckets).cast("int")
        position = F.array_position(
            F.get(array_literal(levels, "array<string>"), bucket), value
        )
        return F.get(
            F.get(array_literal(indices, "array<int>"), bucket), position.cast("int")
        )

    def one_hot(self) -> Column:
        """One-hot encode by slicing a constant array with a single 1. Unseen values are all zeros."""
        size = len(self.levels)
        template = array_literal([0.0] * (size - 1) + [1.0] + [0.0] * size, "double")
        return F.slice(template, size - self.place(), size)


@dataclass(frozen=True)
class Encoding:
    """The fitted encoding for ``roles``. Features with no values in the training data are omitted."""

    roles: FeatureRoles
    numeric: list[NumericScaling]
    categorical: list[CategoryLevels]

    @property
    def terms(self) -> list[str]:
        """The name of each vector element: ``feature`` or ``feature=level``."""
        levels = [
            f"{encoder.feature}={level}"
            for encoder in self.categorical
            for level in encoder.levels
        ]
        return [scaler.feature for scaler in self.numeric] + levels

    @property
    def term_features(self) -> list[str]:
        """The source feature of each vector element."""
        levels = [
            encoder.feature for encoder in self.categorical for _ in encoder.levels
        ]
        return [scaler.feature for scaler in self.numeric] + levels

    @cached_property
    def vector(self) -> Column:
        """The encoded row as a dense array of doubles: numeric features, then categorical ones."""
        return F.concat(
            self._scaled_numbers(), *(encoder.one_hot() for encoder in self.categorical)
        )

    @property
    def block_starts(self) -> list[int]:
        """The start offset of each one-hot block in the vector, followed by the vector's length."""
        sizes = (len(encoder.levels) for encoder in self.categorical)
        return list(accumulate(sizes, initial=len(self.numeric)))

    @cached_property
    def compact(self) -> Column:
        """The encoded row as a struct of scaled ``numbers`` and one-hot indices (``places``)."""
        indices = (
            encoder.place(offset)
            for encoder, offset in zip(self.categorical, self.block_starts)
        )
        indices = F.array(*indices).cast("array<int>").alias("places")
        return F.struct(self._scaled_numbers().alias("numbers"), indices)

    def as_mllib_features(
        self, df: DataFrame, compact_column: str, with_ones: bool = False
    ) -> DataFrame:
        """Replace a :attr:`compact` column with the sparse vector column ``features``.

        ``with_ones`` appends a constant 1. Sizes are declared in the column metadata, so MLlib does
        not scan the data to infer them.
        """
        passthrough_columns = [name for name in df.columns if name != compact_column]
        offsets = self.block_starts
        numeric_vector = array_to_vector(F.col(f"{compact_column}.numbers"))
        columns = {
            "_numbers": _with_ml_attributes(
                numeric_vector, "_numbers", num_attrs=offsets[0]
            )
        }
        for block, encoder in enumerate(self.categorical):
            # Unseen values map to an extra last level, which OneHotEncoder then drops.
            size = len(encoder.levels)
            index_expr = f"{compact_column}.places[{block}]"
            level = F.expr(
                f"IF({index_expr} = {UNSEEN_INDEX}, {size}, {index_expr} - {offsets[block]})"
            )
            name = f"_level{block}"
            columns[name] = _with_ml_attributes(
                level, name, type="nominal", num_vals=size + 1
            )
        level_columns = list(columns)[1:]
        one_hot_columns = [f"{name}_hot" for name in level_columns]
        df = df.select(
            *passthrough_columns, *columns.values(), F.lit(1.0).alias("_one")
        )
        if level_columns:
            df = (
                OneHotEncoder(inputCols=level_columns, outputCols=one_hot_columns)
                .fit(df)
                .transform(df)
            )
        input_columns = (
            ["_numbers"] * bool(self.numeric) + one_hot_columns + ["_one"] * with_ones
        )
        df = VectorAssembler(inputCols=input_columns, outputCol="features").transform(
            df
        )
        features = _with_ml_attributes(
            F.col("features"), "features", num_attrs=offsets[-1] + with_ones
        )
        return df.select(features, *passthrough_columns)

    def _scaled_numbers(self) -> Column:
        """Impute and standardise the numeric features with a single array expression.

        One expression per feature would generate too much code for the JIT compiler.
        """
        scaling_params = array_literal(
            map(asdict, self.numeric),
            "struct<fill_value double, mean_value double, scale_value double>",
        )

        def scale(value: Column, params: Column) -> Column:
            imputed = F.coalesce(finite_or_null(value), params["fill_value"])
            return (imputed - params["mean_value"]) / params["scale_value"]

        return F.zip_with(
            as_double_array([scaler.feature for scaler in self.numeric]),
            scaling_params,
            scale,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Encoding:
        saved = files.read_json(spark, path)
        return cls(
            FeatureRoles(
                **{role: tuple(names) for role, names in saved["roles"].items()}
            ),
            [NumericScaling(**fields) for fields in saved["numeric"]],
            [CategoryLevels(**fields) for fields in saved["categorical"]],
        )


def fit_encoding(df: DataFrame, roles: FeatureRoles, n_rows: int) -> Encoding:
    """Fit the encoding using only ``df``, which has ``n_rows`` rows. Only aggregates are shuffled."""
    numeric, categorical = run_concurrently(
        df.sparkSession,
        lambda: fit_scalings(df, roles.numeric, n_rows),
        lambda: fit_levels(df, roles.categorical),
    )
    return Encoding(roles, numeric, categorical)


def fit_scalings(
    df: DataFrame, features: Sequence[str], n_rows: int
) -> list[NumericScaling]:
    summaries = summarize_numeric_columns(df, features, n_rows)
    return [
        _build_numeric_scaling(name, summary) for name, summary in summaries.items()
    ]


def fit_levels(df: DataFrame, features: Sequence[str]) -> list[CategoryLevels]:
    if not features:
        return []
    level_counts = {name: {} for name in features}
    counts_df = unpivot_categorical(df, features).groupBy("feature", "category").count()
    for feature, category, count in zip(*counts_df.toArrow().to_pydict().values()):
        level_counts[feature][category] = count
    return [
        _build_category_levels(name, counts)
        for name, counts in level_counts.items()
        if counts.keys() - {None}
    ]


def _build_category_levels(
    feature: str, counts: dict[str | None, int]
) -> CategoryLevels:
    n_rows = sum(counts.values())
    n_missing = counts.pop(None, 0)
    levels = sorted(counts)
    fill_value = max(levels, key=counts.get)
    counts[fill_value] += n_missing
    return CategoryLevels(
        feature, fill_value, levels, [counts[level] / n_rows for level in levels]
    )


def _with_ml_attributes(column: Column, name: str, **attributes: object) -> Column:
    return column.alias(name, metadata={"ml_attr": attributes})


def _build_numeric_scaling(feature: str, summary: NumericSummary) -> NumericScaling:
    """Derive the post-imputation mean and standard deviation from summary statistics.

    The imputed column is a mixture of the observed values and the median, so no scan is needed.
    """
    median = summary.median
    if summary.lowest == summary.highest:
        return NumericScaling(feature, summary.n_missing, median, median, 1.0)
    missing_fraction = summary.n_missing / (summary.n_missing + summary.count)
    delta = median - summary.mean
    variance = (1 - missing_fraction) * (
        summary.variance + missing_fraction * delta * delta
    )
    if not math.isfinite(variance):
        raise FittingError(f"The values of {feature} are too large to standardise")
    mean = summary.mean + missing_fraction * delta
    return NumericScaling(
        feature, summary.n_missing, median, mean, math.sqrt(variance) or 1.0
    )
