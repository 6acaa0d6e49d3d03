"""Jobs that fit the feature encoding on the earliest 80% of uploads and check it on the rest."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.jobs.inputs import split_uploads
from dealcast.models.encoding import Encoding, fit_encoding, fit_scalings
from dealcast.operators.statistics import (
    category_levels,
    sketch_medians,
    unpivot_categorical,
    unpivot_numeric,
)
from dealcast.schema import DEAL_ROLES, TARGET
from dealcast.session import create_local_dataframe
from dealcast.sources.scratch import materialize, resolve_output_folder
from dealcast.sources.tables import write_table


def fit_numeric_scaling(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit exact median imputation and standard scaling for each numeric feature.

    Features with no values are flagged as ``dropped``. Writes ``numeric_scaling``.
    """
    split = split_uploads(spark, source_dir)
    scalings = fit_scalings(split.refit, DEAL_ROLES.numeric, split.n_refit)
    scaling_params = {scaling.feature: asdict(scaling) for scaling in scalings}
    records = (
        {
            "feature": name,
            "n_missing": split.n_refit,
            "dropped": name not in scaling_params,
        }
        | scaling_params.get(name, {})
        for name in DEAL_ROLES.numeric
    )
    schema = (
        "feature string, n_missing bigint, dropped boolean, "
        "fill_value double, mean_value double, scale_value double"
    )
    folder = resolve_output_folder(spark, output_dir, "encoding")
    return write_table(
        create_local_dataframe(spark, records, schema).coalesce(1),
        f"{folder}/numeric_scaling",
    )


def approx_feature_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each numeric feature's median in a single pass, with at most 0.05% rank error."""
    medians = sketch_medians(split_uploads(spark, source_dir).refit, DEAL_ROLES.numeric)
    return _join_numeric_feature_names(medians).fillna(0, ["n_values", "n_missing"])


def fit_category_levels(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit mode imputation and one-hot levels for each categorical feature.

    Writes ``category_levels``.
    """
    unpivoted = unpivot_categorical(
        split_uploads(spark, source_dir).refit, DEAL_ROLES.categorical
    )
    counts = materialize(
        unpivoted.groupBy("feature", "category").agg(F.count("*").alias("n_rows"))
    )
    folder = resolve_output_folder(spark, output_dir, "encoding")
    return write_table(category_levels(counts), f"{folder}/category_levels")


def encode_design_matrix(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each labelled upload as the feature vector used by all six classifiers.

    The encoding is saved to ``encoding.json`` and reloaded from there to build the vectors.
    """
    split = split_uploads(spark, source_dir)
    path = f"{resolve_output_folder(spark, output_dir, 'encoding')}/encoding.json"
    fit_encoding(split.refit, DEAL_ROLES, split.n_refit).save(spark, path)
    vector = Encoding.load(spark, path).vector
    return split.rows.select(
        "row_id", (~split.in_refit).alias("is_test"), TARGET, vector.alias("features")
    )


def unseen_category_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List test set categories that were unseen during fitting and are encoded as all zeros."""
    split = split_uploads(spark, source_dir)
    flagged_df = split.rows.withColumn("fitted", split.in_refit)
    return (
        unpivot_categorical(
            flagged_df, DEAL_ROLES.categorical, "fitted", TARGET, "created_date"
        )
        .filter(F.col("category").isNotNull())
        .groupBy("feature", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.sum(TARGET).alias("n_won"),
            F.try_divide(F.count("*"), F.lit(split.n_test)).alias("test_share"),
            F.min("created_date").alias("first_seen"),
            F.bool_or("fitted").alias("fitted"),
        )
        .filter(~F.col("fitted"))
        .drop("fitted")
    )


def numeric_feature_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each numeric feature's drift between the refit and test sets.

    ``mean_shift`` is measured in refit set standard deviations, and ``outside_share`` is the
    fraction of test values outside the refit set's range.
    """
    split = split_uploads(spark, source_dir)
    value = F.col("value")
    refit_stats = (
        unpivot_numeric(split.refit, DEAL_ROLES.numeric)
        .groupBy("position")
        .agg(
            _fraction_where(value.isNull()).alias("fit_null_share"),
            F.avg(value).alias("fit_mean"),
            F.when(F.min(value) < F.max(value), F.stddev_pop(value)).alias("spread"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        )
    )
    # The broadcast side has one row per feature.
    drift_stats = (
        unpivot_numeric(split.test, DEAL_ROLES.numeric)
        .join(F.broadcast(refit_stats), "position", "left")
        .groupBy("position")
        .agg(
            F.first("fit_null_share").alias("fit_null_share"),
            _fraction_where(value.isNull()).alias("test_null_share"),
            F.first("fit_mean").alias("fit_mean"),
            F.avg(value).alias("test_mean"),
            F.try_divide(F.avg(value) - F.first("fit_mean"), F.first("spread")).alias(
                "mean_shift"
            ),
            _fraction_where(~value.between(F.col("lowest"), F.col("highest"))).alias(
                "outside_share"
            ),
        )
    )
    return _join_numeric_feature_names(drift_stats)


def category_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure each categorical feature's distribution drift between the refit and test sets.

    ``moved_share`` is the total variation distance: the fraction of test rows that would have to
    change category to match the refit distribution. ``top_category``, which may be null, is the
    category whose share changed most.
    """
    split = split_uploads(spark, source_dir)
    flagged_df = split.rows.withColumn("fitted", split.in_refit)
    counts = (
        unpivot_categorical(flagged_df, DEAL_ROLES.categorical, "fitted")
        .groupBy("feature", "category")
        .agg(
            F.count_if("fitted").alias("n_fit"),
            F.count_if(~F.col("fitted")).alias("n_test"),
        )
    )
    n_fit, n_test = F.col("n_fit"), F.col("n_test")
    share_change = F.try_divide(n_test, F.lit(split.n_test)) - F.try_divide(
        n_fit, F.lit(split.n_refit)
    )
    largest_change = F.min(
        F.struct(-F.abs(share_change), "category", share_change.alias("change"))
    )
    return counts.groupBy("feature").agg(
        F.count(F.when(n_fit > 0, F.col("category"))).alias("n_fit_levels"),
        F.count(F.when(n_fit == 0, F.col("category"))).alias("n_new_levels"),
        (F.sum(F.abs(share_change)) / 2).alias("moved_share"),
        largest_change["category"].alias("top_category"),
        largest_change["change"].alias("top_share_change"),
    )


def _join_numeric_feature_names(stats_df: DataFrame) -> DataFrame:
    """Join feature names to stats keyed by ``position``; features without stats get nulls."""
    records = (
        {"position": index, "feature": name}
        for index, name in enumerate(DEAL_ROLES.numeric)
    )
    features = create_local_dataframe(
        stats_df.sparkSession, records, "position int, feature string"
    )
    return features.join(F.broadcast(stats_df), "position", "left").drop("position")


def _fraction_where(condition: Column) -> Column:
    """Return the fraction of rows where the condition is true, ignoring rows where it is null."""
    return F.avg(condition.cast("int"))
