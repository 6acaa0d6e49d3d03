"""Experiments that evaluate modelling choices by refitting the logistic regression model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.jobs.inputs import (
    read_labelled_uploads,
    split_crm_features,
    split_uploads,
)
from dealcast.models import Design, fit_model, prepare_design
from dealcast.models.base import VECTOR_COLUMN
from dealcast.models.logistic import Logistic, LogisticVariant
from dealcast.operators.evaluation import compute_metrics
from dealcast.plans.deals import closed_deals
from dealcast.plans.outcomes import OUTCOME_FEATURES, with_win_history
from dealcast.schema import FEATURES, PROBABILITY, TARGET
from dealcast.session import run_concurrently, map_concurrently, create_local_dataframe
from dealcast.sources.crm import read_crm
from dealcast.sources.scratch import materialize

REGULARIZATION_STRENGTHS = (0.001, 0.01, 0.1, 1.0, 10.0)

# Features grouped by the join or historical aggregate that produces them. The deal's own amount
# is not in any group.
FEATURE_GROUPS = {
    "calendar": ("created_year", "created_month", "created_quarter", "created_dow"),
    "owner": ("owner_role", "owner_department", "owner_active", "owner_tenure_days"),
    "lead": ("lead_source", "lead_source_from_lead", "lead_age_days"),
    "activity": (
        "prior_contact_count",
        "prior_primary_contact_count",
        "prior_order_count",
        "prior_order_value",
    ),
    "outcomes": OUTCOME_FEATURES,
    "account": (
        "account_type",
        "industry",
        "annual_revenue",
        "revenue_log",
        "employee_count",
        "emp_log",
        "account_active",
        "billing_state",
        "billing_country",
        "amount_revenue_ratio",
        "amount_per_employee",
    ),
}


def rolling_origin_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Test each year with a model trained on all prior years to track performance over time.

    A year is tested only if the prior years contain both classes.
    """
    labelled_df = read_labelled_uploads(spark, source_dir).filter(
        F.col("created_date").isNotNull()
    )
    created_year = F.year("created_date")
    classes_by_year = sorted(
        labelled_df.groupBy(created_year).agg(F.collect_set(TARGET)).collect()
    )
    prior_classes = accumulate(
        (set(classes) for _, classes in classes_by_year), set.union, initial=set()
    )
    test_years = [
        year
        for (year, _), seen in zip(classes_by_year, prior_classes)
        if len(seen) == 2
    ]

    def backtest_year(test_year: int) -> DataFrame:
        train_df = labelled_df.filter(created_year < test_year)
        test_df = labelled_df.filter(created_year == test_year)
        return _fit_and_score(train_df, test_df, "row_id").withColumn(
            "test_year", F.lit(test_year)
        )

    empty_df = create_local_dataframe(
        spark, [], f"n_fit bigint, {TARGET} int, score double, test_year int"
    )
    scores_df = reduce(
        DataFrame.unionByName,
        map_concurrently(spark, backtest_year, test_years),
        empty_df,
    )
    return compute_metrics(scores_df, ["test_year", "n_fit"]).selectExpr(
        "test_year", "n_fit", "n_rows AS n_test", "n_won AS test_won", "auc", "accuracy"
    )


def logistic_strength_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tune the logistic regularization strength on the validation set, holding out the test set."""
    split = split_uploads(spark, source_dir)
    design = prepare_design(split.train, split.keys)
    models = Logistic.fit_variants(
        design, [LogisticVariant(strength) for strength in REGULARIZATION_STRENGTHS]
    )
    results = _evaluate_models(models, design, split.validation, split.n_validation)
    best_index = max(
        range(len(results)), key=lambda index: results[index].get("auc") or 0.0
    )
    records = (
        {
            "strength_index": index,
            "strength": REGULARIZATION_STRENGTHS[index],
            "n_train": split.n_train,
            "n_validation": split.n_validation,
            "validation_auc": result.get("auc"),
            "validation_brier": result.get("brier"),
            "is_best": index == best_index,
        }
        for index, result in enumerate(results)
    )
    schema = (
        "strength_index int, strength double, n_train bigint, n_validation bigint, "
        "validation_auc double, validation_brier double, is_best boolean"
    )
    return create_local_dataframe(spark, records, schema)


def feature_group_ablation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refit without each feature group to see which joins and aggregates justify their cost.

    Features are encoded independently of one another, so all fits share one design matrix.
    """
    split = split_uploads(spark, source_dir)
    groups = {"none": (), **FEATURE_GROUPS}
    design = prepare_design(split.refit, split.keys)
    models = Logistic.fit_variants(
        design, [LogisticVariant(without=group) for group in groups.values()]
    )
    results = _evaluate_models(models, design, split.test, split.n_test)
    records = (
        {
            "left_out": name,
            "n_features": len(FEATURES) - len(group),
            "auc": result.get("auc"),
        }
        for (name, group), result in zip(groups.items(), results)
    )
    ablation_df = create_local_dataframe(
        spark, records, "left_out string, n_features int, auc double"
    )
    return ablation_df.withColumn(
        "auc_drop", F.lit(results[0].get("auc")).cast("double") - F.col("auc")
    )


def leak_free_model_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare test metrics between the default and point-in-time correct win rate features."""
    crm = read_crm(spark, source_dir)
    split = split_crm_features(crm)

    def score_feature_set(features_df: DataFrame, name: str) -> DataFrame:
        train_df = features_df.filter(split.in_refit)
        test_df = features_df.filter(~split.in_refit)
        return _fit_and_score(train_df, test_df, *split.keys).withColumn(
            "feature_set", F.lit(name)
        )

    def build_leak_free_features() -> DataFrame:
        base_features_df = split.rows.drop(*OUTCOME_FEATURES)
        closed_df = closed_deals(crm.opportunities)
        return materialize(
            with_win_history(base_features_df, split.order, known=closed_df)
        )

    baseline_df, leak_free_df = run_concurrently(
        spark,
        lambda: score_feature_set(split.rows, "as_built"),
        lambda: score_feature_set(build_leak_free_features(), "leak_free"),
    )
    metrics_df = compute_metrics(
        baseline_df.union(leak_free_df), ["feature_set", "n_fit"], 2 * split.n_test
    )
    return metrics_df.selectExpr(
        "feature_set", "n_fit", "n_rows AS n_test", "auc", "brier"
    )


def _fit_and_score(train_df: DataFrame, test_df: DataFrame, *keys: str) -> DataFrame:
    """Fit a model and return materialized test scores, with the training row count as ``n_fit``."""
    design = prepare_design(train_df, keys)
    model = fit_model(design, Logistic.fit)
    scores_df = materialize(
        model.score(test_df, TARGET).withColumnRenamed(PROBABILITY, "score")
    )
    return scores_df.withColumn("n_fit", F.lit(design.n_rows).cast("bigint"))


def _evaluate_models(
    models: Sequence[Logistic], design: Design, df: DataFrame, n_rows: int
) -> list[dict]:
    """Return each model's metrics (empty if ``df`` is empty), reading and encoding ``df`` once."""
    encoded_df = df.select(TARGET, design.encoding.compact.alias(VECTOR_COLUMN))
    exploded_scores = F.posexplode(F.array(*(model.probability() for model in models)))
    scores_df = materialize(
        encoded_df.select(TARGET, exploded_scores.alias("place", "score"))
    )
    metric_rows = compute_metrics(scores_df, ["place"], n_rows * len(models)).collect()
    metrics_by_index = {row["place"]: row.asDict() for row in metric_rows}
    return [metrics_by_index.get(index, {}) for index in range(len(models))]
