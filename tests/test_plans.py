"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from dealcast.jobs import audits, features, history, score_reports
from dealcast.jobs.inputs import split_uploads
from dealcast.models import fit_model, prepare_design
from dealcast.models.logistic import Logistic
from dealcast.operators import joins
from dealcast.operators.history import with_totals_as_of
from dealcast.operators.slices import SLICE_ROWS_SETTING
from dealcast.plans.features import build_closed_deal_features
from dealcast.sources.crm import read_crm
from dealcast.sources.tables import read_table
from tests.helpers import simulate_cluster, assert_same_rows, settings

# Methods above this bytecode size are not JIT-compiled; interpreting them is about 10x slower.
JIT_LIMIT = 8_000


@pytest.fixture(autouse=True)
def static_plans(spark):
    with simulate_cluster(spark), settings(
        spark, {"spark.sql.adaptive.enabled": False}
    ):
        yield


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def iter_plan_nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from iter_plan_nodes(children.apply(i))


def count_shuffled_rows(executed_df):
    shuffles = (
        node
        for node in iter_plan_nodes(executed_plan(executed_df))
        if node.nodeName() == "Exchange"
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles
    )


def broadcast_columns(df):
    broadcasts = (
        node
        for node in iter_plan_nodes(executed_plan(df))
        if node.nodeName() == "BroadcastExchange"
    )
    return {name for node in broadcasts for name in node.schema().fieldNames()}


def max_generated_method_size(df):
    debug = getattr(
        df.sparkSession._jvm.org.apache.spark.sql.execution.debug, "package"
    )
    sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", debug.codegenString(executed_plan(df))
    )
    return max(map(int, sizes))


@pytest.mark.parametrize(
    "job",
    [
        audits.segment_win_rates,
        history.prior_orders_asof,
        history.running_account_activity,
        history.source_win_rate_history,
        history.leak_free_win_rates,
        score_reports.exact_roc_auc,
        score_reports.threshold_sweep,
        score_reports.roc_and_precision_curves,
        score_reports.score_decile_calibration,
        score_reports.model_disagreement,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_avoids_cartesian_nested_loop_single_partition_and_python_udf(
    spark, medium_dir, job
):
    plan = executed_plan(job(spark, medium_dir)).toString()
    assert not re.search("Cartesian|NestedLoop|SinglePartition|EvalPython", plan)


def test_feature_rows_are_shuffled_once_per_key(spark, medium_dir):
    features_df = build_closed_deal_features(read_crm(spark, medium_dir))
    plan = executed_plan(features_df).toString()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\(([a-z]\w+)#\w+, _slice", plan
    )
    # account_id and owner_id appear twice because their profile tables are also shuffled.
    assert sorted(shuffle_keys) == [
        "account_id",
        "account_id",
        "lead_source",
        "owner_id",
        "owner_id",
    ]
    assert max_generated_method_size(features_df) < JIT_LIMIT


def test_slice_boundaries_are_searched_in_codegen_and_not_copied_into_rows(
    spark, medium_dir
):
    plan = executed_plan(build_closed_deal_features(read_crm(spark, medium_dir)))
    stages = [
        node
        for node in iter_plan_nodes(plan)
        if node.nodeName().startswith("WholeStageCodegen")
    ]
    stage_columns = [stage.schema().fieldNames() for stage in stages]
    assert all(len(names) <= 2 for names in stage_columns if "_cuts" in list(names))


def test_duplicate_events_are_aggregated_before_shuffle(spark):
    df = spark.range(100).selectExpr("id", "id < 0 AS key", "id AS time")
    events = spark.range(50_000).selectExpr("id < 0 AS key", "50L AS time", "1 AS n")
    totals = (
        with_totals_as_of(df, events, "key", ["time", "id"]).groupBy().agg(F.sum("n"))
    )
    assert totals.collect() == [(49 * 50_000,)]
    assert count_shuffled_rows(totals) < 500


@pytest.mark.parametrize("bound", ["MAX_BROADCAST_ROWS", "MAX_BROADCAST_BYTES"])
def test_thresholds_are_broadcast_only_within_size_limits(
    spark, small_dir, monkeypatch, bound
):
    broadcast_df = score_reports.confusion_matrices(spark, small_dir)
    monkeypatch.setattr(joins, bound, 3)
    shuffled_df = score_reports.confusion_matrices(spark, small_dir)
    assert "saved_threshold" in broadcast_columns(broadcast_df)
    assert broadcast_columns(shuffled_df) <= {"_group", "_cuts", "_slice"}
    assert_same_rows(broadcast_df, shuffled_df)


def test_large_lookup_join_spreads_hot_and_null_keys_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 3)
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    df = spark.range(30_000).selectExpr("id", key_expr)
    lookup = spark.range(100).selectExpr("id AS key", "id + 1 AS value")
    with settings(spark, {SLICE_ROWS_SETTING: 200}):
        joined = joins.join_lookup(df, lookup, ["key"])
    assert joined.columns == ["key", "id", "value"]
    assert_same_rows(joined, df.join(lookup, "key", "left"))
    partition_counts = joined.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("value")
    )
    assert max(n_rows for _, n_rows, _ in partition_counts.collect()) < 7_000


def test_scans_use_predicate_pushdown_and_column_pruning(spark, medium_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan = executed_plan(features.enrich_closed_deals(spark, medium_dir)).toString()
        assert (
            "In(stage_name, [Closed Lost,Closed Won])" in plan
            and "description" not in plan
        )
        plan = executed_plan(split_uploads(spark, medium_dir).train).toString()
        assert "LessThanOrEqual(created_date" in plan and "Exchange" not in plan


def test_preview_applies_limit_before_shuffle(spark, medium_dir):
    plan = executed_plan(score_reports.prediction_preview(spark, medium_dir)).toString()
    assert re.search("WindowGroupLimit .*Partial", plan)


def test_scoring_avoids_shuffle_and_stays_under_jit_limit(spark, medium_dir):
    split = split_uploads(spark, medium_dir)
    scored = fit_model(prepare_design(split.refit, split.keys), Logistic.fit).score(
        split.test
    )
    assert not re.search("Exchange|EvalPython", executed_plan(scored).toString())
    assert max_generated_method_size(scored) < JIT_LIMIT
