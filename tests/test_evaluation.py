import math

import numpy as np
import pytest

from dealcast.jobs import score_reports
from dealcast.operators import evaluation, ranking
from dealcast.schema import MODEL_NAMES, slugify
from dealcast.sources.manifests import parse_manifests, extract_saved_thresholds
from tests import brute_force
from tests.helpers import (
    simulate_cluster,
    read_csv_records,
    make_df,
    read_source,
    sorted_rows,
)

SIX_SCORES = [(0.1, 0), (0.4, 0), (0.4, 1), (0.6, 0), (0.7, 1), (0.9, 1)]


def make_scores_df(spark, scores):
    return make_df(
        spark, "model int, score double, target int", *((1, *row) for row in scores)
    )


@pytest.mark.parametrize("slice_rows", [1, 1_000])
def test_auc_counts_tied_pairs_as_half(spark, slice_rows):
    with simulate_cluster(spark, slice_rows):
        assert (
            evaluation.compute_metrics(make_scores_df(spark, SIX_SCORES), ["model"])
            .first()
            .auc
            == 7.5 / 9
        )


def test_single_class_has_full_confusion_matrix_and_null_auc(spark):
    row = evaluation.compute_metrics(
        make_scores_df(spark, [(0.9, 1)] * 3), ["model"]
    ).first()
    assert (row.tn, row.fp, row.fn, row.tp, row.auc, row.mcc) == (0, 0, 0, 3, None, 0)


@pytest.mark.parametrize(
    "order, leaders",
    [(ranking.TRAINING_RANKING, "YX"), (ranking.SCORING_RANKING, "XY")],
)
def test_training_and_scoring_rankings_break_ties_differently(spark, order, leaders):
    tied_models = ["Decision Tree", "Gradient Boosting", "A", "B"]
    metrics_df = make_df(
        spark,
        "run int, model_name string, accuracy double, f1_won double, mcc double, auc double",
        (1, "Logistic Regression", 0.7, 0.7, 0.1, None),
        *((1, name, 0.7, 0.7, 0.1, 0.6) for name in reversed(tied_models)),
        (1, "X", 0.8, 0.90, 0.4, 0.7),
        (1, "Y", 0.8, 0.85, 0.5, 0.7),
    )
    ranked = (
        ranking.rank_models(metrics_df, ["run"], order).orderBy("model_rank").collect()
    )
    assert [row.model_name for row in ranked] == [
        *leaders,
        *tied_models,
        "Logistic Regression",
    ]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_approx_auc_bounds_are_tight_and_contain_exact_auc(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    score_log = read_source(source_dir, "score_log").to_pandas()
    score_log = score_log[score_log.target.isin([0, 1]) & score_log.score.between(0, 1)]
    groups = dict(list(score_log.groupby(list(score_reports.SPLIT_KEYS))))
    bounds = score_reports.approx_roc_auc(spark, source_dir).collect()
    assert len(bounds) == len(groups)
    for *key, n_won, n_lost, midpoint, low, high in bounds:
        group = groups[tuple(key)]
        won_scores, lost_scores = (
            group.score[group.target == target].to_numpy() for target in (1, 0)
        )
        assert (n_won, n_lost) == (len(won_scores), len(lost_scores))
        if n_won and n_lost:
            assert (
                low - 1e-9 <= brute_force.auc(group.target, group.score) <= high + 1e-9
            )
            assert (
                high - low
                <= (np.abs(won_scores[:, None] - lost_scores) <= 0.001).mean() + 1e-9
            )
            assert midpoint == pytest.approx((low + high) / 2)
        else:
            assert (midpoint, low, high) == (None, None, None)


def test_exports_predictions_per_model_and_quarantines_invalid_scores(
    spark, medium_dir, tmp_path
):
    predictions_df = score_reports.apply_saved_thresholds(
        spark, medium_dir, str(tmp_path)
    )
    counts_by_model = dict(predictions_df.groupBy("model_name").count().collect())
    for name in MODEL_NAMES:
        export_path = tmp_path / "predictions" / f"{slugify(name)}_predictions"
        assert len(read_csv_records(export_path)) == counts_by_model[name]
    quarantined = [
        row.score for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
    ]
    assert (
        len(quarantined) + sum(counts_by_model.values())
        == read_source(medium_dir, "score_log").num_rows
    )
    assert any(score is not None and math.isnan(score) for score in quarantined)


def test_writes_leaderboard_csv_files(spark, small_dir, tmp_path):
    leaderboard_df = score_reports.training_leaderboard(spark, small_dir, str(tmp_path))
    records = read_csv_records(tmp_path / "training_leaderboard")
    expected = (
        leaderboard_df.orderBy("run_id", "model_rank")
        .select("model_name", "mcc")
        .collect()
    )
    assert [
        (record["ML Model Name"], float(record["MCC"])) for record in records
    ] == expected

    score_reports.scoring_leaderboard(spark, small_dir, str(tmp_path))
    for record in read_csv_records(tmp_path / "scoring_leaderboard"):
        assert "Decision Threshold" not in record and len(record["Accuracy"]) <= len(
            "0.1234"
        )


def make_manifests_df(spark, bodies):
    return make_df(spark, "run_id bigint, body string", *enumerate(bodies))


def test_manifest_must_be_single_valid_json_object(spark):
    # The corrupt documents are synthetic.
    valid_json = '{"test_rows": 5}'
    corrupt = [
        None,
        "",
        " ",
        "null",
        "5",
        f"[{valid_json}]",
        valid_json[:-1],
        valid_json.replace('"', "'"),
    ]
    corrupt += [
        valid_json + suffix
        for suffix in (" x", valid_json, f",{valid_json}", "]", ",0]")
    ]
    parsed_df = parse_manifests(
        make_manifests_df(spark, [f" {valid_json}\n", *corrupt])
    ).orderBy("run_id")
    expected = [(True, 5)] + [(False, None)] * len(corrupt)
    assert parsed_df.select("readable", "test_rows").collect() == expected


def test_manifest_values_of_wrong_type_are_treated_as_missing(spark):
    body = """{"train_rows": "5", "validation_rows": 5.0, "test_rows": true,
               "winner_by_accuracy": 3, "features": "amount", "results": {"a": 1}}"""
    parsed = parse_manifests(make_manifests_df(spark, [body])).first()
    assert parsed == (0, True, None, None, None, None, [], [])


def test_saved_threshold_uses_first_result_per_model(spark):
    body = """{"results": [7, null, {"ML Model Name": "A"},
        {"ML Model Name": "A", "Decision Threshold": 0.7},
        {"ML Model Name": "B", "Decision Threshold": "0.7"},
        {"ML Model Name": "C", "Decision Threshold": 0.5000000000000002},
        {"ML Model Name": "c", "Decision Threshold": 1}]}"""
    thresholds_df = (
        extract_saved_thresholds(make_manifests_df(spark, [body]))
        .dropna(subset="model_name")
        .drop("run_id")
    )
    assert sorted_rows(thresholds_df) == [
        ("A", None),
        ("B", None),
        ("C", 0.5000000000000002),
        ("c", 1.0),
    ]


def test_partitioned_isotonic_calibration_matches_min_max_formula(spark, awkward_dir):
    with simulate_cluster(spark, 10):
        actual = score_reports.calibrate_win_probabilities(
            spark, awkward_dir
        ).toPandas()
    score_log = (
        read_source(awkward_dir, "score_log").to_pandas().query("0 <= score <= 1")
    )
    assert sorted(actual.score_id) == sorted(
        score_log.score_id[score_log.split_name == "test"]
    )
    validation = score_log[
        (score_log.split_name == "validation") & score_log.target.isin([0, 1])
    ]
    for (run_id, name), group in actual.sort_values("score").groupby(
        ["run_id", "model_name"]
    ):
        calibration_rows = validation[
            (validation.run_id == run_id) & (validation.model_name == name)
        ]
        if calibration_rows.empty:
            assert group.calibrated_probability.isna().all()
            continue
        score_counts = calibration_rows.groupby("score").target.agg(["sum", "size"])
        cum_won, cum_count = (
            np.r_[0, score_counts[column].cumsum()] for column in ("sum", "size")
        )
        isotonic_values = [
            ((cum_won[i:, None] - cum_won[:i]) / (cum_count[i:, None] - cum_count[:i]))
            .min(axis=0)
            .max()
            for i in range(1, len(cum_won))
        ]
        expected = np.interp(group.score, score_counts.index, isotonic_values)
        np.testing.assert_allclose(group.calibrated_probability, expected, atol=1e-12)
        assert group.calibrated_probability.is_monotonic_increasing
