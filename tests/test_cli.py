import numpy as np
import pyarrow.compute as pc
import pyarrow.csv
import pytest

from dealcast.cli import find_jobs, main
from dealcast.plans.features import FeatureOptions, build_all_deal_features
from dealcast.sources.crm import read_crm
from tests import brute_force
from tests.helpers import assert_same_rows


def test_forecast_uses_feature_options_from_training_run(
    spark, small_dir, tmp_path, capsys
):
    run_dir = str(tmp_path / "run")
    output_dir = str(tmp_path / "forecast")
    assert main(["forecast", small_dir, run_dir, output_dir]) == 1
    assert "names no winner" in capsys.readouterr().err
    assert (
        main(
            [
                "train",
                small_dir,
                run_dir,
                "--leak-free",
                "--models",
                "Logistic Regression",
            ]
        )
        == 0
    )
    assert main(["forecast", small_dir, run_dir, output_dir]) == 0

    features = build_all_deal_features(
        read_crm(spark, small_dir), FeatureOptions(leak_free=True)
    ).toPandas()
    closed_deals = features[features.target.notna()].sort_values(
        ["created_date", "id", "lead_id"]
    )
    open_deals = features[features.target.isna()]
    scores = brute_force.logistic_scores(
        brute_force.slice_quintiles(closed_deals, 0, 4), open_deals
    )
    expected = open_deals.assign(score=scores).groupby("id").score.mean()
    actual = (
        spark.read.parquet(f"{output_dir}/open_deal_scores").orderBy("id").toPandas()
    )
    assert actual.id.tolist() == expected.index.tolist()
    np.testing.assert_allclose(actual.won_probability, expected, rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose(
        actual.expected_amount, actual.won_probability * actual.amount
    )


def test_run_command_executes_job_by_name(spark, small_dir, tmp_path):
    result_path = str(tmp_path / "result")
    assert main(["run", "split_profile", small_dir, "--result", result_path]) == 0
    assert_same_rows(
        spark.read.parquet(result_path), find_jobs()["split_profile"](spark, small_dir)
    )


def test_jobs_command_lists_only_jobs(capsys):
    assert main(["jobs"]) == 0
    listing = capsys.readouterr().out
    assert "stream_prior_orders" in listing and "read_closed_deals" not in listing


def test_known_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["features", str(tmp_path), str(tmp_path / "out"), "--csv"]) == 1
    assert "lacks opportunity.csv" in capsys.readouterr().err
