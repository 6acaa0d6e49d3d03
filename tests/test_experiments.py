"""Test the experiment and forecast jobs against single-machine reference models."""

import numpy as np
import pytest

from dealcast.jobs import experiments
from dealcast.jobs.features_sql import OPEN_DEAL_FEATURES_SQL
from dealcast.jobs.history_sql import LEAK_FREE_WIN_RATES_SQL
from dealcast.models.logistic import Logistic
from dealcast.plans.outcomes import OUTCOME_FEATURES
from dealcast.schema import DEAL_ROLES, FEATURES
from tests.brute_force import (
    accuracy,
    auc,
    crm_features,
    slice_quintiles,
    labelled_uploads,
    logistic_scores,
)
from tests.helpers import sorted_rows, run_sql


def test_backtest_trains_on_years_before_each_test_year(spark, small_dir):
    uploads = labelled_uploads(small_dir).dropna(subset="created_date")
    year = uploads.created_date.dt.year
    expected = []
    for test_year in sorted(year.unique())[1:]:
        train = uploads[year < test_year]
        test = uploads[year == test_year]
        scores = logistic_scores(train, test)
        metrics = auc(test.target, scores), accuracy(test.target, scores, 0.5)
        expected.append((test_year, len(train), len(test), test.target.sum(), *metrics))
    actual = sorted_rows(experiments.rolling_origin_backtest(spark, small_dir))
    np.testing.assert_allclose(actual, expected)


def test_regularization_strength_is_selected_by_validation_auc(spark, small_dir):
    uploads = labelled_uploads(small_dir)
    train = slice_quintiles(uploads, 0, 3)
    validation = slice_quintiles(uploads, 3, 4)
    results = experiments.logistic_strength_search(spark, small_dir).toPandas()
    assert results.strength.tolist() == [0.001, 0.01, 0.1, 1, 10]
    assert results.index[results.is_best].tolist() == [results.validation_auc.idxmax()]
    for row in results.itertuples():
        scores = logistic_scores(train, validation, row.strength)
        assert (row.n_train, row.n_validation) == (len(train), len(validation))
        assert row.validation_auc == pytest.approx(auc(validation.target, scores))
        assert row.validation_brier == pytest.approx(
            ((scores - validation.target) ** 2).mean()
        )


def test_ablation_matches_refit_without_feature_group(spark, small_dir):
    grouped_features = [
        name for group in experiments.FEATURE_GROUPS.values() for name in group
    ]
    assert sorted([*grouped_features, "amount", "amount_log"]) == sorted(FEATURES)

    uploads = labelled_uploads(small_dir)
    train = slice_quintiles(uploads, 0, 4)
    test = slice_quintiles(uploads, 4, 5)
    baseline, *ablations = experiments.feature_group_ablation(
        spark, small_dir
    ).collect()
    assert (baseline.left_out, len(ablations)) == ("none", 6)
    for row in (baseline, *ablations):
        roles = DEAL_ROLES.without(experiments.FEATURE_GROUPS.get(row.left_out, ()))
        scores = logistic_scores(train, test, roles=roles)
        assert row.auc == pytest.approx(auc(test.target, scores))
        assert (row.n_features, row.auc_drop) == (
            len(roles.names),
            baseline.auc - row.auc,
        )


def test_leak_free_model_differs_only_in_win_rate_features(spark, small_dir):
    as_built = crm_features(small_dir)
    win_rates = (
        run_sql(LEAK_FREE_WIN_RATES_SQL, small_dir).to_pandas().drop(columns="target")
    )
    leak_free = as_built.drop(columns=list(OUTCOME_FEATURES)).merge(
        win_rates, how="left", on="id"
    )
    actual = sorted_rows(experiments.leak_free_model_comparison(spark, small_dir))
    assert [row[0] for row in actual] == ["as_built", "leak_free"]
    for row, feature_table in zip(actual, (as_built, leak_free)):
        train = slice_quintiles(feature_table, 0, 4)
        test = slice_quintiles(feature_table, 4, 5)
        scores = logistic_scores(train, test)
        metrics = auc(test.target, scores), ((scores - test.target) ** 2).mean()
        assert row[1:] == pytest.approx((len(train), len(test), *metrics))
