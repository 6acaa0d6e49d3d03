"""Test the binned forest and boosting against MLlib, brute force and other cluster sizes."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dealcast.models import (
    FITTERS,
    WinModel,
    ensembles,
    fit_model,
    forest,
    prepare_design,
)
from dealcast.models import design as design_module
from dealcast.models.boosting import BinnedBoosting
from dealcast.models.histograms import (
    N_BINS,
    build_poisson_table,
    sample_candidate_columns,
)
from dealcast.models.mllib import GradientBoosting
from dealcast.schema import GRADIENT_BOOSTING, RANDOM_FOREST, SEED, FeatureRoles
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def design(spark):
    rng = np.random.default_rng(3)
    x, y, noise = rng.normal(size=(3, 900))
    kind = rng.choice(list("abcd"), len(x))
    won = x + y * (kind == "b") + (kind == "c") + noise > 1
    columns = {
        "id": np.arange(len(x)),
        "x": x,
        "y": y.round(),
        "kind": kind,
        "target": won * 1,
    }
    df = spark.createDataFrame(pa.table(columns))
    return prepare_design(df, ["id"], FeatureRoles(("x", "y"), ("kind",)))


def test_boosting_scores_and_losses_match_mllib(design, monkeypatch):
    monkeypatch.setattr(design_module, "MAX_PARTITION_BYTES", 30_000)
    monkeypatch.setattr(ensembles, "PIECE_ROWS", 200)
    binned = BinnedBoosting.fit(design, 23)
    reference = GradientBoosting.fit(design, maxIter=23)
    df = design.rows.withColumn("kind", F.expr("IF(id % 9 = 0, 'unseen', kind)"))
    scores = (
        WinModel(design.encoding, model).score(df, "id")
        for model in (binned, reference)
    )
    assert_same_rows(*scores, tolerance=1e-9)
    deviances = np.array(reference.model.evaluateEachIteration(design.for_mllib()))
    np.testing.assert_allclose(
        binned.losses(design.rows, design.encoding), deviances / 2
    )


def test_forest_splits_minimize_gini_impurity(design):
    model = forest.BinnedForest.fit(design, n_trees=3)
    ((block_id, codes, labels, _),) = ensembles.build_binned_blocks(
        design, model.bins, F.array()
    ).collect()
    assert (len(labels), labels.sum()) == (design.n_rows, design.n_won)
    weights = np.where(labels, 1 / design.n_won, 1 / design.n_lost)

    def split_rows(rows, feature, low, high):
        right_mask = (low <= codes[feature, rows]) & (codes[feature, rows] <= high)
        return [rows[~right_mask], rows[right_mask]]

    def win_rate(rows):
        return np.average(labels[rows], weights=weights[rows])

    def impurity(groups):
        return sum(
            weights[group].sum() * win_rate(group) * (1 - win_rate(group))
            for group in groups
            if len(group)
        )

    for tree, (splits, values) in enumerate(zip(model.splits, model.values)):
        rng = np.random.default_rng([SEED, 1, tree, *block_id])
        bootstrap_counts = build_poisson_table()[
            rng.integers(1 << 16, size=len(labels), dtype="uint16")
        ]
        nodes = [np.repeat(np.arange(len(labels)), bootstrap_counts)]
        while len(nodes) < len(values):
            candidate_columns = sample_candidate_columns(
                model.bins.columns(), len(nodes), SEED, tree
            )
            children = []
            for rows, columns, split in zip(
                nodes, candidate_columns, splits[len(nodes) - 1 :]
            ):
                candidates = [
                    (feature, code, code) for feature, code in columns if feature == 2
                ]
                candidates += [
                    (feature, code, 99)
                    for feature, _ in columns
                    if feature < 2
                    for code in range(N_BINS)
                ]
                child_pairs = [split_rows(rows, *candidate) for candidate in candidates]
                valid_splits = [
                    [rows],
                    *(pair for pair in child_pairs if min(map(len, pair)) >= 5),
                ]
                children += split_rows(rows, *split)
                assert impurity(children[-2:]) == pytest.approx(
                    min(map(impurity, valid_splits))
                )
            nodes = children
        for rows, value in zip(nodes, values):
            assert not len(rows) or (
                len(rows) >= 5 and value == pytest.approx(win_rate(rows))
            )


def test_importances_rank_predictive_features_highest(design):
    importances = dict(
        zip(design.encoding.terms, forest.BinnedForest.fit(design, 30, 3).importances())
    )
    assert sum(importances.values()) == pytest.approx(1)
    assert sorted(importances, key=importances.get)[-2:] == ["kind=c", "x"]


@pytest.mark.parametrize("name", [RANDOM_FOREST, GRADIENT_BOOSTING])
def test_saved_ensemble_matches_refit_with_different_parallelism(
    spark, design, tmp_path, monkeypatch, name
):
    def fit(train_design):
        return FITTERS[name](train_design, n_trees=5, depth=3)

    monkeypatch.setattr(ensembles, "PIECE_ROWS", 200)
    fit_model(design, fit).save(spark, str(tmp_path))
    monkeypatch.setattr(ensembles, "MIN_TASK_ROWS", 10)
    monkeypatch.setattr(forest, "GROVE_TREES", 2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 9)
    repartitioned = prepare_design(
        design.rows.repartition(3, "x"), ["id"], design.encoding.roles
    )
    assert_same_rows(
        WinModel.load(spark, str(tmp_path)).score(design.rows, "id"),
        fit_model(repartitioned, fit).score(design.rows, "id"),
        tolerance=1e-9,
    )
