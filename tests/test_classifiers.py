"""Test classifier fitting, scoring, persistence and reproducibility."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealcast.errors import FittingError
from dealcast.jobs.inputs import split_uploads
from dealcast.models import FITTERS, WinModel, fit_model, logistic, prepare_design
from dealcast.models import design as design_module
from dealcast.models.mllib import GradientBoosting, RandomForest
from dealcast.schema import GRADIENT_BOOSTING, KNN, RANDOM_FOREST, FeatureRoles
from tests import brute_force
from tests.helpers import assert_same_rows, make_df, settings


def periods(source_dir):
    uploads = brute_force.labelled_uploads(source_dir)
    return brute_force.slice_quintiles(uploads, 0, 4), brute_force.slice_quintiles(
        uploads, 4, 5
    )


def align_scores(test_pdf, scored_df):
    scores = scored_df.toPandas().set_index("row_id")
    assert len(scores) == len(test_pdf)
    scores = scores.loc[test_pdf.row_id]
    assert scores.target.tolist() == test_pdf.target.tolist()
    return scores


def test_fits_and_scores_feature_with_over_100_000_categories(spark):
    train_df = spark.range(110_000).selectExpr(
        "id", "concat('v', id) AS code", "int(id % 2) AS target"
    )
    design = prepare_design(train_df.coalesce(2), ["id"], FeatureRoles((), ("code",)))
    with pytest.raises(
        FittingError, match="110,000 encoded columns need the solver l-bfgs"
    ):
        logistic.Logistic.fit(design, solvers=[logistic.NEWTON])

    model = fit_model(design, logistic.Logistic.fit)
    scored_df = model.score(
        make_df(spark, "code string", ("v109999",), ("v8",), ("unseen",))
    )
    # By symmetry each coefficient c solves c = 0.1 * (1 - sigmoid(c)), which gives 0.04878.
    expected = {"v109999": 0.512193, "v8": 0.487807, "unseen": 0.5}
    assert dict(scored_df.collect()) == pytest.approx(expected, abs=1e-5)


@pytest.fixture(scope="module")
def designs(spark, small_dir):
    """Return two designs of the same training rows, ordered and partitioned differently, and the test set."""
    split = split_uploads(spark, small_dir)
    reordered_df = split.refit.orderBy(F.desc("amount")).repartition(3)
    return (
        *(prepare_design(df, split.keys) for df in (split.refit, reordered_df)),
        split.test,
    )


# Use small ensembles because these tests cover persistence and reproducibility, not model quality.
SMALL_FITTERS = FITTERS | {
    RANDOM_FOREST: lambda design: RandomForest.fit(design, numTrees=121),
    GRADIENT_BOOSTING: lambda design: GradientBoosting.fit(design, maxIter=5),
}


@pytest.mark.parametrize("name", SMALL_FITTERS)
def test_scores_are_unchanged_by_save_load_and_training_row_order(
    spark, designs, tmp_path, name
):
    design, reordered_design, test_df = designs
    fit_model(design, SMALL_FITTERS[name]).save(spark, str(tmp_path))
    input_df = test_df.withColumns({"probability": F.lit(50), "prediction": F.lit("x")})
    passthrough_columns = ("row_id", "probability", "prediction")
    assert_same_rows(
        WinModel.load(spark, str(tmp_path)).score(input_df, *passthrough_columns),
        fit_model(reordered_design, SMALL_FITTERS[name]).score(
            input_df, *passthrough_columns
        ),
        tolerance=1e-6,
    )


@pytest.mark.parametrize("name", [RANDOM_FOREST, GRADIENT_BOOSTING])
def test_scores_are_independent_of_core_count(spark, designs, monkeypatch, name):
    design, _, test_df = designs
    monkeypatch.setattr(design_module, "MAX_PARTITION_BYTES", 100_000)
    scores = []
    for cores in (1, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        with settings(spark, {"spark.sql.leafNodeDefaultParallelism": cores}):
            scores.append(
                fit_model(design, SMALL_FITTERS[name])
                .score(test_df, "row_id")
                .toArrow()
            )
    assert_same_rows(*scores)


def test_subforests_sum_to_requested_tree_count(designs):
    subforests = RandomForest.fit(designs[0], numTrees=185, maxDepth=2).model.stages
    assert sum(subforest.getNumTrees for subforest in subforests) == 185
    assert len({subforest.getSeed() for subforest in subforests}) == len(subforests)


def test_ensemble_trees_are_wrapped_lazily(designs):
    model = GradientBoosting.fit(designs[0], maxIter=2).model
    assert "trees" not in vars(model) and len(model.trees) == 2


def test_fitting_requires_rows_of_both_classes(spark):
    train_df = make_df(spark, "id int, x int, target int", (1, 1, 1), (2, 2, 1))
    roles = FeatureRoles(("x",), ())
    design = prepare_design(train_df, ["id"], roles)
    for name in FITTERS.keys() - {KNN}:
        with pytest.raises(FittingError, match="2 won and 0 lost"):
            FITTERS[name](design)
    with pytest.raises(FittingError, match="no fitting rows"):
        prepare_design(train_df.limit(0), ["id"], roles)
