"""Feature encoding, the six classifiers, and their training and scoring loops."""

from __future__ import annotations

from collections.abc import Callable

from dealcast import schema
from dealcast.models.base import Classifier, WinModel
from dealcast.models.boosting import BinnedBoosting
from dealcast.models.design import Design, prepare_design
from dealcast.models.forest import BinnedForest
from dealcast.models.knn import NearestNeighbours
from dealcast.models.logistic import Logistic
from dealcast.models.mllib import DecisionTree, GaussianNaiveBayes

__all__ = [
    "FITTERS",
    "Classifier",
    "Design",
    "Fitter",
    "WinModel",
    "fit_model",
    "fitters_of",
    "prepare_design",
]

Fitter = Callable[[Design], Classifier]

FITTERS: dict[str, Fitter] = {
    schema.LOGISTIC_REGRESSION: Logistic.fit,
    schema.DECISION_TREE: DecisionTree.fit,
    schema.KNN: NearestNeighbours.fit,
    schema.NAIVE_BAYES: GaussianNaiveBayes.fit,
    schema.RANDOM_FOREST: BinnedForest.fit,
    schema.GRADIENT_BOOSTING: BinnedBoosting.fit,
}


def fit_model(design: Design, fitter: Fitter) -> WinModel:
    """Fit a classifier and bundle it with the design's encoding."""
    return WinModel(design.encoding, fitter(design))


def fitters_of(*names: str) -> dict[str, Fitter]:
    """Return the fitters for the named built-in models."""
    return {name: FITTERS[name] for name in names}
