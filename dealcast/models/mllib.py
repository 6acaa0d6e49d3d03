"""Classifiers fitted with MLlib: naive Bayes and the three tree-based models.

The decision tree and the random forest are fitted as regressors on the 0/1 label. The label's
variance is half the Gini impurity, so the splits are the same, and a leaf's mean is its win rate.
MLlib's classification trees would merge sibling leaves that predict the same class, which coarsens
the probabilities.

The two ensembles checkpoint their input first. Otherwise each of their hundreds of jobs would ship
the input's full lineage to its tasks. They are used to load runs saved with them and can be
selected as fitters; the default implementations are in :mod:`~dealcast.models.forest` and
:mod:`~dealcast.models.boosting`.
"""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from typing import Any, ClassVar, Self

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    NaiveBayes,
    NaiveBayesModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealcast.errors import FittingError
from dealcast.models.base import VECTOR_COLUMN, Classifier
from dealcast.models.design import Design
from dealcast.models.encoding import Encoding
from dealcast.operators.columns import quoted
from dealcast.schema import PROBABILITY, SEED
from dealcast.session import cached, map_concurrently
from dealcast.sources import files
from dealcast.sources.scratch import create_scratch_folder

# Gains below this are floating-point noise in a node that is already pure.
MIN_GAIN = 1e-12

# Each partition builds its own histograms for every node, so per-partition overhead is high.
FOREST_PARTITION_ROWS = 50_000
N_SUBFORESTS = 3

# Default hyperparameters for the three tree models. A ``fit`` call can override any of them.
TREE_SETTINGS = {"maxDepth": 5, "minInstancesPerNode": 20, "maxBins": 128}
FOREST_SETTINGS = {
    "numTrees": 500,
    "maxDepth": 8,
    "minInstancesPerNode": 5,
    "featureSubsetStrategy": "sqrt",
    # Cache each row's current node to avoid traversing every tree from the root at each level.
    "cacheNodeIds": True,
}
BOOSTING_SETTINGS = {
    "maxIter": 200,
    "stepSize": 0.04,
    "maxDepth": 2,
    "minInstancesPerNode": 10,
    "subsamplingRate": 0.85,
}
_BALANCED_PARAMS = {"weightCol": "weight", "minInfoGain": MIN_GAIN, "seed": SEED}


# PySpark lists a model's params by reading every attribute that is not a plain property, which
# would wrap each tree on every fit and load. For a forest, that takes 27,000 JVM calls.
class _SubforestModel(RandomForestRegressionModel):
    trees = property(lambda self: RandomForestRegressionModel(self._java_obj).trees)


class _BoostedModel(GBTClassificationModel):
    trees = property(lambda self: GBTClassificationModel(self._java_obj).trees)


class _SubforestRegressor(RandomForestRegressor):
    def _create_model(self, java_model: Any) -> _SubforestModel:
        return _SubforestModel(java_model)


class _BoostedClassifier(GBTClassifier):
    def _create_model(self, java_model: Any) -> _BoostedModel:
        return _BoostedModel(java_model)


@dataclass(frozen=True)
class MllibClassifier(Classifier):
    model: Model
    model_class: ClassVar[type]

    @abstractmethod
    def outputs(self) -> dict[str, Column]:
        """Return the output columns as expressions over the columns that the MLlib model adds."""

    def score(self, encoded_df: DataFrame, encoding: Encoding) -> DataFrame:
        # Nest the input columns in a struct so names like "probability" cannot clash with MLlib's.
        passthrough_cols = (
            quoted(name) for name in encoded_df.columns if name != VECTOR_COLUMN
        )
        input_df = encoded_df.select(
            F.struct(*passthrough_cols).alias("row"), VECTOR_COLUMN
        )
        input_df = encoding.as_mllib_features(input_df, VECTOR_COLUMN)
        output_cols = (column.alias(name) for name, column in self.outputs().items())
        return self.model.transform(input_df).select("row.*", *output_cols)

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.write().overwrite().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(cls.model_class.load(path))


class GaussianNaiveBayes(MllibClassifier):
    """Naive Bayes that models each encoded feature as an independent Gaussian within each class."""

    model_class = NaiveBayesModel

    @classmethod
    def fit(cls, design: Design) -> Self:
        model = NaiveBayes(modelType="gaussian").fit(design.for_mllib())
        if not model.sigma.toArray().min() > 0:
            raise FittingError(
                "Naive Bayes needs a feature that varies among the fitting rows"
            )
        return cls(model)

    def outputs(self) -> dict[str, Column]:
        joint_log_likelihood = vector_to_array(F.col("rawPrediction"))
        log_odds = joint_log_likelihood[1] - joint_log_likelihood[0]
        return {"log_odds": log_odds, PROBABILITY: 1 / (1 + F.exp(-log_odds))}


class DecisionTree(MllibClassifier):
    """A single decision tree with balanced class weights."""

    model_class = DecisionTreeRegressionModel

    @classmethod
    def fit(cls, design: Design, **settings: Any) -> Self:
        tree = DecisionTreeRegressor(
            leafCol="leaf", **{**_BALANCED_PARAMS, **TREE_SETTINGS, **settings}
        )
        # MLlib scans the input several times before it persists its own binned copy.
        with cached(design.laid_out().for_mllib()) as train_df:
            return cls(tree.fit(train_df))

    def outputs(self) -> dict[str, Column]:
        return {
            "leaf_id": F.col("leaf").cast("int"),
            PROBABILITY: _clip_probability(F.col("prediction")),
        }


class RandomForest(MllibClassifier):
    """A random forest that averages class-balanced trees fitted on bootstrap samples.

    The trees are split into a fixed number of *subforests* that are trained concurrently. This uses
    several cores even with few partitions, and lets the histograms for a whole tree level be
    computed in one pass over the data.
    """

    @classmethod
    def fit(cls, design: Design, **settings: Any) -> Self:
        settings = {**_BALANCED_PARAMS, **FOREST_SETTINGS, **settings}
        n_trees = settings.pop("numTrees")
        seed = settings.pop("seed")
        n_subforests = min(N_SUBFORESTS, n_trees)
        train_df = (
            design.laid_out(FOREST_PARTITION_ROWS, n_trees).for_mllib().checkpoint()
        )

        def fit_subforest(index: int) -> RandomForestRegressionModel:
            size = len(range(index, n_trees, n_subforests))
            return _SubforestRegressor(
                numTrees=size,
                seed=seed + index * 2**32,
                predictionCol=f"grove_{index}",
                **settings,
            ).fit(train_df)

        return cls(
            PipelineModel(
                map_concurrently(
                    train_df.sparkSession, fit_subforest, range(n_subforests)
                )
            )
        )

    def importances(self) -> list[float]:
        """Return each encoded feature's share of the total impurity decrease."""
        subforest_importances = [
            subforest.featureImportances.toArray() for subforest in self.model.stages
        ]
        return np.average(
            subforest_importances, axis=0, weights=self._grove_sizes()
        ).tolist()

    def outputs(self) -> dict[str, Column]:
        sizes = self._grove_sizes()
        weighted_sum = sum(F.col(f"grove_{i}") * size for i, size in enumerate(sizes))
        return {PROBABILITY: _clip_probability(weighted_sum / sum(sizes))}

    def save(self, spark: SparkSession, path: str) -> None:
        writers = {
            f"{path}/{i}": subforest.write()
            for i, subforest in enumerate(self.model.stages)
        }
        map_concurrently(
            spark, lambda folder: writers[folder].overwrite().save(folder), writers
        )
        files.write_json(spark, f"{path}/groves.json", len(writers))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folders = [
            f"{path}/{i}" for i in range(files.read_json(spark, f"{path}/groves.json"))
        ]
        load_java_model = RandomForestRegressionModel.read()._jread.load
        subforests = map_concurrently(
            spark, lambda folder: _SubforestModel(load_java_model(folder)), folders
        )
        stages = [
            subforest.setPredictionCol(f"grove_{i}")
            for i, subforest in enumerate(subforests)
        ]
        return cls(PipelineModel(stages))

    def _grove_sizes(self) -> list[int]:
        return [subforest.getNumTrees for subforest in self.model.stages]


class GradientBoosting(MllibClassifier):
    """Stochastic gradient boosting of shallow trees on unweighted log loss."""

    model_class = GBTClassificationModel

    @classmethod
    def fit(cls, design: Design, **settings: Any) -> Self:
        estimator = _BoostedClassifier(
            **{"seed": SEED, **BOOSTING_SETTINGS, **settings}
        )
        return cls(estimator.fit(design.laid_out().for_mllib().checkpoint()))

    def outputs(self) -> dict[str, Column]:
        return {PROBABILITY: _positive_probability()}


class CustomClassifier(MllibClassifier):
    """Wrapper for any other probabilistic ``pyspark.ml`` classifier with default column names."""

    model_class = PipelineModel

    @classmethod
    def fit(cls, design: Design, estimator: Estimator) -> Self:
        """Fit the estimator, then save and reload the model to drop its training summary.

        The summary references the session, and a session that has observed metrics cannot be
        serialized into a task.
        """
        spark = design.rows.sparkSession
        path = f"{create_scratch_folder(spark)}/model"
        Pipeline(stages=[estimator.copy()]).fit(design.laid_out().for_mllib()).save(
            path
        )
        return cls.load(spark, path)

    def outputs(self) -> dict[str, Column]:
        return {PROBABILITY: _positive_probability()}


def _clip_probability(mean_label: Column) -> Column:
    """Clip to [0, 1], since rounding error can push a mean label slightly out of range."""
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), mean_label))


def _positive_probability() -> Column:
    return vector_to_array(F.col("probability"))[1]
