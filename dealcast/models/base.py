"""The classifier interface and the model that bundles a classifier with its feature encoding."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from dealcast.models.encoding import Encoding
from dealcast.plans.uploads import require_features
from dealcast.sources import files

VECTOR_COLUMN = "_vector"
DESCRIPTOR_FILE = "model.json"


class Classifier(ABC):
    """A fitted classifier over encoded rows. Subclasses are registered by name for loading."""

    kinds: ClassVar[dict[str, type[Classifier]]] = {}

    def __init_subclass__(cls) -> None:
        Classifier.kinds[cls.__name__] = cls

    @abstractmethod
    def score(self, encoded: DataFrame, encoding: Encoding) -> DataFrame:
        """Add ``won_probability`` and any other outputs to rows with a compact ``_vector``."""

    @abstractmethod
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a folder."""

    @classmethod
    @abstractmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by :meth:`save`."""


@dataclass(frozen=True)
class WinModel:
    """A classifier and its fitted encoding, which together map raw features to a win probability."""

    encoding: Encoding
    classifier: Classifier

    def score(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return ``passthrough_columns`` (default: all) followed by the classifier's outputs."""
        require_features(df, self.encoding.roles)
        encoded = df.select(
            *(passthrough_columns or ["*"]), self.encoding.compact.alias(VECTOR_COLUMN)
        )
        return self.classifier.score(encoded, self.encoding).drop(VECTOR_COLUMN)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. The descriptor stays empty until the end, so a partial save cannot load."""
        files.write_text(spark, f"{path}/{DESCRIPTOR_FILE}", "")
        self.encoding.save(spark, f"{path}/encoding.json")
        self.classifier.save(spark, f"{path}/classifier")
        files.write_json(
            spark, f"{path}/{DESCRIPTOR_FILE}", {"kind": type(self.classifier).__name__}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WinModel:
        classifier_cls = Classifier.kinds[
            files.read_json(spark, f"{path}/{DESCRIPTOR_FILE}")["kind"]
        ]
        encoding = Encoding.load(spark, f"{path}/encoding.json")
        return cls(encoding, classifier_cls.load(spark, f"{path}/classifier"))
