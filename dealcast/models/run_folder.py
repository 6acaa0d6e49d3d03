"""The output folder of a training run, which the scoring jobs read.

::

    run.json             run ID, training set description and attempt number
    models/<name>/       a saved model; its result.json is written last as a completion marker
    holdout/             CSV: the test rows with one model's predictions
    holdout_confusion/   CSV: that model's confusion matrix
    leaderboard/         CSV: the ranked models
    manifest.json        features, split sizes, winner and results; written when the run completes
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from dealcast.errors import RunFolderError
from dealcast.functions.decisions import DEFAULT_THRESHOLD
from dealcast.models.base import DESCRIPTOR_FILE, WinModel
from dealcast.schema import MODEL_NAMES, FeatureRoles, slugify
from dealcast.sources import files
from dealcast.sources.csv_files import LEADERBOARD_HEADERS, write_report

REPORTS = ("holdout", "holdout_confusion", "leaderboard")

logger = logging.getLogger(__name__)


class Attempt(NamedTuple):
    run_id: str
    number: int


@dataclass(frozen=True)
class Manifest:
    """A run's manifest. Fields that are missing or have the wrong type are treated as empty."""

    document: dict[str, Any]

    @property
    def features(self) -> list[str]:
        return self._list("features", str)

    @property
    def roles(self) -> FeatureRoles:
        feature_lists = (
            self._list(f"{role}_features", str) for role in ("numeric", "categorical")
        )
        roles = FeatureRoles(*map(tuple, feature_lists))
        return roles.without(set(roles.names) - set(self.features))

    @property
    def model_names(self) -> list[str]:
        """The names of the models that the run trained."""
        return self._list("models", str)

    @property
    def winner(self) -> str | None:
        name = self.document.get("winner_by_accuracy")
        return name if isinstance(name, str) else None

    @property
    def feature_options(self) -> dict[str, Any]:
        """The options used to build the run's features."""
        options = self.document.get("feature_options")
        return options if isinstance(options, dict) else {}

    def threshold(self, model_name: str) -> float:
        """Return the threshold from the model's first result, defaulting to 0.5."""
        name_key = LEADERBOARD_HEADERS["model_name"]
        threshold_key = LEADERBOARD_HEADERS["threshold"]
        model_results = (
            entry
            for entry in self._list("results", dict)
            if entry.get(name_key) == model_name
        )
        value = next(model_results, {}).get(threshold_key)
        return float(value) if type(value) in (int, float) else DEFAULT_THRESHOLD

    def _list(self, key: str, element_type: type) -> list:
        value = self.document.get(key)
        elements = value if isinstance(value, list) else []
        return [element for element in elements if isinstance(element, element_type)]


@dataclass(frozen=True)
class RunFolder:
    spark: SparkSession
    path: str

    @property
    def holdout_path(self) -> str:
        return f"{self.path}/holdout"

    def model_path(self, name: str) -> str:
        return f"{self.path}/models/{slugify(name)}"

    def begin(self, training_set: dict[str, Any], resume: bool) -> Attempt:
        """Start a new run, or the next attempt of the existing run if ``resume`` is set.

        A new run gets a new ID, which invalidates any models left by a previous run. It also
        clears that run's manifest and reports.
        """
        state = self._state()
        if resume and state:
            if state["training_set"] != training_set:
                raise RunFolderError(
                    f"The run in {self.path} began with other rows or features"
                )
            attempt = Attempt(state["run_id"], state["attempt"] + 1)
        else:
            attempt = Attempt(uuid.uuid4().hex, 1)
            self._retire_earlier_run()
        state = {
            "run_id": attempt.run_id,
            "attempt": attempt.number,
            "training_set": training_set,
        }
        files.write_json(self.spark, f"{self.path}/run.json", state)
        return attempt

    def finished_result(self, name: str, attempt: Attempt) -> dict[str, Any] | None:
        """Return the model's result if it was completed in this run, otherwise None."""
        result = self._read_object(f"{self.model_path(name)}/result.json")
        return result if result.get("run_id") == attempt.run_id else None

    def finish_model(self, name: str, result: dict[str, Any]) -> None:
        files.write_json(self.spark, f"{self.model_path(name)}/result.json", result)

    def expected_models(self, manifest: Manifest) -> dict[str, bool]:
        """Map each standard model and each model in the manifest to whether it is available.

        A model folder that the manifest does not list is left over from a previous run and is
        treated as unavailable.
        """
        run_models = manifest.model_names or MODEL_NAMES
        return {
            name: name in run_models and self._has_model(name)
            for name in (*MODEL_NAMES, *run_models)
        }

    def save_model(self, name: str, model: WinModel) -> None:
        """Save a model. Within a run, it becomes available only after :meth:`finish_model`."""
        if files.exists(self.spark, f"{self.model_path(name)}/result.json"):
            self.finish_model(name, {})
        model.save(self.spark, self.model_path(name))

    def load_model(self, name: str) -> WinModel:
        """Load a model, rejecting any that the folder's current run has not completed."""
        if not self._has_model(name):
            raise RunFolderError(
                f"Cannot load {name} from {self.path}: this run has not saved it"
            )
        try:
            return WinModel.load(self.spark, self.model_path(name))
        except Exception as error:
            cause = str(error).partition("\n")[0]
            raise RunFolderError(
                f"Cannot load {name} from {self.path}: {cause}"
            ) from error

    def manifest(self) -> Manifest:
        return Manifest(self._read_object(f"{self.path}/manifest.json"))

    def write_manifest(self, document: dict[str, Any]) -> None:
        files.write_json(self.spark, f"{self.path}/manifest.json", document)

    def _state(self) -> dict[str, Any]:
        return self._read_object(f"{self.path}/run.json")

    def _has_model(self, name: str) -> bool:
        if state := self._state():
            return bool(
                self.finished_result(name, Attempt(state["run_id"], state["attempt"]))
            )
        return files.exists(self.spark, self.model_path(name))

    def _retire_earlier_run(self) -> None:
        """Invalidate the previous run's models, then clear its manifest and reports.

        This order ensures that an interruption never leaves a loadable model without its threshold.
        """
        for name in files.list_folders_containing(
            self.spark, f"{self.path}/models", DESCRIPTOR_FILE
        ):
            files.write_text(
                self.spark, f"{self.path}/models/{name}/{DESCRIPTOR_FILE}", ""
            )
        if self.manifest().document:
            self.write_manifest({})
        for report in REPORTS:
            if files.exists(self.spark, f"{self.path}/{report}"):
                write_report(self.spark.range(0), f"{self.path}/{report}", header=False)

    def _read_object(self, path: str) -> dict[str, Any]:
        """Read a JSON object, or return ``{}`` if the file is missing, corrupt or not an object."""
        if not files.exists(self.spark, path):
            return {}
        try:
            document = files.read_json(self.spark, path)
        except ValueError:
            logger.warning("%s is corrupt and counts as empty", path)
            return {}
        return document if isinstance(document, dict) else {}
