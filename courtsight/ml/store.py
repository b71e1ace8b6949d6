"""Persist fitted models and scalings to shared storage as JSON, or natively for MLlib models."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, fields, is_dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from courtsight.ml.bayes import NaiveBayes
from courtsight.ml.estimators import MllibModel
from courtsight.ml.examples import Task
from courtsight.ml.forecaster import Forecaster
from courtsight.ml.kernels import KernelModel, Landmarks
from courtsight.ml.linear import LinearModel
from courtsight.ml.neighbor_votes import Neighbors
from courtsight.ml.scaling import Scaling
from courtsight.ml.tree_nodes import TreeNodes
from courtsight.ml.trees import Trees, WideTrees
from courtsight.ml.votes import Committee
from courtsight.sources.folders import Folder
from courtsight.sources.outputs import Outputs

_MODEL_FILENAME = "model.json"


class ModelNotFound(LookupError):
    """Raised when no fully written model or scaling exists for a key."""


class ModelKey(NamedTuple):
    """The storage key that identifies a model."""

    task: str
    target: str
    model_name: str
    scaler: str

    @classmethod
    def of(cls, task: Task, model_name: str, scaler: str) -> ModelKey:
        """Build the key of a model for `task`."""
        return cls(task.name, task.label, model_name, scaler)


@dataclass(frozen=True)
class StoredModel:
    """A forecaster with its metrics (`result`) and a `fingerprint` of its training inputs.

    For a model trained on another model's predictions, `built_on` is the upstream fingerprint.
    """

    forecaster: Forecaster
    result: dict[str, Any] = field(default_factory=dict)
    fingerprint: str = ""
    built_on: str = ""


# Allowlist of classes that a stored JSON document may reference.
SERIALIZABLE_TYPES = {
    cls.__name__: cls
    for cls in (
        StoredModel,
        Forecaster,
        Scaling,
        Task,
        LinearModel,
        Trees,
        WideTrees,
        TreeNodes,
        KernelModel,
        Landmarks,
        NaiveBayes,
        Neighbors,
        Committee,
        MllibModel,
    )
}


class ModelStore:
    """Stores models in an output folder under `models/<task>/<target>/<model>/<scaler>`."""

    def __init__(self, outputs: Outputs):
        self._outputs = outputs
        self._places: dict[DataFrame | PipelineModel, str] = {}
        self._parts: dict[str, DataFrame | PipelineModel] = {}

    def save(self, key: ModelKey, model: StoredModel) -> None:
        """Save a model, replacing any with the same key. Readers never see a partial write."""
        self._put(self._folder("models", *key), model)

    def find(self, key: ModelKey) -> StoredModel | None:
        """Return the model for `key`, or None if there is none."""
        return self._get(self._folder("models", *key))

    def load(self, key: ModelKey) -> Forecaster:
        """Load the forecaster for `key`, raising `ModelNotFound` if there is none."""
        stored = self.find(key)
        if stored is None:
            raise ModelNotFound(
                f"no model {'/'.join(key)} in {self._outputs.folder.path}"
            )
        return stored.forecaster

    def hand_on(self, task: str, model: StoredModel) -> None:
        """Promote `model` to be the task's active model, unaffected by later saves to its key."""
        active_model = self.handed_on(task)
        if active_model is None or active_model.fingerprint != model.fingerprint:
            self._put(self._folder("models_in_use", task), model)

    def handed_on(self, task: str) -> StoredModel | None:
        """Return the most recently promoted model for a task, if any."""
        return self._get(self._folder("models_in_use", task))

    def save_scores(self, trial: str, scores: dict[str, list]) -> None:
        """Save the scores of one hyperparameter search trial."""
        self._put(self._folder("fold_scores", trial), scores)

    def find_scores(self, trial: str) -> dict[str, list]:
        """Return the saved scores for a trial, or an empty dict if there are none."""
        return self._get(self._folder("fold_scores", trial)) or {}

    def save_scaling(self, name: str, scaling: Scaling) -> None:
        """Save a standalone scaling so that it can be applied to new data."""
        self._put(self._folder("scalings", name), scaling)

    def load_scaling(self, name: str) -> Scaling:
        """Load the scaling saved as `name`, raising `ModelNotFound` if there is none."""
        scaling = self._get(self._folder("scalings", name))
        if scaling is None:
            raise ModelNotFound(f"no scaling {name} in {self._outputs.folder.path}")
        return scaling

    def _folder(self, *segments: str) -> Folder:
        return self._outputs.folder / "/".join(segments)

    def _put(self, folder: Folder, value: object) -> None:
        document = json.dumps(value, default=self._encode)
        version = folder.next_version()
        (version / _MODEL_FILENAME).write_text(document)
        version.mark_complete()

    def _get(self, folder: Folder):
        version = folder.latest_version()
        if version is None:
            return None
        return json.loads(
            (version / _MODEL_FILENAME).read_text(), object_hook=self._decode
        )

    def _encode(self, value: object) -> dict:
        if isinstance(value, np.ndarray):
            return {"$array": value.tolist()}
        if isinstance(value, DataFrame):
            return {
                "$table": self._place(
                    value, lambda name: self._outputs.write(name, value)
                )
            }
        if isinstance(value, PipelineModel):
            return {
                "$pipeline": self._place(
                    value, lambda name: value.save(self._path(name))
                )
            }
        if is_dataclass(value) and type(value).__name__ in SERIALIZABLE_TYPES:
            field_values = {f.name: getattr(value, f.name) for f in fields(value)}
            return {"$class": type(value).__name__, **field_values}
        raise TypeError(
            f"cannot store a {type(value).__name__}; list its class in STORABLE"
        )

    def _decode(self, document: dict):
        if "$array" in document:
            return np.array(document["$array"])
        if "$table" in document:
            return self._part(document["$table"], self._outputs.read)
        if "$pipeline" in document:
            name = document["$pipeline"]
            return self._part(name, lambda name: PipelineModel.load(self._path(name)))
        if "$class" in document:
            return SERIALIZABLE_TYPES[document.pop("$class")](**document)
        return document

    def _path(self, name: str) -> str:
        return self._folder(name).path

    def _place(
        self, artifact: DataFrame | PipelineModel, write: Callable[[str], object]
    ) -> str:
        """Return a large artifact's relative path, writing it only once even if models share it."""
        if artifact not in self._places:
            name = f"models/parts/{uuid.uuid4().hex}"
            write(name)
            self._places[artifact], self._parts[name] = name, artifact
        return self._places[artifact]

    def _part(self, name: str, load: Callable[[str], Any]) -> DataFrame | PipelineModel:
        """Load and cache an artifact. Artifacts are immutable, so each is loaded at most once."""
        if name not in self._parts:
            self._parts[name] = load(name)
            self._places[self._parts[name]] = name
        return self._parts[name]
