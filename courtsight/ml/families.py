"""Registry of the twelve model families and their hyperparameter grids."""

from __future__ import annotations

import json
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import Any, NamedTuple

from pyspark.ml import Estimator

from courtsight.ml import (
    bayes,
    estimators,
    linear,
    margins,
    neighbor_votes,
    neural,
    trees,
    votes,
)
from courtsight.ml.examples import Scores
from courtsight.ml.fold_boosting import has_shallow_trees, validate_boosted_folds
from courtsight.ml.fold_networks import has_fixed_epochs, validate_networks
from courtsight.ml.forecaster import Model

Hyperparams = Mapping[str, Any]
ParamGrids = Mapping[str, Sequence[Hyperparams]]


class BatchValidator(NamedTuple):
    """A validator that scores all folds in shared passes, for settings accepted by `suits`."""

    validate: Callable[..., Scores]
    suits: Callable[[Hyperparams], bool]


@dataclass(frozen=True)
class ModelFamily:
    """A model type that is either fitted by scanning the examples or solved from their moments.

    A classifier predicts class 1 when its output exceeds `threshold`. A `scale_free` model is
    invariant to column-wise scaling, so it can train without waiting for a scaler to be fitted.

    If set, `validate` shares computation across all scalers, across settings that differ only in
    `shared_fields` or have the same `lineage` key, and across all folds if `shares_folds` is true.
    `lockstep` is an optional validator that batches all folds for the settings it supports.
    """

    fit: Callable[..., Sequence[Model]] | None = None
    validate: Callable[..., Scores] | None = None
    shared_fields: Sequence[str] = ()
    shares_folds: bool = False
    threshold: float | None = None
    solve: Callable[..., linear.LinearModel] | None = None
    scale_free: bool = False
    lineage: Callable[[Hyperparams], Hashable] | None = None
    lockstep: BatchValidator | None = None

    @classmethod
    def of(cls, estimator: margins.MarginEstimator) -> ModelFamily:
        """Create a model family from a support vector machine estimator."""
        return cls(
            estimator.fit,
            estimator.validate,
            margins.SHARED_FIELDS,
            True,
            estimator.threshold,
        )

    @property
    def measure(self) -> str:
        """The evaluation metric used to compare hyperparameter settings."""
        return "r2" if self.threshold is None else "accuracy"

    def scoring(self, params: Hyperparams) -> ModelFamily:
        """Return a copy that uses the batch validator if it supports `params`, otherwise `self`."""
        if self.lockstep and self.lockstep.suits(params):
            return replace(self, validate=self.lockstep.validate, shares_folds=True)
        return self

    def trial_of(self, params: Hyperparams) -> Hashable:
        """Return a grouping key shared by the settings that are evaluated together."""
        if self.lineage:
            return self.lineage(params)
        key_params = {
            name: params[name] for name in params if name not in self.shared_fields
        }
        return json.dumps(key_params, sort_keys=True)


REGRESSORS = {
    "linear": ModelFamily(solve=linear.least_squares),
    "forest": ModelFamily(
        trees.fit_forest,
        trees.validate_forests,
        scale_free=True,
        lineage=lambda params: trees.Forest(**params).lineage,
    ),
    "boosting": ModelFamily(
        trees.fit_boosting,
        trees.validate_boosting,
        ["trees"],
        scale_free=True,
        lockstep=BatchValidator(validate_boosted_folds, has_shallow_trees),
    ),
    "kernel": ModelFamily.of(margins.KERNEL_REGRESSOR),
    "ridge": ModelFamily(solve=linear.ridge),
    "lasso": ModelFamily(solve=linear.lasso),
    "neural": ModelFamily(
        neural.fit_neural, lockstep=BatchValidator(validate_networks, has_fixed_epochs)
    ),
}
CLASSIFIERS = {
    "linear_svc": ModelFamily.of(margins.LINEAR_SVC),
    "bayes": ModelFamily(
        bayes.fit_bayes, bayes.validate_bayes, shares_folds=True, threshold=0.0
    ),
    "neighbors": ModelFamily(
        neighbor_votes.fit_neighbors,
        neighbor_votes.validate_neighbors,
        neighbor_votes.SHARED_FIELDS,
        shares_folds=True,
        threshold=0.5,
    ),
    "kernel_svc": ModelFamily.of(margins.KERNEL_SVC),
    "voting": ModelFamily(
        votes.fit_voting,
        votes.validate_voting,
        ["voting"],
        shares_folds=True,
        threshold=0.5,
    ),
}
FAMILIES = {**REGRESSORS, **CLASSIFIERS}


def build_param_grid(**choices: Sequence) -> list[Hyperparams]:
    """Return all combinations of the given values. Tuning breaks ties in favor of the first."""
    return [dict(zip(choices, values)) for values in product(*choices.values())]


PENALTIES = (0.1, 1.0, 10.0)

# Hyperparameters used for forecasts unless tuning is requested. The linear families are always
# tuned, because that takes only one pass over the data.
DEFAULT_GRIDS = {
    "linear": build_param_grid(intercept=[True, False]),
    "forest": build_param_grid(
        trees=[200], depth=[5], leaf=[4], features_per_split=["onethird"]
    ),
    "boosting": build_param_grid(trees=[50], rate=[0.1], depth=[3]),
    "kernel": build_param_grid(C=[1.0], kernel=["rbf"], gamma=["scale"]),
    "ridge": build_param_grid(alpha=PENALTIES),
    "lasso": build_param_grid(alpha=PENALTIES),
    "neural": build_param_grid(hidden=[[100]], epochs=[40]),
    "linear_svc": build_param_grid(C=[1.0], penalty=["l2"]),
    "bayes": build_param_grid(),
    "neighbors": build_param_grid(k=[5], weights=["uniform"], metric=["euclidean"]),
    "kernel_svc": build_param_grid(C=[1.0], kernel=["rbf"], gamma=["scale"]),
    "voting": build_param_grid(voting=["soft"]),
}

# Full search spaces. Each kernel is combined only with the hyperparameters it uses.
_COSTS = (0.1, 1.0, 10.0, 100.0, 1000.0)
_GAMMAS = ("scale", "auto")
_OFFSETS = (0, 1, 2, 3)
KERNEL_GRID = [
    *build_param_grid(C=_COSTS, kernel=["linear"]),
    *build_param_grid(
        C=_COSTS, kernel=["poly"], degree=[2, 3, 4, 5], gamma=_GAMMAS, coef0=_OFFSETS
    ),
    *build_param_grid(C=_COSTS, kernel=["rbf"], gamma=_GAMMAS),
    *build_param_grid(C=_COSTS, kernel=["sigmoid"], gamma=_GAMMAS, coef0=_OFFSETS),
]
_HIDDEN_LAYER_SIZES = ([100], [50, 100], [50, 50, 100], [100, 100])
FULL_GRIDS = {
    **DEFAULT_GRIDS,
    "forest": build_param_grid(
        trees=[50, 100, 200],
        depth=[10, 20, 30],
        split=[2, 5, 10],
        leaf=[1, 2, 4],
        features_per_split=["all"],
        grove=[50],
    ),
    "boosting": build_param_grid(
        trees=[50, 100, 200], rate=[0.01, 0.1, 0.2], depth=[3, 4, 5]
    ),
    "kernel": KERNEL_GRID,
    "neural": [
        *build_param_grid(hidden=_HIDDEN_LAYER_SIZES, epochs=[20, 40, 100, 200]),
        *build_param_grid(hidden=_HIDDEN_LAYER_SIZES, schedule=neural.SCHEDULES),
    ],
    "linear_svc": build_param_grid(C=PENALTIES, penalty=["l1", "l2"]),
    "neighbors": build_param_grid(
        k=[1, 3, 5, 7, 9],
        weights=["uniform", "distance"],
        metric=["euclidean", "manhattan", "chebyshev"],
        everywhere=[True],
    ),
    "kernel_svc": KERNEL_GRID,
    "voting": build_param_grid(voting=["hard", "soft"], depth=[None]),
}

# Default grids for model comparison, evaluated on all folds. Families that are cheap to fit get
# many settings. Trees and neural networks are expensive per setting, so they use the smallest
# typical model sizes.
COMPACT_GRIDS = {
    **FULL_GRIDS,
    "forest": build_param_grid(
        trees=[50], depth=[3, 5], leaf=[4], features_per_split=["all"]
    ),
    "boosting": DEFAULT_GRIDS["boosting"],
    "kernel": build_param_grid(C=PENALTIES, kernel=["rbf", "linear"], landmarks=[64]),
    "neural": build_param_grid(hidden=[[100]], epochs=[20]),
    "neighbors": [
        {**params, "everywhere": False} for params in FULL_GRIDS["neighbors"]
    ],
    "kernel_svc": build_param_grid(
        C=PENALTIES, kernel=["rbf", "linear"], landmarks=[64]
    ),
    "voting": build_param_grid(voting=["soft", "hard"], trees=[50]),
}


def register_family(
    name: str, estimator: Estimator, param_grid: Sequence[Hyperparams] = ({},)
) -> None:
    """Register an MLlib estimator under `name`, with `param_grid` as its default tuning grid."""
    threshold = 0.5 if estimator.hasParam("probabilityCol") else None
    FAMILIES[name] = ModelFamily(
        partial(estimators.fit_estimator, estimator), threshold=threshold
    )
    DEFAULT_GRIDS[name] = list(param_grid)
