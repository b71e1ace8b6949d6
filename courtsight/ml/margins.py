"""Linear and kernel support vector machines, and logistic regression.

All are regularised linear models over either the scaled features or kernel similarities to landmark
rows. A whole grid can therefore be fitted across all folds and scalers in the passes of one fit.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np

from courtsight.ml.examples import Examples, Scores, Split, rounded
from courtsight.ml.forecaster import FormulaModel
from courtsight.ml.kernels import LANDMARKS, KernelModel, Landmarks
from courtsight.ml.linear import LinearModel
from courtsight.ml.moments import Moments, merge_packed
from courtsight.ml.newton import MAX_PASSES, TOLERANCE, Loss, LossTerms, Path, minimize
from courtsight.ml.scaling import Scaling
from courtsight.ml.shared_scans import (
    SeasonRows,
    SharedScans,
    score_on_folds,
    shared_scans,
    compute_column_moments,
)
from courtsight.operators.statistics import Span

# The hinge loss is smoothed within this distance of the hinge point (Chapelle, 2007).
HINGE_SMOOTHING = 0.25
# Size limit for the kernels broadcast at once. Larger grids are fitted in several batches.
MAX_KERNEL_BYTES = 64 << 20

# A range of training seasons and the scaling fitted on them.
View = tuple[Span, Scaling]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def hinge_loss(labels: np.ndarray, outputs: np.ndarray) -> LossTerms:
    """Compute the smoothed hinge loss, which penalises margins below 1."""
    signs = 2 * labels - 1
    slack = 1 - signs * outputs
    clipped = np.maximum(abs(slack), HINGE_SMOOTHING)
    slope = (slack + clipped) / (2 * clipped)
    return LossTerms(
        slope**2 * clipped,
        -signs * slope,
        (clipped == HINGE_SMOOTHING) / 2 / clipped,
        0.5 / clipped,
    )


def squared_hinge_loss(labels: np.ndarray, outputs: np.ndarray) -> LossTerms:
    """Compute the squared hinge loss."""
    signs = 2 * labels - 1
    slack = np.maximum(1 - signs * outputs, 0.0)
    return LossTerms(slack**2, -2 * signs * slack, 2.0 * (slack > 0), 1e-9)


def log_loss(labels: np.ndarray, outputs: np.ndarray) -> LossTerms:
    """Compute the logistic loss, treating `outputs` as the log-odds of class 1."""
    probs = sigmoid(outputs)
    curvature = np.maximum(probs * (1 - probs), 1e-6)
    return LossTerms(
        np.logaddexp(0.0, outputs) - labels * outputs, probs - labels, curvature, 0.0
    )


def huber_loss(deviation: float, labels: np.ndarray, outputs: np.ndarray) -> LossTerms:
    """Compute the Huber loss, with delta set to half the labels' standard `deviation`.

    The loss is scaled by `deviation`, so that `C` applies as if the labels were standardised.
    """
    errors, delta = outputs - labels, deviation / 2
    clipped = np.maximum(abs(errors), delta)
    weights = deviation / clipped
    loss = (weights * errors**2 + deviation * (clipped - delta)) / 2
    return LossTerms(loss, weights * errors, weights * (clipped == delta), weights)


class _MarginParams(NamedTuple):
    C: float = 1.0
    penalty: str = "l2"
    kernel: str = "rbf"
    gamma: str | float = "scale"
    degree: int = 3
    coef0: float = 0.0
    landmarks: int = LANDMARKS
    tol: float = TOLERANCE
    max_passes: int = MAX_PASSES


# Hyperparameters that may vary between settings that are fitted together.
SHARED_FIELDS = ("C", "penalty", "kernel", "gamma", "degree", "coef0")


class _ViewStats(NamedTuple):
    """A view's scaled landmark rows, overall feature variance and label standard deviation."""

    points: np.ndarray | None = None
    variance: float = 1.0
    deviation: float = 1.0


@dataclass(frozen=True)
class MarginEstimator:
    """An estimator that minimises a regularisation penalty plus `C` times a loss.

    `loss_for` builds the loss from the label standard deviation. Every setting accepts `C`, `tol`
    and `max_passes`. Linear estimators also accept `penalty`: 'l1' for the L1 norm of the
    coefficients, or 'l2' for half their squared L2 norm. Estimators with `has_kernel` accept the
    number of `landmarks` and the arguments of `Landmarks.among`.
    """

    loss_for: Callable[[float], Loss]
    has_kernel: bool = False
    threshold: float | None = 0.0

    def fit(
        self, examples: Examples, scalings: Sequence[Scaling], seed: int, **setting
    ) -> list[FormulaModel]:
        """Fit one model per scaling on all examples, using a single setting."""
        views = [(examples.span, scaling) for scaling in scalings]
        with shared_scans(examples, len(views)) as scans:
            return [
                model
                for (model,) in self.fit_grid(scans, examples, views, [setting], seed)
            ]

    def validate(
        self,
        examples: Examples,
        splits: Sequence[Split],
        settings: Sequence[Mapping],
        seed: int,
    ) -> Scores:
        """Return the validation score of every setting on every split."""
        views = [(fold.training_span, scaling) for fold, scaling in splits]
        with shared_scans(examples, len(views) * len(settings)) as scans:
            models = self.fit_grid(scans, examples, views, settings, seed)
            return score_on_folds(scans, splits, models, self.threshold)

    def fit_grid(
        self,
        scans: SharedScans,
        examples: Examples,
        views: Sequence[View],
        settings: Sequence[Mapping],
        seed: int,
    ) -> list[list[FormulaModel]]:
        """Fit one model per view and setting. Settings may differ only in `SHARED_FIELDS`."""
        param_grid = [_MarginParams(**setting) for setting in settings]
        costs, common = defaultdict(list), param_grid[0]
        for params in param_grid:
            costs[params._replace(C=None)].append(params.C)
        view_stats = [_ViewStats()] * len(views)
        if self.has_kernel:
            view_stats = _compute_view_stats(
                scans, examples, views, common.landmarks, seed
            )

        def build_path(config: _MarginParams, view_idx: int) -> Path:
            (span, scaling), stats = views[view_idx], view_stats[view_idx]
            feature_map = _FeatureMap.of(scaling, stats, config)
            loss = self.loss_for(stats.deviation)
            return Path(
                span,
                feature_map,
                feature_map.width,
                loss,
                config.penalty,
                costs[config],
            )

        specs = list(product(costs, range(len(views))))
        models = {}
        kernel_bytes = (
            8 * common.landmarks * (common.landmarks + len(examples.task.features))
        )
        batch_size = (
            max(1, MAX_KERNEL_BYTES // kernel_bytes) if self.has_kernel else len(specs)
        )
        for batch in (
            specs[i : i + batch_size] for i in range(0, len(specs), batch_size)
        ):
            paths = [build_path(*spec) for spec in batch]
            fitted = minimize(scans, paths, common.tol, common.max_passes)
            for (config, view_idx), path, path_models in zip(batch, paths, fitted):
                keys = ((config._replace(C=C), view_idx) for C in path.costs)
                models.update(zip(keys, path.transform.as_models(path_models)))
        return [[models[params, i] for params in param_grid] for i in range(len(views))]


LINEAR_SVC = MarginEstimator(lambda _: squared_hinge_loss)
LOGISTIC = MarginEstimator(lambda _: log_loss)
KERNEL_SVC = MarginEstimator(lambda _: hinge_loss, has_kernel=True)
KERNEL_REGRESSOR = MarginEstimator(
    lambda scale: partial(huber_loss, scale), True, threshold=None
)


@dataclass(frozen=True)
class _FeatureMap:
    """Maps raw rows to model inputs: the scaled features, or their similarities to `landmarks`."""

    scaling: Scaling
    landmarks: Landmarks | None

    @classmethod
    def of(
        cls, scaling: Scaling, stats: _ViewStats, params: _MarginParams
    ) -> _FeatureMap:
        if stats.points is None:
            return cls(scaling, None)
        kernel_args = (params.kernel, params.gamma, params.degree, params.coef0)
        return cls(scaling, Landmarks.among(stats.points, *kernel_args, stats.variance))

    @property
    def width(self) -> int:
        return (
            self.landmarks.whitening.shape[1]
            if self.landmarks
            else len(self.scaling.columns)
        )

    def __call__(self, raw: np.ndarray) -> np.ndarray:
        scaled = self.scaling.transform(raw)
        return self.landmarks.transform(scaled) if self.landmarks else scaled

    def as_models(self, fitted: Sequence[LinearModel]) -> Sequence[FormulaModel]:
        """Convert models fitted on the mapped features into models over the scaled features."""
        if self.landmarks is None:
            return fitted
        unwhitened = replace(self.landmarks, whitening=None)
        whitening = self.landmarks.whitening
        models = (
            LinearModel(whitening @ model.coefficients, model.intercept)
            for model in fitted
        )
        return [KernelModel(unwhitened, linear) for linear in models]


def _compute_view_stats(
    scans: SharedScans,
    examples: Examples,
    views: Sequence[View],
    landmarks: int,
    seed: int,
) -> list[_ViewStats]:
    def compute_moments(view_idx: int, rows: SeasonRows) -> Iterator[np.ndarray]:
        span, scaling = views[view_idx]
        for raw, labels in rows.within(span):
            yield np.array(
                [
                    compute_column_moments(scaling.transform(raw)).pack(),
                    compute_column_moments(labels).pack(),
                ]
            )

    def compute_variances(_view_idx: int, packed: np.ndarray) -> np.ndarray:
        moments = map(Moments.unpack, packed)
        return np.array([m.varies[0] * m.scatter[0, 0] / m.weight for m in moments])

    def merge_moments(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return np.array(list(map(merge_packed, first, second)))

    variances = scans.run(
        range(len(views)), compute_moments, merge_moments, compute_variances
    )
    samples = examples.draw(landmarks, seed, {span for span, _ in views})
    return [
        _ViewStats(
            scaling.transform(samples[span]),
            variances[i][0],
            rounded(variances[i][1] ** 0.5) or 1.0,
        )
        for i, (span, scaling) in enumerate(views)
    ]
