"""Fit many regularised linear models with a damped Newton method, sharing passes over the data.

Each pass builds a quadratic approximation of the loss around every active model, aggregates the
weighted `Moments` of its rows and solves for the next iterate. This takes ten to twenty passes
where a gradient method takes hundreds, regardless of the number of folds, scalers and settings.

Models that differ only in their loss weight `C` form a regularisation path. They share features,
losses and moments, so each continues from the candidate with the lowest objective for its own `C`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from courtsight.ml.convergence import warn_not_converged
from courtsight.ml.linear import LinearModel, lasso, ridge
from courtsight.ml.moments import Moments, merge_packed
from courtsight.ml.shared_scans import SeasonRows, SharedScans
from courtsight.operators.statistics import Span
from courtsight.runtime import broadcast

MAX_PASSES = 100
TOLERANCE = 1e-9
PENALTY_KINDS = ("l1", "l2")

# Line search: also evaluate the loss at these step fractions in case the full step overshoots.
_STEP_FRACTIONS = 0.5 ** np.array([0, 1, 2, 3, 5, 8])
_DAMPING_FACTOR = 4
_MIN_DAMPING = 1e-9


class LossTerms(NamedTuple):
    """Per-row loss and its first and second derivatives with respect to the model output.

    Where the loss is linear, `caution` times the damping acts as a curvature floor to limit the step.
    """

    loss: np.ndarray
    slope: np.ndarray
    curvature: np.ndarray
    caution: np.ndarray | float


Loss = Callable[[np.ndarray, np.ndarray], LossTerms]


@dataclass(frozen=True)
class Path:
    """A regularisation path: for each C in `costs`, minimise `penalty` plus C times the total `loss`.

    Training rows come from the seasons in `span`, and `transform` maps them to `width` features.
    """

    span: Span
    transform: Callable[[np.ndarray], np.ndarray]
    width: int
    loss: Loss
    penalty: str
    costs: Sequence[float]


class _OptimizerState(NamedTuple):
    """Optimiser state for one model. Vectors hold the coefficients followed by the intercept."""

    is_moving: bool
    damping: float
    objective: float
    best: np.ndarray
    trial: np.ndarray

    @classmethod
    def unpack(cls, row: np.ndarray) -> _OptimizerState:
        return cls(bool(row[0]), row[1], row[2], *row[3:].reshape(2, -1))

    def pack(self) -> np.ndarray:
        return np.concatenate([self[:3], self.best, self.trial])

    @property
    def steps(self) -> np.ndarray:
        return self.best + _STEP_FRACTIONS[:, None] * (self.trial - self.best)


def minimize(
    scans: SharedScans,
    paths: Sequence[Path],
    tol: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> list[list[LinearModel]]:
    """Fit and return the models of every regularisation path.

    A model converges when a pass improves its objective by less than the relative tolerance `tol`.
    If `max_passes` is reached, warn with `NotConverged` and return the best models so far.
    """
    if unknown := {path.penalty for path in paths} - set(PENALTY_KINDS):
        raise ValueError(
            f"unknown penalties {sorted(unknown)}; choose from {PENALTY_KINDS}"
        )
    broadcast_paths = broadcast(scans.rows.sparkSession, paths)

    def run_pass(active: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        return scans.run(
            active,
            lambda key, rows: _evaluate_step(
                broadcast_paths.value[key], active[key], rows
            ),
            _merge,
            lambda key, stats: _update_state(
                broadcast_paths.value[key], active[key], stats, tol
            ),
        )

    states = active = dict(enumerate(map(_init_state, paths)))
    try:
        for _ in range(max_passes):
            states = states | run_pass(active)
            if not (
                active := {
                    key: state
                    for key, state in states.items()
                    if _get_active_states(state)
                }
            ):
                break
        else:
            warn_not_converged("Newton's method", max_passes, "max_passes")
    finally:
        broadcast_paths.destroy()
    solutions = (
        [_OptimizerState.unpack(row).best for row in state] for state in states.values()
    )
    return [
        [LinearModel(best[:-1], float(best[-1])) for best in path] for path in solutions
    ]


def _init_state(path: Path) -> np.ndarray:
    origin = np.zeros(path.width + 1)
    return np.tile(
        _OptimizerState(True, 1.0, np.inf, origin, origin).pack(), (len(path.costs), 1)
    )


def _get_active_states(state: np.ndarray) -> dict[int, _OptimizerState]:
    return {i: _OptimizerState.unpack(row) for i, row in enumerate(state) if row[0]}


def _evaluate_step(
    path: Path, state: np.ndarray, rows: SeasonRows
) -> Iterator[np.ndarray]:
    """Yield arrays with one row per active model: line-search losses, then moments at its trial."""
    for raw_features, labels in rows.within(path.span):
        features, stats = path.transform(raw_features), []
        for model_state in _get_active_states(state).values():
            steps = model_state.steps
            outputs = steps[:, :-1] @ features.T + steps[:, -1:]
            loss, gradient, curvature, fallback_curvature = path.loss(labels, outputs)
            weights = np.maximum(curvature, model_state.damping * fallback_curvature)[0]
            moments = Moments.of(features, outputs[0] - gradient[0] / weights, weights)
            stats.append(np.append(loss.sum(axis=1), moments.pack()))
        yield np.array(stats)


def _merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    num_steps = len(_STEP_FRACTIONS)
    moments = list(map(merge_packed, first[:, num_steps:], second[:, num_steps:]))
    return np.hstack([first[:, :num_steps] + second[:, :num_steps], moments])


def _update_state(
    path: Path, state: np.ndarray, stats: np.ndarray, tol: float
) -> np.ndarray:
    """Return the state after a pass, in which each model takes a step, converges or backtracks."""

    def compute_objectives(
        C: float, models: np.ndarray, losses: np.ndarray
    ) -> np.ndarray:
        penalties = (
            abs(models[:, :-1]) if path.penalty == "l1" else models[:, :-1] ** 2 / 2
        )
        return C * losses + penalties.sum(axis=1)

    def solve_subproblem(C: float, moments: Moments) -> np.ndarray:
        model = (
            lasso(moments, 1 / (C * moments.weight))
            if path.penalty == "l1"
            else ridge(moments, 1 / C)
        )
        return np.append(model.coefficients, model.intercept)

    active = _get_active_states(state)
    state = state.copy()
    losses, packed_moments = np.hsplit(stats, [len(_STEP_FRACTIONS)])
    trials = np.array([model_state.trial for model_state in active.values()])
    for active_idx, (model_idx, current) in enumerate(active.items()):
        C = path.costs[model_idx]
        objectives = compute_objectives(C, trials, losses[:, 0])
        best_idx = objectives.argmin()
        if current.objective - objectives[best_idx] > tol * objectives[best_idx]:
            damping = max(current.damping / _DAMPING_FACTOR, _MIN_DAMPING)
            next_trial = solve_subproblem(C, Moments.unpack(packed_moments[best_idx]))
            current = _OptimizerState(
                True, damping, objectives[best_idx], trials[best_idx], next_trial
            )
        elif objectives[active_idx] - current.objective <= tol * objectives[active_idx]:
            current = current._replace(is_moving=False, best=current.trial)
        else:
            backtracked = current.steps[
                1
                + compute_objectives(C, current.steps, losses[active_idx])[1:].argmin()
            ]
            current = current._replace(
                damping=min(current.damping * _DAMPING_FACTOR, 1.0), trial=backtracked
            )
        state[model_idx] = current.pack()
    return state
