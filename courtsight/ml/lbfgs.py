"""Limited-memory BFGS with a strong Wolfe line search (Nocedal and Wright, 2006).

The constants match MLlib's, so both optimizers take the same steps on the same loss.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Generator, Mapping, Sequence
from typing import NamedTuple, TypeVar

import numpy as np

T = TypeVar("T")

# The loss and its gradient at a given weight vector.
LossAndGradient = tuple[float, np.ndarray]
# Each call makes a full pass over the data, for one model or for several keyed by index.
Objective = Callable[[np.ndarray], LossAndGradient]
BatchObjective = Callable[[dict[int, np.ndarray]], Mapping[int, LossAndGradient]]
# A generator that yields weights to evaluate, receives the loss and gradient, and returns a result.
_EvaluationGenerator = Generator[np.ndarray, LossAndGradient, T]

_HISTORY_SIZE = 10
_MAX_LINE_SEARCH_TRIALS = 20
_DECREASE, _FLATTENING, _STRETCH = 1e-4, 0.9, 1.5
_TOLERANCE, _STALE_STEPS = 1e-6, 20


class _Trial(NamedTuple):
    length: float
    loss: float
    slope: float
    gradient: np.ndarray


def minimize_lbfgs(
    objective: Objective, weights: np.ndarray, max_iter: int
) -> np.ndarray:
    """Return the optimized weights after `max_iter` iterations, or earlier on convergence."""
    (solution,) = minimize_lbfgs_batch(
        lambda candidates: {0: objective(candidates[0])}, [weights], max_iter
    )
    return solution


def minimize_lbfgs_batch(
    objectives: BatchObjective, initial_weights: Sequence[np.ndarray], max_iter: int
) -> list[np.ndarray]:
    """Run L-BFGS from each of `initial_weights`, evaluating all active models in each pass."""
    optimizers = [_run_lbfgs(weights, max_iter) for weights in initial_weights]
    solutions = list(initial_weights)
    candidates = dict(enumerate(map(next, optimizers)))
    while candidates:
        evaluations = objectives(candidates)
        candidates = {}
        for model_idx, evaluation in evaluations.items():
            try:
                candidates[model_idx] = optimizers[model_idx].send(evaluation)
            except StopIteration as stop:
                solutions[model_idx] = stop.value
    return solutions


def _run_lbfgs(weights: np.ndarray, max_iter: int) -> _EvaluationGenerator[np.ndarray]:
    loss, gradient = yield weights
    history = deque(maxlen=_HISTORY_SIZE)
    losses = [loss]
    for _ in range(max_iter):
        if np.linalg.norm(gradient) <= max(_TOLERANCE * abs(loss), 1e-8):
            break
        if (
            len(losses) > _STALE_STEPS
            and losses[-_STALE_STEPS] - loss <= _TOLERANCE * losses[0]
        ):
            break
        direction = _compute_search_direction(gradient, history)
        start = _Trial(0.0, loss, gradient @ direction, gradient)
        if (accepted := (yield from _line_search(weights, direction, start))) is None:
            if not history:
                break
            history.clear()
            continue
        history.append((accepted.length * direction, accepted.gradient - gradient))
        weights = weights + accepted.length * direction
        loss = accepted.loss
        gradient = accepted.gradient
        losses.append(loss)
    return weights


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction by two-loop recursion over past steps and gradient changes."""
    if not history:
        return -gradient / np.linalg.norm(gradient)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def _line_search(
    weights: np.ndarray, direction: np.ndarray, start: _Trial
) -> _EvaluationGenerator[_Trial | None]:
    """Return a step that satisfies the strong Wolfe conditions, or None if none is found."""
    best, bracket_end, step_size = start, None, 1.0
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        loss, gradient = yield weights + step_size * direction
        trial = _Trial(step_size, loss, gradient @ direction, gradient)
        if (
            not loss <= start.loss + _DECREASE * step_size * start.slope
            or loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _FLATTENING * abs(start.slope):
            return trial
        else:
            if (
                trial.slope * (bracket_end.length - best.length if bracket_end else 1)
                >= 0
            ):
                bracket_end = best
            best = trial
        step_size = (
            _interpolate_cubic_step(best, bracket_end)
            if bracket_end
            else step_size * _STRETCH
        )
    return None


def _interpolate_cubic_step(*endpoints: _Trial) -> float:
    """Return the minimizer of the cubic through two trials, clamped away from both endpoints."""
    lower, upper = sorted(endpoints, key=lambda trial: trial.length)
    width = upper.length - lower.length
    d1 = lower.slope + upper.slope - 3 * (upper.loss - lower.loss) / width
    d2 = math.sqrt(max(d1 * d1 - lower.slope * upper.slope, 0))
    fraction = (upper.slope + d2 - d1) / (upper.slope - lower.slope + 2 * d2)
    return upper.length - width * (
        min(max(fraction, 0.1), 0.9) if math.isfinite(fraction) else 0.5
    )
