"""Resumable hyperparameter tuning and comparison of model family and scaler pairs."""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import chain, product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession

from courtsight.ml.examples import (
    FOLD_WIDTHS,
    Examples,
    Fold,
    Scores,
    Split,
    sliding_folds,
)
from courtsight.ml.families import (
    DEFAULT_GRIDS,
    FAMILIES,
    ModelFamily,
    ParamGrids,
    Hyperparams,
)
from courtsight.ml.forecaster import Forecaster, Model
from courtsight.ml.moments import SeasonMoments
from courtsight.ml.scaling import SCALERS, Scaling, fit_scalings
from courtsight.ml.store import ModelKey, ModelStore, StoredModel
from courtsight.operators.metrics import (
    REGRESSION_METRICS,
    CLASSIFICATION_METRICS,
    error_measures,
    pick_measures,
)
from courtsight.operators.panel import union_by_name
from courtsight.operators.statistics import Span
from courtsight.runtime import (
    cached,
    materialize,
    run_concurrently,
    create_small_dataframe,
    stage,
)

DEFAULT_SEED = 42

_RESULT_COLUMNS = {
    "model_name": "string",
    "scaler": "string",
    "n_train": "long",
    "n_test": "long",
    "best_params": "string",
    **dict.fromkeys(
        ("best_score", *REGRESSION_METRICS, *CLASSIFICATION_METRICS), "double"
    ),
    "sitting": "int",
}


class Pair(NamedTuple):
    """A combination of a model family and a scaler."""

    model_name: str
    scaler: str


class ValidationResult(NamedTuple):
    """A set of hyperparameters and its score on each fold, or None where the score is undefined."""

    setting: Hyperparams
    by_fold: dict[Fold, float | None]

    @property
    def scores(self) -> list[float]:
        """The fold scores, excluding None."""
        return [score for score in self.by_fold.values() if score is not None]

    @property
    def mean(self) -> float | None:
        """The unweighted mean score, or None if there are no scores."""
        return fmean(self.scores) if self.scores else None

    def as_result(self, model_name: str, examples: Examples) -> dict:
        """Return the search metadata to store with the best model."""
        return {
            "model_name": model_name,
            "n_train": examples.training.size,
            "n_test": examples.holdout.size,
            "best_params": json.dumps(self.setting, sort_keys=True),
            "best_score": self.mean,
        }


def build_model_scaler_pairs(
    model_names: Sequence[str], scalers: Sequence[str] = SCALERS
) -> list[Pair]:
    """Return every combination of model family and scaler."""
    return [Pair(name, scaler) for scaler, name in product(scalers, model_names)]


def select_best_result(results: Sequence[ValidationResult]) -> ValidationResult:
    """Return the first result with the highest mean score, or the first result if none is scored."""
    scored = [result for result in results if result.scores]
    return max(scored, key=lambda result: result.mean, default=results[0])


@dataclass(frozen=True)
class SearchSpace:
    """Hyperparameter grids, cross-validation fold widths and the random seed for every fit.

    A grid with a single candidate needs no tuning and is scored only if `for_comparison` is set.
    """

    grids: ParamGrids | None = None
    fold_widths: Sequence[int] = FOLD_WIDTHS
    seed: int = DEFAULT_SEED
    for_comparison: bool = False

    def widths(self, model_name: str) -> list[int]:
        """Return the fold widths for a model family, or an empty list if it is not scored."""
        is_scored = self.for_comparison or len(self.settings(model_name)) > 1
        return list(self.fold_widths) if is_scored else []

    def settings(self, model_name: str) -> Sequence[Hyperparams]:
        """Return a model family's hyperparameter grid, falling back to the default."""
        return {**DEFAULT_GRIDS, **(self.grids or {})}[model_name]


def fit_one(
    training: Examples, model_name: str, scaler: str, seed: int = DEFAULT_SEED, **params
) -> Forecaster:
    """Fit a single model with the given scaler and hyperparameters."""
    space = SearchSpace({model_name: [params]}, seed=seed)
    tuner = Tuner(training, [Pair(model_name, scaler)], space)
    return tuner.fit(model_name, [scaler], params)[scaler]


class _SharedStats(NamedTuple):
    scalings: dict[tuple[str, Span], Scaling]
    moments: SeasonMoments | None


class Tuner:
    """Tunes hyperparameters with time-series cross-validation on the training set and fits models.

    Statistics shared between pairs are computed once: every scaler on every fold, and the moments
    that give all linear fits and their fold scores without another pass. Other families are scored
    in trials that batch as many candidates and folds as can share their fits. Each trial's scores
    are saved to `store` as soon as it completes, so an interrupted search can resume.
    """

    def __init__(
        self,
        training: Examples,
        pairs: Sequence[Pair],
        space: SearchSpace,
        store: ModelStore | None = None,
    ):
        self._training = training
        self._pairs = pairs
        self._space = space
        self._store = store
        self._spark = training.rows.sparkSession
        seasons = list(training.seasons)
        self._folds = {
            name: sliding_folds(seasons, space.widths(name)) for name, _ in pairs
        }

    def validate(
        self, model_name: str, scalers: Sequence[str]
    ) -> dict[str, list[ValidationResult]]:
        """Cross-validate each candidate per scaler, using R-squared or, for classifiers, accuracy."""
        grid = self._space.settings(model_name)
        trials = self._trials(model_name)
        use_store = self._store is not None and not FAMILIES[model_name].solve
        score_trial = partial(
            self._stored_score if use_store else self._score, model_name, scalers
        )
        jobs = [
            partial(score_trial, [grid[i] for i in indices], folds)
            for folds, indices in trials
        ]

        results = {
            scaler: [ValidationResult(params, {}) for params in grid]
            for scaler in scalers
        }
        for (folds, indices), trial_scores in zip(
            trials, run_concurrently(self._spark, jobs)
        ):
            for scaler, scores in trial_scores.items():
                for (fold, index), score in zip(
                    product(folds, indices), chain(*scores)
                ):
                    results[scaler][index].by_fold[fold] = score
        return results

    def fit(
        self,
        model_name: str,
        scalers: Sequence[str],
        params: Hyperparams,
        span: Span | None = None,
    ) -> dict[str, Forecaster]:
        """Fit one forecaster per scaler with `params`, on a fold's `span` or the full training set."""
        family, span = FAMILIES[model_name], span or self._training.span

        def get_scalings() -> list[Scaling]:
            return [self._shared.scalings[scaler, span] for scaler in scalers]

        def fit_models() -> Sequence[Model]:
            examples = self._training.within(span)
            unfitted_scalings = [
                Scaling.of(scaler, examples.task.features) for scaler in scalers
            ]
            scalings = unfitted_scalings if family.scale_free else get_scalings()
            return family.fit(examples, scalings, self._space.seed, **params)

        if family.solve:
            moments = [
                self._shared.moments.within(span, scaling) for scaling in get_scalings()
            ]
            models = [
                family.solve(scaled_moments, **params) for scaled_moments in moments
            ]
        else:
            models, _ = run_concurrently(self._spark, [fit_models, get_scalings])
        return dict(zip(scalers, map(Forecaster, get_scalings(), models)))

    def _trials(self, model_name: str) -> list[tuple[list[Fold], list[int]]]:
        """Group the folds and grid indices that can be scored together into trials."""
        family = FAMILIES[model_name]
        folds = self._folds[model_name]
        indices_by_trial = defaultdict(list)
        grid = self._space.settings(model_name)
        trials = []
        for index, params in enumerate(grid):
            indices_by_trial[family.trial_of(params)].append(index)
        for indices in indices_by_trial.values():
            batch_folds = folds and (
                family.scoring(grid[indices[0]]).shares_folds or family.solve
            )
            trials += product(
                [folds] if batch_folds else ([fold] for fold in folds), [indices]
            )
        return trials

    @stage
    def _shared(self) -> _SharedStats:
        task = self._training.task
        df = self._training.rows
        scalers = sorted({pair.scaler for pair in self._pairs})
        folds = chain.from_iterable(self._folds.values())
        spans = sorted({self._training.span, *(fold.training_span for fold in folds)})
        needs_moments = any(FAMILIES[pair.model_name].solve for pair in self._pairs)
        jobs = [
            lambda: fit_scalings(df, task.features, scalers, spans),
            lambda: (
                SeasonMoments(task, df, by_row="unit" in scalers)
                if needs_moments
                else None
            ),
        ]
        return _SharedStats(*run_concurrently(self._spark, jobs))

    def _stored_score(
        self,
        name: str,
        scalers: Sequence[str],
        grid: list[Hyperparams],
        folds: list[Fold],
    ) -> dict[str, Scores]:
        starts, ends = zip(*(fold.span for fold in folds))
        examples = self._training.within((min(starts), max(ends)))
        trial_key = f"{examples.task.name}/{name}/{compute_fingerprint(examples, grid, folds, self._space.seed)}"
        scores = self._store.find_scores(trial_key)
        if missing := [scaler for scaler in scalers if scaler not in scores]:
            scores |= self._score(name, missing, grid, folds)
            self._store.save_scores(trial_key, scores)
        return {scaler: scores[scaler] for scaler in scalers}

    def _score(
        self,
        name: str,
        scalers: Sequence[str],
        grid: list[Hyperparams],
        folds: list[Fold],
    ) -> dict[str, Scores]:
        """Return validation scores indexed by scaler, fold and hyperparameter candidate."""
        if (validate := FAMILIES[name].scoring(grid[0]).validate) is None:
            results = [
                [self._score_fit(name, scalers, params, f) for params in grid]
                for f in folds
            ]
            return {
                s: [[scores[s] for scores in fold_scores] for fold_scores in results]
                for s in scalers
            }
        scalings = self._shared.scalings
        splits = [
            Split(fold, scalings[s, fold.training_span])
            for fold in folds
            for s in scalers
        ]
        results = validate(self._training, splits, grid, self._space.seed)
        return {scaler: results[i :: len(scalers)] for i, scaler in enumerate(scalers)}

    def _score_fit(
        self, model_name: str, scalers: Sequence[str], params: Hyperparams, fold: Fold
    ) -> dict[str, float | None]:
        forecasters = self.fit(model_name, scalers, params, fold.training_span)
        if FAMILIES[model_name].solve:
            return {
                scaler: forecaster.model.r2(
                    self._shared.moments.within(fold.test_span, forecaster.scaling)
                )
                for scaler, forecaster in forecasters.items()
            }
        metrics = compute_holdout_metrics(
            self._training.within(fold.test_span), model_name, forecasters
        )
        return {
            scaler: row[FAMILIES[model_name].measure] for scaler, row in metrics.items()
        }


def train_missing(
    examples: Examples,
    pairs: Sequence[Pair],
    store: ModelStore,
    space: SearchSpace = SearchSpace(),
    selector: Callable[[DataFrame], DataFrame] | None = None,
    upstream_fingerprint: str = "",
) -> dict[Pair, StoredModel]:
    """Tune, refit, evaluate on the holdout set and save each pair missing from the store.

    A stored model is valid only if it came from the same examples and search space, so a restart
    reuses it and new data replaces it. Each result records its training run number as `sitting`.
    `selector` adds a `picked` column to the holdout `output` for each `scaler`, which is also
    evaluated. `upstream_fingerprint` identifies the model whose predictions are used as features.
    """
    task = examples.task
    search_configs = {
        name: (space.settings(name), space.widths(name), space.seed)
        for name, _ in pairs
    }
    fingerprints = {
        p: compute_fingerprint(
            examples, p, search_configs[p.model_name], upstream_fingerprint
        )
        for p in pairs
    }
    stored_models = {pair: store.find(ModelKey.of(task, *pair)) for pair in pairs}
    models = {
        pair: stored
        for pair, stored in stored_models.items()
        if stored and stored.fingerprint == fingerprints[pair]
    }
    missing = [pair for pair in pairs if pair not in models]
    if not missing:
        return models

    run_number = 1 + max(
        (stored.result["sitting"] for stored in models.values()), default=0
    )
    training = examples.training.require_rows()
    holdout = examples.holdout
    tuner = Tuner(training, missing, space, store)

    def train_family(model_name: str) -> None:
        scalers = [scaler for name, scaler in missing if name == model_name]
        best_results = {
            s: select_best_result(results)
            for s, results in tuner.validate(model_name, scalers).items()
        }
        forecasters = {}
        for params in space.settings(model_name):
            if matching_scalers := [
                scaler for scaler in scalers if best_results[scaler].setting is params
            ]:
                forecasters.update(tuner.fit(model_name, matching_scalers, params))

        metrics = compute_holdout_metrics(holdout, model_name, forecasters, selector)
        for scaler, forecaster in forecasters.items():
            result = {
                **best_results[scaler].as_result(model_name, examples),
                "sitting": run_number,
                **metrics[scaler].asDict(),
            }
            pair = Pair(model_name, scaler)
            models[pair] = StoredModel(
                forecaster, result, fingerprints[pair], upstream_fingerprint
            )
            store.save(ModelKey.of(task, *pair), models[pair])

    model_names = dict.fromkeys(pair.model_name for pair in missing)
    jobs = [partial(train_family, name) for name in model_names]
    with cached(holdout.rows) if len(missing) > 1 else nullcontext():
        # Start all families at once: each is a long chain of short jobs, so a late one would straggle.
        run_concurrently(examples.rows.sparkSession, jobs, len(jobs))
    return {pair: models[pair] for pair in pairs}


def build_results_table(
    spark: SparkSession, models: Mapping[Pair, StoredModel]
) -> DataFrame:
    """Return one row per model and scaler pair, with nulls for metrics that do not apply."""
    rows = [
        [stored.result.get(name) for name in _RESULT_COLUMNS]
        for stored in models.values()
    ]
    return create_small_dataframe(
        spark, rows, ", ".join(map(" ".join, _RESULT_COLUMNS.items()))
    )


def model_outputs(
    examples: Examples, forecasters: Mapping[str, Forecaster]
) -> DataFrame:
    """Return one row per example and `scaler` with the forecaster's `output`, dropping the features."""
    scalings_by_model: dict[int, tuple[Model, dict[str, Scaling]]] = {}
    for scaler, forecaster in forecasters.items():
        scalings_by_model.setdefault(id(forecaster.model), (forecaster.model, {}))[1][
            scaler
        ] = forecaster.scaling
    return union_by_name(
        model.outputs(examples.rows, scalings)
        for model, scalings in scalings_by_model.values()
    )


def compute_holdout_metrics(
    holdout: Examples,
    model_name: str,
    forecasters: dict[str, Forecaster],
    selector: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[str, Row]:
    """Compute holdout metrics for each scaler.

    Regressors get error metrics. Classification metrics use the `picked` column from `selector` if
    given, or otherwise a classifier's own predicted labels.
    """
    family = FAMILIES[model_name]
    label = holdout.task.label
    outputs_df, metrics = model_outputs(holdout, forecasters), _classifier_metrics(
        family, label
    )
    if selector is not None:
        outputs_df = selector(materialize(outputs_df, "outputs"))
        regression_metrics = metrics if family.threshold is None else []
        metrics = regression_metrics + pick_measures(f"{label} = 1", "picked")
    return {
        row["scaler"]: row
        for row in outputs_df.groupBy("scaler").agg(*metrics).collect()
    }


def _classifier_metrics(family: ModelFamily, label: str) -> list[Column]:
    if family.threshold is None:
        return error_measures(label, "output")
    return pick_measures(f"{label} = 1", f"output > {family.threshold}")


def compute_fingerprint(examples: Examples, *extra_inputs: object) -> str:
    """Return a SHA-256 hash that changes when the examples or any of `extra_inputs` change."""
    inputs = [examples.task.features, sorted(examples.seasons.items()), *extra_inputs]
    return hashlib.sha256(json.dumps(inputs, sort_keys=True).encode()).hexdigest()
