"""Gaussian naive Bayes for 0/1 labels, fit with one aggregation and scored as a SQL expression."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby

import numpy as np

from courtsight.functions.arithmetic import to_sql_double
from courtsight.ml.examples import Examples, Scores, Split
from courtsight.ml.forecaster import FormulaModel
from courtsight.ml.scaling import Scaling
from courtsight.ml.shared_scans import score_on_folds, shared_scans
from courtsight.operators.statistics import (
    Statistics,
    compute_statistics,
    unpivot_values,
)
from courtsight.runtime import run_concurrently

# Fraction of the largest feature variance added to every variance to keep it nonzero.
VARIANCE_SMOOTHING = 1e-9

# Half-open ranges of labels.
_CLASS_0, _CLASS_1, _BOTH = (0, 1), (1, 2), (0, 2)


@dataclass(frozen=True)
class NaiveBayes(FormulaModel):
    """A model that predicts class 1 log-odds. `means` and `variances` have one row per class.

    If a class has no examples or all features are constant, `offset` is NaN and all outputs are null.
    """

    offset: float
    means: np.ndarray
    variances: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        nll_terms = (features[:, None] - self.means) ** 2 / (2 * self.variances)
        return self.offset + (nll_terms[:, 0] - nll_terms[:, 1]).sum(axis=1)

    def formula(self, features: Sequence[str]) -> str:
        def build_nll_term(label: int, feature_idx: int) -> str:
            diff = f"({features[feature_idx]} - {to_sql_double(self.means[label, feature_idx])})"
            return f"{diff} * {diff} * {to_sql_double(0.5 / self.variances[label, feature_idx])}"

        terms = [
            f"({build_nll_term(0, i)} - {build_nll_term(1, i)})"
            for i in range(len(features))
        ]
        return " + ".join([to_sql_double(self.offset), *terms])


def fit_bayes(
    examples: Examples, scalings: Sequence[Scaling], seed: int
) -> list[NaiveBayes]:
    """Fit class priors, means and population variances. Deterministic, so `seed` is unused."""
    task = examples.task
    statistics = {}
    for by_row in {scaling.by_row for scaling in scalings}:
        df = (
            Scaling.of("unit", task.features).apply(examples.rows)
            if by_row
            else examples.rows
        )
        unpivoted = unpivot_values(df, task.features, period=task.label)
        class_stats = compute_statistics(
            unpivoted, len(task.features), [_CLASS_0, _CLASS_1, _BOTH]
        )
        statistics[by_row] = class_stats.values()
    return [
        _fit_from_statistics(scaling, *statistics[scaling.by_row])
        for scaling in scalings
    ]


def validate_bayes(
    examples: Examples, splits: Sequence[Split], settings: Sequence[Mapping], seed: int
) -> Scores:
    """Compute the accuracy on each split, reusing a fold's statistics across its scalers."""
    fit_jobs = [
        partial(
            fit_bayes,
            examples.within(fold.training_span),
            [s.scaling for s in fold_splits],
            seed,
        )
        for fold, fold_splits in groupby(splits, lambda split: split.fold)
    ]
    models = chain.from_iterable(run_concurrently(examples.rows.sparkSession, fit_jobs))
    with shared_scans(examples, len(splits)) as scans:
        return score_on_folds(
            scans, splits, [[model] * len(settings) for model in models], 0.0
        )


def _fit_from_statistics(
    scaling: Scaling, class_0: Statistics, class_1: Statistics, overall: Statistics
) -> NaiveBayes:
    smoothing = VARIANCE_SMOOTHING * (overall.variance / scaling.spread**2).max()
    if not (class_0.count.all() and class_1.count.all() and smoothing > 0):
        shape = (2, len(scaling.columns))
        return NaiveBayes(np.nan, np.zeros(shape), np.ones(shape))
    means = (np.stack([class_0.mean, class_1.mean]) - scaling.center) / scaling.spread
    variances = (
        np.stack([class_0.variance, class_1.variance]) / scaling.spread**2 + smoothing
    )
    offset = (
        np.log(class_1.count[0] / class_0.count[0])
        + np.log(variances[0] / variances[1]).sum() / 2
    )
    return NaiveBayes(float(offset), means, variances)
