"""Calibrated quality scoring using kernel ridge regression on document statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so training only
needs fixed-size normal equations summed across partitions. Isotonic regression (Zadrozny and Elkan,
2002) then maps ridge scores to probabilities. Both steps use every labelled row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, avg, col, stddev_pop

from courtsight.llm.batches import sum_arrays
from courtsight.llm.corpus import document_key, join_lookup
from courtsight.llm.parameters import read_parameters, write_parameters
from courtsight.llm.scratch import store
from courtsight.llm.text_statistics import STATISTICS, text_statistics
from courtsight.operators.summaries import as_matrix

KEEP_THRESHOLD = 0.3

# Bin edges for calibrating ridge scores; the first and last bins are unbounded.
_BIN_EDGES = np.linspace(-0.5, 1.5, 1025)

_PARAMETER_TYPES = {
    "statistics": "array<string>",
    "center": "array<double>",
    "spread": "array<double>",
    "frequencies": "array<array<double>>",
    "weights": "array<double>",
    "ridge_scores": "array<double>",
    "probabilities": "array<double>",
}


def classify_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = KEEP_THRESHOLD, seed: int = 0
) -> DataFrame:
    """Train a quality model and score every document.

    Returns `doc_id`, `document`, `score` and `predicted` (1 if the score is at least `threshold`).
    Trains on the documents listed in `labels` (`doc_id`, `quality` 0 or 1). Null labels and null IDs
    are excluded from training, and multiple labels for an ID are averaged. Scores depend only on
    the text: null text is scored as empty, and duplicate rows get the same score. With no training
    examples, every score is 0.5. Other columns are ignored.
    """
    doc_stats = docs.select(
        "doc_id",
        document_key().alias("document"),
        text_statistics().alias("statistics"),
    )
    doc_stats = store(doc_stats, "text-statistics")
    examples = _join_labels(doc_stats, labels).select("statistics", "label")
    model = QualityModel.fit(store(examples, "quality-examples"), seed=seed)
    scored = doc_stats.select(
        "doc_id", "document", model.score(col("statistics")).alias("score")
    )
    return _add_prediction(scored, threshold)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, seed: int = 0
) -> QualityModel:
    """Train the model used by `classify_quality`, computing statistics for labelled texts only."""
    examples = _join_labels(docs.select("doc_id", "text"), labels)
    examples = examples.select(text_statistics().alias("statistics"), "label")
    return QualityModel.fit(store(examples, "quality-examples"), seed=seed)


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel on standardised statistics."""

    center: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Map each row to a cosine and a sine per frequency, plus a trailing 1 for the intercept."""
        angles = (statistics - self.center) / self.spread @ self.frequencies
        n_frequencies = angles.shape[1]
        design_matrix = np.ones((len(angles), 2 * n_frequencies + 1))
        np.cos(angles, out=design_matrix[:, :n_frequencies])
        np.sin(angles, out=design_matrix[:, n_frequencies:-1])
        design_matrix[:, :-1] /= np.sqrt(n_frequencies)
        return design_matrix


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and an isotonic calibration curve from `ridge_scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    ridge_scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        frequencies: int = 192,
        bandwidth: float = 4.0,
        penalty: float = 0.03,
        seed: int = 0,
    ) -> QualityModel:
        """Fit the model in three passes over materialized (`statistics`, `label`) rows.

        The kernel's `bandwidth` is measured in standard deviations of the statistics.
        """
        samples = np.random.default_rng(seed).normal(
            size=(len(STATISTICS), frequencies)
        )
        features = FourierFeatures(*_fit_scaler(examples), samples / bandwidth)
        n_features = 2 * frequencies + 1

        def accumulate_normal_equations(acc: np.ndarray, batch: pa.RecordBatch) -> None:
            design_matrix = features.of(as_matrix(batch["statistics"]))
            acc[:, :-1] += design_matrix.T @ design_matrix
            acc[:, -1] += design_matrix.T @ batch["label"].to_numpy()

        equations = sum_arrays(
            examples, accumulate_normal_equations, (n_features, n_features + 1)
        )
        gram_inverse = np.linalg.inv(equations[:, :-1] + penalty * np.eye(n_features))
        weights = gram_inverse @ equations[:, -1]
        return cls(
            features, weights, *_calibrate(examples, features, weights, gram_inverse)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load the model from `folder`. Fails if it was trained on different `STATISTICS`."""
        params = read_parameters(spark, folder, _PARAMETER_TYPES)
        if tuple(params.pop("statistics")) != STATISTICS:
            raise ValueError(
                f"the model in {folder} learned from other text statistics"
            )
        mean, std, frequencies, *model_params = map(np.array, params.values())
        return cls(FourierFeatures(mean, std, frequencies), *model_params)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new `folder`."""
        params = {"statistics": STATISTICS, **vars(self.features), **vars(self)}
        write_parameters(spark, folder, _PARAMETER_TYPES, params)

    def classify(self, docs: DataFrame, threshold: float = KEEP_THRESHOLD) -> DataFrame:
        """Add `score` and `predicted` as in `classify_quality`, without a shuffle.

        Null text is scored as empty, duplicates get the same score, and other columns are preserved.
        """
        return _add_prediction(
            docs.withColumn("score", self.score(text_statistics())), threshold
        )

    def score(self, statistics: Column) -> Column:
        """Return the probability that a text is high quality, given its `text_statistics`."""

        @arrow_udf("double")
        def calibrated_score(vectors: pa.Array) -> pa.Array:
            ridge_scores = self.features.of(as_matrix(vectors)) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.ridge_scores, self.probabilities)
            )

        return calibrated_score(statistics)


def fit_isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to the means `sums / counts` by pooling adjacent violators."""
    pools = []
    for pool in np.column_stack([sums, counts, np.ones(len(sums))]):
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    pooled_sums, pooled_counts, widths = np.transpose(pools)
    return np.repeat(pooled_sums / pooled_counts, widths.astype(int))


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    valid_labels = labels.dropna(subset=["doc_id", "quality"])
    return join_lookup(
        docs,
        valid_labels.groupBy("doc_id").agg(avg("quality").alias("label")),
        ["doc_id"],
    )


def _add_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _fit_scaler(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [col("statistics")[i] for i in range(len(STATISTICS))]
    agg_exprs = (array(*map(agg_func, columns)) for agg_func in (avg, stddev_pop))
    mean, std = np.nan_to_num(np.array(examples.agg(*agg_exprs).first(), dtype=float))
    return mean, np.where(std > 1e-9, std, 1.0)


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic calibration curve from leave-one-out scores to labels.

    In-sample scores are optimistically biased. Ridge regression gives exact leave-one-out
    predictions in closed form, so no holdout set is needed.
    """
    n_bins = len(_BIN_EDGES) + 1

    def accumulate_bins(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        design_matrix = features.of(as_matrix(batch["statistics"]))
        labels = batch["label"].to_numpy()
        leverage = np.einsum("ij,ij->i", design_matrix @ gram_inverse, design_matrix)
        loo_scores = (design_matrix @ weights - leverage * labels) / (1 - leverage)
        bin_indices = np.searchsorted(_BIN_EDGES, loo_scores)
        acc += [
            np.bincount(bin_indices, values, n_bins)
            for values in (None, loo_scores, labels)
        ]

    bin_totals = sum_arrays(examples, accumulate_bins, (3, n_bins))
    counts, score_sums, label_sums = bin_totals[:, bin_totals[0] > 0]
    if not len(counts):
        return np.zeros(1), np.full(1, 0.5)
    return score_sums / counts, fit_isotonic(label_sums, counts)
