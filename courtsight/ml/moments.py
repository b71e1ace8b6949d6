"""Sufficient statistics for linear models: means and cross products of the features and label."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtsight.ml.examples import NoTrainingRows, Task
from courtsight.ml.scaling import Scaling
from courtsight.operators.statistics import Span
from courtsight.operators.summaries import (
    KeyedSummaries,
    as_matrix,
    as_vector,
    summarize,
)

# A standard deviation below this fraction of the column mean is treated as round-off error.
_ROUNDOFF_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Moments:
    """Total weight, means and centred cross products of a dataset. The label is the last column."""

    weight: float
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def of(
        cls, features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None
    ):
        """Compute the moments of one batch of rows."""
        values = np.column_stack([features, labels])
        weights = np.ones(len(values)) if weights is None else weights
        total_weight = float(weights.sum())
        mean = weights @ values / (total_weight or 1.0)
        values -= mean
        values *= np.sqrt(weights)[:, None]
        return cls(total_weight, mean, values.T @ values)

    @classmethod
    def unpack(cls, vector: np.ndarray) -> Moments:
        """Deserialise a vector produced by `pack`."""
        width = math.isqrt(len(vector) - 1)
        return cls(
            float(vector[0]),
            vector[1 : 1 + width],
            vector[1 + width :].reshape(width, -1),
        )

    def pack(self) -> np.ndarray:
        """Serialise the moments into a flat vector that can be stored in a DataFrame."""
        return np.concatenate([[self.weight], self.mean, self.scatter.ravel()])

    def __add__(self, other: Moments) -> Moments:
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1983)."""
        weight = self.weight + other.weight
        fraction = other.weight / (weight or 1.0)
        delta = other.mean - self.mean
        between = self.weight * fraction * np.outer(delta, delta)
        return Moments(
            weight, self.mean + fraction * delta, self.scatter + other.scatter + between
        )

    @property
    def varies(self) -> np.ndarray:
        """Boolean mask of the non-constant columns."""
        return (
            self.scatter.diagonal()
            > self.weight * (_ROUNDOFF_TOLERANCE * self.mean) ** 2
        )

    def rescaled(self, scaling: Scaling) -> Moments:
        """Return the moments that the rows would have after column-wise scaling."""
        center = np.append(scaling.center, 0.0)
        spread = np.append(scaling.spread, 1.0)
        scatter = self.scatter / np.outer(spread, spread)
        return Moments(self.weight, (self.mean - center) / spread, scatter)


def merge_packed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge two packed `Moments`."""
    return (Moments.unpack(first) + Moments.unpack(second)).pack()


class SeasonMoments:
    """Per-season moments of the examples, computed in a single pass.

    Moments are mergeable, so one pass covers the training and test rows of every fold under every
    scaler. Rows normalised to unit length need separate moments, computed only if `by_row` is set.
    """

    def __init__(self, task: Task, rows: DataFrame, *, by_row: bool = False):
        self.task = task
        scalings = [
            Scaling.of(kind, task.features) for kind in ("None", "unit")[: 1 + by_row]
        ]

        def summarize_partition(batches: Iterator[pa.RecordBatch]) -> KeyedSummaries:
            for batch in batches:
                seasons = batch[0].to_numpy()
                values = as_matrix(batch[1])
                for season in np.unique(seasons).tolist():
                    subset = values[seasons == season]
                    for scaling in scalings:
                        moments = Moments.of(
                            scaling.transform(subset[:, :-1]), subset[:, -1]
                        )
                        yield 2 * season + scaling.by_row, moments.pack()

        vectors = task.labelled(rows).select(
            "season", as_vector([*task.features, task.label])
        )
        packed = summarize(vectors, summarize_partition, merge_packed)
        self._moments = {
            divmod(key, 2): Moments.unpack(packed[key]) for key in sorted(packed)
        }
        self.seasons = sorted({season for season, _ in self._moments})

    def within(self, span: Span, scaling: Scaling | None = None) -> Moments:
        """Return the merged moments of a half-open range of seasons, with `scaling` applied."""
        by_row = scaling is not None and scaling.by_row
        parts = [
            self._moments[s, by_row] for s in self.seasons if span[0] <= s < span[1]
        ]
        if not parts:
            raise NoTrainingRows(
                f"task '{self.task.name}' has no examples in the seasons {span}"
            )
        total = reduce(add, parts)
        return total if scaling is None or by_row else total.rescaled(scaling)

    def split(self) -> tuple[Moments, Moments]:
        """Return the training and test moments, holding out the latest season."""
        latest = max(self.seasons, default=0)
        return self.within((-math.inf, latest)), self.within((latest, math.inf))
