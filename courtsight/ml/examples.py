"""Labelled datasets with a holdout season and sliding-window validation folds."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, expr, row_number, stddev_pop

from courtsight.ml.scaling import Scaling
from courtsight.operators.panel import is_complete
from courtsight.operators.statistics import Span
from courtsight.operators.summaries import as_matrix, as_vector
from courtsight.runtime import materialize, create_small_dataframe

# Training window sizes for the validation folds, in seasons.
FOLD_WIDTHS = range(3, 8)

MAX_PARTITION_ROWS = 200_000
# A small training set is still split into a few partitions of at least this many rows.
_MIN_PARTITION_ROWS = 4_000
_SMALL_SET_PARTITIONS = 8

# Scores indexed by split, then by hyperparameter setting. Undefined scores are None.
Scores = list[list[float | None]]


class NoTrainingRows(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class Task:
    """A prediction task's label and features. `key` identifies a row and includes `season`."""

    name: str
    label: str
    features: tuple[str, ...]
    key: tuple[str, ...]
    group: str = "lgid"

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Select the task's columns, dropping rows with a missing label or feature."""
        required_cols = [self.label, *self.features]
        columns = dict.fromkeys([*self.key, self.group, *required_cols])
        return rows.filter(is_complete(required_cols)).selectExpr(*columns)


class Fold(NamedTuple):
    """A fold that trains on `width` seasons from `start_season` and tests on the next season."""

    width: int
    start_season: int
    test_season: int

    @property
    def training_span(self) -> Span:
        """The half-open range of training seasons."""
        return (self.start_season, self.test_season)

    @property
    def test_span(self) -> Span:
        """The half-open range containing only the test season."""
        return (self.test_season, self.test_season + 1)

    @property
    def span(self) -> Span:
        """The half-open range covering the training and test seasons."""
        return (self.start_season, self.test_season + 1)


class Split(NamedTuple):
    """A fold paired with a scaling fitted on its training rows."""

    fold: Fold
    scaling: Scaling


def sliding_folds(
    seasons: Sequence[int], widths: Sequence[int] = FOLD_WIDTHS
) -> list[Fold]:
    """Return all folds that start at season 0 or later and have both training and test rows."""
    return [
        Fold(width, test_season - width, test_season)
        for width in widths
        for test_season in sorted(seasons)
        if test_season >= width
        and any(test_season - width <= s < test_season for s in seasons)
    ]


def assign_to_folds(rows: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Replicate each row for every fold that uses its season, adding fold columns and `is_test`."""
    assignments = [
        (*fold, season, season == fold.test_season)
        for fold in folds
        for season in range(fold.start_season, fold.test_season + 1)
    ]
    schema = "width int, start_season int, test_season int, season int, is_test boolean"
    return rows.join(
        broadcast(create_small_dataframe(rows.sparkSession, assignments, schema)),
        "season",
    )


class SeasonFingerprint(NamedTuple):
    """The row count and checksum of a season's examples, used for change detection."""

    size: int
    checksum: int


@dataclass(frozen=True)
class Examples:
    """A task's labelled rows, materialized for cheap rescans, with a fingerprint per season."""

    task: Task
    rows: DataFrame
    seasons: dict[int, SeasonFingerprint]

    @classmethod
    def of(cls, task: Task, rows: DataFrame, *, stored: bool = False) -> Examples:
        """Build the examples from `rows`, materializing them unless they are already `stored`."""
        labelled = task.labelled(rows)
        if not stored:
            labelled = materialize(labelled, f"{task.name}-examples")
        checksum = expr(f"bit_xor(xxhash64({', '.join(labelled.columns)}))")
        fingerprints = labelled.groupBy("season").agg(F.count("*"), checksum).collect()
        return cls(
            task,
            labelled,
            {row[0]: SeasonFingerprint(*row[1:]) for row in sorted(fingerprints)},
        )

    @property
    def size(self) -> int:
        """The number of examples."""
        return sum(fingerprint.size for fingerprint in self.seasons.values())

    @property
    def span(self) -> Span:
        """The half-open range of seasons that have examples."""
        return (min(self.seasons), max(self.seasons) + 1) if self.seasons else (0, 0)

    @property
    def training(self) -> Examples:
        """The training set: all seasons except the latest."""
        start, end = self.span
        return self.within((start, end - 1))

    @property
    def holdout(self) -> Examples:
        """The holdout set: the latest season."""
        _, end = self.span
        return self.within((end - 1, end))

    @property
    def partitions(self) -> int:
        """The number of training partitions, based on data size rather than cluster size."""
        min_partitions = min(_SMALL_SET_PARTITIONS, self.size // _MIN_PARTITION_ROWS)
        return max(1, min_partitions, math.ceil(self.size / MAX_PARTITION_ROWS))

    def count(self, span: Span) -> int:
        """Count the examples in a half-open range of seasons."""
        return sum(
            fp.size
            for season, fp in self.seasons.items()
            if span[0] <= season < span[1]
        )

    def within(self, span: Span) -> Examples:
        """Filter the examples to a half-open range of seasons."""
        start, end = span
        rows = self.rows.filter(f"season >= {start} AND season < {end}")
        seasons = {
            season: self.seasons[season]
            for season in self.seasons
            if start <= season < end
        }
        return Examples(self.task, rows, seasons)

    def require_rows(self) -> Examples:
        """Return `self`, or raise `NoTrainingRows` if there are no examples."""
        if not self.seasons:
            raise NoTrainingRows(
                f"task '{self.task.name}' needs examples of two seasons or more"
            )
        return self

    def shuffled(
        self, seed: int, num_partitions: int | None = None, kind: str = "double"
    ) -> DataFrame:
        """Return `features` and `label` in a random order determined only by row keys and seed.

        Randomized models are sensitive to partitioning and row order, so this keeps them
        reproducible even if a lost partition is recomputed. `kind` is the features' SQL type.
        """
        hashed = self.require_rows().rows.select(
            as_vector(self.task.features, kind).alias("features"),
            expr(f"double({self.task.label}) AS label"),
            self.lot(seed).alias("lot"),
        )
        repartitioned = hashed.repartition(num_partitions or self.partitions, "lot")
        return repartitioned.sortWithinPartitions("lot", "label").drop("lot")

    def draw(
        self, count: int, seed: int, spans: Iterable[Span]
    ) -> dict[Span, np.ndarray]:
        """Sample up to `count` feature vectors per span, deterministically by row key and seed."""
        vector = as_vector(self.task.features)
        hashed = self.rows.select(
            "season", self.lot(seed).alias("lot"), vector.alias("features")
        )
        # Spark applies this limit in every task before the shuffle.
        row_num = row_number().over(Window.partitionBy("season").orderBy("lot"))
        sample = (
            hashed.withColumn("place", row_num).filter(col("place") <= count).toArrow()
        )
        seasons, _, features, _ = sample.sort_by("lot")
        seasons, features = seasons.to_numpy(), as_matrix(features)
        return {
            (lo, hi): features[(seasons >= lo) & (seasons < hi)][:count]
            for lo, hi in spans
        }

    def label_scale(self) -> tuple[float, float]:
        """Return the label mean and stddev, both `rounded`. A stddev of 0 is replaced with 1."""
        label = self.task.label
        stats = self.require_rows().rows.agg(avg(label), stddev_pop(label)).first()
        mean, stddev = map(rounded, stats)
        return mean, stddev or 1.0

    def lot(self, seed: int) -> Column:
        """Return a 64-bit hash of the seed and row key for deterministic shuffling and sampling."""
        return expr(f"xxhash64({seed}, {', '.join(self.task.key)})")


def rounded(figure: float) -> float:
    """Round a statistic to four significant digits to keep floating-point noise out of models."""
    return float(f"{figure:.4g}")
