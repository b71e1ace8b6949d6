"""The six ways to scale features, learned from training rows and kept for later ones."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from courtsight.functions.arithmetic import to_sql_double
from courtsight.operators.quantiles import compute_quantiles
from courtsight.operators.statistics import (
    ALL_PERIODS,
    Span,
    compute_statistics,
    unpivot_values,
)
from courtsight.runtime import run_concurrently

SCALERS = ("None", "standard", "minmax", "robust", "maxabs", "unit")

_STATISTICS_BASED_SCALERS = ("standard", "minmax", "maxabs")


def row_norm_sql(columns: Sequence[str]) -> str:
    """SQL for the Euclidean length of a row of features."""
    return f"sqrt({' + '.join(f'{name} * {name}' for name in columns)})"


@dataclass(frozen=True)
class Scaling:
    """`(x - center) / spread` for each column; the kind 'unit' scales each row to length 1.

    Figures that had no rows to be learned from are NaN, and scale every value to null.
    """

    kind: str
    columns: Sequence[str]
    center: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, kind: str, columns: Sequence[str], center=0.0, spread=1.0) -> Scaling:
        """A scaling in which a spread of 0, that of a constant column, counts as 1."""
        center, spread = (
            np.zeros(len(columns)) + figures for figures in (center, spread)
        )
        return cls(kind, list(columns), center, np.where(spread == 0, 1.0, spread))

    @property
    def by_row(self) -> bool:
        """Whether a value's scale depends on the rest of its row."""
        return self.kind == "unit"

    @property
    def working_columns(self) -> list[str]:
        """Names under which the scaled columns can stand beside the raw ones."""
        return [f"_x{number}" for number in range(len(self.columns))]

    def apply(self, rows: DataFrame, into: Sequence[str] | None = None) -> DataFrame:
        """Scale the columns with native expressions, in place or `into` further columns."""
        if self.by_row:
            source = rows.selectExpr("*", f"{row_norm_sql(self.columns)} AS _norm")
            scaled = [f"{name} / if(_norm = 0, 1D, _norm)" for name in self.columns]
        else:
            source = rows
            scaled = [
                f"({name} - {to_sql_double(center)}) / {to_sql_double(spread)}"
                for name, center, spread in zip(self.columns, self.center, self.spread)
            ]
        result = {name: f"`{name}`" for name in rows.columns}
        result.update(zip(into or self.columns, scaled))
        return source.selectExpr(
            *[f"{sql} AS `{name}`" for name, sql in result.items()]
        )

    def transform(self, features: np.ndarray) -> np.ndarray:
        """Scale a matrix that a task already holds."""
        if self.by_row:
            norms = np.sqrt((features * features).sum(axis=1, keepdims=True))
            return features / np.where(norms == 0, 1.0, norms)
        return (features - self.center) / self.spread


def fit_scalings(
    rows: DataFrame, columns: Sequence[str], kinds: Sequence[str], spans: Sequence[Span]
) -> dict[tuple[str, Span], Scaling]:
    """Learn each kind of scaling from each span of seasons. The spans share their passes."""
    if unknown := set(kinds) - set(SCALERS):
        raise ValueError(f"unknown scalers {sorted(unknown)}; choose from {SCALERS}")
    if len(spans) == 1 and ALL_PERIODS not in spans:
        # A lone span needs no figures by season, which makes every aggregate smaller.
        inside = rows.filter(f"season >= {spans[0][0]} AND season < {spans[0][1]}")
        alone = fit_scalings(inside, columns, kinds, [ALL_PERIODS])
        return {(kind, spans[0]): alone[kind, ALL_PERIODS] for kind in kinds}

    values = unpivot_values(rows, columns, "season" if len(spans) > 1 else None)
    needs_statistics = any(kind in _STATISTICS_BASED_SCALERS for kind in kinds)
    statistics, quartiles = run_concurrently(
        rows.sparkSession,
        [
            lambda: (
                compute_statistics(values, len(columns), spans)
                if needs_statistics
                else {}
            ),
            lambda: compute_quantiles(values, spans=spans) if "robust" in kinds else {},
        ],
    )

    def learned(kind: str, span: Span) -> Scaling:
        if kind == "robust":
            found = [quartiles.get((n, span)) for n in range(len(columns))]
            return robust_scaling(
                columns, [one.values if one else [None] * 3 for one in found]
            )
        if kind not in _STATISTICS_BASED_SCALERS:
            return Scaling.of(kind, columns)
        _, mean, variance, low, high = statistics[span]
        center, spread = {
            "standard": (mean, np.sqrt(variance)),
            "minmax": (low, high - low),
            "maxabs": (0.0, np.maximum(abs(low), abs(high))),
        }[kind]
        return Scaling.of(kind, columns, center, spread)

    return {(kind, span): learned(kind, span) for kind in kinds for span in spans}


def fit_scaling(rows: DataFrame, columns: Sequence[str], kind: str) -> Scaling:
    """Learn one scaling from all `rows`."""
    return fit_scalings(rows, columns, [kind], [ALL_PERIODS])[kind, ALL_PERIODS]


def robust_scaling(
    columns: Sequence[str], quartiles: Sequence[Sequence[float]]
) -> Scaling:
    """Scaling by median and interquartile range, from each column's quartiles."""
    lower, median, upper = np.array(quartiles, dtype=float).T
    return Scaling.of("robust", columns, median, upper - lower)
