"""Base classes for fitted models, and a wrapper that pairs a model with its feature scaling."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from courtsight.ml.scaling import Scaling
from courtsight.operators.panel import union_with_source_label
from courtsight.operators.round_robin import Factors, wins_by_factors, wins_by_scoring


class Model(ABC):
    """A model fitted on scaled features."""

    @abstractmethod
    def score(self, df: DataFrame, scaling: Scaling, output_col: str) -> DataFrame:
        """Add a prediction column, which is null for rows with any null feature."""

    def outputs(self, df: DataFrame, scalings: Mapping[str, Scaling]) -> DataFrame:
        """Return the rows with an `output` prediction per `scaler`, without feature columns."""
        scored_dfs = {
            scaler: self.score(df, scaling, "output").drop(*scaling.columns)
            for scaler, scaling in scalings.items()
        }
        return union_with_source_label(scored_dfs, "scaler")

    def factors(self, spark: SparkSession, scaling: Scaling) -> Factors | None:
        """Factorize the model over the two halves of its raw features; None if unsupported."""
        return None


class FormulaModel(Model):
    """A model expressed as a single SQL expression, so scoring stays in the JVM."""

    @abstractmethod
    def formula(self, feature_cols: Sequence[str]) -> str:
        """Build the SQL prediction expression over the scaled feature columns."""

    @abstractmethod
    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict for rows already in a task's memory, such as when tuning many models."""

    def score(self, df: DataFrame, scaling: Scaling, output_col: str) -> DataFrame:
        scaled_cols = scaling.working_columns
        input_cols = [f"`{name}`" for name in df.columns]
        return scaling.apply(df, scaled_cols).selectExpr(
            *input_cols, f"{self.formula(scaled_cols)} AS {output_col}"
        )


@dataclass(frozen=True)
class Forecaster:
    """A fitted model paired with its training-time scaling, for scoring raw rows."""

    scaling: Scaling
    model: Model

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add predictions as `output_col` without refitting the scaling or the model."""
        return self.model.score(df, self.scaling, output_col)

    def round_robin(
        self,
        entrants_df: DataFrame,
        group_cols: Sequence[str],
        feature_cols: Sequence[str],
    ) -> DataFrame:
        """Compute each entrant's `team_wins` within its group from both sides' `feature_cols`."""
        spark = entrants_df.sparkSession
        scaling = self.scaling
        factors = None if scaling.by_row else self.model.factors(spark, scaling)
        if factors is not None:
            return wins_by_factors(entrants_df, group_cols, feature_cols, factors)
        return wins_by_scoring(
            entrants_df, group_cols, feature_cols, scaling.columns, self.score
        )
