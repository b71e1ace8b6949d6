"""Adapter for using any MLlib regressor or probabilistic classifier as a model family."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    expr,
    lit,
    when,
    zip_with,
)

from courtsight.ml.examples import Examples
from courtsight.ml.forecaster import Model
from courtsight.ml.scaling import Scaling
from courtsight.operators.panel import is_complete


@dataclass(frozen=True)
class MllibModel(Model):
    """A wrapper around a fitted MLlib pipeline.

    Regressors output their prediction. Classifiers output the probability-weighted sum of
    `class_values`.
    """

    pipeline: PipelineModel
    class_values: Sequence[float] = (0.0, 1.0)

    @property
    def working_columns(self) -> list[str]:
        """The names of the pipeline's input and output columns."""
        output_params = ("predictionCol", "rawPredictionCol", "probabilityCol")
        pairs = product(self.pipeline.stages, output_params)
        output_cols = {
            stage.getOrDefault(param) for stage, param in pairs if stage.hasParam(param)
        }
        return sorted({"features", "prediction", *output_cols})

    def view(self, scaling: Scaling) -> Scaling:
        """Return the part of `scaling` that was applied during training."""
        return scaling

    def score_vectors(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model output to a DataFrame whose `features` are already scaled."""
        scored = self.pipeline.transform(df)
        return scored.withColumn(output_col, model_output(scored, self.class_values))

    def score(self, df: DataFrame, scaling: Scaling, output_col: str) -> DataFrame:
        scored = self.score_vectors(
            with_feature_vector(df, self.view(scaling)), "_output"
        )
        scored = scored.withColumn(
            output_col, when(is_complete(scaling.columns), col("_output"))
        )
        return scored.selectExpr(
            *[f"`{name}`" for name in dict.fromkeys([*df.columns, output_col])]
        )


def fit_estimator(
    estimator: Estimator,
    examples: Examples,
    scalings: Sequence[Scaling],
    seed: int,
    **setting,
) -> list[MllibModel]:
    """Fit the estimator once per scaling, with `setting` overriding its MLlib params."""
    if estimator.hasParam("seed"):
        setting = {"seed": seed, **setting}
    configured = estimator.copy(
        {estimator.getParam(name): setting[name] for name in setting}
    )
    pipeline = Pipeline(stages=[configured])
    return [
        MllibModel(pipeline.fit(build_training_vectors(examples, scaling, seed)))
        for scaling in scalings
    ]


def build_training_vectors(
    examples: Examples, scaling: Scaling, seed: int, num_partitions: int | None = None
) -> DataFrame:
    """Return each example's scaled `features` vector and `label` in a reproducible random order."""
    scaled = replace(examples, rows=scaling.apply(examples.rows)).shuffled(
        seed, num_partitions
    )
    return scaled.withColumn("features", array_to_vector(col("features")))


def with_feature_vector(
    df: DataFrame, scaling: Scaling, output_col: str = "features"
) -> DataFrame:
    """Add the scaled features as a vector, filling nulls with 0 because MLlib rejects them."""
    scaled_cols = scaling.working_columns
    filled = expr(
        f"array({', '.join(f'coalesce({column}, 0D)' for column in scaled_cols)})"
    )
    assembled = scaling.apply(df, scaled_cols).withColumn(
        output_col, array_to_vector(filled)
    )
    return assembled.selectExpr(f"* EXCEPT ({', '.join(scaled_cols)})")


def model_output(scored: DataFrame, class_values: Sequence[float]) -> Column:
    """Build the output expression of an `MllibModel` from the columns added by its pipeline."""
    if "probability" not in scored.columns:
        return col("prediction")
    probabilities = vector_to_array(col("probability"))
    terms = zip_with(
        probabilities, lit(list(class_values)), lambda prob, value: prob * value
    )
    return aggregate(array_compact(terms), lit(0.0), lambda acc, x: acc + x)
