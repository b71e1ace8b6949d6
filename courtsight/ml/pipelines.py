"""Spark ML pipeline stages for scalers and fitted forecasters.

The stages use standard Spark ML persistence, so a scoring service only needs `PipelineModel.load`.
`Scaler` can precede any estimator in a `Pipeline`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml import Model as FittedStage
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from courtsight.ml.estimators import MllibModel, model_output, with_feature_vector
from courtsight.ml.forecaster import Forecaster, FormulaModel, Model
from courtsight.ml.scaling import Scaling, fit_scaling
from courtsight.ml.votes import PROBABILITY_COLUMNS, Committee, vote_formula
from courtsight.operators.panel import is_complete


def _make_param(name: str, doc: str, converter) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class _Stage(HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **values):
        super().__init__()
        self._setDefault(outputCol="features")
        self._set(**values)


class _ScalerParams(_Stage, HasOutputCols):
    kind = _make_param("kind", "one of the six scalers", TypeConverters.toString)


class Scaler(_ScalerParams, Estimator):
    """Estimator that fits a scaler of the given `kind` to the numeric `inputCols`.

    Unlike MLlib's scalers, it uses the population standard deviation and interpolated quartiles,
    and leaves a constant column at 0.
    """

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        scaling = fit_scaling(
            dataset, self.getInputCols(), self.getOrDefault(self.kind)
        )
        return self._copyValues(ScalerModel.of(scaling))


class ScalerModel(_ScalerParams, FittedStage):
    """Fitted scaler that writes to `outputCols` if set, otherwise to the vector column `outputCol`.

    Nulls are preserved in scalar columns and replaced with 0 in a vector.
    """

    center = _make_param(
        "center", "what is subtracted from each column", TypeConverters.toListFloat
    )
    spread = _make_param(
        "spread", "what each column is then divided by", TypeConverters.toListFloat
    )

    @classmethod
    def of(cls, scaling: Scaling, **output_params) -> ScalerModel:
        """Create a stage that applies `scaling`."""
        stats = {"center": scaling.center.tolist(), "spread": scaling.spread.tolist()}
        return cls(
            kind=scaling.kind, inputCols=list(scaling.columns), **stats, **output_params
        )

    @property
    def scaling(self) -> Scaling:
        """The fitted scaling parameters."""
        kind, *stats = map(self.getOrDefault, (self.kind, self.center, self.spread))
        return Scaling.of(kind, self.getInputCols(), *stats)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.isSet(self.outputCols):
            return self.scaling.apply(dataset, self.getOutputCols())
        return with_feature_vector(dataset, self.scaling, self.getOutputCol())


class ModelOutput(_Stage, Transformer):
    """Replaces an MLlib model's `workingCols` with its output, which is null if any input is null."""

    classValues = _make_param(
        "classValues", "what each class stands for", TypeConverters.toListFloat
    )
    workingCols = _make_param(
        "workingCols", "the columns to drop", TypeConverters.toListString
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = model_output(dataset, self.getOrDefault(self.classValues))
        output_col = self.getOutputCol()
        has_all_inputs = is_complete(self.getInputCols())
        cols_to_drop = set(self.getOrDefault(self.workingCols)) - {output_col}
        return dataset.withColumn(output_col, when(has_all_inputs, prediction)).drop(
            *cols_to_drop
        )


def to_pipeline_model(
    forecaster: Forecaster, output_col: str = "prediction"
) -> PipelineModel:
    """Build a `PipelineModel` that scales raw features and adds the prediction as `output_col`."""
    return PipelineModel(
        _build_stages(forecaster.model, forecaster.scaling, output_col)
    )


def _build_stages(model: Model, scaling: Scaling, output_col: str) -> list[Transformer]:
    if isinstance(model, FormulaModel):
        scaled_cols = scaling.working_columns
        output_stage = _build_sql_transformer(
            scaled_cols, model.formula(scaled_cols), output_col
        )
        return [ScalerModel.of(scaling, outputCols=scaled_cols), output_stage]
    if isinstance(model, MllibModel):
        col_params = {
            "inputCols": list(scaling.columns),
            "workingCols": model.working_columns,
        }
        output_stage = ModelOutput(
            outputCol=output_col, classValues=list(model.class_values), **col_params
        )
        return [
            ScalerModel.of(model.view(scaling)),
            *model.pipeline.stages,
            output_stage,
        ]
    if isinstance(model, Committee):
        members = zip(model.members, PROBABILITY_COLUMNS)
        stages = [
            stage
            for member, name in members
            for stage in _build_stages(member, scaling, name)
        ]
        sigmoid = _build_sql_transformer(
            ["p_logistic"], "1 / (1 + exp(-p_logistic))", "p_logistic"
        )
        return [
            *stages,
            sigmoid,
            _build_sql_transformer(
                PROBABILITY_COLUMNS, vote_formula(model.voting), output_col
            ),
        ]
    raise TypeError(
        f"a {type(model).__name__} model is a table, and cannot be a pipeline stage"
    )


def _build_sql_transformer(
    cols_to_drop: Sequence[str], formula: str, output_col: str
) -> SQLTransformer:
    statement = f"SELECT * EXCEPT ({', '.join(cols_to_drop)}), {formula} AS {output_col} FROM __THIS__"
    return SQLTransformer(statement=statement)
