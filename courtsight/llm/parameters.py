"""Persist a fitted model's parameters as a single Parquet row for reuse in later jobs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import numpy as np
from pyspark.sql import SparkSession

from courtsight.runtime import create_small_dataframe


def write_parameters(
    spark: SparkSession,
    model_dir: str,
    column_types: Mapping[str, str],
    values: Mapping[str, Any],
) -> None:
    """Write the `values` listed in `column_types`. Fails if `model_dir` already has a model."""
    selected_values = (values[name] for name in column_types)
    row = [
        list(v) if isinstance(v, np.ndarray) and v.ndim == 2 else v
        for v in selected_values
    ]
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in column_types.items()
    )
    create_small_dataframe(spark, [row], schema).write.parquet(
        f"{model_dir}/parameters"
    )


def read_parameters(
    spark: SparkSession, model_dir: str, column_types: Mapping[str, str]
) -> dict[str, Any]:
    """Read saved parameters, returning arrays as lists. Fails on a different model type."""
    (row,) = (
        spark.read.parquet(f"{model_dir}/parameters")
        .select(*column_types)
        .toArrow()
        .to_pylist()
    )
    return row
