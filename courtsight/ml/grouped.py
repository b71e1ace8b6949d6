"""Per-group ridge regression that scales to many groups and skewed group sizes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from courtsight.ml.examples import Task
from courtsight.ml.linear import ridge
from courtsight.ml.moments import Moments
from courtsight.operators.skew import (
    HeavyGroups,
    get_heavy_group_threshold,
    join_lookup,
    salted_key,
)
from courtsight.operators.summaries import as_matrix, as_vector
from courtsight.runtime import materialize

# Maximum salt buckets per group. A single task merges the moments of all of a group's buckets.
MAX_SALT_BUCKETS = 4096

# Keep buckets well below the heavy group threshold so that they spread evenly across tasks.
_SALT_BUCKETS_PER_HEAVY_GROUP = 16


def fit_ridge_per_group(
    task: Task, train_df: DataFrame, alpha: float, sized_by: DataFrame
) -> DataFrame:
    """Fit one model per `task.group`, returning `n_train`, `intercept` and a `coefficients` array.

    Large groups are salted, and each bucket is pre-aggregated to its moments before merging.
    Group sizes are counted from `sized_by`, a stored table upstream of `train_df`.
    """
    group_col = task.group
    rows_per_bucket = get_heavy_group_threshold(
        train_df.sparkSession, _SALT_BUCKETS_PER_HEAVY_GROUP
    )
    large_groups_df = (
        sized_by.groupBy(group_col)
        .agg(
            expr(
                f"least(ceil(count(*) / {rows_per_bucket}), {MAX_SALT_BUCKETS}) AS slices"
            )
        )
        .filter("slices > 1")
    )
    # Materialize the lookup so Spark knows it is small and joins it without shuffling the rows.
    salted_df = train_df.join(
        materialize(large_groups_df, "slices"), group_col, "left"
    ).select(
        group_col,
        expr(f"pmod(xxhash64({', '.join(task.key)}), coalesce(slices, 1)) AS slice"),
        as_vector([*task.features, task.label]).alias("values"),
    )

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches)
        matrices = (
            as_matrix(batch["values"]) for batch in chain([first_batch], batches)
        )
        moments = reduce(
            add, (Moments.of(values[:, :-1], values[:, -1]) for values in matrices)
        )
        bucket_key = first_batch.select([group_col, "slice"]).slice(0, 1)
        yield bucket_key.append_column("moments", pa.array([moments.pack()]))

    def fit_group(buckets: pa.Table) -> pa.Table:
        moments = reduce(
            add, map(Moments.unpack, as_matrix(buckets.sort_by("slice")["moments"]))
        )
        model = ridge(moments, alpha)
        return pa.table(
            {
                group_col: buckets[group_col][:1],
                "n_train": [round(moments.weight)],
                "intercept": [model.intercept],
                "coefficients": [model.coefficients],
            }
        )

    key_schema = f"{group_col} {train_df.schema[group_col].dataType.simpleString()}"
    return (
        salted_df.groupBy(salted_key([group_col], col("slice")))
        .applyInArrow(
            aggregate_bucket, f"{key_schema}, slice long, moments array<double>"
        )
        .groupBy(group_col)
        .applyInArrow(
            fit_group,
            f"{key_schema}, n_train long, intercept double, coefficients array<double>",
        )
    )


def score_per_group(
    task: Task,
    df: DataFrame,
    models_df: DataFrame,
    output_col: str,
    heavy_groups: HeavyGroups | None = None,
) -> DataFrame:
    """Join each row to its group's model and add the prediction, dropping groups with no model."""
    terms = [f"coefficients[{i}] * {name}" for i, name in enumerate(task.features)]
    prediction = expr(" + ".join(["intercept", *terms]))
    return join_lookup(df, models_df, [task.group], heavy_groups).withColumn(
        output_col, prediction
    )
