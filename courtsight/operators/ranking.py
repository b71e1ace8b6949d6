"""Row numbering, ranking and top-N selection that avoid shuffling a large group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr, struct, xxhash64

from courtsight.operators.skew import HeavyGroups, add_distributed_row_index


def add_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "standing",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. `order_by` should leave no ties.

    If given, `sized_by` is used to detect heavy groups. It should be a stored table upstream of
    `df` that is cheaper to sample.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    heavy_groups = HeavyGroups.find(df if sized_by is None else sized_by, group_cols)
    if heavy_groups is None:
        return df.withColumn(output_col, row_number)
    indexed_df = add_distributed_row_index(
        heavy_groups.only(df), group_cols, order_by, output_col
    )
    indexed_df = indexed_df.withColumn(output_col, expr(f"int({output_col} + 1)"))
    return (
        heavy_groups.without(df)
        .withColumn(output_col, row_number)
        .unionByName(indexed_df)
    )


def add_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    score: Column,
    output_col: str = "rank",
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based rank by descending score within each group.

    Ties share a rank and leave a gap after them. Null scores rank last. See `add_row_number` for
    `sized_by`.
    """
    rank = F.rank().over(Window.partitionBy(*group_cols).orderBy(score.desc()))
    heavy_groups = HeavyGroups.find(df if sized_by is None else sized_by, group_cols)
    if heavy_groups is None:
        return df.withColumn(output_col, rank)
    # The hash spreads tied rows across range partitions; their lowest row number is their rank.
    order_by = [score.desc(), xxhash64(*df.columns)]
    indexed_df = add_distributed_row_index(
        heavy_groups.only(df), group_cols, order_by, "_number"
    )
    indexed_df = indexed_df.withColumn(
        "_tie", struct(*group_cols, score.alias("_score"))
    )
    tie_ranks_df = indexed_df.groupBy("_tie").agg(
        expr(f"int(min(_number) + 1) AS {output_col}")
    )
    ranked_df = indexed_df.join(tie_ranks_df, "_tie").drop("_tie", "_number")
    return heavy_groups.without(df).withColumn(output_col, rank).unionByName(ranked_df)


def add_rank_by_count(
    df: DataFrame, count_col: str, output_col: str = "place"
) -> DataFrame:
    """Add a global 1-based rank by descending `count_col`, with gaps after ties.

    Only the distinct counts are ranked. Counts that sum to n have fewer than sqrt(2n) + 1
    distinct values, which bounds the size of both the window and the broadcast.
    """
    frequencies_df = df.groupBy(count_col).agg(count("*").alias("_rows"))
    running_total = F.sum("_rows").over(Window.orderBy(desc(count_col)))
    ranks_df = frequencies_df.select(
        count_col, (running_total - col("_rows") + 1).alias(output_col)
    )
    return df.join(broadcast(ranks_df), count_col).select(*df.columns, output_col)


def top_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the first `limit` rows by `order_by`, numbered from 1.

    Each task emits only its local top `limit` rows.
    """
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn(output_col, F.row_number().over(Window.orderBy(*order_by)))
