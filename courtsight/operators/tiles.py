"""Blocked pairwise comparison within groups, without materializing one row per pair.

Rows are packed into arrays of bounded length. A typical group fits in one block. Large groups are
split into several, so no task holds an entire large group and the work is evenly distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from courtsight.operators.skew import get_heavy_group_threshold, salted_key

# A packed row costs far more than a row in a window, so the block size is the heavy group
# threshold divided by this factor.
_BLOCKS_PER_HEAVY_GROUP = 100


def blocks(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Split each group into `n_blocks` blocks and return one row per `block`.

    The non-grouping columns are collected into a sorted `members` array. `df` is scanned twice.
    """
    counts = _block_counts(df, group_cols, "n_blocks")
    return _repartition_for_compute(
        _pack_blocks(df, group_cols, counts, "n_blocks", "block"),
        [*group_cols, "block"],
    )


def build_tiles(
    left: DataFrame, right: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per tile, with the non-grouping columns in sorted `left` and `right` arrays.

    Each pair of left and right rows in a group appears in exactly one tile. Both inputs are
    scanned multiple times.
    """
    counts = _block_counts(left, group_cols, "_rows").join(
        _block_counts(right, group_cols, "_columns"), list(group_cols), "full"
    )
    tile_key = [*group_cols, "_row", "_column"]

    def replicate_blocks(
        df: DataFrame, output_col: str, block_col: str, other_block_col: str
    ) -> DataFrame:
        packed = _pack_blocks(df, group_cols, counts, f"{block_col}s", block_col)
        replicated = packed.withColumn(
            other_block_col, expr(f"explode(sequence(0L, {other_block_col}s - 1))")
        )
        return _repartition_for_compute(
            replicated.select(*tile_key, col("members").alias(output_col)), tile_key
        )

    sides = replicate_blocks(left, "left", "_row", "_column"), replicate_blocks(
        right, "right", "_column", "_row"
    )
    return sides[0].join(sides[1], tile_key).drop("_row", "_column")


def _block_counts(
    df: DataFrame, group_cols: Sequence[str], count_col: str
) -> DataFrame:
    """Return the block count for each group that needs more than one block."""
    block_size = get_heavy_group_threshold(df.sparkSession, _BLOCKS_PER_HEAVY_GROUP)
    counts = df.groupBy(*group_cols).agg(
        expr(f"ceil(count(*) / {block_size}) AS {count_col}")
    )
    return counts.filter(f"{count_col} > 1")


def _pack_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    counts: DataFrame,
    count_col: str,
    block_col: str,
) -> DataFrame:
    member_expr = (
        f"struct({', '.join(name for name in df.columns if name not in group_cols)})"
    )
    all_count_cols = [name for name in counts.columns if name not in group_cols]
    salt = expr(f"pmod(xxhash64({member_expr}), {count_col}) AS {block_col}")
    return (
        df.join(counts, list(group_cols), "left")
        .fillna(1, all_count_cols)
        .groupBy(salted_key([*group_cols, *all_count_cols], salt))
        .agg(expr(f"sort_array(collect_list({member_expr})) AS members"))
        .select("_salted.*", "members")
    )


def _repartition_for_compute(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Repartition explicitly, since AQE sizes partitions by bytes and would use too few tasks."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *partition_cols
    )
