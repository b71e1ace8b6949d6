"""Data skew handling for groups that are too large for a single window or join task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from courtsight.runtime import estimate_input_bytes, materialize

HEAVY_GROUP_CONF_KEY = "spark.courtsight.heavyGroupRows"
DEFAULT_HEAVY_GROUP_ROWS = 250_000
# Split at most this many groups, largest first. Any other group holds too small a fraction of the
# rows to cause a straggler task, and the key list stays small enough to broadcast.
MAX_HEAVY_GROUPS = 50_000

# Expected number of sampled rows for a group at the heavy-group threshold.
_SAMPLED_ROWS_AT_LIMIT = 100
# Assumed row size, used to skip sampling when the input is too small to contain a heavy group.
_BYTES_PER_ROW = 32


def get_heavy_group_threshold(spark: SparkSession, divisor: int = 1) -> int:
    """Return the row count above which a group is split across tasks, divided by `divisor`."""
    threshold = int(spark.conf.get(HEAVY_GROUP_CONF_KEY, str(DEFAULT_HEAVY_GROUP_ROWS)))
    return max(1, threshold // divisor)


@dataclass(frozen=True)
class HeavyGroups:
    """Up to `MAX_HEAVY_GROUPS` hot keys of the `group` columns."""

    group: Sequence[str]
    listed: DataFrame

    @classmethod
    def find(cls, df: DataFrame, group_cols: Sequence[str]) -> HeavyGroups | None:
        """Detect the heavy groups in `df`, or return None if there are none.

        Group sizes are estimated from a sample. This only affects which execution path a row
        takes; results are exact on every path.
        """
        spark = df.sparkSession
        threshold = get_heavy_group_threshold(spark)
        if estimate_input_bytes(df) <= threshold * _BYTES_PER_ROW:
            return None
        fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / threshold)
        sample_df = df.select(struct(*group_cols).alias("_group")).sample(
            fraction, seed=0
        )
        sizes_df = (
            sample_df.groupBy("_group")
            .count()
            .filter(col("count") > threshold * fraction)
        )
        hot_keys = sizes_df.orderBy(desc("count")).limit(MAX_HEAVY_GROUPS).toArrow()
        return (
            cls(group_cols, spark.createDataFrame(hot_keys).select("_group"))
            if len(hot_keys)
            else None
        )

    def only(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a heavy group."""
        return self._join(df, "left_semi")

    def without(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a heavy group."""
        return self._join(df, "left_anti")

    def salted(self, df: DataFrame, n_salts: int) -> DataFrame:
        """Add `_salt`: the partition ID modulo `n_salts` for heavy groups, and 0 otherwise."""
        salt = expr(f"if(_group IS NULL, 0, spark_partition_id() % {n_salts})")
        return self._join(df, "left").withColumn("_salt", salt).drop("_group")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(self.listed), struct(*self.group) == col("_group"), how
        )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    heavy_groups: HeavyGroups | None,
) -> DataFrame:
    """Inner join to a lookup table with one row per key, salting the keys in `heavy_groups`.

    Adaptive query execution splits hot keys automatically, but not in streaming queries or when
    the next step reuses the join's partitioning.
    """
    if heavy_groups is None:
        return df.join(lookup_df, list(join_keys))
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) + 1
    replicas_df = heavy_groups.only(lookup_df).withColumn(
        "_salt", expr(f"explode(sequence(1, {n_salts - 1}))")
    )
    salted_lookup_df = lookup_df.withColumn("_salt", lit(0)).unionByName(replicas_df)
    return (
        heavy_groups.salted(df, n_salts)
        .join(salted_lookup_df, [*join_keys, "_salt"])
        .drop("_salt")
    )


def salted_key(group_cols: Sequence[str], salt: Column) -> Column:
    """Combine the group columns and salt into a single grouping key, `_salted`.

    With separate columns, Spark would skip the shuffle after a join on the group columns alone,
    so the salt would not redistribute any rows.
    """
    return struct(*group_cols, salt).alias("_salted")


def add_distributed_row_index(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 0-based row index per group by `order_by`, without shuffling a group to one task.

    Rows are range-partitioned, sorted and numbered within each partition. Only the per-partition
    counts are then accumulated into offsets. Intended for a few large groups: the offsets are
    broadcast, and their count is at most the number of partitions plus the number of groups.
    """
    sorted_df = df.orderBy(*group_cols, *order_by).withColumns(
        {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
    )
    # Range partition bounds are sampled, so materialize the IDs before they are read twice.
    sorted_df = materialize(sorted_df, "sorted").withColumn(
        "_group", struct(lit(0), *group_cols)
    )
    sizes_df = sorted_df.groupBy("_group", "_range").agg(
        expr("count(*) AS _rows"), expr("min(_serial) AS _first")
    )
    running_total = F.sum("_rows").over(Window.partitionBy("_group").orderBy("_range"))
    offsets_df = sizes_df.withColumn("_offset", running_total - expr("_rows + _first"))
    joined_df = sorted_df.join(broadcast(offsets_df), ["_group", "_range"])
    return joined_df.selectExpr(*df.columns, f"_serial + _offset AS {output_col}")
