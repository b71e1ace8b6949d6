"""Per-entity lag features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    max_by,
    min_by,
    sequence,
    struct,
)

from courtsight.operators.panel import deduplicate_by_key
from courtsight.operators.skew import (
    HeavyGroups,
    get_heavy_group_threshold,
    add_distributed_row_index,
)
from courtsight.runtime import make_partitioner

# Keep chunks well below the heavy group threshold so they distribute evenly across tasks.
_CHUNKS_PER_HEAVY_GROUP = 16


@dataclass(frozen=True)
class LagSpec:
    """The measures to lag and the ordering of each entity's rows.

    Lags count rows, not periods: gaps are skipped, and `within_period` orders the rows within a
    period. `fills` maps each measure to its default for a missing row or null value.
    """

    entity: str
    fills: Mapping[str, float]
    depth: int
    period: str = "season"
    within_period: tuple[str, ...] = ()

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns within an entity. Rows that match on all of them are duplicates."""
        return (self.period, *self.within_period)

    @property
    def steps(self) -> list[tuple[str, int]]:
        """All (measure, lag offset) pairs."""
        return [
            (measure, offset)
            for measure in self.fills
            for offset in range(1, self.depth + 1)
        ]

    @property
    def columns(self) -> tuple[str, ...]:
        """The names of the lag columns."""
        return tuple(lag_name(measure, offset) for measure, offset in self.steps)


def lag_name(measure: str, offset: int) -> str:
    """Return the column name for `measure` lagged by `offset` rows."""
    return f"{measure}_lag_{offset}"


def add_lags(
    rows: DataFrame,
    spec: LagSpec,
    *,
    entities: DataFrame | None = None,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate rows and add all lag columns, using one shuffle and one sort.

    If given, `entities` (one row per entity) is inner-joined to the rows. The join reuses the
    shuffle, whose partition count scales with the input. Skewed entities that are too large for
    one task are processed in chunks instead. Pass `sized_by` to estimate partition count and skew
    from a DataFrame that is cheaper to sample than `rows`.
    """
    dedup_key = [spec.entity, *spec.order]
    sized_by = rows if sized_by is None else sized_by
    partition_by_entity = make_partitioner(sized_by, spec.entity)

    def add_unchunked_lags(df: DataFrame) -> DataFrame:
        df = partition_by_entity(df)
        if entities is not None:
            df = df.join(partition_by_entity(entities), spec.entity)
        return _add_window_lags(deduplicate_by_key(df, dedup_key), spec)

    heavy_groups = HeavyGroups.find(sized_by, [spec.entity])
    if heavy_groups is None:
        return add_unchunked_lags(rows)
    skewed_df = heavy_groups.only(rows)
    if entities is not None:
        skewed_df = skewed_df.join(broadcast(heavy_groups.only(entities)), spec.entity)
    skewed_lags_df = _add_chunked_lags(deduplicate_by_key(skewed_df, dedup_key), spec)
    return add_unchunked_lags(heavy_groups.without(rows)).unionByName(skewed_lags_df)


def build_next_period_rows(
    lagged_df: DataFrame, spec: LagSpec, carried: Sequence[str]
) -> DataFrame:
    """Build one row per entity, with lag columns, for the period after its latest.

    The `carried` columns come from the first row of the latest period. The lags are derived from
    the entity's last row, which avoids a second window.
    """
    latest_period_first = struct(-col(spec.period).cast("long"), *spec.within_period)
    return (
        lagged_df.groupBy(spec.entity)
        .agg(
            (F.max(spec.period) + 1).alias(spec.period),
            min_by(struct(*carried), latest_period_first).alias("_carried"),
            _lags_after_last_row(spec).alias("_lags"),
        )
        .select(spec.entity, spec.period, "_carried.*", "_lags.*")
    )


def add_lags_as_of(rows: DataFrame, lagged_df: DataFrame, spec: LagSpec) -> DataFrame:
    """Add lags from strictly earlier periods. `rows` must be unique by entity and period."""
    as_of_df = rows.select(spec.entity, col(spec.period).alias("_asked"))
    as_of_lags_df = (
        lagged_df.join(as_of_df, spec.entity)
        .filter(col(spec.period) < col("_asked"))
        .groupBy(spec.entity, "_asked")
        .agg(_lags_after_last_row(spec).alias("_lags"))
        .select(spec.entity, col("_asked").alias(spec.period), "_lags.*")
    )
    defaults = {
        lag_name(measure, offset): spec.fills[measure] for measure, offset in spec.steps
    }
    joined_df = rows.join(as_of_lags_df, [spec.entity, spec.period], "left")
    return joined_df.select(*rows.columns, *spec.columns).fillna(defaults)


def _lags_after_last_row(spec: LagSpec) -> Column:
    """Build an aggregate returning the lags of a group's last row, shifted by one, as a struct."""
    shifted_exprs = [
        f"{lag_name(measure, offset - 1) if offset > 1 else _fill_null_sql(measure, measure, spec)}"
        f" AS {lag_name(measure, offset)}"
        for measure, offset in spec.steps
    ]
    return max_by(F.expr(f"struct({', '.join(shifted_exprs)})"), struct(*spec.order))


def _fill_null_sql(expr: str, measure: str, spec: LagSpec) -> str:
    return f"coalesce({expr}, {float(spec.fills[measure])!r}D)"


def _add_window_lags(rows: DataFrame, spec: LagSpec, *extra_keys: str) -> DataFrame:
    window = f"PARTITION BY {', '.join([spec.entity, *extra_keys])} ORDER BY {', '.join(spec.order)}"
    lag_exprs = [
        f"{_fill_null_sql(f'lag({measure}, {offset}) OVER ({window})', measure, spec)}"
        f" AS {lag_name(measure, offset)}"
        for measure, offset in spec.steps
    ]
    return rows.selectExpr("*", *lag_exprs)


def _add_chunked_lags(rows: DataFrame, spec: LagSpec) -> DataFrame:
    """Compute each entity's lags in chunks that overlap the previous chunk by `spec.depth` rows."""
    chunk_size = max(
        get_heavy_group_threshold(rows.sparkSession, _CHUNKS_PER_HEAVY_GROUP),
        spec.depth,
    )
    indexed_df = add_distributed_row_index(rows, [spec.entity], spec.order, "_number")
    chunk_id, overlap_chunk_id = (
        F.expr(f"(_number + {offset}) div {chunk_size}") for offset in (0, spec.depth)
    )
    chunked_df = indexed_df.withColumn(
        "_stretch", explode(sequence(chunk_id, overlap_chunk_id))
    )
    lagged_df = _add_window_lags(chunked_df, spec, "_stretch")
    return lagged_df.filter(col("_stretch") == chunk_id).drop("_number", "_stretch")
