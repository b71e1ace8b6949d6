"""Exact k-nearest-neighbor search over a whole table, with Voronoi cell pruning.

Each reference is assigned to the cell of its nearest pivot (Lu et al., 2012). A query first probes
its closest cells to get an upper bound on the distance to its neighbors. It then probes only the
cells that may contain a row within that search radius. Three lower bounds prune the rest under any
supported metric: the ball around a cell's pivot, the bounding box of its rows, and the hyperplane
that separates it from the query's own cell.

Pruning effectiveness depends on the data. For uniformly distributed, high-dimensional data, most
pairs are still compared, in bounded-size tiles distributed evenly across tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, explode, expr, lit, xxhash64

from courtsight.operators.neighbors import METRICS, nearest_neighbors, squared_distances
from courtsight.operators.panel import union_by_name, union_with_source_label
from courtsight.operators.summaries import as_matrix, sample_vectors, row_slices
from courtsight.runtime import broadcast, materialize, run_concurrently

ROWS_PER_CELL = 250
# Cell bounds are broadcast, so cap the total number of cells across all spaces. Beyond this limit,
# larger tables get larger cells.
MAX_CELLS = 1 << 16

# The dual of each norm, used to compute point-to-hyperplane distances.
_DUAL_NORMS = {2: 2, 1: np.inf, np.inf: 1}
# Bounds are subject to floating-point error, so only prune beyond this relative margin.
_PRUNING_TOLERANCE = 1e-6
_CELL_KEY = ["space", "cell"]


class NeighborSearchResult(NamedTuple):
    """The `neighbors` found, with comparison counts in `effort`.

    For each `metric`, `effort` reports the pairs compared (`n_compared`) and the total (`n_pairs`).
    """

    neighbors: DataFrame
    effort: DataFrame | None = None


@dataclass(frozen=True)
class CellBounds:
    """The pivot, row count, bounding box and per-norm radius of each cell in one space."""

    pivots: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    radii: dict[float, np.ndarray]

    def nearby(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return a [point, cell] mask of the nearest non-empty cells needed to cover `k` rows."""
        order = self._gaps(points, 2).argsort(axis=1, kind="stable")
        mask = np.empty(order.shape, bool)
        rows_before = self.sizes[order].cumsum(axis=1) - self.sizes[order]
        np.put_along_axis(mask, order, rows_before < k, axis=1)
        return mask & (self.sizes > 0)

    def within(self, points: np.ndarray, radius: np.ndarray, norm: float) -> np.ndarray:
        """Return a [point, cell] mask of cells that may have a row within each point's `radius`."""
        box_offsets = np.maximum(
            self.lows - points[:, None], points[:, None] - self.highs
        ).clip(0)
        box_bound = np.linalg.norm(box_offsets, norm, axis=2)
        ball_bound = self._gaps(points, norm) - self.radii[norm]

        sq_distances = self._gaps(points, 2) ** 2
        plane_norms = 2 * self._gaps(
            self.pivots[sq_distances.argmin(axis=1)], _DUAL_NORMS[norm]
        )
        error_margin = (
            _PRUNING_TOLERANCE**2
            * (np.linalg.norm(self.pivots, axis=1).max() + self.radii[2]) ** 2
        )
        sq_excess = (
            sq_distances - sq_distances.min(axis=1, keepdims=True) - error_margin
        )
        plane_bound = np.divide(
            sq_excess, plane_norms, out=np.zeros_like(sq_excess), where=plane_norms > 0
        )

        lower_bound = np.maximum.reduce([box_bound, ball_bound, plane_bound])
        return (
            lower_bound <= (radius + _PRUNING_TOLERANCE * (1 + radius))[:, None]
        ) & (self.sizes > 0)

    def _gaps(self, points: np.ndarray, norm: float) -> np.ndarray:
        return np.linalg.norm(points[:, None] - self.pivots, norm, axis=2)


def exact_neighbors(
    queries_df: DataFrame,
    references_df: DataFrame,
    k: int,
    metrics: Sequence[str] = ("euclidean",),
    *,
    rows_per_cell: int = ROWS_PER_CELL,
) -> NeighborSearchResult:
    """Find the exact `k` nearest references in the same `space` for each query and `metric`.

    Expects a small number of spaces with integer IDs, such as the folds or scalings of one table.
    Otherwise the inputs, tie-breaking and neighbor output match `nearest_neighbors`.
    """
    spark = queries_df.sparkSession
    query_key = [name for name in queries_df.columns if name not in ("space", "point")]
    tiebreakers = [
        name for name in references_df.columns if name not in ("space", "point")
    ]
    # Identical points cannot be split across cells, but only the first k can survive tie-breaking.
    inputs = (
        queries_df,
        _top_k_per_group(references_df, k, ["space", "point"], tiebreakers).drop(
            "neighbor_rank"
        ),
    )
    queries_df, references_df = run_concurrently(
        spark, [partial(materialize, df) for df in inputs]
    )
    indexed_df, cell_bounds = _assign_cells(references_df, rows_per_cell)
    cell_bounds = broadcast(spark, cell_bounds)

    initial_probes_df = _build_probes(
        queries_df, cell_bounds, lambda bounds, points: bounds.nearby(points, k)
    )
    initial_df = materialize(
        nearest_neighbors(initial_probes_df, indexed_df, _CELL_KEY, k, metrics),
        "neighbors",
    )
    radii_df = initial_df.groupBy("metric", *query_key).agg(
        F.max("distance").alias("reach")
    )

    def build_remaining_probes(metric: str) -> DataFrame:
        def select_remaining_cells(
            bounds: CellBounds, points: np.ndarray, radius: np.ndarray
        ) -> np.ndarray:
            return bounds.within(points, radius, METRICS[metric]) & ~bounds.nearby(
                points, k
            )

        bounded_df = queries_df.join(
            radii_df.filter(col("metric") == metric).drop("metric"), query_key
        )
        return _build_probes(bounded_df, cell_bounds, select_remaining_cells, "reach")

    jobs = [partial(build_remaining_probes, metric) for metric in metrics]
    probes = dict(zip(metrics, run_concurrently(spark, jobs)))
    remaining_dfs = [
        nearest_neighbors(probes[m], indexed_df, _CELL_KEY, k, [m], "reach")
        for m in metrics
    ]
    candidates_df = union_by_name([initial_df, *remaining_dfs])
    all_probes = {
        metric: initial_probes_df.unionByName(probes[metric].drop("reach"))
        for metric in metrics
    }
    return NeighborSearchResult(
        _top_k_per_group(
            candidates_df, k, ["metric", *query_key], ["rounded_distance", *tiebreakers]
        ),
        _count_comparisons(
            union_with_source_label(all_probes, "metric"), queries_df, indexed_df
        ),
    )


def _top_k_per_group(
    df: DataFrame, k: int, group_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("neighbor_rank", row_number).filter(col("neighbor_rank") <= k)


def _assign_cells(
    references_df: DataFrame, rows_per_cell: int
) -> tuple[DataFrame, dict[int, CellBounds]]:
    """Return the references with their assigned `cell`, and the cell bounds for each space.

    Pivots are sampled from the references.
    """
    space_sizes = dict(references_df.groupBy("space").count().collect())
    if not space_sizes:
        return references_df.withColumn("cell", lit(0)), {}
    n_pivots = min(
        math.ceil(max(space_sizes.values()) / rows_per_cell),
        math.ceil(MAX_CELLS / len(space_sizes)),
    )
    row_hash = xxhash64(*references_df.columns)
    sample = sample_vectors(
        references_df, sum(space_sizes.values()), col("point"), row_hash, n_pivots + 16
    )
    pivots = np.unique(sample[:n_pivots], axis=0)

    @arrow_udf("cell long, radii array<double>")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        batches = (points[rows] for rows in row_slices(len(points), len(pivots)))
        cells = np.concatenate(
            [squared_distances(batch, pivots).argmin(axis=1) for batch in batches]
        )
        radii = [
            np.linalg.norm(points - pivots[cells], norm, axis=1) for norm in _DUAL_NORMS
        ]
        return pa.StructArray.from_arrays(
            [cells, list(np.transpose(radii))], ["cell", "radii"]
        )

    assigned_df = references_df.withColumn("_place", find_nearest_pivot("point"))
    indexed_df = materialize(
        assigned_df.select(*references_df.columns, "_place.*"), "cells"
    )
    values_df = indexed_df.selectExpr(*_CELL_KEY, "posexplode(point || radii)")
    cell_stats = (
        values_df.groupBy(*_CELL_KEY, "pos")
        .agg(count("*"), F.min("col"), F.max("col"))
        .toArrow()
    )
    space_ids, cell_ids, positions, *stats = (
        column.to_numpy() for column in cell_stats
    )

    def build_bounds(space_id: int) -> CellBounds:
        n_dims = pivots.shape[1]
        in_space = space_ids == space_id
        counts, lows, highs = dense_stats = np.zeros(
            (3, len(pivots), n_dims + len(_DUAL_NORMS))
        )
        dense_stats[:, cell_ids[in_space], positions[in_space]] = [
            stat[in_space] for stat in stats
        ]
        radii = dict(zip(_DUAL_NORMS, highs[:, n_dims:].T))
        return CellBounds(
            pivots, counts[:, 0], lows[:, :n_dims], highs[:, :n_dims], radii
        )

    return indexed_df.drop("radii"), {
        space_id: build_bounds(space_id) for space_id in space_sizes
    }


def _build_probes(
    queries_df: DataFrame,
    cell_bounds: Broadcast,
    select_cells: Callable[..., np.ndarray],
    *extra_cols: str,
) -> DataFrame:
    """Explode each query into one row per `cell` to probe.

    `select_cells` takes the cell bounds, query points and `extra_cols` values, and returns a
    [point, cell] mask.
    """

    @arrow_udf("array<long>")
    def find_probe_cells(*columns: pa.Array) -> pa.Array:
        points, (space_ids, *extra_args) = as_matrix(columns[0]), (
            c.to_numpy() for c in columns[1:]
        )
        probe_cells = [None] * len(points)
        for space_id, bounds in cell_bounds.value.items():
            indices = np.flatnonzero(space_ids == space_id)
            for rows in (
                indices[batch]
                for batch in row_slices(len(indices), 4 * bounds.pivots.size)
            ):
                masks = select_cells(
                    bounds, points[rows], *(values[rows] for values in extra_args)
                )
                for row, mask in zip(rows, masks):
                    probe_cells[row] = np.flatnonzero(mask)
        return pa.array(probe_cells, pa.list_(pa.int64()))

    probes_df = queries_df.withColumn(
        "cells", find_probe_cells("point", "space", *extra_cols)
    )
    return (
        materialize(probes_df, "probes")
        .withColumn("cell", explode("cells"))
        .drop("cells")
    )


def _count_comparisons(
    probes_df: DataFrame, queries_df: DataFrame, indexed_df: DataFrame
) -> DataFrame:
    def count_pairs(
        df: DataFrame, join_keys: Sequence[str], output_col: str, *group_cols: str
    ) -> DataFrame:
        query_counts_df = df.groupBy(*group_cols, *join_keys).agg(
            count("*").alias("asked")
        )
        joined_df = query_counts_df.join(
            indexed_df.groupBy(*join_keys).count(), list(join_keys)
        )
        return joined_df.groupBy(*group_cols).agg(
            expr(f"sum(asked * count) AS {output_col}")
        )

    comparisons_df = count_pairs(probes_df, _CELL_KEY, "n_compared", "metric")
    return comparisons_df.withColumn(
        "n_pairs", count_pairs(queries_df, ["space"], "n_pairs").scalar()
    )
