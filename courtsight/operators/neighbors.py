"""Exact nearest neighbor search within groups.

Both inputs store coordinates in the array column `point`. The other columns of `queries` form the
query key. The other columns of `references` are returned and break ties in column order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number
from pyspark.sql.types import StructType

from courtsight.operators.summaries import as_matrix, row_slices
from courtsight.operators.tiles import build_tiles

# Vector norm order for each distance metric.
METRICS = {"euclidean": 2, "manhattan": 1, "chebyshev": np.inf}
# Distances that are equal when rounded to this many decimals are tied.
TIE_DECIMALS = 9

# Number of distances that fit in the CPU cache alongside the buffer of coordinate differences.
_CACHED_CELLS = 24_000


def nearest_neighbors(
    queries: DataFrame,
    references: DataFrame,
    group_cols: Sequence[str],
    k: int,
    metrics: Sequence[str] = ("euclidean",),
    radius_col: str | None = None,
) -> DataFrame:
    """Return the `k` nearest same-group references per query and metric, with a `neighbor_rank`.

    A query in several groups gets the nearest references across all of them. `radius_col` names a
    query column holding the maximum distance; references tied with that distance are included.
    """
    query_fields = [
        field
        for field in queries.schema
        if field.name not in (*group_cols, "point", radius_col)
    ]
    ref_fields = [
        field for field in references.schema if field.name not in (*group_cols, "point")
    ]
    query_key = [f.name for f in query_fields]
    tiebreak_cols = [f.name for f in ref_fields]
    schema = StructType(query_fields + ref_fields).toNullable()
    schema.add("metric", "string").add("distance", "double").add(
        "rounded_distance", "double"
    )

    def search_tile(
        query_block: pa.StructArray, ref_block: pa.StructArray
    ) -> Iterator[pa.RecordBatch]:
        points = as_matrix(query_block.field("point"))
        candidates = as_matrix(ref_block.field("point"))
        radii = query_block.field(radius_col).to_numpy() if radius_col else np.inf
        for metric in metrics:
            norm = METRICS[metric]
            query_idx, ref_idx, distances = find_nearest_candidates(
                points, candidates, k, norm, radii
            )
            columns = [
                *[query_block.field(name).take(query_idx) for name in query_key],
                *[ref_block.field(name).take(ref_idx) for name in tiebreak_cols],
                pa.repeat(metric, len(distances)),
                distances,
                distances.round(TIE_DECIMALS),
            ]
            yield pa.record_batch(columns, names=schema.names)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            sides = (
                (block.values for block in batch[side]) for side in ("left", "right")
            )
            yield pa.concat_batches(list(chain.from_iterable(map(search_tile, *sides))))

    # Tiles are sorted by their columns, so a reference's index in a tile is its tie-break order.
    tiles_df = build_tiles(
        queries, references.select(*group_cols, *tiebreak_cols, "point"), group_cols
    )
    candidates_df = tiles_df.mapInArrow(search_batches, schema)
    rank_window = Window.partitionBy("metric", *query_key).orderBy(
        "rounded_distance", *tiebreak_cols
    )
    ranked_df = candidates_df.withColumn(
        "neighbor_rank", row_number().over(rank_window)
    )
    return ranked_df.filter(col("neighbor_rank") <= k)


def squared_distances(points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances by matrix product, trading some precision for speed."""
    squared_norms = (points**2).sum(axis=1)[:, None] + (candidates**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ candidates.T, 0.0)


def find_nearest_candidates(
    points: np.ndarray,
    candidates: np.ndarray,
    k: int,
    norm: float,
    radius: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, ...]:
    """Find each point's `k` nearest candidates within `radius`.

    Returns parallel arrays of point indices, candidate indices and distances.
    """
    k, results = min(k, len(candidates)), []
    radius = np.broadcast_to(radius, len(points))
    for row_slice in row_slices(
        len(points), 4 * len(candidates) if norm == 2 else candidates.size
    ):
        block = points[row_slice]
        radii = radius[row_slice]
        if norm == 2:
            approx_distances = np.sqrt(squared_distances(block, candidates))
        else:
            approx_distances = _reduce_coordinate_distances(
                block, candidates, np.add if norm == 1 else np.maximum
            )
        # The matrix product loses precision, so widen the cutoff and recompute exact distances.
        cutoff = np.minimum(
            np.partition(approx_distances, k - 1, axis=1)[:, k - 1], radii
        )
        cutoff += 1e-6 * (1 + cutoff + np.linalg.norm(block, axis=1))
        query_idx, ref_idx = np.nonzero(approx_distances <= cutoff[:, None])
        distances = np.linalg.norm(block[query_idx] - candidates[ref_idx], norm, axis=1)

        rounded = distances.round(TIE_DECIMALS)
        order = np.lexsort((ref_idx, rounded, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        top_k = top_k[rounded[top_k] <= radii.round(TIE_DECIMALS)[query_idx[top_k]]]
        results.append(
            (query_idx[top_k] + row_slice.start, ref_idx[top_k], distances[top_k])
        )
    return tuple(map(np.concatenate, zip(*results)))


def _reduce_coordinate_distances(
    points: np.ndarray, candidates: np.ndarray, reducer: np.ufunc
) -> np.ndarray:
    """Compute pairwise distances by reducing absolute differences one coordinate at a time."""
    distances = np.zeros((len(points), len(candidates)))
    coordinates = np.ascontiguousarray(candidates.T)
    block_size = max(1, _CACHED_CELLS // len(candidates))
    for start in range(0, len(points), block_size):
        acc = distances[start : start + block_size]
        diffs = np.empty_like(acc)
        for point_coords, candidate_coords in zip(
            points[start : start + block_size].T, coordinates
        ):
            np.subtract(point_coords[:, None], candidate_coords, out=diffs)
            reducer(acc, np.abs(diffs, out=diffs), out=acc)
    return distances
