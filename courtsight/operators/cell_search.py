"""Approximate nearest neighbor search over a whole table, probing only nearby index cells.

A cell combines a region centroid with a residual offset shared by all regions (Babenko and
Lempitsky, 2016). The cell count is the product of two small codebook sizes, so cells stay small
even for large tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    lit,
    row_number,
    struct,
    xxhash64,
)

from courtsight.operators.neighbors import (
    find_nearest_candidates,
    nearest_neighbors,
    squared_distances,
)
from courtsight.operators.panel import union_by_name
from courtsight.operators.summaries import as_matrix, sample_vectors, row_slices
from courtsight.runtime import cached, materialize

# Searching this many rows costs about as much as shuffling a query to their cell.
ROWS_PER_CELL = 250
# Both codebooks are sent to every task. Cells grow only once the codebooks reach this limit.
MAX_CENTERS = 16_384

_SAMPLE_ROWS_PER_CENTER = 128
_SAMPLE_PARTITION_ROWS = 5_000
_CALIBRATION_QUERIES = 512


@dataclass(frozen=True)
class CellIndex:
    """A two-level index of coarse centroids (`regions`) and residual centroids (`offsets`)."""

    regions: np.ndarray
    offsets: np.ndarray

    def nearest(
        self, points: np.ndarray, num_regions: int, count: int | None = None
    ) -> np.ndarray:
        """Return up to `count` cell IDs from each point's nearest regions, sorted by distance."""
        region_ids = squared_distances(points, self.regions).argsort(axis=1)[
            :, :num_regions
        ]
        residuals = (points[:, None] - self.regions[region_ids]).reshape(
            -1, points.shape[1]
        )
        distances = squared_distances(residuals, self.offsets).reshape(len(points), -1)
        region_ranks, offset_ids = np.divmod(
            distances.argsort(axis=1)[:, :count], len(self.offsets)
        )
        return (
            np.take_along_axis(region_ids, region_ranks, axis=1) * len(self.offsets)
            + offset_ids
        )

    def around(self, num_regions: int, count: int) -> Column:
        """Return an expression that applies `nearest` to the `point` column."""
        cost = len(self.regions) + num_regions * len(self.offsets)
        return _map_points(
            lambda points: self.nearest(points, num_regions, count), "long", cost
        )


def fit_cell_index(
    references: DataFrame, size: int, num_centers: int, seed: int
) -> CellIndex:
    """Fit the index with k-means, sampling and sorting by hash to be independent of row order."""
    sample_size = num_centers * _SAMPLE_ROWS_PER_CENTER
    sample_df = (
        references.select(
            xxhash64(lit(seed), *references.columns).alias("lot"), "point"
        )
        .filter(f"pmod(lot, {size}) < {sample_size}")
        .repartition(math.ceil(sample_size / _SAMPLE_PARTITION_ROWS), "lot")
        .sortWithinPartitions("lot")
    )

    # MLlib's block solver fails when it finds fewer distinct centers than requested.
    kmeans = KMeans(
        k=num_centers, initMode="random", maxIter=5, seed=seed, solver="row"
    )

    def fit_centers(vector: Column) -> np.ndarray:
        with cached(
            sample_df.select(array_to_vector(vector).alias("features"))
        ) as features_df:
            return np.array(kmeans.fit(features_df).clusterCenters())

    regions = fit_centers(col("point"))

    def compute_residuals(points: np.ndarray) -> np.ndarray:
        return points - regions[squared_distances(points, regions).argmin(axis=1)]

    return CellIndex(
        regions, fit_centers(_map_points(compute_residuals, "double", len(regions)))
    )


def approximate_neighbors(
    queries: DataFrame,
    references: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    rows_per_cell: int = ROWS_PER_CELL,
    max_centers: int = MAX_CENTERS,
    seed: int = 0,
) -> DataFrame:
    """Return `k` approximate nearest neighbors per query, with exact Euclidean distances.

    Inputs and output follow `nearest_neighbors`. The number of cells to probe for the target
    `recall` is calibrated against exact results for a sample of queries. Queries with fewer than
    `k` results are retried with twice as many cells until they have enough neighbors.
    """
    references = materialize(_limit_duplicate_points(references, k), "references")
    num_references = references.count()
    num_queries = queries.count()
    if not (num_references and num_queries):
        empty_dfs = (
            df.limit(0).withColumn("cell", lit(0)) for df in (queries, references)
        )
        return nearest_neighbors(*empty_dfs, ["cell"], k)

    num_centers = max(
        2, min(max_centers, math.ceil(math.sqrt(num_references / rows_per_cell)))
    )
    index = fit_cell_index(references, num_references, num_centers, seed)
    indexed_df = materialize(
        references.withColumn("cell", index.around(1, 1)[0]), "cells"
    )
    sample_hash = xxhash64(lit(seed), *queries.columns)
    query_sample = sample_vectors(
        queries, num_queries, col("point"), sample_hash, _CALIBRATION_QUERIES
    )
    num_regions, num_cells = _calibrate_probe_counts(
        query_sample, indexed_df, index, k, recall
    )

    query_key = struct(*queries.drop("point").columns)
    results = []
    while not queries.isEmpty():
        probes_df = materialize(
            queries.withColumn("cells", index.around(num_regions, num_cells)), "probes"
        )
        probes_df = probes_df.withColumn("cell", explode("cells")).drop("cells")
        neighbors_df = materialize(
            nearest_neighbors(probes_df, indexed_df, ["cell"], k), "neighbors"
        )
        completed_df = neighbors_df.filter(
            col("neighbor_rank") == min(k, num_references)
        ).select(query_key.alias("_done"))
        is_done = query_key == col("_done")
        results.append(neighbors_df.join(completed_df, is_done, "left_semi"))
        queries = materialize(
            queries.join(completed_df, is_done, "left_anti"), "unanswered"
        )
        num_regions = 2 * num_regions
        num_cells = 2 * num_cells
    return union_by_name(results)


def _limit_duplicate_points(references: DataFrame, k: int) -> DataFrame:
    """Keep at most `k` rows per distinct point.

    Identical points cannot be split across cells, and only the first `k` can win the tie-break.
    """
    tiebreak_cols = [name for name in references.columns if name != "point"]
    rank = row_number().over(Window.partitionBy("point").orderBy(*tiebreak_cols))
    return references.withColumn("_place", rank).filter(f"_place <= {k}").drop("_place")


def _find_true_neighbor_cells(
    query_sample: np.ndarray, indexed_df: DataFrame, k: int
) -> list[Row]:
    """Return (query index, cell) rows for each query's exact `k` nearest neighbors, in one scan."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            query_idx, ref_idx, distances = find_nearest_candidates(
                query_sample, as_matrix(batch["point"]), k, norm=2
            )
            columns = {
                "query": query_idx,
                "cell": batch["cell"].take(ref_idx),
                "distance": distances,
            }
            yield pa.record_batch(columns)

    candidates_df = indexed_df.select("cell", "point").mapInArrow(
        search_batches, "query long, cell long, distance double"
    )
    rank = row_number().over(Window.partitionBy("query").orderBy("distance", "cell"))
    return (
        candidates_df.withColumn("place", rank)
        .filter(f"place <= {k}")
        .select("query", "cell")
        .collect()
    )


def _calibrate_probe_counts(
    query_sample: np.ndarray,
    indexed_df: DataFrame,
    index: CellIndex,
    k: int,
    recall: float,
) -> tuple[int, int]:
    """Estimate how many regions and cells to probe to reach the target `recall`."""
    ground_truth = _find_true_neighbor_cells(query_sample, indexed_df, k)

    def count_probes(
        rankings: list[np.ndarray], get_id: Callable[[int], int], quantile: float
    ) -> int:
        # A neighbor missing from its query's ranking is assigned the last rank.
        ranks = [
            np.append(rankings[i][:-1] == get_id(cell), True).argmax()
            for i, cell in ground_truth
        ]
        return int(np.quantile(ranks, quantile, method="higher")) + 1

    region_rankings = list(
        squared_distances(query_sample, index.regions).argsort(axis=1)
    )
    num_regions = count_probes(
        region_rankings, lambda cell: cell // len(index.offsets), (2 + recall) / 3
    )
    cell_rankings = [
        index.nearest(point[None], num_regions)[0].astype(np.int32)
        for point in query_sample
    ]
    return num_regions, count_probes(cell_rankings, lambda cell: cell, recall)


def _map_points(
    func: Callable[[np.ndarray], np.ndarray], kind: str, cost: int
) -> Column:
    """Map each `point` to an `array<kind>`, sizing batches for `cost` matrix elements per point."""

    @arrow_udf(f"array<{kind}>")
    def transform_points(vectors: pa.Array) -> pa.Array:
        points = as_matrix(vectors)
        result = np.vstack(
            [func(points[row_slice]) for row_slice in row_slices(len(points), cost)]
        )
        offsets = np.arange(0, result.size + 1, result.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return transform_points("point")
