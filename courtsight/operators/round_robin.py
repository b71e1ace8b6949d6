"""Expected wins in a double round robin, where each pair in a group plays once on each side.

Let p(t, u) be the predicted win share of t as the first side against u. The expected wins of t are
the sum of p(t, u) + 1 - p(u, t) over its opponents u. This equals the number of opponents plus t's
net margin (`lead`): the sum of p(t, u) - p(u, t) over the whole group, where the self-pair cancels.

Matchups are never materialized or shuffled. Each public function replaces the entrants' features
with `n_opponents` and `team_wins`, and drops entrants that have no opponent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    arrow_udf,
    col,
    count,
    expr,
    inline,
    lit,
    posexplode,
    size,
    transform,
)

from courtsight.functions.arithmetic import stable_sum
from courtsight.operators.summaries import (
    MATRIX_CELLS,
    as_matrix,
    as_vector,
    row_slices,
)
from courtsight.operators.tiles import blocks, build_tiles

_VECTORS = pa.list_(pa.float64())


class Factors(NamedTuple):
    """A factorized model: p(t, u) = sum over k of weights[k] * first[k, t] * second[k, u].

    `sides` maps the entrants' feature matrix to `first` and `second`. Linear models have this form,
    and so do trees: a matchup reaches a leaf if each side meets its split conditions on the path.
    """

    weights: np.ndarray
    sides: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

    def totals(self, points: np.ndarray) -> np.ndarray:
        """Return the entrants' first-side factor sums followed by their second-side factor sums."""
        batches = (
            self.sides(points[rows])
            for rows in row_slices(len(points), len(self.weights))
        )
        return sum(_sum_factors(*batch) for batch in batches)

    def leads(self, points: np.ndarray, totals: np.ndarray | None) -> np.ndarray:
        """Compute each entrant's net margin from its group's factor `totals`.

        If `totals` is None, `points` is treated as the whole group.
        """
        slices = row_slices(len(points), len(self.weights))
        if totals is None and len(slices) > 1:
            totals = self.totals(points)
        margins = []
        for first, second in (self.sides(points[rows]) for rows in slices):
            group_totals = _sum_factors(first, second) if totals is None else totals
            first_totals, second_totals = (group_totals.reshape(2, -1) * self.weights)[
                :, :, None
            ]
            margins.append((first * second_totals - second * first_totals).sum(axis=0))
        return np.concatenate(margins)

    def leads_of_blocks(
        self, blocks: Iterable[tuple[np.ndarray, np.ndarray | None]]
    ) -> Iterator[np.ndarray]:
        """Yield `leads` per (points, totals) block, batching small groups into one `sides` call."""
        batch = []
        batch_rows = 0
        max_rows = MATRIX_CELLS // len(self.weights)
        for points, totals in blocks:
            is_small = totals is None and len(points) <= max_rows
            if batch and (not is_small or batch_rows + len(points) > max_rows):
                yield from self._leads_of_groups(batch)
                batch, batch_rows = [], 0
            if is_small:
                batch.append(points)
                batch_rows += len(points)
            else:
                yield self.leads(points, totals)
        if batch:
            yield from self._leads_of_groups(batch)

    def _leads_of_groups(self, groups: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        sides = self.sides(np.concatenate(groups))
        for start, end in pairwise(accumulate(map(len, groups), initial=0)):
            first, second = (
                np.ascontiguousarray(side[:, start:end].T) for side in sides
            )
            first_totals, second_totals = (
                side.sum(axis=0) * self.weights for side in (first, second)
            )
            yield (first * second_totals - second * first_totals).sum(axis=1)


def wins_by_factors(
    entrants_df: DataFrame,
    group: Sequence[str],
    features: Sequence[str],
    factors: Factors,
) -> DataFrame:
    """Compute expected wins for a factorized model, in time linear in the group size.

    Each entrant needs only its group's factor totals. For a group that spans several blocks, the
    totals are aggregated across blocks and joined back to each one.
    """

    @arrow_udf("array<double>")
    def compute_totals(point_blocks: pa.Array) -> pa.Array:
        return pa.array(
            [factors.totals(as_matrix(block.values)) for block in point_blocks],
            _VECTORS,
        )

    @arrow_udf("array<double>")
    def compute_margins(point_blocks: pa.Array, totals: pa.Array) -> pa.Array:
        group_totals = (
            entry.values.to_numpy() if entry.is_valid else None for entry in totals
        )
        points = (as_matrix(block.values) for block in point_blocks)
        return pa.array(factors.leads_of_blocks(zip(points, group_totals)), _VECTORS)

    blocks_df = blocks(_with_feature_vector(entrants_df, features), group)
    group_totals_df = (
        blocks_df.filter("n_blocks > 1")
        .withColumn("size", size("members"))
        .select(*group, "n_blocks", "size", posexplode(compute_totals("members.point")))
        .groupBy(*group, "n_blocks", "pos")
        .agg(F.sum("size").alias("size"), stable_sum("col").alias("total"))
        .groupBy(*group, "n_blocks", "size")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total AS totals"))
        .selectExpr(
            *group, "explode(sequence(0L, n_blocks - 1)) AS block", "size", "totals"
        )
    )
    margins_df = blocks_df.join(group_totals_df, [*group, "block"], "left").select(
        *group,
        expr("coalesce(size, size(members)) - 1 AS n_opponents"),
        inline(
            arrays_zip(
                "members", compute_margins("members.point", "totals").alias("lead")
            )
        ),
    )
    return _with_team_wins(
        margins_df.select(*group, "members.*", "n_opponents", "lead")
    )


def wins_by_formula(
    entrants_df: DataFrame,
    group: Sequence[str],
    features: Sequence[str],
    win_share: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute expected wins in the JVM from a `win_share` expression over two feature arrays."""

    def compute_net_margin(entrant: Column) -> Column:
        def add_margin(acc: Column, opponent: Column) -> Column:
            margin = win_share(entrant.point, opponent.point) - win_share(
                opponent.point, entrant.point
            )
            return acc + opponent.copies * margin

        return aggregate("right", lit(0.0), add_margin)

    def compute_margins(tiles_df: DataFrame) -> DataFrame:
        arrays = (
            col("left.point").alias("point"),
            transform("left", compute_net_margin).alias("lead"),
        )
        matchup_count = expr(
            "aggregate(right.copies, 0L, (total, n) -> total + n) AS met"
        )
        return tiles_df.select(*group, matchup_count, inline(arrays_zip(*arrays)))

    return _aggregate_tile_wins(entrants_df, group, features, compute_margins)


def wins_by_scoring(
    entrants_df: DataFrame,
    group: Sequence[str],
    features: Sequence[str],
    columns: Sequence[str],
    score: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """Compute expected wins with any model that can `score` both sides' features in `columns`.

    Each tile is exploded into matchups, scored and partially aggregated within a single task.
    """
    side_features = product(
        ("if(hosts, point, rival)", "if(hosts, rival, point)"), range(len(features))
    )
    feature_exprs = [
        f"{side}[{index}] AS `{name}`"
        for (side, index), name in zip(side_features, columns)
    ]

    def compute_margins(tiles_df: DataFrame) -> DataFrame:
        matchups_df = (
            tiles_df.selectExpr(*group, "explode(left.point) AS point", "right")
            .selectExpr(*group, "point", "inline(right) AS (rival, copies)")
            .selectExpr("*", "explode(array(true, false)) AS hosts")
            .selectExpr(*group, "point", "copies", "hosts", *feature_exprs)
        )
        contribution_exprs = (
            "if(hosts, copies, 0) AS met",
            "if(hosts, copies, -copies) * share AS lead",
        )
        return score(matchups_df, "share").selectExpr(
            *group, "point", *contribution_exprs
        )

    return _aggregate_tile_wins(entrants_df, group, features, compute_margins)


def _aggregate_tile_wins(
    entrants_df: DataFrame,
    group: Sequence[str],
    features: Sequence[str],
    compute_margins: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Aggregate per-tile net margins into expected wins.

    `compute_margins` maps tiles to rows with a left-side `point`, its margin (`lead`) and its
    matchup count (`met`). Entrants with identical features are deduplicated and weighted by
    `copies`. The work is quadratic only in a group's distinct feature vectors, and is distributed
    evenly across tasks.
    """
    vectors_df = _with_feature_vector(entrants_df, features)
    distinct_df = vectors_df.groupBy(*group, "point").agg(count("*").alias("copies"))
    tile_margins_df = compute_margins(build_tiles(distinct_df, distinct_df, group))
    totals_df = tile_margins_df.groupBy(*group, "point").agg(
        expr("sum(met) - 1 AS n_opponents"), stable_sum("lead").alias("lead")
    )
    return _with_team_wins(vectors_df.join(totals_df, [*group, "point"]))


def _sum_factors(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.append(first.sum(axis=1, dtype=float), second.sum(axis=1, dtype=float))


def _with_feature_vector(entrants_df: DataFrame, features: Sequence[str]) -> DataFrame:
    return entrants_df.withColumn("point", as_vector(features)).drop(*features)


def _with_team_wins(rows: DataFrame) -> DataFrame:
    with_opponents_df = rows.filter("n_opponents > 0")
    return with_opponents_df.withColumn("team_wins", expr("n_opponents + lead")).drop(
        "point", "lead"
    )
