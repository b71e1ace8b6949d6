"""Exchange clustering for any number of units, run as sweeps over their bigram tables.

In each sweep, tasks find the best move for every unit. Simultaneous moves can conflict, so the few
leading units, which co-occur with nearly everything, are moved sequentially. Every other unit is
linked to its most frequent non-leading follower and predecessor, and when two linked units both
move, the move with the lower gain is penalized. A second pass evaluates progressively smaller
subsets of the moves, and the subset with the highest likelihood is applied.

A unit's state is packed into one integer, from low to high bits: its class, its proposed class, and
the level of the proposal (0 if there is none). Selecting level k applies all moves with level >= k.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from courtsight.llm.batches import Batches, sum_arrays
from courtsight.llm.bigrams import UNIT_BITS, AdjacencyRuns, UnitValues, entries
from courtsight.llm.exchange import MoveScorer, compute_log_likelihood, refine_classes
from courtsight.llm.scratch import store
from courtsight.sources.folders import Folder

MAX_CLASSES = 1 << 12

_LEVEL_STRIDE = MAX_CLASSES**2
# Reserved for the leading units' moves, or else the single best move, so a gain is guaranteed.
_TOP_LEVEL = 15
# A move that loses a conflict is demoted by this many levels.
_CONFLICT_PENALTY_LEVELS = 4
_UNITS_PER_BATCH = 512
_LOTS = 4_093
_SWEEP_RESULT_SCHEMA = (
    "unit long, code long, gain double, follower long, predecessor long"
)


def count_leading_bigrams(pairs: DataFrame, num_groups: int) -> np.ndarray:
    """Count bigrams among the leading units, pooling all other units into the last group."""

    def accumulate_pairs(total: np.ndarray, batch: pa.RecordBatch) -> None:
        for left, right, counts in map(AdjacencyRuns.pairs, entries(batch)):
            cells = np.minimum(left, num_groups - 1) * num_groups + np.minimum(
                right, num_groups - 1
            )
            np.add.at(total.ravel(), cells, counts.astype(float))

    return sum_arrays(pairs, accumulate_pairs, (num_groups, num_groups))


@dataclass(frozen=True)
class Exchange:
    """Exchange clustering over the materialized `pairs` and `neighbours` tables.

    In `neighbours`, the first `hot_units` units are spread across tasks. `leading` holds the bigram
    counts among the leading units.
    """

    pairs: DataFrame
    neighbours: DataFrame
    hot_units: int
    leading: np.ndarray
    scratch: Folder

    def run(
        self, classes: UnitValues, counts: np.ndarray, tolerance: float
    ) -> tuple[UnitValues, np.ndarray]:
        """Optimize the assignments and return the updated `classes` and class bigram `counts`.

        Stops when the total estimated log-likelihood gain of the remaining moves is at most
        `tolerance` per token. Ties between classes go to the first one.
        """
        num_leading = len(self.leading)
        min_gain = tolerance * counts.sum()
        for i in count():
            sweep = _Sweep(
                MoveScorer(counts), num_leading, max(num_leading, self.hot_units), i
            )
            proposed, total_gain = self._proposals(classes, sweep, min_gain)
            if total_gain <= min_gain:
                return classes, counts
            candidates = counts + self._changes(proposed, len(counts))
            level = max(
                range(1, _TOP_LEVEL + 1),
                key=lambda n: compute_log_likelihood(candidates[n]),
            )
            classes = _apply_moves(proposed, level)
            counts = candidates[level]

    def _proposals(
        self, classes: UnitValues, sweep: _Sweep, min_gain: float
    ) -> tuple[UnitValues, float]:
        """Return the states with each unit's proposed move, and the sum of the individual gains."""
        head, tail = classes.first.copy(), classes.rest
        in_head = col("unit") < len(head)
        penalty = _CONFLICT_PENALTY_LEVELS * _LEVEL_STRIDE
        with classes.beside(self.neighbours) as (df, lookup):
            results = df.mapInArrow(
                lambda batches: sweep.in_task(batches, lookup), _SWEEP_RESULT_SCHEMA
            )
            link_aggs = (
                F.max(link).alias(link) for link in ("follower", "predecessor")
            )
            results = results.groupBy("unit", "code").agg(
                F.sum("gain").alias("gain"), *link_aggs
            )
            if tail is not None:
                results = store(results, "moves", self.scratch)
            head_results = results.filter(in_head).toArrow().sort_by("unit")
        hot_contexts, moves = sweep.finish(
            head, _SweepResult(*(c.to_numpy() for c in head_results))
        )
        head[moves.unit] += moves.code.astype(head.dtype)
        total_gain = moves.gain.sum()
        best = moves.unit[moves.gain.argmax()] if len(moves.unit) else 0

        if tail is None:
            head[moves.giving_way(len(head))] -= penalty
        else:
            tail_moves = results.filter(~in_head)
            tail_gain, top = tail_moves.selectExpr(
                "sum(gain)", "max(struct(gain, -unit))"
            ).first()
            total_gain += tail_gain or 0
            best = -top[1] if top and top[0] > moves.gain.max(initial=0) else best
            head_moves = tail_moves.sparkSession.createDataFrame(
                pa.table(moves.as_rows())
            )
            losers = store(
                _find_conflict_losers(head_moves.union(tail_moves)),
                "lesser",
                self.scratch,
            )
            head[losers.filter(in_head).toArrow()["unit"].to_numpy()] -= penalty
            codes = tail_moves.select("unit", "code").union(
                losers.select("unit", lit(-penalty))
            )
            tail = tail.union(codes.filter(~in_head)).groupBy("unit")

        old = classes.first[: sweep.leaders]
        new = refine_classes(
            sweep.moves.counts, hot_contexts[: len(old)], old, self.leading, min_gain
        )
        level_bits = _TOP_LEVEL * _LEVEL_STRIDE if total_gain else 0
        if (new != old).any():
            head[: len(old)], level_bits = (
                old + (new != old) * (new * MAX_CLASSES + level_bits),
                0,
            )
        head[best : best + 1] |= level_bits
        if tail is not None:
            value = expr(
                f"int(sum(value)) | if(unit = {best}, {level_bits}, 0) AS value"
            )
            tail = store(tail.agg(value), "states", self.scratch)
        return UnitValues(head, tail), total_gain

    def _changes(self, proposed: UnitValues, num_classes: int) -> np.ndarray:
        """Return the change in class bigram counts that selecting each level would cause."""
        with proposed.beside(self.pairs) as (df, lookup):

            def accumulate_deltas(total: np.ndarray, batch: pa.RecordBatch) -> None:
                _accumulate_count_deltas(total, batch, lookup(batch))

            deltas = sum_arrays(
                df, accumulate_deltas, (_TOP_LEVEL + 1, num_classes, num_classes)
            )
        return deltas[::-1].cumsum(axis=0)[::-1]


class _SweepResult(NamedTuple):
    """Proposed moves with the `code` to add to each state, or hot units' context cells and counts.

    `follower` and `predecessor` are packed links, with the linked unit in the low bits and the
    bigram count in the high bits.
    """

    unit: np.ndarray
    code: np.ndarray
    gain: np.ndarray
    follower: np.ndarray
    predecessor: np.ndarray

    def as_rows(self) -> pa.RecordBatch:
        return pa.record_batch(self._asdict())

    def giving_way(self, num_units: int) -> np.ndarray:
        """Return a mask of the units whose move loses a conflict with a linked unit's move."""
        unit_gains = np.zeros(num_units)
        is_loser = np.zeros(num_units, bool)
        unit_gains[self.unit] = self.gain
        for link in (self.follower, self.predecessor):
            neighbour = link % (1 << UNIT_BITS)
            gain_diff = self.gain - unit_gains[neighbour]
            wins = (gain_diff > 0) | (gain_diff == 0) & (self.unit < neighbour)
            is_loser[np.where(wins, neighbour, self.unit)] = True
        return is_loser & (unit_gains > 0)


def _find_conflict_losers(moves: DataFrame) -> DataFrame:
    """Return each `unit` whose move loses a conflict with a linked unit's move."""
    links = moves.selectExpr(
        "unit own", "gain own_gain", "stack(2, follower, predecessor) tie"
    )
    conflicts = links.join(moves, col("tie") % (1 << UNIT_BITS) == col("unit"))
    wins = "own_gain > gain OR own_gain = gain AND own < unit"
    return conflicts.selectExpr(f"if({wins}, unit, own) AS unit").distinct()


@dataclass(frozen=True)
class _Sweep:
    """One search for moves. Context counts of the first `hot_units` are summed across tasks."""

    moves: MoveScorer
    leaders: int
    hot_units: int
    number: int

    def in_task(self, batches: Batches, lookup: Callable) -> Batches:
        """Yield `_SweepResult` batches of proposed moves, then the hot units' context counts."""
        hot_contexts, hot_links = self._blank()
        for batch in filter(len, batches):
            proposals, get_class = [], lookup(batch)
            for units, contexts, links in self._surroundings(batch, get_class):
                if (is_hot := units < self.hot_units).any():
                    np.add.at(hot_contexts, units[is_hot], contexts[is_hot])
                    np.maximum.at(hot_links, units[is_hot], links[is_hot])
                    units = units[~is_hot]
                    contexts = contexts[~is_hot]
                    links = links[~is_hot]
                proposals.append(
                    self._proposed(units, get_class(units), contexts, links)
                )
            yield _SweepResult(*map(np.concatenate, zip(*proposals))).as_rows()
        units, cells = np.nonzero(hot_contexts)
        yield _SweepResult(
            units, cells, hot_contexts[units, cells], *hot_links[units].T
        ).as_rows()

    def finish(
        self, classes: np.ndarray, results: _SweepResult
    ) -> tuple[np.ndarray, _SweepResult]:
        """Return the hot units' context counts and all moves from the aggregated task results."""
        (contexts, links), is_hot = self._blank(), results.unit < self.hot_units
        units, cells, counts, *link_columns = (column[is_hot] for column in results)
        contexts[units, cells] = counts
        np.maximum.at(links, units, np.transpose(link_columns))
        hot_moves = self._proposed(
            np.arange(self.hot_units), classes[: self.hot_units], contexts, links
        )
        return contexts, _SweepResult(
            *(np.append(a, b[~is_hot]) for a, b in zip(hot_moves, results))
        )

    def _blank(self) -> tuple[np.ndarray, np.ndarray]:
        """Return zeroed context counts and links for the hot units."""
        width = 2 * len(self.moves.counts) + 1
        return np.zeros((self.hot_units, width)), np.zeros((self.hot_units, 2), int)

    def _surroundings(
        self, batch: pa.RecordBatch, get_class: Callable
    ) -> Iterator[tuple]:
        """Yield units with their context counts and links, in chunks that fit the CPU cache."""
        num_classes = len(self.moves.counts)
        width = 2 * len(self.moves.counts) + 1
        for run_units, sides, sizes, neighbours, counts in entries(batch):
            is_new = np.diff(run_units, prepend=-1) != 0
            rows = (is_new.cumsum() - 1) % _UNITS_PER_BATCH
            offsets = np.append(0, sizes.cumsum())
            for start, end in pairwise(
                [*np.flatnonzero(is_new)[::_UNITS_PER_BATCH], len(run_units)]
            ):
                runs = slice(start, end)
                span = slice(offsets[start], offsets[end])
                units = run_units[runs][is_new[runs]]
                adjacent = neighbours[span]
                weights = counts[span]
                cells = (rows[runs] * width + sides[runs] * num_classes).repeat(
                    sizes[runs]
                )
                cells += get_class(adjacent)
                self_loops = np.flatnonzero(
                    run_units[runs].repeat(sizes[runs]) == adjacent
                )
                cells[self_loops] += width - 1 - cells[self_loops] % width
                contexts = np.bincount(cells, weights, len(units) * width).reshape(
                    -1, width
                )
                # A self-loop is counted twice, once in each direction.
                contexts[:, -1] /= 2

                packed = (weights.astype(int) << UNIT_BITS | adjacent) * (
                    adjacent >= self.leaders
                )
                packed[self_loops] = 0
                strongest = np.maximum.reduceat(packed, offsets[runs] - offsets[start])
                links = np.zeros(2 * len(units), int)
                np.maximum.at(links, 2 * rows[runs] + sides[runs], strongest)
                yield units, contexts, links.reshape(-1, 2)

    def _proposed(
        self,
        units: np.ndarray,
        classes: np.ndarray,
        contexts: np.ndarray,
        links: np.ndarray,
    ) -> _SweepResult:
        """Return the best move for each unit that would gain if it moved in isolation."""
        rows, targets, gains = self.moves.best(contexts, classes)
        codes = (
            targets * MAX_CLASSES + self._levels[units[rows] % _LOTS] * _LEVEL_STRIDE
        )
        return _SweepResult(units[rows], codes, gains, *links[rows].T)

    @cached_property
    def _levels(self) -> np.ndarray:
        """Random levels, reseeded per sweep. Each gets about half the moves of the one below."""
        draws = np.random.default_rng(self.number).geometric(0.5, _LOTS)
        return np.minimum(_CONFLICT_PENALTY_LEVELS + draws, _TOP_LEVEL - 1)


def _accumulate_count_deltas(
    total: np.ndarray, batch: pa.RecordBatch, get_state: Callable
) -> None:
    """Add a batch's per-level changes in class bigram counts to `total`.

    In descending level order, a bigram changes cell whenever one of its units' moves takes effect.
    """
    num_classes = total.shape[-1]
    for units, _, sizes, neighbours, counts in entries(batch):
        left = get_state(units).repeat(sizes)
        right = get_state(neighbours)
        affected = np.flatnonzero(left | right >= _LEVEL_STRIDE)
        states = np.array([left.take(affected), right.take(affected)])
        counts = counts.take(affected)
        low = states.min(axis=0) // _LEVEL_STRIDE
        high = states.max(axis=0) // _LEVEL_STRIDE
        moved_twice = np.flatnonzero((low > 0) & (low < high))
        for level, idx in ((high, slice(None)), (low[moved_twice], moved_twice)):
            for sign, min_level in ((-1.0, level + 1), (1.0, level)):
                a, b = _class_at(states[:, idx], min_level)
                np.add.at(
                    total.ravel(),
                    (level * num_classes + a) * num_classes + b,
                    sign * counts[idx],
                )


def _class_at(states: np.ndarray, level: np.ndarray | int) -> np.ndarray:
    """Decode packed states into classes, applying the moves at or above `level`."""
    return (
        np.where(states >= level * _LEVEL_STRIDE, states // MAX_CLASSES, states)
        & MAX_CLASSES - 1
    )


def _apply_moves(proposed: UnitValues, level: int) -> UnitValues:
    """Apply the moves at or above `level` and return the classes of all units."""
    head, tail = proposed
    if tail is not None:
        class_expr = f"if(value >= {level * _LEVEL_STRIDE}, value div {MAX_CLASSES}, value) % {MAX_CLASSES}"
        tail = tail.selectExpr("unit", f"int({class_expr}) AS value")
    return UnitValues(_class_at(head, level), tail)
