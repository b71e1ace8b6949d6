"""Exchange clustering (Kneser and Ney, 1993): log-likelihood gains from reassigning units.

A unit's context vector holds its successor counts by class, its predecessor counts by class, and
its self-loop count (how often it follows itself). The first two parts exclude self-loops.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np

_MOVES_PER_BATCH = 512


def exchange_classes(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Assign units to classes so that no single move improves the class bigram likelihood.

    `bigrams[a, b]` counts how often unit b follows unit a, and each unit's row and column sums must
    be equal. Class 0 is reserved for unit 0, the boundary between texts.
    """
    if n_classes < 2:
        raise ValueError("there must be a class besides that of the boundary")
    unit_counts = bigrams.sum(axis=0)
    frequency_order = 1 + np.argsort(-unit_counts[1:], kind="stable")
    assignments = np.zeros(len(bigrams), dtype=int)
    assignments[frequency_order] = 1 + np.arange(len(frequency_order)) % (n_classes - 1)
    membership = np.eye(n_classes)[assignments]
    off_diag = bigrams - np.diag(bigrams.diagonal())
    contexts = np.column_stack(
        [off_diag @ membership, off_diag.T @ membership, bigrams.diagonal()]
    )
    return refine_classes(
        count_class_bigrams(bigrams, assignments, n_classes),
        contexts,
        assignments,
        bigrams,
    )


def count_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts by class."""
    membership = np.eye(n_classes)[assignments]
    return membership.T @ bigrams @ membership


class MoveScorer:
    """Scores single-unit moves by log-likelihood gain, given the class bigram `counts`."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.class_sizes = counts.sum(axis=0)
        # Entry [j, c] is the count that context element j contributes to for a unit in class c.
        self._met = np.vstack([counts.T, counts, counts.diagonal()])
        # Gains below this threshold may be numerical noise.
        self.least_gain = 1e-12 * _n_log_n(counts.sum())

    def best(self, contexts: np.ndarray, src: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return row indices, best target classes and gains for units that gain by leaving `src`.

        Exact gains are computed only for moves whose upper bound could make them the best. Ties go
        to the lowest class id.
        """
        bounds = self.bounds(contexts, src)
        top_targets = bounds.argmax(axis=1)
        rows = np.flatnonzero(
            bounds[np.arange(len(src)), top_targets] > self.least_gain
        )
        contexts, src, bounds, top_targets = (
            arr[rows] for arr in (contexts, src, bounds, top_targets)
        )

        gains, top_idx = np.zeros(bounds.shape), (np.arange(len(rows)), top_targets)
        gains[top_idx], bounds[top_idx] = self.gains(contexts, src, top_targets), 0
        candidates = np.flatnonzero(bounds > np.maximum(gains[top_idx], 0)[:, None])
        for start in range(0, len(candidates), _MOVES_PER_BATCH):
            row, dst = np.divmod(
                candidates[start : start + _MOVES_PER_BATCH], len(self.counts)
            )
            gains[row, dst] = self.gains(contexts[row], src[row], dst)
        targets, gains = gains.argmax(axis=1), gains.max(axis=1)
        return tuple(arr[gains > self.least_gain] for arr in (rows, targets, gains))

    def bounds(self, contexts: np.ndarray, src: np.ndarray) -> np.ndarray:
        """Return a matrix whose entry [u, c] upper-bounds the gain from moving unit u to class c.

        Uses two matrix products. Adding d to a count n increases n log n by at least d (1 + log n)
        and at most that plus d^2 / (2n), or plus d^2 / n for negative d. For a zero count, the
        increase is at most d^2 / 2.
        The bound is 0 for staying in class `src`, and for moves into or out of boundary class 0.
        """
        slopes, curvatures = self._derivatives
        bounds = contexts @ slopes
        quadratic_terms = np.square(contexts) @ curvatures
        src_idx = np.arange(len(src)), src
        bounds += (2 * quadratic_terms[src_idx] - bounds[src_idx])[:, None]
        bounds += quadratic_terms
        bounds[src_idx] = bounds[:, 0] = bounds[src == 0] = 0
        return bounds

    def gains(
        self, contexts: np.ndarray, src: np.ndarray, dst: np.ndarray
    ) -> np.ndarray:
        """Return the exact gain of moving each unit alone from `src` to a different class `dst`."""
        n_classes = len(self.counts)
        rows = np.arange(len(src))
        # Cells where the two classes' rows and columns intersect receive several updates at once.
        overlap_idx = rows, np.array(
            [src, src + n_classes, dst, dst + n_classes, np.full_like(src, -1)]
        )
        succ_src, pred_src, succ_dst, pred_dst, self_loops = contexts[overlap_idx]
        overlap_deltas = [
            -succ_src - pred_src - self_loops,
            succ_dst + pred_dst + self_loops,
            succ_src - pred_dst,
            pred_src - succ_dst,
        ]
        overlap_counts = self.counts[
            np.array([src, dst, dst, src]), np.array([src, dst, src, dst])
        ]
        gains = _n_log_n_delta(overlap_counts, np.array(overlap_deltas)).sum(axis=0)

        is_independent = contexts != 0
        is_independent[overlap_idx] = False
        flat_idx = np.flatnonzero(is_independent)
        (row, column), deltas = np.divmod(flat_idx, len(self._met)), contexts.take(
            flat_idx
        )
        unit_counts = contexts[:, :n_classes].sum(axis=1) + self_loops
        for sign, class_ids in ((1, dst), (-1, src)):
            cell_counts = self._met.take(column * n_classes + class_ids.take(row))
            gains += np.bincount(
                row, _n_log_n_delta(cell_counts, sign * deltas), len(src)
            )
            gains -= 2 * _n_log_n_delta(self.class_sizes[class_ids], sign * unit_counts)
        return gains

    @cached_property
    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        n_classes = len(self.counts)
        clipped_counts = np.maximum(self._met, 1)
        size_slopes = (self.class_sizes > 0) + np.log(np.maximum(self.class_sizes, 1))
        slopes = (self._met > 0) + np.log(clipped_counts) - size_slopes
        slopes[-1] -= size_slopes
        # Diagonal cells receive three updates, and (a + b + c)^2 <= 3 (a^2 + b^2 + c^2).
        on_diagonal = np.vstack(
            [np.eye(n_classes), np.eye(n_classes), np.ones(n_classes)]
        )
        return slopes, (1 + 2 * on_diagonal) / (2 * clipped_counts)


def refine_classes(
    counts: np.ndarray,
    contexts: np.ndarray,
    assignments: np.ndarray,
    bigrams: np.ndarray,
    tolerance: float = 0.0,
) -> np.ndarray:
    """Greedily reassign a small set of units one by one until a sweep gains at most `tolerance`.

    `contexts` holds their context vectors over all units; `bigrams` holds counts within the set.
    """
    counts, contexts, assignments, n_classes = (
        counts.copy(),
        contexts.copy(),
        assignments.copy(),
        len(counts),
    )
    frequency_order = np.argsort(-contexts.sum(axis=1), kind="stable")
    sweep_gain = np.inf
    while sweep_gain > tolerance:
        scorer, sweep_gain = MoveScorer(counts), 0.0
        is_candidate = (
            scorer.bounds(contexts, assignments).max(axis=1) > scorer.least_gain
        )
        for unit in frequency_order[is_candidate[frequency_order]]:
            src = assignments[unit]
            context = contexts[unit].copy()
            successors = context[:n_classes]
            predecessors = context[n_classes:-1]
            self_loops = context[-1]
            _add_unit(counts, src, -successors, -predecessors, -self_loops)
            gains = _compute_insertion_gains(
                counts, successors, predecessors, self_loops
            )
            dst = 1 + gains[1:].argmax()
            if gains[dst] > gains[src] + scorer.least_gain:
                for sign, class_id in ((-1, src), (1, dst)):
                    contexts[:, class_id] += sign * bigrams[:, unit]
                    contexts[:, n_classes + class_id] += sign * bigrams[unit]
                contexts[unit], assignments[unit] = context, dst
                sweep_gain += gains[dst] - gains[src]
            _add_unit(counts, assignments[unit], successors, predecessors, self_loops)
    return assignments


def compute_log_likelihood(counts: np.ndarray) -> float:
    """Return the class bigram log-likelihood, up to a constant independent of class assignments."""
    return _n_log_n(counts).sum() - 2 * _n_log_n(counts.sum(axis=0)).sum()


def _add_unit(
    counts: np.ndarray,
    class_id: int,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> None:
    counts[class_id] += successors
    counts[:, class_id] += predecessors
    counts[class_id, class_id] += self_loops


def _compute_insertion_gains(
    counts: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the per-class log-likelihood gain from inserting a unit excluded from `counts`."""
    baseline = _n_log_n(counts)
    pair_gains = (
        _n_log_n(counts + successors)
        - baseline
        + _n_log_n(counts.T + predecessors)
        - baseline.T
    )
    diag_gains = (
        _n_log_n(counts.diagonal() + successors + predecessors + self_loops)
        - baseline.diagonal()
    )
    np.fill_diagonal(pair_gains, diag_gains)
    class_sizes = counts.sum(axis=0) + successors
    size_penalty = _n_log_n(class_sizes + predecessors.sum() + self_loops) - _n_log_n(
        class_sizes
    )
    return pair_gains.sum(axis=1) - 2 * size_penalty


def _n_log_n_delta(n: np.ndarray, delta: np.ndarray) -> np.ndarray:
    return _n_log_n(n + delta) - _n_log_n(n)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
