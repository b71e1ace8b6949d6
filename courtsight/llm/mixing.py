"""Sample a corpus to match target token shares, using iterative proportional fitting.

Raking (Deming and Stephan, 1940) finds one weight for each cell (a combination of source, language
and topic, or whichever dimensions are given) so that all marginals meet their targets at once.
Documents are then sampled with those weights as probabilities.
"""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    first,
    least,
    lit,
    struct,
    to_json,
    try_divide,
    when,
)

from courtsight.llm.corpus import document_key, join_lookup, lot, make_temp_column_name
from courtsight.llm.scratch import store, workspace
from courtsight.llm.tokenizer import encoded_length
from courtsight.llm.topics import TOPICS, add_topics, hashed_terms
from courtsight.runtime import create_small_dataframe
from courtsight.sources.folders import Folder

# Target token share for each value of each dimension. A None key matches null values.
Targets = Mapping[str, Mapping[str | None, float]]

DIMENSIONS = ("source", "lang", "topic")
# Rake up to this many non-empty cells on the driver, and more in Spark. The weights are the same.
MAX_COLLECTED_CELLS = 200_000

_MAX_WEIGHT = 1e9
_TOLERANCE = 1e-4
# Raking has stalled when this many sweeps fail to reduce the error by this fraction.
_STALL_SWEEPS, _STALL_GAIN = 10, 0.01
_RAKING_COLUMNS = ("probability", "target_shares", "reached_shares")


class TargetsNotMet(UserWarning):
    """The target marginals cannot all be met with the available documents."""


def balance_corpus(
    docs: DataFrame,
    targets: Targets | None = None,
    token_share: float = 0.5,
    exponent: float = 0.5,
    topic: Column | None = None,
    vocabulary: str | None = None,
    seed: int = 0,
    topics: int = TOPICS,
) -> DataFrame:
    """Count each document's tokens and apply `mix_to_targets` over source, language and topic.

    Dimensions missing from `targets` use `tempered_targets`. If no `topic` column is given, a model
    with `topics` topics is fitted on the texts. Each output row has `doc_id`, `document`, the three
    dimensions, `n_tokens` and the columns added by `mix_to_targets`. Null or empty texts have no
    tokens, and very long texts are counted and sampled whole. Other input columns are ignored.
    """
    profile = docs.select(
        "doc_id",
        document_key().alias("document"),
        "source",
        "lang",
        (hashed_terms() if topic is None else topic).alias("topic"),
        encoded_length(docs.sparkSession, vocabulary).alias("n_tokens"),
    )
    profile = (
        add_topics(profile, topics, seed)
        if topic is None
        else store(profile, "profile")
    )
    targets = dict(targets or {})
    tempered = [dimension for dimension in DIMENSIONS if dimension not in targets]
    return mix_to_targets(profile, targets, token_share, seed, tempered, exponent)


def mix_to_targets(
    docs: DataFrame,
    targets: Targets,
    token_share: float = 0.5,
    seed: int = 0,
    tempered: Sequence[str] = (),
    exponent: float = 0.5,
) -> DataFrame:
    """Add `probability` and `sampled` to rows with `doc_id`, `n_tokens` and the target dimensions.

    The sample is expected to contain `token_share` of the tokens. If a dimension's shares sum to
    less than 1, its unlisted values get the remainder as one group. Sampling is without
    replacement: a value with too few tokens is included in full, and the shortfall is redistributed
    proportionally. The additional dimensions in `tempered` use `tempered_targets` shares, which are
    computed in Spark regardless of cardinality.

    Targets can conflict, for example when every source has a single language. Raking then stops
    once it stalls. For each dimension, the added `target_shares` and `reached_shares` columns give
    the target and expected share of the token budget for the row's value.

    Null is treated as a distinct value, and a null `n_tokens` counts as 0. A cell with no tokens
    gets the weights of its dimension values. The random draw depends only on the id and the seed,
    so it is stable across retries and duplicate rows are sampled together. Other columns are
    preserved.
    """
    remainders = {
        dim: _get_remaining_share(dim, shares) for dim, shares in targets.items()
    }
    if not 0 < token_share <= 1:
        raise ValueError("the share of the tokens must lie in (0, 1]")
    dimensions = [*targets, *tempered]
    if not dimensions:
        raise ValueError("the targets must name a dimension")
    cell = array(*(col(dimension).cast("string") for dimension in dimensions))
    tokens = coalesce(F.sum("n_tokens"), lit(0)).cast("double").alias("n_tokens")
    cells = cell_totals = store(docs.groupBy(cell.alias("cell")).agg(tokens), "cells")
    for d, dimension in enumerate(dimensions):
        value = col("cell")[d]
        if dimension in targets:
            named_shares = targets[dimension].items()
            shares = create_small_dataframe(
                docs.sparkSession, named_shares, "value string, share double"
            )
        else:
            shares = _tempered_shares(cell_totals, value, exponent)
        cells = join_lookup(cells.withColumn("value", value), shares, ["value"], "left")
        group = when(col("share").isNotNull(), to_json(array("value"))).otherwise(
            "rest"
        )
        share = coalesce("share", lit(remainders.get(dimension, 0.0)))
        cells = cells.withColumns({f"group{d}": group, f"share{d}": share}).drop(
            "value", "share"
        )
    rake_fn = (
        _rake_in_memory
        if cell_totals.count() <= MAX_COLLECTED_CELLS
        else _rake_as_table
    )

    join_key = make_temp_column_name(docs)
    weights = rake_fn(cells, range(len(dimensions)), token_share).toDF(
        join_key, *_RAKING_COLUMNS
    )
    weighted = (
        docs.drop(*_RAKING_COLUMNS)
        .join(weights, cell.eqNullSafe(col(join_key)))
        .drop(join_key)
    )
    named_shares = {
        column: struct(*(col(column)[d].alias(dim) for d, dim in enumerate(dimensions)))
        for column in _RAKING_COLUMNS[1:]
    }
    sampled = lot("mix", seed, "doc_id") < col("probability")
    return weighted.withColumns({**named_shares, "sampled": sampled})


def tempered_targets(
    docs: DataFrame, dimensions: Sequence[str], exponent: float = 0.5
) -> Targets:
    """Return target shares proportional to `n_tokens ** exponent`.

    An exponent of 1 keeps the current mix and 0 makes it uniform. Every value with tokens gets its
    own share.
    """
    targets = {}
    for dimension in dimensions:
        weights = dict(
            _tempered_shares(docs, col(dimension).cast("string"), exponent).collect()
        )
        total = sum(weights.values())
        targets[dimension] = {
            value: weight / total for value, weight in weights.items()
        }
    return targets


def rake(
    codes: np.ndarray,
    tokens: np.ndarray,
    shares: Sequence[np.ndarray],
    budget: float,
    tolerance: float = _TOLERANCE,
) -> np.ndarray:
    """Return each cell's sampling probability from its `codes` (one per dimension) and `tokens`.

    Warns with `TargetsNotMet` if the total absolute error of any dimension stays above `tolerance`,
    as a fraction of the budget.
    """
    return _rake_with_shares(codes, tokens, shares, budget, tolerance)[0]


def _rake_with_shares(
    codes: np.ndarray,
    tokens: np.ndarray,
    shares: Sequence[np.ndarray],
    budget: float,
    tolerance: float = _TOLERANCE,
) -> tuple[np.ndarray, ...]:
    """Return each cell's probability, plus its target and achieved shares per dimension."""

    def compute_marginal(dimension: int, weights: np.ndarray) -> np.ndarray:
        expected_tokens = tokens * np.minimum(weights, 1)
        return np.bincount(codes[:, dimension], expected_tokens, len(shares[dimension]))

    dimensions = range(len(shares))
    weights = np.prod(
        [shares[d][codes[:, d]] > 0 for d in dimensions], axis=0, dtype=float
    )
    budget = min(budget, tokens @ weights)
    if budget == 0:
        return weights, np.zeros(codes.shape), np.zeros(codes.shape)
    goals = [
        _compute_capped_goals(shares[d], compute_marginal(d, weights), budget)
        for d in dimensions
    ]
    errors = []
    while not _has_ended(errors, tolerance):
        for d in dimensions:
            achieved = compute_marginal(d, weights)
            factors = np.divide(
                goals[d], achieved, out=np.ones_like(achieved), where=achieved > 0
            )
            weights = np.minimum(weights * factors[codes[:, d]], _MAX_WEIGHT)
        achieved = [compute_marginal(d, weights) for d in dimensions]
        errors.append(
            max(np.abs(achieved[d] - goals[d]).sum() for d in dimensions) / budget
        )
    by_cell = (
        [totals[d][codes[:, d]] for d in dimensions] for totals in (goals, achieved)
    )
    return np.minimum(weights, 1), *(
        np.transpose(totals) / budget for totals in by_cell
    )


def _has_ended(misses: Sequence[float], tolerance: float) -> bool:
    """Return whether raking has converged or stalled, and warn if it has stalled.

    `misses` holds the error after each sweep.
    """
    if misses and misses[-1] <= tolerance:
        return True
    earlier = misses[:-_STALL_SWEEPS]
    recent = misses[-_STALL_SWEEPS:]
    if has_stalled := bool(earlier) and min(recent) > (1 - _STALL_GAIN) * min(earlier):
        message = f"a marginal is off by {misses[-1]:.2%} of the tokens"
        warnings.warn(message, TargetsNotMet, stacklevel=4)
    return has_stalled


def _get_remaining_share(dimension: str, shares: Mapping[str | None, float]) -> float:
    """Validate `shares` and return the share remaining for unlisted values."""
    remainder = round(1 - sum(shares.values()), 9)
    if not all(share >= 0 for share in [remainder, *shares.values()]):
        raise ValueError(
            f"the shares of '{dimension}' must not be negative or sum to more than 1"
        )
    return float(remainder)


def _tempered_shares(rows: DataFrame, value: Column, exponent: float) -> DataFrame:
    """Return the unnormalized `share` of each `value` that has tokens."""
    totals = rows.groupBy(value.alias("value")).agg(F.sum("n_tokens").alias("tokens"))
    return totals.filter("tokens > 0").select(
        "value", F.pow("tokens", exponent).alias("share")
    )


def _rake_in_memory(
    cells: DataFrame, dimensions: range, token_share: float
) -> DataFrame:
    """Rake on the driver and return each `cell` with its `_RAKING_COLUMNS`.

    `cells` must have `n_tokens`, plus a group and a share column for each dimension.
    """
    table = cells.toArrow().sort_by([(f"group{d}", "ascending") for d in dimensions])
    codes, shares = [], []
    for d in dimensions:
        groups = table[f"group{d}"].to_numpy()
        _, first_indices, group_codes = np.unique(
            groups, return_index=True, return_inverse=True
        )
        codes.append(group_codes)
        shares.append(table[f"share{d}"].to_numpy()[first_indices])
    tokens = table["n_tokens"].to_numpy()
    weights, *share_cols = _rake_with_shares(
        np.column_stack(codes), tokens, shares, token_share * tokens.sum()
    )
    share_cols = (
        pa.array(list(column), pa.list_(pa.float64())) for column in share_cols
    )
    weights = pa.table(
        [table["cell"], weights, *share_cols], ["cell", *_RAKING_COLUMNS]
    )
    return broadcast(cells.sparkSession.createDataFrame(weights))


def _rake_as_table(
    cells: DataFrame, dimensions: range, token_share: float
) -> DataFrame:
    """Rake like `_rake_in_memory`, but aggregate and join back each step's marginals in Spark."""
    expected_tokens = F.sum(expr("n_tokens * least(weight, 1)"))

    def compute_marginal(d: int, rows: DataFrame) -> DataFrame:
        return rows.groupBy(f"group{d}").agg(
            expected_tokens.alias("reached"),
            F.sum(expr("n_tokens * wanted")).alias("available"),
            first(f"share{d}").alias("share"),
        )

    with workspace(cells.sparkSession, "raking") as scratch:
        eligible = expr(" AND ".join(f"share{d} > 0" for d in dimensions)).cast(
            "double"
        )
        cells = cells.withColumns({"wanted": eligible, "weight": eligible})
        cells = store(cells, "cells", scratch / "0")
        total, available = cells.agg(F.sum("n_tokens"), expected_tokens).first()
        goals, errors = [lit(0.0) for _ in dimensions], []
        if budget := min(token_share * total, available):
            goals = [
                _capped_goal_column(compute_marginal(d, cells), budget, scratch)
                for d in dimensions
            ]
            while not _has_ended(errors, _TOLERANCE):
                sweep = len(errors)
                for d in dimensions:
                    factor = coalesce(try_divide(goals[d], "reached"), lit(1.0))
                    factors = compute_marginal(d, cells).select(
                        f"group{d}", factor.alias("factor")
                    )
                    weight = least(expr("weight * factor"), lit(_MAX_WEIGHT))
                    cells = join_lookup(cells, factors, [f"group{d}"]).withColumn(
                        "weight", weight
                    )
                    cells = store(
                        cells.drop("factor"), "cells", scratch / str(sweep + 1)
                    )
                (scratch / str(sweep)).remove()
                error_aggs = [F.sum(F.abs(goal - col("reached"))) for goal in goals]
                error = (
                    max(
                        compute_marginal(d, cells).agg(error_aggs[d]).first()[0]
                        for d in dimensions
                    )
                    / budget
                )
                errors.append(error)
        raked = cells
        for d in dimensions:
            share_pair = array(goals[d] / (budget or 1), col("reached") / (budget or 1))
            shares = compute_marginal(d, cells).select(
                f"group{d}", share_pair.alias(f"shares{d}")
            )
            raked = join_lookup(raked, shares, [f"group{d}"])
        share_cols = (
            array(*(col(f"shares{d}")[i] for d in dimensions)) for i in (0, 1)
        )
        raked = raked.select("cell", expr("least(weight, 1)"), *share_cols)
        return store(raked.toDF("cell", *_RAKING_COLUMNS), "weights")


def _capped_goal_column(values: DataFrame, budget: float, scratch: Folder) -> Column:
    """Return `_compute_capped_goals` as a column over rows with `share` and `available`.

    Uses water-filling: the tokens per unit of share increase until no further value is exhausted.
    """
    values = store(values, "values", scratch)
    level = 0.0
    prev_n_exhausted = -1
    while True:
        is_exhausted = col("available") <= level * col("share")
        n_exhausted, allocated, remaining_share = values.agg(
            count_if(is_exhausted),
            F.sum(when(is_exhausted, col("available")).otherwise(0)),
            F.sum(when(~is_exhausted, col("share"))),
        ).first()
        if n_exhausted == prev_n_exhausted or not remaining_share:
            return least("available", level * col("share"))
        level = max(level, (budget - allocated) / remaining_share)
        prev_n_exhausted = n_exhausted


def _compute_capped_goals(
    shares: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` tokens in proportion to `shares`, capping each value at `available`."""
    goals = np.zeros(len(shares))
    eligible = np.flatnonzero(shares)
    scarcest_first = eligible[np.argsort(available[eligible] / shares[eligible])]
    remaining_shares = np.cumsum(shares[scarcest_first][::-1])[::-1]
    for value, remaining_share in zip(scarcest_first, remaining_shares):
        goals[value] = min(available[value], budget * shares[value] / remaining_share)
        budget -= goals[value]
    return goals
