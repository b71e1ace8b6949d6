"""Exact or approximate quantiles by iterative histogram refinement.

Spark's exact `percentile` collects every distinct value of a column in one task, and its sketch
depends on how the rows are partitioned. Here each pass only counts values per bucket, so partial
aggregation reduces the data to a histogram before the shuffle. Later passes subdivide the few
buckets that contain a target rank, until that rank is within tolerance of a bucket's min or max.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from courtsight.operators.statistics import ALL_PERIODS, Span
from courtsight.runtime import create_small_dataframe

QUARTILES = (0.25, 0.5, 0.75)

# The value range is unknown on the first pass. Like a logarithm, an eighth root covers the full
# integer range with few buckets, but it is much cheaper to compute.
_COMPRESSED_VALUE_SQL = "signum(value) * least(sqrt(sqrt(sqrt(abs(value)))), 256D)"
# Buckets per unit of the compressed scale. Approximate mode uses more so one pass usually suffices.
_EXACT_FINENESS, _ESTIMATE_FINENESS = 256, 2048
# Later passes subdivide as finely as possible within this budget of histogram cells.
_MAX_CELLS = 1_000_000
_MIN_SUBDIVISIONS = 16


class Quantiles(NamedTuple):
    """The value count of a series and one quantile per requested probability."""

    size: int
    values: list[float]


@dataclass(frozen=True)
class _RankSearch:
    """Search state for the value at 0-based `rank` within a series, span and [low, high] range.

    `slack` is the allowed absolute rank error.
    """

    series: int
    span: Span
    rank: int
    slack: int
    low: float = -math.inf
    high: float = math.inf


def compute_quantiles(
    values: DataFrame,
    probabilities: Sequence[float] = QUARTILES,
    spans: Sequence[Span] = (ALL_PERIODS,),
    tolerance: float = 0.0,
) -> dict[tuple[int, Span], Quantiles]:
    """Compute interpolated quantiles of `unpivot_values` output per non-empty series and span.

    Spans may overlap and share every pass over the data. `tolerance` is the maximum rank error as
    a fraction of the value count. Probabilities 0 and 1 always return the exact min and max.
    """
    resolution = _ESTIMATE_FINENESS if tolerance else _EXACT_FINENESS
    # Spark packs two int join keys into a long, which is several times faster than a composite key.
    coarse_bucket_sql = f"int(floor({_COMPRESSED_VALUE_SQL} * {resolution})) AS bucket"
    histograms = _histograms(values.selectExpr("*", coarse_bucket_sql), "series")
    n_periods = len(
        {
            period
            for histogram in histograms.values()
            for period in np.unique(histogram.period)
        }
    )
    counts = {
        (series, span): count
        for series, histogram in histograms.items()
        for span in spans
        if (count := int(_filter_to_span(histogram, span).n.sum()))
    }

    def build_searches(key: tuple[int, Span], prob: float) -> list[_RankSearch]:
        position = prob * (counts[key] - 1)
        max_rank_error = int(tolerance * counts[key])
        return [
            _RankSearch(*key, round_fn(position), max_rank_error)
            for round_fn in (math.floor, math.ceil)
        ]

    targets = {
        search
        for key in counts
        for prob in probabilities
        for search in build_searches(key, prob)
    }
    state = {
        search: _narrow_search(search, histograms[search.series]) for search in targets
    }
    while pending := {
        target: search for target, search in state.items() if search.low < search.high
    }:
        ranges = {
            (search.series, search.low, search.high) for search in pending.values()
        }
        range_ids = {bounds: range_id for range_id, bounds in enumerate(sorted(ranges))}
        histograms = _histograms(
            _bucketize_ranges(values, range_ids, coarse_bucket_sql, n_periods),
            "range_number",
        )
        for target, search in pending.items():
            state[target] = _narrow_search(
                search, histograms[range_ids[search.series, search.low, search.high]]
            )

    def interpolate(key: tuple[int, Span], prob: float) -> float:
        lower, upper = (state[search].low for search in build_searches(key, prob))
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (prob * (counts[key] - 1) % 1)
        )

    return {
        key: Quantiles(counts[key], [interpolate(key, prob) for prob in probabilities])
        for key in counts
    }


def _bucketize_ranges(
    values: DataFrame,
    range_ids: dict[tuple, int],
    coarse_bucket_sql: str,
    n_periods: int,
) -> DataFrame:
    """Filter values to the given ranges and assign each an equal-width `bucket` within its range.

    Each range lies within one coarse bucket, so values can be matched to ranges with a hash join.
    """
    ranges_df = create_small_dataframe(
        values.sparkSession,
        [(*bounds, range_id) for bounds, range_id in range_ids.items()],
        "series int, value double, high double, range_number int",
    ).selectExpr("series", coarse_bucket_sql, "value AS low", "high", "range_number")
    n_buckets = max(_MIN_SUBDIVISIONS, _MAX_CELLS // (len(range_ids) * n_periods))
    # The endpoints get their own buckets, so that even an infinite range shrinks.
    bucket_sql = f"""CASE value WHEN low THEN -1 WHEN high THEN {n_buckets + 1}
               ELSE floor((value - low) / (high - low) * {n_buckets}) END"""
    return (
        values.selectExpr("*", coarse_bucket_sql)
        .join(broadcast(ranges_df), ["series", "bucket"])
        .where("value BETWEEN low AND high")
        .withColumn("bucket", expr(bucket_sql))
    )


def _histograms(bucketed: DataFrame, by: str) -> dict[int, np.recarray]:
    """Collect the count, min and max per bucket and period, keyed by `by` and sorted by bucket."""
    # Group by the widest key first to reduce collisions in the aggregation hash table.
    histogram_df = bucketed.groupBy("bucket", by, "period").agg(
        expr("count(*) AS n"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    histogram_pdf = histogram_df.toArrow().sort_by("bucket").to_pandas()
    return {
        key: group.to_records(index=False) for key, group in histogram_pdf.groupby(by)
    }


def _filter_to_span(histogram: np.recarray, span: Span) -> np.recarray:
    return histogram.compress(
        (span[0] <= histogram.period) & (histogram.period < span[1])
    )


def _narrow_search(search: _RankSearch, histogram: np.recarray) -> _RankSearch:
    """Narrow the search to the bucket that contains its rank.

    Resolves to the bucket's min or max if that is within the allowed rank error.
    """
    histogram = _filter_to_span(histogram, search.span)
    bucket = histogram.bucket[
        np.searchsorted(histogram.n.cumsum(), search.rank, side="right")
    ]
    bucket_cells = histogram.compress(histogram.bucket == bucket)
    n_before = search.rank - int(histogram.n[histogram.bucket < bucket].sum())
    n_after = int(bucket_cells.n.sum()) - 1 - n_before
    low = float(bucket_cells.low.min())
    high = float(bucket_cells.high.max())
    if min(n_before, n_after) <= search.slack:
        low = high = low if n_before <= n_after else high
    return replace(search, rank=n_before, low=low, high=high)
