"""Count, mean, variance, min and max of many columns over overlapping period ranges."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from courtsight.operators.panel import union_by_name
from courtsight.operators.summaries import as_vector

# A half-open range of periods.
Span = tuple[float, float]
ALL_PERIODS: Span = (-math.inf, math.inf)


class Statistics(NamedTuple):
    """Summary statistics with one array element per series. `variance` is the population variance.

    An empty series has a count of 0 and NaN for every other statistic.
    """

    count: np.ndarray
    mean: np.ndarray
    variance: np.ndarray
    low: np.ndarray
    high: np.ndarray


def unpivot_values(
    df: DataFrame, columns: Sequence[str], period: str | None = None
) -> DataFrame:
    """Unpivot numeric columns into `series` (the column index), `period` and `value`.

    Nulls and NaNs are dropped. One narrow aggregation over the result stays within whole-stage
    codegen, unlike a wide aggregation over hundreds of columns.
    """
    return unpivot_tables([(df, columns)], period)


def unpivot_tables(
    tables: Iterable[tuple[DataFrame, Sequence[str]]], period: str | None = None
) -> DataFrame:
    """Unpivot several tables as in `unpivot_values`, numbering their series consecutively."""
    vector_dfs, series_offset = [], 0
    for df, columns in tables:
        id_cols = (expr(f"{series_offset} AS first"), expr(f"{period or 0} AS period"))
        vector_dfs.append(df.select(*id_cols, as_vector(columns).alias("vector")))
        series_offset += len(columns)
    # A union is a whole-stage codegen boundary, so apply it before exploding the rows.
    # posexplode_outer stops Spark from evaluating each vector again to check whether it is empty.
    exploded_df = union_by_name(vector_dfs).selectExpr(
        "first", "period", "posexplode_outer(vector)"
    )
    valid_df = exploded_df.filter("col IS NOT NULL AND NOT isnan(col)")
    return valid_df.selectExpr("first + pos AS series", "period", "col AS value")


def compute_statistics(
    values_df: DataFrame, n_series: int, spans: Sequence[Span] = (ALL_PERIODS,)
) -> dict[Span, Statistics]:
    """Compute statistics of `unpivot_values` output for each span.

    Aggregates once by period and series, then pools the results for each span on the driver.
    """
    aggregates = (
        "count(*)",
        "avg(value)",
        "var_pop(value)",
        "min(value)",
        "max(value)",
    )
    period_stats = (
        values_df.groupBy("period", "series").agg(*map(expr, aggregates)).collect()
    )
    periods, series, *aggregates = (
        np.array(sorted(period_stats)).reshape(-1, 2 + len(aggregates)).T
    )

    def pool_statistics(span: Span, series_id: int) -> tuple[float, ...]:
        mask = (span[0] <= periods) & (periods < span[1]) & (series == series_id)
        if not mask.any():
            return (0, np.nan, np.nan, np.nan, np.nan)
        counts, means, variances, lows, highs = (
            aggregate[mask] for aggregate in aggregates
        )
        low, high = lows.min(), highs.max()
        if low == high:
            return (counts.sum(), low, 0.0, low, high)
        mean = np.average(means, weights=counts)
        variance = np.average(variances + (means - mean) ** 2, weights=counts)
        return (counts.sum(), mean, variance, low, high)

    return {
        span: Statistics(
            *np.array(
                [pool_statistics(span, series_id) for series_id in range(n_series)]
            ).T
        )
        for span in spans
    }
