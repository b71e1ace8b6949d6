"""Arithmetic that returns null for undefined results, and order-independent aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, xxhash64

# Floating-point sums depend on row order; decimal sums do not.
_EXACT_DECIMAL_TYPE = "decimal(38, 15)"


def to_sql_double(value: float) -> str:
    """Format a fitted value as a full-precision SQL double. NaN (unknown) becomes null."""
    return "double(NULL)" if math.isnan(value) else f"double('{float(value)!r}')"


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null in a floating-point column, as Spark sorts NaN above every number."""
    return expr(f"nanvl({col_name}, NULL)")


def share(part: str, rest: str) -> Column:
    """Compute `part / (part + rest)`, returning null if either is null or their sum is 0."""
    return expr(f"try_divide({part}, double({part}) + {rest})")


def ratio_or_zero(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, returning 0 when the result is undefined."""
    return expr(f"coalesce(try_divide({numerator}, {denominator}), 0D)")


def stable_sum(col_name: str) -> Column:
    """Compute a sum that is bitwise reproducible regardless of partitioning."""
    return expr(f"double(sum(cast({col_name} AS {_EXACT_DECIMAL_TYPE})))")


def stable_mean(col_name: str) -> Column:
    """Compute a mean that is bitwise reproducible regardless of partitioning.

    Use this for means that feed rankings or tree models, where floating-point error would break
    ties between teams differently on each run.
    """
    return expr(f"double(avg(cast({col_name} AS {_EXACT_DECIMAL_TYPE})))")


def seeded_coin_flip(seed: int, *key_cols: str) -> Column:
    """Return true for about half of all keys, based only on a hash of the key and seed."""
    return xxhash64(lit(seed), *key_cols) >= 0
