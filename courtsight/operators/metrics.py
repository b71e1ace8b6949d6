"""Regression and classification metrics, computed for any grouping in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from courtsight.functions.arithmetic import ratio_or_zero

REGRESSION_METRICS = ("mae", "mse", "rmse", "r2")
CLASSIFICATION_METRICS = ("accuracy", "prec", "recall", "f1")


def error_measures(actual: str, predicted: str) -> list[Column]:
    """Return aggregates for `REGRESSION_METRICS`; `r2` is null if all actual values are equal."""
    error = f"({predicted} - {actual})"
    mse = f"avg({error} * {error})"
    r2 = f"if(min({actual}) < max({actual}), 1 - try_divide({mse}, var_pop({actual})), NULL)"
    formulas = (f"avg(abs{error})", mse, f"sqrt({mse})", r2)
    return [expr(f"{sql} AS {name}") for name, sql in zip(REGRESSION_METRICS, formulas)]


def confusion_counts(actual: str, predicted: str) -> list[Column]:
    """Return `tp`, `fp`, `fn` and `tn` aggregates for two SQL predicates.

    Rows where either predicate is null are ignored.
    """
    return [
        expr(f"{sql} AS {name}")
        for name, sql in _confusion_count_exprs(actual, predicted).items()
    ]


def pick_measures(actual: str, predicted: str) -> list[Column]:
    """Return `CLASSIFICATION_METRICS` aggregates for two SQL predicates; a zero divisor gives 0."""
    tp, fp, fn, tn = _confusion_count_exprs(actual, predicted).values()
    ratios = (
        (f"{tp} + {tn}", f"{tp} + {fp} + {fn} + {tn}"),
        (tp, f"{tp} + {fp}"),
        (tp, f"{tp} + {fn}"),
        (f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
    )
    return [
        ratio_or_zero(*operands).alias(name)
        for name, operands in zip(CLASSIFICATION_METRICS, ratios)
    ]


def build_confusion_matrix(
    df: DataFrame, group_cols: Sequence[str], actual: str, predicted: str
) -> DataFrame:
    """Count all four combinations of two Y/N flags per group, including zero counts."""
    counts_df = df.groupBy(*group_cols).agg(
        *confusion_counts(f"{actual} = 'Y'", f"{predicted} = 'Y'")
    )
    unpivot_expr = "stack(4, 'Y', 'Y', tp, 'N', 'Y', fp, 'Y', 'N', fn, 'N', 'N', tn)"
    return counts_df.selectExpr(
        *group_cols, f"{unpivot_expr} AS ({actual}, {predicted}, n)"
    )


def _confusion_count_exprs(actual: str, predicted: str) -> dict[str, str]:
    return {
        "tp": f"count_if(({predicted}) AND ({actual}))",
        "fp": f"count_if(({predicted}) AND NOT ({actual}))",
        "fn": f"count_if(NOT ({predicted}) AND ({actual}))",
        "tn": f"count_if(NOT ({predicted}) AND NOT ({actual}))",
    }
