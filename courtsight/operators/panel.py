"""Union, deduplication and period-based splitting of panel data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct, when


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source_label(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a `source_col` column that names each row's source."""
    return union_by_name(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def union_catalogs(
    history: Mapping[str, DataFrame], additions: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Union tables with the same name; tables in only one catalog pass through unchanged."""
    return {
        name: union_by_name(
            catalog[name] for catalog in (history, additions) if name in catalog
        )
        for name in {**history, **additions}
    }


def deduplicate_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Drop duplicate rows, assuming that rows with the same key are identical.

    Unlike `distinct`, this lets Spark prune numeric columns that are unused downstream. String
    columns are added to the key because aggregating them would force a slower sort-based aggregate.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.dropDuplicates(list(dict.fromkeys([*key_cols, *string_cols])))


def is_complete(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all `columns` are non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def latest_period(df: DataFrame, period_col: str = "season") -> Column:
    """Return the latest period as a scalar subquery."""
    return df.agg(F.max(period_col)).scalar()


def split_latest_period(
    df: DataFrame, period_col: str = "season"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows before the latest period and rows in it.

    The period is collected first so that both filters are pushed down to the scans as literals.
    """
    latest = df.agg(F.max(period_col)).first()[0]
    return df.filter(col(period_col) < lit(latest)), df.filter(
        col(period_col) == lit(latest)
    )


def append_future(
    history_df: DataFrame,
    build_next_rows: Callable[[DataFrame], DataFrame],
    *,
    active_only: bool,
    period_col: str = "season",
) -> DataFrame:
    """Append each entity's next-period rows from `build_next_rows`, flagged with `is_future`.

    An entity is active if it appears in the latest period. With `active_only`, future rows are
    built from that period alone. Otherwise they cover all entities and include an `active` flag.
    """
    latest = latest_period(history_df, period_col)
    if active_only:
        future_df = build_next_rows(history_df.filter(col(period_col) == latest))
    else:
        future_df = build_next_rows(history_df).withColumn(
            "active", col(period_col) > latest
        )
    dfs = {False: history_df, True: future_df}
    return union_by_name(
        df.withColumn("is_future", lit(flag)) for flag, df in dfs.items()
    )


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `order_cols`.

    Uses an aggregate instead of a window so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_df = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), struct(*order_cols)).alias("_row")
    )
    return latest_df.select(*key_cols, "_row.*")


def get_first_non_null(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[Column]
) -> DataFrame:
    """Return the first non-null value of each non-key column per key, by ascending `order_cols`."""
    sort_key_df = df.withColumn("_order", struct(*order_cols))
    agg_exprs = [
        min_by(name, when(col(name).isNotNull(), col("_order"))).alias(name)
        for name in df.columns
        if name not in key_cols
    ]
    return sort_key_df.groupBy(*key_cols).agg(*agg_exprs)
