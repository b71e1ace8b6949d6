"""Column-level profiling for a set of tables. NaN is treated as null, and rows are not sampled."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import FractionalType, IntegralType, NumericType, StructField

from courtsight.operators.panel import union_with_source_label
from courtsight.operators.quantiles import QUARTILES, compute_quantiles
from courtsight.operators.statistics import (
    ALL_PERIODS,
    compute_statistics,
    unpivot_tables,
)
from courtsight.runtime import run_concurrently, create_small_dataframe

Tables = Mapping[str, DataFrame]

COLUMN_KEY = ["table_name", "column_name"]

# Maximum rank error of an approximate quantile, as a fraction of the row count.
QUANTILE_TOLERANCE = 0.005
# The HyperLogLog sketch has 2 ** 14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [field.name for field in df.schema if _is_numeric(field)]


def column_overview(tables: Tables) -> DataFrame:
    """Return each column's ordinal position, data type, and null and non-null counts."""
    return _aggregate_per_column(
        tables,
        lambda field, col_sql: {
            "data_type": f"'{field.dataType.simpleString()}'",
            "n_null": f"count(*) - count({col_sql})",
            "n_filled": f"count({col_sql})",
        },
    )


def compute_control_totals(tables: Tables) -> DataFrame:
    """Compute per-column control totals to reconcile a load with its source.

    Returns row and null counts, and a `total` that sums numeric values or string lengths.
    """
    totals_df = _aggregate_per_column(
        tables,
        lambda field, col_sql: {
            "data_type": f"'{field.dataType.simpleString()}'",
            "n_rows": "count(*)",
            "n_null": f"count(*) - count({col_sql})",
            "total": f"sum(double({col_sql if _is_numeric(field) else f'length({col_sql})'}))",
        },
    )
    return totals_df.drop("ordinal")


def estimated_distinct_counts(tables: Tables) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count in one scan."""

    def build_sketch_aggs(field: StructField, col_sql: str) -> dict[str, str]:
        # The sketch ignores empty strings and rejects doubles, so hash non-integral values.
        is_integral = isinstance(field.dataType, IntegralType)
        input_sql = (
            f"bigint({col_sql})"
            if is_integral
            else f"nvl2({col_sql}, xxhash64({col_sql}), NULL)"
        )
        return {
            "n_filled": f"count({col_sql})",
            "sketch": f"hll_sketch_agg({input_sql}, {SKETCH_BITS})",
        }

    sketches_df = _aggregate_per_column(tables, build_sketch_aggs)
    estimate_sql = "least(hll_sketch_estimate(sketch), n_filled) AS approx_distinct"
    return sketches_df.selectExpr(*COLUMN_KEY, "n_filled", estimate_sql)


def quartiles(tables: Tables, tolerance: float = 0.0) -> DataFrame:
    """Compute the count, min, max and quartiles of every numeric column.

    Quartiles are exact unless `tolerance` is nonzero.
    """
    column_keys, values_df = _stack_numeric_columns(tables)
    quantiles = compute_quantiles(values_df, (0, *QUARTILES, 1), tolerance=tolerance)
    summaries = [
        quantiles.get((series, ALL_PERIODS), (0, [None] * 5))
        for series in range(len(column_keys))
    ]
    return create_small_dataframe(
        values_df.sparkSession,
        [(*key, count, *stats) for key, (count, stats) in zip(column_keys, summaries)],
        "table_name string, column_name string, n long,"
        " min_value double, p25 double, p50 double, p75 double, max_value double",
    )


def describe(tables: Tables) -> DataFrame:
    """Return exact `quartiles` plus each numeric column's mean and sample standard deviation."""
    column_keys, values_df = _stack_numeric_columns(tables)
    spark = values_df.sparkSession
    quartiles_df, statistics = run_concurrently(
        spark,
        [
            lambda: quartiles(tables),
            lambda: compute_statistics(values_df, len(column_keys))[ALL_PERIODS],
        ],
    )
    moments_df = create_small_dataframe(
        spark,
        [
            (*key, *moments)
            for key, *moments in zip(column_keys, statistics.mean, statistics.variance)
        ],
        "table_name string, column_name string, mean double, variance double",
    )
    return quartiles_df.join(moments_df, COLUMN_KEY).selectExpr(
        *COLUMN_KEY,
        "n",
        "if(n > 0, mean, NULL) AS mean_value",
        "if(n > 1, sqrt(variance * n / (n - 1)), NULL) AS std",
        *("min_value", "p25", "p50", "p75", "max_value"),
    )


def profile(tables: Tables) -> DataFrame:
    """Profile each column: null, distinct and zero counts, mode, min, max and mean.

    Also reports the total and duplicate row counts of the column's table.
    """
    value_counts = {name: _count_values(df) for name, df in tables.items()}
    frequencies_df = union_with_source_label(value_counts, "table_name")
    stats_df = frequencies_df.groupBy("table_name", "ordinal").agg(
        expr("sum(n) AS n_filled"),
        expr("count(*) AS n_distinct"),
        expr("min(struct(-n AS rarity, text, whole, number)) AS top"),
        expr("sum(if(number = 0, n, 0)) AS n_zero"),
        expr("min(number) AS min_value"),
        expr("max(number) AS max_value"),
        expr("sum(number * n) / sum(n) AS mean_value"),
    )
    columns_df = union_with_source_label(
        {name: _columns_with_row_counts(df) for name, df in tables.items()},
        "table_name",
    )
    return columns_df.join(stats_df, ["table_name", "ordinal"], "left").selectExpr(
        *COLUMN_KEY,
        "n_rows",
        "n_repeated_rows",
        "n_rows - coalesce(n_filled, 0) AS n_null",
        "coalesce(n_distinct, 0) AS n_distinct",
        "top.text AS top_text",
        "top.number AS top_number",
        "coalesce(-top.rarity, 0) AS top_count",
        "if(is_numeric, coalesce(n_zero, 0), NULL) AS n_zero",
        "min_value",
        "max_value",
        "mean_value",
    )


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _quote_column(field: StructField) -> str:
    if isinstance(field.dataType, FractionalType):
        return f"nanvl(`{field.name}`, NULL)"
    return f"`{field.name}`"


def _struct_sql(fields: Mapping[str, str]) -> str:
    return f"struct({', '.join(f'{sql} AS {name}' for name, sql in fields.items())})"


def _indexed_array_sql(records: Sequence[Mapping[str, str]]) -> str:
    """Build SQL for an array of structs, one per record, each with a 1-based `ordinal`."""
    structs = [
        _struct_sql({"ordinal": str(n), **fields})
        for n, fields in enumerate(records, 1)
    ]
    return f"array({', '.join(structs)})"


def _aggregate_per_column(
    tables: Tables, build_aggs: Callable[[StructField, str], dict[str, str]]
) -> DataFrame:
    """Run one aggregation per table and return one row per column.

    `build_aggs` returns a column's aggregate SQL expressions, keyed by output name.
    """

    def aggregate_table(df: DataFrame) -> DataFrame:
        records = [
            {
                "column_name": f"'{field.name}'",
                **build_aggs(field, _quote_column(field)),
            }
            for field in df.schema
        ]
        return df.selectExpr(f"inline({_indexed_array_sql(records)})")

    stats_df = union_with_source_label(
        {name: aggregate_table(df) for name, df in tables.items()}, "table_name"
    )
    return stats_df.select(
        *COLUMN_KEY, *[c for c in stats_df.columns if c not in COLUMN_KEY]
    )


def _stack_numeric_columns(tables: Tables) -> tuple[list[tuple[str, str]], DataFrame]:
    """Return the (table, column) keys of all numeric columns and their unpivoted values.

    Each value's `series` is the index of its column in the key list.
    """
    numeric_by_table = {
        table: (df, numeric_columns(df)) for table, df in tables.items()
    }
    column_keys = [
        (table, column)
        for table, (_, columns) in numeric_by_table.items()
        for column in columns
    ]
    return column_keys, unpivot_tables(numeric_by_table.values())


def _count_values(df: DataFrame) -> DataFrame:
    """Count the occurrences of each non-null value in each column.

    Values are stored in a string, bigint or double field, by type, to preserve precision.
    """
    null_fields = {
        "text": "string(NULL)",
        "whole": "bigint(NULL)",
        "fraction": "double(NULL)",
    }

    def build_typed_fields(field: StructField) -> dict[str, str]:
        if isinstance(field.dataType, IntegralType):
            return {**null_fields, "whole": f"bigint({_quote_column(field)})"}
        if _is_numeric(field):
            return {**null_fields, "fraction": f"double({_quote_column(field)})"}
        return {**null_fields, "text": f"string({_quote_column(field)})"}

    return (
        df.selectExpr(
            f"inline({_indexed_array_sql([build_typed_fields(field) for field in df.schema])})"
        )
        .groupBy("ordinal", *null_fields)
        .agg(expr("count(*) AS n"))
        .withColumn("number", expr("coalesce(double(whole), fraction)"))
        .filter("text IS NOT NULL OR number IS NOT NULL")
    )


def _columns_with_row_counts(df: DataFrame) -> DataFrame:
    row_frequencies_df = df.groupBy(*df.columns).agg(expr("count(*) AS _copies"))
    counts_df = row_frequencies_df.selectExpr(
        "coalesce(sum(_copies), 0) AS n_rows",
        "coalesce(sum(_copies - 1), 0) AS n_repeated_rows",
    )
    column_metadata = [
        {"column_name": f"'{field.name}'", "is_numeric": str(_is_numeric(field))}
        for field in df.schema
    ]
    return counts_df.selectExpr("*", f"inline({_indexed_array_sql(column_metadata)})")
