"""Dictionary encoding of strings as dense integer codes, shared across columns and tables.

A dictionary is a DataFrame of `value` and `code`. It grows with the data, so codes are assigned in
parallel and joins use no broadcast hint: Spark broadcasts it only if its size on disk allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode

from courtsight.operators.skew import add_distributed_row_index


def build_dictionary(rows: DataFrame, *columns: str) -> DataFrame:
    """Assign zero-based codes to the columns' distinct values, null first, then by code point."""
    values_df = rows.select(explode(array(*columns)).alias("value")).distinct()
    return add_distributed_row_index(values_df, [], ["value"], "code")


def encode(rows: DataFrame, dictionary: DataFrame, column: str, into: str) -> DataFrame:
    """Encode `column` as the output column `into`; values not in the dictionary become null."""
    return _map_column_values(rows, dictionary.select("value", "code"), column, into)


def decode(rows: DataFrame, dictionary: DataFrame, column: str, into: str) -> DataFrame:
    """Decode `column` and store the original values in the output column `into`."""
    return _map_column_values(rows, dictionary.select("code", "value"), column, into)


def _map_column_values(
    rows: DataFrame, lookup_df: DataFrame, column: str, into: str
) -> DataFrame:
    joined_df = rows.join(
        lookup_df.toDF("_from", "_to"), col(column).eqNullSafe(col("_from")), "left"
    )
    return joined_df.withColumn(into, col("_to")).drop("_from", "_to")
