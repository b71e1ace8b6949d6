"""Parse league roster CSV files, which have per-file headers and may contain malformed lines.

Spark's CSV reader assumes one header for all files and silently repairs stray quotes, so lines
are split and validated with built-in string functions instead.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

# Maps each roster column to its lowercase CSV header.
ROSTER_HEADERS = {
    "playerid": "playerid",
    "season": "year",
    "stint": "stint",
    "tmid": "tmid",
    "lgid": "lgid",
}
_INTEGER_COLUMNS = ("season", "stint")

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def roster_lines(files_df: DataFrame) -> DataFrame:
    """Parse each non-empty line after a file's header into a row, in batch or streaming mode.

    `is_good` is true if the line is correctly quoted, has as many fields as the header, and all
    five roster fields are present and valid. Otherwise, those five fields are null.
    """
    lines = split(regexp_replace("csv_text", "\\A\ufeff", ""), "\r?\n")
    header = transform(_fields(get("lines", 0)), lambda field: lower(_unquote(field)))
    positions = [
        array_position("header", header_name).cast("int").alias(column)
        for column, header_name in ROSTER_HEADERS.items()
    ]
    parsed_df = (
        files_df.withColumn("lines", lines)
        .withColumn("header", header)
        .withColumns({"width": array_size("header"), "places": struct(*positions)})
        .select("file_id", "received_at", "width", "places", posexplode("lines"))
        .filter((col("pos") > 0) & (col("col") != ""))
        .withColumns({"line_no": col("pos") + 1, "raw_line": col("col")})
        .withColumn("fields", _fields(col("raw_line")))
        .withColumns({column: _parse_column(column) for column in ROSTER_HEADERS})
    )
    all_not_null = reduce(and_, (col(column).isNotNull() for column in ROSTER_HEADERS))
    validated_df = parsed_df.withColumn(
        "is_good", all_not_null & array_size("fields").eqNullSafe(col("width"))
    )
    values = [
        when(col("is_good"), col(column)).alias(column) for column in ROSTER_HEADERS
    ]
    return validated_df.select(
        "file_id", "line_no", "is_good", *values, "received_at", "raw_line"
    )


def select_valid_lines(lines_df: DataFrame) -> DataFrame:
    """Return valid, typed entries from `roster_lines` with their source and receipt time."""
    return lines_df.filter("is_good").drop("is_good", "raw_line")


def select_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the location and raw text of each rejected line, so the sender can fix the file."""
    return lines_df.filter(~col("is_good")).select("file_id", "line_no", "raw_line")


def _fields(line: Column) -> Column:
    """Split a line into fields, keeping quotes. Return null if a quote is misplaced or unclosed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1)
    return when(line.rlike(_VALID_LINE_PATTERN), fields)


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)


def _parse_column(column: str) -> Column:
    """Return a roster column's typed value, or null if it is missing, empty or malformed."""
    raw_value = _unquote(get("fields", col("places")[column] - 1))
    if column in _INTEGER_COLUMNS:
        return when(raw_value.rlike(r"\A[0-9]{1,9}\z"), raw_value.try_cast("int"))
    return when(raw_value != "", raw_value)
