"""Read and write CSV files with headers, preserving string values on a round trip."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when
from pyspark.sql.types import StringType, StructField, StructType

from courtsight.sources.tables import InputError

# Maps lowercase headers in league exports to their table column names.
HEADER_ALIASES = {
    "year": "season",
    "min": "mins",
    "minutes": "mins",
    "postminutes": "postmins",
    "name": "tmname",
    "rank": "confrank",
    "round": "rnd",
    "seeded": "placed",
}

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "recursiveFileLookup": True,
}


def write_csv(
    rows: DataFrame,
    path: str,
    *,
    quote_all: bool = False,
    line_end: str = "\n",
    partition_by: Sequence[str] = (),
) -> None:
    """Write `rows` to a new directory of UTF-8 CSV files, with nulls as empty fields."""
    writer = rows.write.options(**_CSV_OPTIONS, quoteAll=quote_all, lineSep=line_end)
    writer.partitionBy(*partition_by).csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read `write_csv` output with its original `schema`, keeping empty strings distinct from null.

    Values may span multiple lines. Each file was written by one task and is read by one task.
    """
    # Spark reads a quoted empty field as null by default. A custom nullValue disables that.
    options = {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"}
    reader = spark.read.options(**options, enforceSchema=False, mode="FAILFAST")
    return reader.schema(schema).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    aliases: Mapping[str, str] = HEADER_ALIASES,
    *,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, and cast it to `schema`.

    Columns are matched by header name, ignoring order and case, and extra columns are dropped.
    Empty fields become null. A missing file or column raises `InputError` immediately. An invalid
    value, a wrong field count or a mismatched header fails the job when the data is read.

    By default, any mix of LF, CRLF and CR terminates rows, blank lines are skipped, and large files
    are split across tasks. `multi_line` allows line breaks in quoted values, but uses one task per
    file and requires every row in a file to have the same line ending as its header.
    """
    options = {**_CSV_OPTIONS, "multiLine": multi_line}
    try:
        raw_schema = spark.read.options(**options).csv(path).schema
    except AnalysisException as error:
        raise InputError(f"no CSV file to read at {path}") from error

    names = [aliases.get(name.lower(), name.lower()) for name in raw_schema.names]
    missing = [name for name in schema.names if names.count(name) != 1]
    if missing:
        raise InputError(
            f"{path} needs exactly one column each for: {', '.join(missing)}"
        )

    reader = spark.read.options(**options, enforceSchema=False, mode="FAILFAST").schema(
        raw_schema
    )
    return (
        reader.csv(path)
        .toDF(*names)
        .select(*[_cast_or_fail(field, path) for field in schema])
    )


def _cast_or_fail(field: StructField, path: str) -> Column:
    raw_value = col(field.name)
    if isinstance(field.dataType, StringType):
        return raw_value
    message = f"{path}: column {field.name} needs {field.dataType.simpleString()} values, not "
    cast_error = when(
        raw_value.isNotNull(), raise_error(concat(lit(message), raw_value))
    )
    return coalesce(raw_value.try_cast(field.dataType), cast_error).alias(field.name)
