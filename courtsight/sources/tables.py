"""Read and validate input tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from courtsight.runtime import run_concurrently
from courtsight.sources.folders import Folder, version_globs_from
from courtsight.sources.schemas import SCHEMAS


class InputError(ValueError):
    """Raised when an input is missing or does not match its declared schema."""


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of a table's latest loaded version, falling back to `<table>.parquet`."""
    latest = Folder(spark, f"{data_dir}/{name}").latest_version()
    return latest.path if latest else f"{data_dir}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the input directory."""
    return Folder(spark, table_path(spark, data_dir, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, data_dir, name))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and future files as a stream.

    Files may arrive in the table directory or as a new version from a load job. A new version
    repeats rows from the previous one, so the consumer must deduplicate.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if latest := Folder(spark, f"{data_dir}/{name}").latest_version():
        globs = [
            f"{name}/{pattern}"
            for pattern in version_globs_from(latest.path.rpartition("/")[2])
        ]
    else:
        globs = [f"{name}.parquet", f"{name}/v*"]
    return reader.parquet(f"{data_dir}/{{{','.join(globs)}}}")


def validate_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Raise a single `InputError` listing any missing tables, missing columns and type mismatches.

    With an explicit schema, a missing column is read as null and could silently empty a training set.
    """
    checks = [partial(_find_table_errors, spark, data_dir, name) for name in names]
    if errors := list(chain.from_iterable(run_concurrently(spark, checks))):
        raise InputError("; ".join(errors))


def _find_table_errors(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    path = table_path(spark, data_dir, name)
    if not has_table(spark, data_dir, name):
        return [f"{name}: nothing at {path}"]
    actual_types = {
        column.lower(): dtype for column, dtype in spark.read.parquet(path).dtypes
    }
    errors = []
    for field in SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{name}.{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return errors
