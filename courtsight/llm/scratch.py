"""Intermediate tables materialized in shared storage, where they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from courtsight.runtime import new_scratch_path, materialize
from courtsight.sources.folders import Folder

COMPRESSION = "zstd"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, label: str, scratch: Folder | None = None) -> DataFrame:
    """Materialize `df` and return a DataFrame that reads it back from storage.

    If a `scratch` workspace is given, the table is written there and deleted along with it.
    """
    spark = df.sparkSession
    with releasing_shuffles(spark):
        if scratch is None:
            return materialize(df, label, COMPRESSION)
        path = (scratch / f"{label}-{uuid.uuid4().hex}").path
        df.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Folder]:
    """Yield a temporary folder. Its tables are deleted on exit and must not be read afterwards."""
    folder = Folder(spark, new_scratch_path(spark, label))
    try:
        yield folder
    finally:
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when a write ends, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
