"""Corpus table readers and helpers for joining results back to their documents."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

DOCUMENT_TYPES = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "long",
}
LABEL_TYPES = {"doc_id": "long", "quality": "int"}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from `data_dir`."""
    return _read(spark, f"{data_dir}/documents.parquet", DOCUMENT_TYPES)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `labels` table, which marks some documents as good (1) or bad (0)."""
    return _read(spark, f"{data_dir}/labels.parquet", LABEL_TYPES)


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer vocabulary under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return `text_or_empty` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for rows whose `doc_id` hashes to `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def lot(salt: str, seed: int, *columns: str) -> Column:
    """Return a hash-based pseudorandom value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(f"{salt} {seed}"), *columns), 11) / 2.0**53


def document_key(*extra_cols: str) -> Column:
    """Build an (id, content hash) key that distinguishes documents with null or duplicate ids."""
    return struct(col("doc_id"), xxhash64("text", *extra_cols).alias("content"))


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table that is unique on `join_keys`, allowing AQE to handle skew.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a
    shuffle and the next operator does not rely on the join's partitioning. A null-safe comparison
    ensures both, because it shuffles on different expressions than an aggregation on the same keys.
    """
    aliases = {name: f"_{name}_listed" for name in join_keys}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def enrich_documents(
    docs: DataFrame,
    lookup_df: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    join_key: Column | None = None,
) -> DataFrame:
    """Left join `docs` to `lookup_df` and add the columns returned by `derive_columns`.

    `derive_columns` receives the matching row as a struct, or null if there is no match.
    `lookup_df` must be unique on its `document` column.
    """
    # Projecting the key as a separate column lets Spark prune `text` if it is unused downstream.
    key_col = make_temp_column_name(docs)
    keyed = docs.withColumn(key_col, document_key() if join_key is None else join_key)
    match_col = make_temp_column_name(keyed)
    struct_df = lookup_df.select(struct("*").alias(match_col))
    joined = keyed.join(
        struct_df, col(key_col).eqNullSafe(col(match_col)["document"]), "left"
    )
    return joined.withColumns(dict(derive_columns(col(match_col)))).drop(
        key_col, match_col
    )


def filter_documents_by_key(docs: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose key appears in the `document` column of `selected_df`."""
    key_col = make_temp_column_name(docs)
    keys = selected_df.select(col("document").alias(key_col)).distinct()
    return docs.join(keys, document_key().eqNullSafe(col(key_col)), "left_semi")


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    return "_" * (max(map(len, df.columns), default=0) + 1)


def _read(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    typed_cols = [col(name).cast(dtype).alias(name) for name, dtype in schema.items()]
    return spark.read.parquet(path).select(*typed_cols)
