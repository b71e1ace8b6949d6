"""Versioned Parquet tables in a job's output directory."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from courtsight.runtime import new_scratch_path, materialize, run_concurrently
from courtsight.sources.folders import Folder

_SCHEMA_FILE = "_schema.json"
_PLAIN_PARQUET = {
    "parquet.enable.dictionary": "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class Outputs:
    """A single-writer store of named tables under one directory.

    Each write creates a new version, such as `<folder>/<table>/v00000001`, which supersedes the
    previous one once committed. If `folder` is omitted, a new shared scratch path is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, str(folder or new_scratch_path(spark, "output")))

    def exists(self, name: str) -> bool:
        """Return whether the table has a committed version."""
        return (self.folder / name).latest_version() is not None

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        remarks: Sequence[str] = (),
        *,
        plain: bool = False,
    ) -> DataFrame:
        """Write `rows` as a new version of the table and return them as read back from storage.

        `remarks` lists metadata columns for this write, which are stored but excluded by `read`.
        `plain` disables dictionary encoding, making measure columns larger but much faster to scan.
        """
        version = (self.folder / name).next_version()
        # Creating the schema file reserves the version and keeps an empty table readable.
        (version / _SCHEMA_FILE).write_text(rows.drop(*remarks).schema.json())
        writer = rows.write.options(**_PLAIN_PARQUET) if plain else rows.write
        writer.partitionBy(*partition_by).mode("append").parquet(version.path)
        version.mark_complete()
        return self._read_version(version, rows.schema)

    def write_all(
        self, tables: Mapping[str, DataFrame], prefix: str = ""
    ) -> dict[str, DataFrame]:
        """Write new versions of several independent tables concurrently."""
        writes = [partial(self.write, prefix + name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def replace_periods(
        self, name: str, rows: DataFrame, period_col: str = "season"
    ) -> DataFrame:
        """Overwrite the table's `period_col` partitions that are present in `rows`.

        All other partitions are copied to the new version. Returns `rows` as stored.
        """
        if not self.exists(name):
            return self.write(name, rows, [period_col])
        staged_df = materialize(rows, "periods")
        periods = [
            period for (period,) in staged_df.select(period_col).distinct().collect()
        ]
        is_replaced = col(period_col).isin(periods)
        merged_df = self.read(name).filter(~is_replaced).unionByName(staged_df)
        return self.write(name, merged_df, [period_col]).filter(is_replaced)

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of a table."""
        version = (self.folder / name).latest_version()
        if version is None:
            raise FileNotFoundError(
                f"no table '{name}' has been written to {self.folder.path}"
            )
        schema = StructType.fromJson(json.loads((version / _SCHEMA_FILE).read_text()))
        return self._read_version(version, schema)

    def _read_version(self, version: Folder, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(version.path)
        return df if df.columns == schema.names else df.select(*schema.names)
