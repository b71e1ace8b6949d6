"""An incremental suffix array index, using the logarithmic method of Bentley and Saxe (1980).

Each new batch gets its own sparse suffix array, which is merge-joined with every existing level to
find matches. Levels of equal size are then merged, so n suffixes need at most log2(n) + 1 levels.

A level is a Parquet table of suffixes, bucketed and sorted by prefix. All levels use the same
bucketing, so neither scans nor merges shuffle them. Suffixes with the same prefix are aggregated
into one entry, so a frequent passage takes no more space than any other.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from courtsight.llm.corpus import document_key, join_lookup, text_bytes
from courtsight.llm.scratch import COMPRESSION, releasing_shuffles, store, workspace
from courtsight.llm.suffixes import HASHED_BYTES, sample_suffixes
from courtsight.sources.folders import Folder

MIN_LENGTH = 400
# Maximum sort key length in bytes. Unrelated texts rarely share a prefix this long.
MAX_DEPTH = 64

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Level:
    """Metadata for one suffix array: its table name, DDL schema and entry count."""

    name: str
    columns: str
    entries: int

    @property
    def size_class(self) -> int:
        """The power-of-two size tier. Levels in the same tier are treated as equal in size."""
        return self.entries.bit_length()


@dataclass(frozen=True)
class Manifest:
    """Index metadata: settings, levels from largest to smallest, and each batch's match table."""

    min_length: int
    depth: int
    buckets: int
    levels: list[Level] = field(default_factory=list)
    matches: list[str] = field(default_factory=list)


class SuffixIndex:
    """A single-writer suffix index stored in `folder`. Starts empty if no index exists there.

    `min_length` is the shortest repeat that must be detected. `buckets` is the number of tasks per
    level and defaults to the shuffle partition count. An existing index keeps its bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._folder = Folder(spark, folder).absolute()
        self._own_levels: dict[Level, Folder] = {}
        if latest_version := (self._folder / "manifest").latest_version():
            saved = json.loads((latest_version / _MANIFEST).read_text())
            self.manifest = Manifest(
                **saved | {"levels": [Level(**x) for x in saved["levels"]]}
            )
        else:
            depth = max(HASHED_BYTES, min(MAX_DEPTH, min_length // 5))
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self.manifest = Manifest(min_length, depth, buckets)
        if self.manifest.min_length != min_length:
            raise ValueError(
                f"{folder} indexes repeats of {self.manifest.min_length} bytes"
            )

    def add(self, docs: DataFrame) -> None:
        """Index a batch and record its matches, both within the batch and with earlier batches.

        The manifest is written last, so an interrupted call leaves the index unchanged.
        """
        texts = docs.select(
            document_key().alias("document"), text_bytes().alias("text")
        )
        sampled = sample_suffixes(texts, self.manifest.min_length, self.manifest.depth)
        location = struct(*sampled.drop("prefix").columns).alias("place")
        matches_dir = f"matches-{uuid.uuid4().hex}"
        with workspace(self._spark, "suffixes") as scratch, releasing_shuffles(
            self._spark
        ):
            suffixes = store(sampled.select("prefix", location), "batch", scratch)
            entries = suffixes.groupBy("prefix").agg(
                F.sum("place.copies").alias("occurrences"),
                F.min("place").alias("place"),
            )
            new_level = self._write(
                entries.repartition(self.manifest.buckets, "prefix")
            )
            repeated = store(self.merge_scan(new_level), "repeated", scratch)
            matches = join_lookup(
                suffixes, repeated.select("prefix"), ["prefix"], "left_semi"
            )
            matches = matches.unionByName(repeated.filter("place IS NOT NULL"))
            matches = matches.select(xxhash64("prefix").alias("match"), "place.*")
            matches.write.parquet(
                (self._folder / matches_dir).path, compression=COMPRESSION
            )

        levels = [*self.manifest.levels, new_level]
        while len(levels) > 1 and levels[-1].size_class >= levels[-2].size_class:
            levels.append(self._merge(levels.pop(), levels.pop()))
        all_matches = [*self.manifest.matches, matches_dir]
        self._commit(replace(self.manifest, levels=levels, matches=all_matches))

    def matches(self, since_batch: int = 0) -> DataFrame:
        """Return one row per sampled suffix with a repeated prefix; `match` is the prefix hash.

        With `since_batch`, return only the matches that involve that batch or a later one.
        """
        paths = [(self._folder / name).path for name in self.manifest.matches]
        if since_batch >= len(paths):
            raise ValueError(f"the index has no batch {since_batch}")
        all_matches = self._spark.read.parquet(*paths)
        if since_batch == 0:
            return all_matches
        recent_keys = (
            self._spark.read.parquet(*paths[since_batch:]).select("match").distinct()
        )
        return join_lookup(all_matches, recent_keys, ["match"], "left_semi")

    def merge_scan(self, new_level: Level) -> DataFrame:
        """Find the prefixes of `new_level` that repeat in it or in existing levels, in one pass.

        If a prefix occurred exactly once before, return that `place`, as it is now a match too.
        """
        scanned = self._read(new_level)
        null_location = lit(None).cast(scanned.schema["place"].dataType)
        scanned = scanned.withColumns({"earlier": lit(0), "place": null_location})
        for level in self.manifest.levels:
            level_df = self._read(level).toDF("prefix", "in_level", "place_in_level")
            scanned = scanned.join(level_df.hint("merge"), "prefix", "left").selectExpr(
                "prefix",
                "occurrences",
                "earlier + coalesce(in_level, 0) AS earlier",
                "coalesce(place_in_level, place) AS place",
            )
        repeated = scanned.filter("occurrences + earlier > 1")
        return repeated.selectExpr("prefix", "if(earlier = 1, place, NULL) AS place")

    def _merge(self, newer: Level, older: Level) -> Level:
        older_df = self._read(older).toDF("prefix", "further", "other_place")
        merged = self._read(newer).join(older_df.hint("merge"), "prefix", "full")
        return self._write(
            merged.selectExpr(
                "prefix",
                "coalesce(occurrences, 0) + coalesce(further, 0) AS occurrences",
                "coalesce(place, other_place) AS place",
            )
        )

    def _write(self, entries: DataFrame) -> Level:
        name = f"level-{uuid.uuid4().hex}"
        folder = self._folder / name
        writer = entries.write.bucketBy(self.manifest.buckets, "prefix").sortBy(
            "prefix"
        )
        writer = writer.option("parquet.enable.dictionary", False)
        with self._passing_table() as table:
            writer.saveAsTable(
                table, "parquet", path=folder.path, compression=COMPRESSION
            )
            level_df = self._spark.table(table)
            level = Level(name, level_df.schema.toDDL(), level_df.count())
        self._own_levels[level] = folder
        return level

    def _read(self, level: Level) -> DataFrame:
        layout = f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self.manifest.buckets} BUCKETS"
        with self._passing_table() as table:
            statement = f"CREATE TABLE {table} ({level.columns}) USING parquet {layout}"
            self._spark.sql(
                statement + " LOCATION {path}", path=(self._folder / level.name).path
            )
            return self._spark.table(table)

    @contextmanager
    def _passing_table(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark reads bucketing only from its catalog. Dropping an external table keeps its files.
        """
        table = f"suffix_level_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _commit(self, manifest: Manifest) -> None:
        """Commit `manifest` and delete the superseded levels that this instance wrote."""
        version = (self._folder / "manifest").next_version()
        (version / _MANIFEST).write_text(json.dumps(asdict(manifest)))
        version.mark_complete()
        self.manifest = manifest
        for level in self._own_levels.keys() - manifest.levels:
            self._own_levels.pop(level).remove()
