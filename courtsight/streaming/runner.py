"""Run streaming queries and manage the live tables they write to."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtsight.operators.panel import get_latest_rows
from courtsight.runtime import cached
from courtsight.sources.folders import Folder
from courtsight.sources.outputs import Outputs

# ID of the empty initial batch that establishes a table's schema.
_INITIAL_BATCH_ID = -1
_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, a query processes all available data and then stops.

    If `every` is an interval such as '1 minute', the query polls for new files until stopped.
    """

    files_per_batch: int | None = 1000
    every: str | None = None


class LiveTable(NamedTuple):
    """A merge-on-read Parquet table, partitioned by `batch_id`, with one current row per `key`.

    All streaming state lives in Spark's state store, so a micro-batch appends its changed rows
    without reading the table. Reads return each key's row from its latest batch. Replaying a batch
    appends identical rows, so it is idempotent for readers. Batch writes are not atomic: a reader
    may see some keys of a batch before others.
    """

    name: str
    key: Sequence[str]

    def exists(self, outputs: Outputs) -> bool:
        """Return whether the table has been initialized."""
        return self._batch(outputs, _INITIAL_BATCH_ID).is_complete()

    def upsert(self, outputs: Outputs, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows of one micro-batch."""
        changes_df.write.mode("append").parquet(self._batch(outputs, batch_id).path)

    def read(self, outputs: Outputs) -> DataFrame:
        """Return the latest row for each key."""
        changes_df = outputs.spark.read.parquet((outputs.folder / self.name).path)
        return get_latest_rows(changes_df, self.key, ["batch_id"]).select(
            changes_df.drop("batch_id").columns
        )

    def follow(self, outputs: Outputs) -> DataFrame:
        """Return a change stream of all upserted rows, with at-least-once delivery."""
        spark = outputs.spark
        path = (outputs.folder / self.name).path
        schema = spark.read.parquet(self._batch(outputs, _INITIAL_BATCH_ID).path).schema
        return (
            spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    def _batch(self, outputs: Outputs, batch_id: int) -> Folder:
        return outputs.folder / self.name / f"batch_id={batch_id}"


class StreamSpec(NamedTuple):
    """A stream of `updates`, its target `table` and an optional micro-batch transform, `finish`."""

    table: LiveTable
    updates: DataFrame
    finish: Callable[[DataFrame], DataFrame] | None = None

    def begin(self, outputs: Outputs) -> LiveTable:
        """Initialize the table if needed, so it is readable before any data arrives."""
        if not self.table.exists(outputs):
            empty_df = outputs.spark.createDataFrame([], self.updates.schema).limit(0)
            empty_df = empty_df if self.finish is None else self.finish(empty_df)
            self.table.upsert(outputs, empty_df, _INITIAL_BATCH_ID)
        return self.table

    def start(self, outputs: Outputs, trigger_config: Pace) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint in the output directory."""

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self.finish is None:
                self.table.upsert(outputs, batch_df, batch_id)
            else:
                with cached(batch_df):
                    self.table.upsert(outputs, self.finish(batch_df), batch_id)

        trigger = (
            {"processingTime": trigger_config.every}
            if trigger_config.every
            else {"availableNow": True}
        )
        checkpoint_path = (
            outputs.folder / "checkpoints" / self.begin(outputs).name
        ).path
        writer = self.updates.writeStream.outputMode("update").foreachBatch(
            upsert_batch
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )


def run_streams(
    outputs: Outputs, trigger_config: Pace, *streams: StreamSpec
) -> DataFrame:
    """Run the given streams and return the last stream's target table.

    With an available-now trigger, the streams run sequentially. With a processing-time trigger,
    they run concurrently, and all are stopped as soon as one stops or fails.
    """
    queries = []
    try:
        for stream in streams:
            queries.append(stream.start(outputs, trigger_config))
            if not trigger_config.every:
                queries[-1].awaitTermination()
        while all(query.isActive for query in queries):
            time.sleep(_POLL_SECONDS)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        query.awaitTermination()
    return streams[-1].table.read(outputs)
