"""Best-fit packing of documents into training sequences, planned from a length histogram.

Best-fit decreasing (Ding et al., 2024, "Fewer Truncations Improve Language Modeling") treats pieces
of equal length as interchangeable. It can therefore run on their counts, in time and memory that
depend only on the sequence length. Each piece is then assigned a slot by its rank within its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from courtsight.llm.batches import Batches, slice_text_batches
from courtsight.llm.corpus import text_or_empty
from courtsight.llm.scratch import store
from courtsight.llm.tokenizer import ID_TYPE, encoder_factory
from courtsight.runtime import create_small_dataframe

SEQUENCE_LENGTH = 2048

# Pieces are ranked in at most this many hash buckets (cells), plus one per length, to avoid skew on
# common lengths. The bucket table is broadcast.
_MAX_CELLS = 1 << 16
_MIN_CELL_ROWS = 128

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


class SlotRange(NamedTuple):
    """Slots for pieces of a given `length` with ranks in [`first_rank`, `end_rank`).

    Sequences from `first_sequence` on each hold `per_sequence` pieces, starting at `first_offset`.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_pieces(
    docs: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
    vocabulary: str | None = None,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it only if it exceeds `sequence_length`.

    Returns `doc_id`, `piece` (zero-based), `start`, `length` and `ids` (little-endian 32-bit
    integers). Only a document's first piece can be shorter than a full sequence. Null or empty text
    yields just `end_id`, and very long text yields many pieces. Duplicate rows and null IDs are
    processed like any other row. Special-token strings are encoded as special tokens unless
    `specials_as_text` is set. Other columns are ignored.
    """
    get_encoder = encoder_factory(docs.sparkSession, vocabulary, specials_as_text)

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in slice_text_batches(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch["doc_id"], ids, np.diff(offsets) + 1, sequence_length
            )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    schema = StructType([texts.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)])
    return texts.mapInArrow(tokenize_batches, schema)


def pack_pieces(pieces: DataFrame, sequence_length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add a zero-based `sequence_id` and gapless `offset` to (`doc_id`, `piece`, `length`) rows.

    Applies best-fit decreasing to the whole table. Length ties are broken by `doc_id` and `piece`,
    so the result is independent of partitioning. Duplicate rows each get their own slot, and other
    columns are preserved. Raises ValueError if a length is null, non-positive or too large.
    """
    spark = pieces.sparkSession
    row_struct = struct("*").alias("row")
    pieces = store(
        pieces.drop("sequence_id", "offset").select(row_struct, "length"), "pieces"
    )

    valid_length = when(col("length").between(1, sequence_length), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(f"every piece needs a length from 1 to {sequence_length}")

    schema = ", ".join(f"{name} long" for name in SlotRange._fields)
    slots = create_small_dataframe(
        spark, plan_best_fit(histogram, sequence_length), schema
    )
    joined = _rank_within_length(pieces, histogram).join(broadcast(slots), "length")
    return joined.filter("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ordered `doc_ids` and `lengths` and concatenated `ids`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            concatenated_ids.alias("ids"),
        )
    )


def plan_best_fit(
    histogram: Mapping[int, int], sequence_length: int
) -> list[SlotRange]:
    """Plan a best-fit decreasing packing from the piece count for each length.

    Sequences with the same layout are handled as one group. Each length splits at most two groups,
    and a sequence of n tokens holds fewer than sqrt(2n) distinct lengths, so the plan has fewer
    than (2n + 1) sqrt(2n) entries regardless of the counts.
    """
    groups = [(sequence_length, 0, sum(histogram.values()))]
    plan = []
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            capacity, first_seq, n_seqs = groups.pop(bisect_left(groups, (length,)))
            per_seq = min(capacity // length, count - rank)
            n_used = min(n_seqs, (count - rank) // per_seq)
            end_rank = rank + n_used * per_seq
            plan.append(
                SlotRange(
                    length,
                    rank,
                    end_rank,
                    first_seq,
                    per_seq,
                    sequence_length - capacity,
                )
            )
            insort(groups, (capacity - per_seq * length, first_seq, n_used))
            if n_used < n_seqs:
                insort(groups, (capacity, first_seq + n_used, n_seqs - n_used))
            rank = end_rank
    return plan


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    """Split concatenated token `ids` into pieces, aligned to the end of each document."""
    piece_counts = -(-doc_lengths // max_length)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = (
        np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
    )
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * max_length
    start = np.maximum(end - max_length, 0)
    byte_offsets = np.append(0, np.cumsum(end - start)) * ID_TYPE.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(doc_idx), buffers).cast(
                pa.binary()
            ),
        }
    )


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` per length: the hash bucket's offset plus the position within it."""
    rows_per_bucket = max(_MIN_CELL_ROWS, -(-sum(histogram.values()) // _MAX_CELLS))
    bucket_counts = [
        (length, -(-count // rows_per_bucket)) for length, count in histogram.items()
    ]
    bucket_counts = create_small_dataframe(
        pieces.sparkSession, bucket_counts, "length long, cells long"
    )
    bucket = pmod(xxhash64("row.doc_id", "row.piece"), "cells")
    bucketed = pieces.join(broadcast(bucket_counts), "length").withColumn(
        "cell", bucket
    )

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("cell"))
    bucket_sizes = bucketed.groupBy("length", "cell").count()
    offsets = bucket_sizes.select(
        "length", "cell", (running_total - col("count")).alias("earlier")
    )

    bucket_window = Window.partitionBy("length", "cell").orderBy(
        "row.doc_id", "row.piece"
    )
    numbered = bucketed.withColumn("number", row_number().over(bucket_window))
    ranked = numbered.join(broadcast(offsets), ["length", "cell"])
    return ranked.selectExpr("row", "length", "earlier + number - 1 AS rank")
