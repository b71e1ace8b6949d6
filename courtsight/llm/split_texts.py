"""Texts tokenized once, so that word counts and vocabulary lookups do not have to rescan them.

Each chunk of texts is dictionary-encoded: its distinct words are sorted by checksum, and the texts
are stored as indices into that dictionary. Each checksum range is a bucket, and a chunk's words for
one bucket are packed into a single row, called a parcel. Spark thus shuffles one row per parcel
instead of one per word, even the most frequent word is shuffled only once per chunk, and no
vocabulary is collected or broadcast. A bucket's parcels are read as a stream.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from courtsight.llm.batches import Batches, get_string_buffers, slice_text_batches
from courtsight.llm.corpus import text_or_empty
from courtsight.llm.lexicon import EncodedWords, find_word_indices
from courtsight.llm.scratch import store
from courtsight.sources.folders import Folder

# Approximate number of words per bucket, summed over all chunks.
WORDS_PER_BUCKET = 200_000

_CHECKSUM_BITS = 32
_CHUNK_SCHEMA = (
    "bounds binary, places binary, n_distinct long, text string, counts binary"
)


@dataclass(frozen=True)
class SplitTexts:
    """A materialized table of `chunks` and the number of hash `buckets` for their words."""

    chunks: DataFrame
    buckets: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        is_counted: Column,
        scratch: Folder,
        words_per_bucket: int = WORDS_PER_BUCKET,
    ) -> SplitTexts:
        """Tokenize each text in full, lowercasing ASCII letters. A null text has no words."""
        counted = is_counted.eqNullSafe(True).alias("counted")
        texts = docs.select("doc_id", text_or_empty().alias("text"), counted)
        id_type = texts.schema["doc_id"].dataType.simpleString()
        chunks = texts.mapInArrow(
            _encode_chunks, f"doc_ids array<{id_type}>, {_CHUNK_SCHEMA}"
        )
        chunks = chunks.withColumn("chunk", monotonically_increasing_id())
        chunks = store(chunks, "chunks", scratch)
        total_entries = chunks.agg(F.sum("n_distinct")).first()[0] or 0
        return cls(chunks, total_entries // words_per_bucket + 1)

    def word_counts(self) -> DataFrame:
        """Return each distinct `word` and its `count` in the texts selected by `is_counted`."""
        parcels = self._parcels(with_counts=True).drop("chunk")
        return parcels.groupBy("bucket").applyInArrow(
            _sum_bucket_counts, "word string, count long"
        )

    def encode(
        self,
        vocabulary: DataFrame,
        encode_oov: Callable[[pa.Array], np.ndarray],
        smoothing: float,
    ) -> DataFrame:
        """Encode each word as a 32-bit unit, returning `doc_id`, `text`, `known` and `log_count`.

        `vocabulary` has `word`, `count` and `unit` columns, and `encode_oov` returns the units for
        out-of-vocabulary words. For each text, `known` counts the in-vocabulary words and
        `log_count` sums log10(count + smoothing) over all words.
        """

        def look_up_words(batches: Batches) -> Batches:
            vocab_batches = []
            for batch in slice_text_batches(batches):
                vocab_batches += filter(len, [batch.filter(batch["chunk"].is_null())])
                if len(parcels := batch.filter(batch["chunk"].is_valid())):
                    yield _look_up_units(
                        parcels,
                        pa.concat_batches([*vocab_batches, batch[:0]]),
                        encode_oov,
                    )
                vocab_batches = [
                    part
                    for part in vocab_batches
                    if part["bucket"][-1] == batch["bucket"][-1]
                ]

        def encode_texts(chunk: pa.Table, lookups: pa.Table) -> pa.Table:
            lookups = lookups.sort_by("bucket")
            units = _unpack_values(lookups["units"])
            counts = _unpack_values(lookups["counts"], np.int64)
            bounds = _unpack_values(chunk["bounds"])
            word_indices = _unpack_values(chunk["places"])
            doc_indices = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
            num_docs = len(bounds) - 1
            log_counts = np.log10(counts + smoothing).take(word_indices)
            return pa.table(
                {
                    "doc_id": pc.list_flatten(chunk["doc_ids"]),
                    "text": _pack_values(units.take(word_indices), bounds),
                    "known": np.bincount(
                        doc_indices[(counts > 0).take(word_indices)], minlength=num_docs
                    ),
                    "log_count": np.bincount(doc_indices, log_counts, num_docs).astype(
                        float
                    ),
                }
            )

        bucket = shiftright(crc32("word") * self.buckets, _CHECKSUM_BITS).alias(
            "bucket"
        )
        rows = vocabulary.select(bucket, col("word").alias("text"), "unit", "count")
        rows = rows.unionByName(
            self._parcels(with_counts=False), allowMissingColumns=True
        )
        vocabulary_first = expr("2 * bucket + int(chunk IS NOT NULL)")
        rows = rows.repartition("bucket").sortWithinPartitions(vocabulary_first)
        lookups = rows.mapInArrow(
            look_up_words, "chunk long, bucket long, units binary, counts binary"
        )

        id_type = self.chunks.schema["doc_ids"].dataType.elementType.simpleString()
        grouped_chunks = self.chunks.select(
            "chunk", "doc_ids", "bounds", "places"
        ).groupBy("chunk")
        schema = f"doc_id {id_type}, text binary, known long, log_count double"
        return grouped_chunks.cogroup(lookups.groupBy("chunk")).applyInArrow(
            encode_texts, schema
        )

    def _parcels(self, with_counts: bool) -> DataFrame:
        """Return one row per `chunk` and `bucket`, with words as `text` and optional `counts`."""
        num_buckets = self.buckets
        extra_cols = ["counts"] if with_counts else []

        def split_by_bucket(batches: Batches) -> Batches:
            for chunk in (
                batch.slice(n, 1) for batch in batches for n in range(len(batch))
            ):
                words = pc.split_pattern(chunk["text"], " ").flatten()
                bucket_ids = _compute_crc32(words) * num_buckets >> _CHECKSUM_BITS
                bounds = np.flatnonzero(
                    np.diff(bucket_ids, prepend=-1, append=num_buckets)
                )
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(chunk["chunk"][0], len(bounds) - 1),
                        "bucket": bucket_ids[bounds[:-1]],
                        "text": _join_words(words, bounds),
                        **{
                            name: _pack_values(_unpack_values(chunk[name]), bounds)
                            for name in extra_cols
                        },
                    }
                )

        dictionaries = self.chunks.filter("n_distinct > 0").select(
            "chunk", "text", *extra_cols
        )
        schema = (
            "chunk long, bucket long, text string" + ", counts binary" * with_counts
        )
        return dictionaries.mapInArrow(split_by_bucket, schema)


def _encode_chunks(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        words = EncodedWords.of(batch["text"], fold_case=True)
        order = _compute_crc32(words.distinct).argsort()
        code_to_index = np.empty(len(order), np.int32)
        code_to_index[order] = np.arange(len(order))
        word_indices = code_to_index.take(words.codes)
        bounds = np.searchsorted(words.owners, np.arange(words.texts + 1))
        is_counted = (
            batch["counted"].to_numpy(zero_copy_only=False).repeat(np.diff(bounds))
        )
        counts = np.bincount(word_indices[is_counted], minlength=len(order))
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, words.texts], batch["doc_id"]),
                "bounds": [bounds.astype(np.int32).tobytes()],
                "places": [word_indices.tobytes()],
                "n_distinct": [len(order)],
                "text": _join_words(
                    words.distinct.take(order), np.array([0, len(order)])
                ),
                "counts": [counts.astype(np.int32).tobytes()],
            }
        )


def _sum_bucket_counts(parcels: Batches) -> Batches:
    words = pa.array([], pa.string())
    counts = np.zeros(0)
    for batch in slice_text_batches(parcels):
        batch_words = pc.split_pattern(batch["text"], " ").flatten()
        encoded = pa.concat_arrays([words, batch_words]).dictionary_encode()
        counts = np.append(counts, _unpack_values(batch["counts"]))
        words = encoded.dictionary
        counts = np.bincount(encoded.indices.to_numpy(), counts)
    yield pa.record_batch({"word": words, "count": counts.astype(np.int64)}).filter(
        counts > 0
    )


def _look_up_units(
    parcels: pa.RecordBatch,
    vocabulary: pa.RecordBatch,
    encode_oov: Callable[[pa.Array], np.ndarray],
) -> pa.RecordBatch:
    """Look up each parcel's words in `vocabulary` and return their packed `units` and `counts`."""
    word_lists = pc.split_pattern(parcels["text"], " ")
    words = word_lists.flatten()
    bounds = word_lists.offsets.to_numpy()
    indices = find_word_indices(words, vocabulary["text"])
    # Out-of-vocabulary words have index -1, which selects the appended 0.
    units, counts = (
        np.append(vocabulary[name].to_numpy(), 0)[indices] for name in ("unit", "count")
    )
    units[indices < 0] = encode_oov(words.filter(indices < 0))
    packed = {
        "units": _pack_values(units.astype(np.int32), bounds),
        "counts": _pack_values(counts, bounds),
    }
    return pa.record_batch(
        {"chunk": parcels["chunk"], "bucket": parcels["bucket"], **packed}
    )


def _compute_crc32(words: pa.Array) -> np.ndarray:
    """Compute each word's checksum, matching Spark's `crc32`."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(zlib.crc32, word_bytes), np.int64, len(words))


def _join_words(words: pa.Array, bounds: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(bounds, words), " ")


def _pack_values(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the values between each pair of consecutive `bounds` into one binary value."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _unpack_values(
    packed: pa.Array | pa.ChunkedArray, dtype: type = np.int32
) -> np.ndarray:
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    return (
        get_string_buffers(packed)[0].view(dtype) if len(packed) else np.zeros(0, dtype)
    )
