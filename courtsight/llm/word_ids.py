"""Encode a corpus as sequences of word ids, assigning ids only to words that meet a minimum count.

Texts are lowercased (ASCII only), split into segments at punctuation and line breaks, and then
tokenized on spaces and tabs. Words are deduplicated within each chunk of texts before they are
aggregated and mapped to ids, so common words do not become hot keys. The mapping uses a broadcast
lookup for a small vocabulary and a join for a large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from courtsight.llm.batches import Batches, get_string_buffers, slice_text_batches
from courtsight.llm.lexicon import find_word_indices
from courtsight.llm.scratch import store, workspace
from courtsight.sources.folders import Folder

PIECE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
# Sentinel id for segment boundaries and out-of-vocabulary words.
GAP_ID = 0
# A vocabulary of at most this many bytes is broadcast.
MAX_BROADCAST_BYTES = 32 << 20

_INSIDE, _AFTER_WORD, _AFTER_PIECE = range(3)
_BYTE_CLASSES = bytes(
    (
        _AFTER_PIECE
        if byte in PIECE_DELIMITERS
        else _AFTER_WORD if byte in WORD_DELIMITERS else _INSIDE
    )
    for byte in range(256)
)
# Target number of words per hash bucket when assigning ids.
_WORDS_PER_GROUP = 20_000
_BYTES_PER_WORD = 16
_SEQUENCE_COLUMNS = "ids binary, kind string"
_CHUNK_COLUMNS = "group string, words array<binary>, counts array<long>, codes binary"


@dataclass(frozen=True)
class EncodedCorpus:
    """The three materialized tables of an encoded corpus, and the bit width of its ids.

    `totals` holds the total word count `n` per `group`, including infrequent words. `vocabulary`
    holds the `group`, `word`, `count` and `id` of each frequent word; ids are unique across groups.
    `sequences` holds the encoded texts, which can be read with `read_sequences`.
    """

    totals: DataFrame
    vocabulary: DataFrame
    sequences: DataFrame
    id_bits: int

    @classmethod
    def of(cls, texts: DataFrame, min_count: int, scratch_dir: Folder) -> EncodedCorpus:
        """Encode rows with a non-null `group` and binary `text`, scanning the input only once."""
        with workspace(texts.sparkSession, "chunks") as staging_dir:
            chunks = texts.mapInArrow(_tokenize_chunks, _CHUNK_COLUMNS)
            chunks = chunks.withColumn("chunk", monotonically_increasing_id())
            chunks = store(chunks, "chunks", staging_dir)
            num_words = aggregate("counts", lit(0).cast("long"), lambda acc, x: acc + x)
            totals = store(
                chunks.groupBy("group").agg(F.sum(num_words).alias("n")),
                "n",
                scratch_dir,
            )

            exploded = chunks.select("group", inline(arrays_zip("words", "counts")))
            word_counts = exploded.groupBy("group", col("words").alias("word"))
            word_counts = word_counts.agg(F.sum("counts").alias("count"))
            frequent = store(
                word_counts.filter(col("count") >= min_count), "frequent", staging_dir
            )
            vocabulary = store(_assign_word_ids(frequent), "vocabulary", scratch_dir)
            size_bytes = (
                f"sum(octet_length(word) + octet_length(group) + {_BYTES_PER_WORD})"
            )
            size_bytes, max_id = vocabulary.selectExpr(size_bytes, "max(id)").first()
            encode = (
                _encode_with_lookup
                if (size_bytes or 0) <= MAX_BROADCAST_BYTES
                else _encode_with_join
            )
            sequences = store(encode(chunks, vocabulary), "sequences", scratch_dir)
        return cls(totals, vocabulary, sequences, (max_id or 1).bit_length())


def read_sequences(batches: Batches) -> Iterator[np.ndarray]:
    """Yield one array of word ids per chunk of texts."""
    for batch in batches:
        for ids, dtype in zip(batch["ids"], batch["kind"]):
            yield np.frombuffer(ids.as_py(), dtype.as_py())


def _tokenize_chunks(batches: Batches) -> Batches:
    """Yield the distinct `words`, their `counts` and the `codes` per batch slice and `group`."""
    for batch in slice_text_batches(batches):
        for group in pc.unique(batch["group"]):
            words, codes = _split(batch["text"].filter(pc.equal(batch["group"], group)))
            offsets = [0, len(words)]
            yield pa.record_batch(
                {
                    "group": [group.as_py()],
                    "words": pa.ListArray.from_arrays(offsets, words.cast(pa.binary())),
                    "counts": pa.ListArray.from_arrays(offsets, np.bincount(codes)[1:]),
                    "codes": [codes.tobytes()],
                }
            )


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a word dictionary and 1-based codes, with `GAP_ID` between segments."""
    data, text_offsets = get_string_buffers(texts)
    lowercased = (
        np.insert(data, text_offsets[1:], PIECE_DELIMITERS[0]).tobytes().lower()
    )
    byte_classes = np.frombuffer(lowercased.translate(_BYTE_CLASSES), np.uint8)
    boundaries = np.flatnonzero(np.diff(byte_classes == _INSIDE, prepend=False))
    starts = boundaries[::2]
    offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2]))
    word_bytes = lowercased.translate(None, PIECE_DELIMITERS + WORD_DELIMITERS)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_bytes)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[
        np.searchsorted(starts, np.flatnonzero(byte_classes == _AFTER_PIECE))
    ] = True
    codes = np.insert(
        words.indices.to_numpy() + 1, np.flatnonzero(is_segment_start), GAP_ID
    )
    return words.dictionary, codes


def _assign_word_ids(words: DataFrame) -> DataFrame:
    """Add a unique, nearly contiguous `id` starting at 1.

    Ids are assigned per hash bucket, so no task processes more than a few buckets.
    """
    num_buckets = words.count() // _WORDS_PER_GROUP + 1
    bucket = pmod(xxhash64("group", "word"), lit(num_buckets))
    row_num = row_number().over(Window.partitionBy(bucket).orderBy("group", "word"))
    return words.withColumn("id", (row_num - 1).cast("long") * num_buckets + bucket + 1)


def _encode_with_lookup(chunks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    vocab_by_group = (
        vocabulary.select("group", "word", "id").toArrow().group_by("group")
    )
    vocab_by_group = vocab_by_group.aggregate([("word", "list"), ("id", "list")])
    vocab_bc = chunks.sparkSession.sparkContext.broadcast(vocab_by_group)

    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            lookup = vocab_bc.value.take(
                pc.index_in(batch["group"], vocab_bc.value["group"])
            )
            rows = zip(
                batch["codes"], batch["words"], lookup["word_list"], lookup["id_list"]
            )
            for codes, words, vocab_words, ids in rows:
                if vocab_words.is_valid:
                    indices = find_word_indices(vocab_words.values, words.values)
                    yield _build_sequence_batch(
                        codes,
                        indices[indices >= 0],
                        ids.values.to_numpy()[indices >= 0],
                    )

    return chunks.select("group", "words", "codes").mapInArrow(
        encode_batches, _SEQUENCE_COLUMNS
    )


def _encode_with_join(chunks: DataFrame, vocabulary: DataFrame) -> DataFrame:
    def encode_batches(batches: Batches) -> Batches:
        for batch in batches:
            for codes, matches in zip(batch["codes"], batch["known"]):
                yield _build_sequence_batch(
                    codes, *(column.to_numpy() for column in matches.values.flatten())
                )

    exploded = chunks.select(
        "chunk", "group", posexplode("words").alias("place", "word")
    )
    matches_by_chunk = exploded.join(vocabulary, ["group", "word"]).groupBy("chunk")
    matches_by_chunk = matches_by_chunk.agg(
        collect_list(struct("place", "id")).alias("known")
    )
    joined = chunks.join(matches_by_chunk, "chunk").select("codes", "known")
    return joined.mapInArrow(encode_batches, _SEQUENCE_COLUMNS)


def _build_sequence_batch(
    packed_codes: pa.BinaryScalar, places: np.ndarray, ids: np.ndarray
) -> pa.RecordBatch:
    """Map a chunk's codes to word ids. `places` holds each id's index in the chunk dictionary."""
    codes = np.frombuffer(packed_codes.as_py(), np.int32)
    code_to_id = np.full(
        codes.max() + 1, GAP_ID, np.min_scalar_type(ids.max(initial=GAP_ID))
    )
    code_to_id[places + 1] = ids
    return pa.record_batch(
        {"ids": [code_to_id[codes].tobytes()], "kind": [code_to_id.dtype.str]}
    )
