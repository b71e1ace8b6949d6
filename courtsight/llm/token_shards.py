"""Binary shards of a corpus's token ids that can be read, counted and searched while compressed.

Documents are range-partitioned and sorted by id into parts, one per task, and each part is split
into shards at document boundaries. A shard is a single file containing a wavelet matrix:

    magic       the 8 bytes "WAVEMAT1"
    header      big-endian 64-bit integers: the part, the shard's token offset within that part, and
                the counts of tokens, documents, distinct ids, planes and blocks per plane
    documents   document ids, their null mask, and document end offsets
    alphabet    the distinct token ids, most frequent first
    planes      per plane: the count of set bits before each block, the block offsets, the blocks
    end         a line feed

Arrays are little-endian. The `parts` table next to the shards stores each part's start position.
It is written last, so a partially written folder cannot be opened.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    conv,
    explode,
    expr,
    monotonically_increasing_id,
    sequence,
    shiftright,
    substring,
    xxhash64,
)

from courtsight.llm.batches import Batches, slice_text_batches
from courtsight.llm.corpus import text_or_empty
from courtsight.llm.scratch import releasing_shuffles
from courtsight.llm.tokenizer import ID_TYPE, encoder_factory
from courtsight.llm.wavelet_matrix import BLOCK_BITS, BitPlane, WaveletMatrix

SHARD_TOKENS = 1 << 21
# Capped because part start positions are broadcast. Larger corpora get more shards per part.
MAX_PARTS = 1 << 20

_MAGIC = b"WAVEMAT1"
_HEADER_FIELDS = (
    "part",
    "offset",
    "tokens",
    "documents",
    "distinct",
    "planes",
    "blocks",
)
_HEADER_FORMAT = f">{len(_MAGIC)}s{len(_HEADER_FIELDS)}q"
# Position lookups are joined to shards on bins of 2 ** _SPAN_BITS tokens.
_SPAN_BITS = 20

# A batch of documents: (document ids, concatenated token ids, token count per document).
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Shard:
    """The ids, end offsets and tokens of the documents starting `offset` tokens into `part`."""

    part: int
    offset: int
    doc_ids: pa.Array
    ends: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        """Serialize the shard, excluding the trailing line feed."""
        size = self.tokens.size
        alphabet = self.tokens.alphabet
        planes = self.tokens.planes
        sizes = (
            size,
            len(self.ends),
            len(alphabet),
            len(planes),
            size // BLOCK_BITS + 1,
        )
        arrays = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            self.ends.astype("<i8"),
            alphabet.astype(ID_TYPE),
        ]
        for plane in planes:
            arrays += [
                plane.ones.astype("<i8"),
                plane.offsets.astype("<i8"),
                plane.blocks,
            ]
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, _MAGIC, self.part, self.offset, *sizes),
                *arrays,
            ]
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> Shard:
        """Deserialize a shard file. Blocks are decompressed lazily."""
        if not content.startswith(_MAGIC):
            raise ValueError("this is not a token shard")
        header, position = struct.unpack_from(_HEADER_FORMAT, content), struct.calcsize(
            _HEADER_FORMAT
        )
        _, part, offset, size, n_docs, n_distinct, n_planes, n_blocks = header

        def read_array(dtype: str | np.dtype, count: int) -> np.ndarray:
            nonlocal position
            values = np.frombuffer(content, dtype, count, position)
            position += values.nbytes
            return values.copy()

        doc_ids = pa.array(read_array("<i8", n_docs), mask=read_array("?", n_docs))
        ends, alphabet, planes = (
            read_array("<i8", n_docs),
            read_array(ID_TYPE, n_distinct),
            [],
        )
        for _ in range(n_planes):
            ranks, offsets = read_array("<i8", n_blocks + 1), read_array(
                "<i8", n_blocks + 1
            )
            planes.append(BitPlane(ranks, offsets, read_array("u1", offsets[-1])))
        return cls(part, offset, doc_ids, ends, WaveletMatrix(size, alphabet, planes))


def write_token_shards(
    docs: DataFrame,
    folder: str,
    end_id: int = 0,
    vocabulary: str | None = None,
    shard_tokens: int = SHARD_TOKENS,
    parts: int | None = None,
) -> TokenShards:
    """Write each document's token ids, followed by `end_id`, to a new `folder` in `doc_id` order.

    Texts are shuffled once into `parts` range partitions (default: the shuffle partition count),
    and each task holds one shard at a time. A shard contains the documents that start in the same
    span of `shard_tokens` tokens, so a very long text enlarges its shard instead of being split.

    Null or empty text is encoded as just `end_id`. Null ids sort first, ties are ordered by text
    hash, and duplicate rows are preserved. Empty input produces a folder with no shards. Extra
    columns are ignored.
    """
    spark = docs.sparkSession
    parts = min(parts or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_PARTS)
    get_encoder = encoder_factory(spark, vocabulary)

    def encode_batches(batches: Batches) -> Iterator[EncodedBatch]:
        for batch in slice_text_batches(batches):
            ids, bounds = get_encoder().encode(batch["text"])
            yield batch["doc_id"], np.insert(ids, bounds[1:], end_id), np.diff(
                bounds
            ) + 1

    def build_shards(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, ids, lengths in _group_into_shards(
            encode_batches(batches), shard_tokens
        ):
            shard = Shard(
                partition_id, offset, doc_ids, np.cumsum(lengths), WaveletMatrix.of(ids)
            )
            offset += len(ids)
            yield pa.record_batch({"content": [shard.to_bytes()]})

    # `serial` only acts as a salt, so that heavily duplicated rows can span several partitions.
    tiebreakers = {"digest": xxhash64("text"), "serial": monotonically_increasing_id()}
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    partitioned = texts.withColumns(tiebreakers).repartitionByRange(
        parts, "doc_id", *tiebreakers
    )
    partitioned = partitioned.sortWithinPartitions("doc_id", "digest").drop(
        *tiebreakers
    )
    # Spark's text writer copies values byte for byte and commits each task's files safely.
    files = partitioned.mapInArrow(build_shards, "content binary").selectExpr(
        "string(content)"
    )
    with releasing_shuffles(spark):
        files.write.option("maxRecordsPerFile", 1).text(
            f"{folder}/shards", compression="none"
        )

    headers = _read_shard_files(spark, folder).select(
        _parse_header_field("part"), _parse_header_field("tokens")
    )
    sizes = (
        headers.groupBy("part")
        .agg(F.sum("tokens").alias("tokens"))
        .toArrow()
        .sort_by("part")
    )
    token_counts = sizes["tokens"].to_numpy()
    starts = pa.table(
        {"part": sizes["part"], "part_start": np.cumsum(token_counts) - token_counts}
    )
    spark.createDataFrame(starts).coalesce(1).write.parquet(f"{folder}/parts")
    return TokenShards(spark, folder)


class TokenShards:
    """Reader for a folder of shards. Positions are zero-based token offsets into the corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        parts = broadcast(spark.read.parquet(f"{folder}/parts"))
        files = (
            _read_shard_files(spark, folder)
            .withColumn("part", _parse_header_field("part"))
            .join(parts, "part")
        )
        start = col("part_start") + _parse_header_field("offset")
        self._shards = files.select(
            start.alias("start"), _parse_header_field("tokens"), "content"
        )

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32) per document."""

        def unpack(shard: Shard, shard_start: int) -> Iterator[dict]:
            bounds = np.append(0, shard.ends)
            ids = np.split(shard.tokens.unpacked(), shard.ends[:-1])
            yield {
                "doc_id": shard.doc_ids,
                "start": shard_start + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": [doc_tokens.tobytes() for doc_tokens in ids],
            }

        return _query_shards(
            self._shards, unpack, "doc_id long, start long, n_tokens long, ids binary"
        )

    def count(
        self, token_ids: Sequence[int], start: int = 0, end: int = 1 << 62
    ) -> DataFrame:
        """Return the `count` of each `token_id` in positions [start, end), omitting zero counts."""
        query_ids = sorted(set(token_ids))

        def count_in_shard(shard: Shard, shard_start: int) -> Iterator[dict]:
            counts = [
                shard.tokens.count(token_id, start - shard_start, end - shard_start)
                for token_id in query_ids
            ]
            yield {
                "token_id": np.array(query_ids, np.int64),
                "count": np.array(counts, np.int64),
            }

        counts = _query_shards(
            self._shards, count_in_shard, "token_id long, count long"
        ).filter("count > 0")
        return counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return every `position` of each `token_id`, with `doc_id` and in-document `offset`."""
        query_ids = sorted(set(token_ids))

        def locate(shard: Shard, shard_start: int) -> Iterator[dict]:
            for token_id in query_ids:
                offsets = shard.tokens.positions(token_id)
                doc_indices = np.searchsorted(shard.ends, offsets, side="right")
                yield {
                    "token_id": np.full(len(offsets), token_id),
                    "position": shard_start + offsets,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": offsets - np.append(0, shard.ends)[doc_indices],
                }

        return _query_shards(
            self._shards,
            locate,
            "token_id long, position long, doc_id long, offset long",
        )

    def access(self, positions: DataFrame) -> DataFrame:
        """Return the `token_id` at each distinct `position`, skipping out-of-range positions."""

        def look_up_tokens(
            shard: Shard, shard_start: int, query_positions: list[int]
        ) -> Iterator[dict]:
            offsets = np.array(query_positions) - shard_start
            offsets = offsets[(offsets >= 0) & (offsets < shard.tokens.size)]
            yield {
                "position": shard_start + offsets,
                "token_id": shard.tokens.access(offsets).astype(int),
            }

        position = col("position").cast("long")
        bins = positions.groupBy(shiftright(position, _SPAN_BITS).alias("stretch"))
        positions_by_bin = bins.agg(collect_set(position).alias("asked"))
        bin_range = (
            shiftright(expr(bound), _SPAN_BITS)
            for bound in ("start", "start + tokens - 1")
        )
        shards = self._shards.withColumn("stretch", explode(sequence(*bin_range)))
        shards = shards.join(positions_by_bin, "stretch").drop("stretch")
        return _query_shards(shards, look_up_tokens, "position long, token_id long")


def _query_shards(
    shards: DataFrame, query_fn: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Apply `query_fn` to each shard, passing the shard, its `start` and any extra columns."""

    def query_partition(batches: Batches) -> Batches:
        for row in (row for batch in batches for row in zip(*batch.columns)):
            start, content, *extra_args = (value.as_py() for value in row)
            yield from map(
                pa.record_batch, query_fn(Shard.from_bytes(content), start, *extra_args)
            )

    return shards.drop("tokens").mapInArrow(query_partition, schema)


def _read_shard_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{folder}/shards").filter("length > 0")


def _parse_header_field(name: str) -> Column:
    """Parse an integer header field from the binary `content` column."""
    digits = F.hex(
        substring("content", 1 + len(_MAGIC) + 8 * _HEADER_FIELDS.index(name), 8)
    )
    return conv(digits, 16, 10).cast("long").alias(name)


def _group_into_shards(
    batches: Iterable[EncodedBatch], shard_tokens: int
) -> Iterator[EncodedBatch]:
    """Group documents that start in the same span of `shard_tokens` tokens."""

    def concat_batches(chunks: list[EncodedBatch]) -> EncodedBatch:
        doc_ids, ids, lengths = zip(*chunks)
        return pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)

    buffer, current_shard, offset = [], 0, 0
    for doc_ids, ids, lengths in batches:
        bounds = np.append(0, np.cumsum(lengths))
        shard_indices, first_rows = np.unique(
            (offset + bounds[:-1]) // shard_tokens, return_index=True
        )
        for shard_index, lo, hi in zip(
            shard_indices, first_rows, [*first_rows[1:], len(lengths)]
        ):
            if shard_index != current_shard:
                yield concat_batches(buffer)
                buffer, current_shard = [], shard_index
            buffer.append(
                (doc_ids[lo:hi], ids[bounds[lo] : bounds[hi]], lengths[lo:hi])
            )
        offset += len(ids)
    if buffer:
        yield concat_batches(buffer)
