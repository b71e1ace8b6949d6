"""Exact counts of word-id n-grams in counting quotient filters (Pandey et al., 2017).

An n-gram's ids are packed into a key, and an invertible hash distributes the keys uniformly. The
leading bits of a key select its filter, the next bits are its quotient, and the rest are stored as
its remainder. The encoding is lossless, so a filter returns its exact n-grams and counts, sorted by
key. That makes filters cheap to merge.

A key has one or more 64-bit limbs. Key matrices have one column per key and one row per limb.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from courtsight.llm.batches import Batches

# Approximate number of keys a task processes at a time when building or merging filters.
FILTER_KEYS = 1 << 20
# Maximum number of prefix bits to split on per merge round, to avoid creating tiny filters.
SPLIT_BITS = 8

# Odd multipliers from the SplitMix64 generator.
_HASH_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_FILTER_SCHEMA = (
    "lane long, prefix long, free_bits long, size long, occupied binary, run_ends binary, "
    "remainders binary, repeated binary, counters binary"
)


@dataclass(frozen=True)
class NgramKeyCodec:
    """Converts between keys and n-grams of `words` word ids, each `id_bits` wide."""

    words: int
    id_bits: int

    @property
    def limb_bits(self) -> list[int]:
        """Number of bits used in each limb."""
        full_limbs, extra_words = divmod(self.words, 64 // self.id_bits)
        return [
            self.id_bits * words
            for words in [64 // self.id_bits] * full_limbs + [extra_words]
            if words
        ]

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode each column of a word-id matrix as a key."""
        keys = np.zeros((len(self.limb_bits), ngrams.shape[1]), np.uint64)
        for (limb, shift), ids in zip(self._places(), ngrams):
            keys[limb] |= ids.astype(np.uint64) << shift
        first_limb = keys[0] ^ self._salt(keys)
        for factor in _HASH_FACTORS:
            first_limb = self._folded(self._times(first_limb, factor))
        keys[0] = first_limb
        return keys

    def ngrams(self, keys: np.ndarray) -> np.ndarray:
        """Decode keys back into a word-id matrix."""
        first_limb = keys[0]
        for factor in reversed(_HASH_FACTORS):
            first_limb = self._times(self._folded(first_limb), pow(factor, -1, 1 << 64))
        limbs = [first_limb ^ self._salt(keys), *keys[1:]]
        mask = (1 << self.id_bits) - 1
        return np.array(
            [limbs[limb] >> shift & mask for limb, shift in self._places()], np.int64
        )

    def _places(self) -> list[tuple[int, int]]:
        positions = (divmod(word, 64 // self.id_bits) for word in range(self.words))
        return [(limb, slot * self.id_bits) for limb, slot in positions]

    def _salt(self, keys: np.ndarray) -> np.ndarray:
        """Hash the trailing limbs to avoid skew from n-grams that share a prefix."""
        salt = np.zeros_like(keys[0])
        for limb in keys[1:]:
            salt = (salt ^ limb) * _HASH_FACTORS[0]
        return salt >> 64 - self.limb_bits[0]

    def _times(self, limb: np.ndarray, factor: int) -> np.ndarray:
        return limb * factor & (1 << self.limb_bits[0]) - 1

    def _folded(self, limb: np.ndarray) -> np.ndarray:
        """XOR the high half into the low half. This operation is its own inverse."""
        return limb ^ limb >> (self.limb_bits[0] + 1) // 2


class QuotientFilter(NamedTuple):
    """Stores `size` distinct keys whose first limb is `prefix` followed by `free_bits` bits.

    There are about as many quotients as keys. `occupied` has one bit per quotient, and the run of
    the k-th occupied quotient ends at the k-th set bit of `run_ends`. A filter is bulk-loaded from
    sorted keys, so it needs no empty slots. Only the keys flagged in `repeated` have `counters`.
    """

    prefix: int
    free_bits: int
    size: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    repeated: bytes
    counters: bytes

    @classmethod
    def of(
        cls, codec: NgramKeyCodec, keys: np.ndarray, counts: np.ndarray, free_bits: int
    ):
        """Build a filter from sorted, distinct keys that share the prefix above `free_bits`."""
        quotient_bits, widths = _compute_bit_layout(codec, len(counts), free_bits)
        quotients = keys[0] >> widths[0] & (1 << quotient_bits) - 1
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        run_ends = np.append(quotients[1:] != quotients[:-1], True)
        remainders = b"".join(map(_pack_values, keys, widths))
        counters = _pack_values(counts[counts > 1], int(counts.max()).bit_length())
        bitmaps = (np.packbits(bits).tobytes() for bits in (occupied, run_ends))
        repeated = np.packbits(counts > 1).tobytes()
        prefix = int(keys[0, 0]) >> free_bits
        return cls(
            prefix, free_bits, len(counts), *bitmaps, remainders, repeated, counters
        )

    def entries(self, codec: NgramKeyCodec) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys and their counts."""
        _, widths = _compute_bit_layout(codec, self.size, self.free_bits)
        offsets = np.cumsum(
            [0, *(self.size * math.ceil(width / 8) for width in widths)]
        )
        keys = np.array(
            [
                _unpack_values(self.remainders[a:b], self.size)
                for a, b in pairwise(offsets)
            ]
        )
        quotients = np.repeat(
            _find_set_bits(self.occupied),
            np.diff(_find_set_bits(self.run_ends), prepend=-1),
        )
        keys[0] |= (
            quotients.astype(np.uint64) << widths[0] | self.prefix << self.free_bits
        )
        counts = np.ones(self.size, np.int64)
        repeated = _find_set_bits(self.repeated)
        counts[repeated] = _unpack_values(self.counters, len(repeated))
        return keys, counts


def merge(
    codec: NgramKeyCodec, filters: Iterable[QuotientFilter]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge filters into sorted, distinct keys and their total counts."""
    keys, counts = zip(*(qf.entries(codec) for qf in filters))
    return _sum_counts_by_key(np.hstack(keys), np.concatenate(counts))


def split(
    codec: NgramKeyCodec, keys: np.ndarray, counts: np.ndarray, prefix_bits: int
) -> list[QuotientFilter]:
    """Partition sorted, distinct keys by their first `prefix_bits`, with one filter per prefix."""
    free_bits = codec.limb_bits[0] - prefix_bits
    boundaries = np.flatnonzero(np.diff(keys[0] >> free_bits)) + 1
    ranges = pairwise([0, *boundaries.tolist(), len(counts)])
    return [
        QuotientFilter.of(codec, keys[:, a:b], counts[a:b], free_bits)
        for a, b in ranges
    ]


def count_ngrams(
    rows: DataFrame,
    extract_ngrams: Callable[[Batches], Iterator[np.ndarray]],
    codec: NgramKeyCodec,
    expected_ngrams: int,
    min_count: int = 1,
    filter_keys: int = FILTER_KEYS,
) -> DataFrame:
    """Return the `ids` and `count` of each extracted n-gram that occurs at least `min_count` times.

    Tasks pre-aggregate their n-grams into filters, so a frequent n-gram takes one entry per filter.
    Filters are salted with a random `lane`; the number of lanes depends on `expected_ngrams`. Each
    round splits the filters on more key bits and reduces the number of lanes by the same factor,
    until one lane is left. Each merge thus handles about `filter_keys` keys at any corpus size.
    """
    lane_bits = min((expected_ngrams // filter_keys).bit_length(), codec.limb_bits[0])
    num_rounds = max(1, math.ceil(lane_bits / SPLIT_BITS))
    first_bits, *later_bits = (
        lane_bits * (i + 1) // num_rounds for i in range(num_rounds)
    )

    def build_filter_table(
        keys: np.ndarray, counts: np.ndarray, lane: int, prefix_bits: int
    ) -> pa.Table:
        lane %= 1 << lane_bits - prefix_bits
        filters = split(codec, keys, counts, prefix_bits)
        return pa.Table.from_pylist([{"lane": lane, **qf._asdict()} for qf in filters])

    def build_filters(batches: Batches) -> Batches:
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for keys in _buffer_keys(map(codec.keys, extract_ngrams(batches)), filter_keys):
            key_counts = _sum_counts_by_key(keys, np.ones(keys.shape[1], np.int64))
            yield from build_filter_table(
                *key_counts, int(rng.integers(1 << lane_bits)), first_bits
            ).to_batches()

    def merge_group(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return merge(
            codec, (QuotientFilter(**row) for row in group.drop(["lane"]).to_pylist())
        )

    def merge_and_split(prefix_bits: int, group: pa.Table) -> pa.Table:
        return build_filter_table(
            *merge_group(group), group["lane"][0].as_py(), prefix_bits
        )

    def merge_and_decode(group: pa.Table) -> pa.Table:
        keys, counts = merge_group(group)
        ids = codec.ngrams(keys[:, counts >= min_count]).T.ravel()
        offsets = np.arange(0, len(ids) + 1, codec.words, dtype=np.int32)
        id_lists = pa.ListArray.from_arrays(offsets, ids)
        return pa.table({"ids": id_lists, "count": counts[counts >= min_count]})

    def apply_per_group(
        filters_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ):
        return filters_df.groupBy("prefix", "lane").applyInArrow(
            lambda group: func(group), schema
        )

    filters_df = rows.mapInArrow(build_filters, _FILTER_SCHEMA)
    for prefix_bits in later_bits:
        filters_df = apply_per_group(
            filters_df, partial(merge_and_split, prefix_bits), _FILTER_SCHEMA
        )
    return apply_per_group(filters_df, merge_and_decode, "ids array<long>, count long")


def _buffer_keys(batches: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Yield keys in batches of at least `size`. The last batch may be smaller."""
    buffer, num_buffered = [], 0
    for keys in batches:
        buffer.append(keys)
        num_buffered += keys.shape[1]
        if num_buffered >= size:
            yield np.hstack(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.hstack(buffer)


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort(keys[::-1])
    keys = keys[:, order]
    group_starts = np.flatnonzero(
        np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
    )
    return keys[:, group_starts], np.add.reduceat(counts[order], group_starts)


def _compute_bit_layout(
    codec: NgramKeyCodec, size: int, free_bits: int
) -> tuple[int, list[int]]:
    """Return the bit widths of a filter's quotient and of each remainder limb."""
    quotient_bits = min(size.bit_length(), free_bits)
    return quotient_bits, [free_bits - quotient_bits, *codec.limb_bits[1:]]


def _pack_values(values: np.ndarray, bits: int) -> bytes:
    """Pack the low `bits` of each value into the minimum number of whole bytes."""
    masked = values.astype("<u8") & (1 << bits) - 1
    return masked.view(np.uint8).reshape(-1, 8)[:, : math.ceil(bits / 8)].tobytes()


def _unpack_values(data: bytes, size: int) -> np.ndarray:
    width = len(data) // max(size, 1)
    values = np.zeros((size, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8).reshape(size, width)
    return values.view("<u8").ravel()


def _find_set_bits(bits: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool))
