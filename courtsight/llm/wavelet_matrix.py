"""Wavelet matrix for a sequence of ids (Claude, Navarro and Ordóñez, 2015).

Each id is encoded as its frequency rank. Bit plane 0 stores the most significant bit of every
code. Each subsequent plane stores the next bit, after a stable partition that moves entries whose
previous bit was 0 to the front. Tracing a position through the planes recovers its id, and tracing
a range counts an id's occurrences, so neither query needs to decode the full sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Number of bits per compressed block. Reading any bit decompresses its entire block.
BLOCK_BITS = 1 << 16


@dataclass(frozen=True)
class BitPlane:
    """A block-compressed bit vector that supports rank and select queries.

    `offsets` holds each block's byte offset in `blocks`, and `ones` holds the number of set bits
    before each block. Both arrays have a final entry for the end of the plane.
    """

    ones: np.ndarray
    offsets: np.ndarray
    blocks: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        """Build a plane from a boolean array, zero-padding the last block."""
        packed = np.zeros((len(bits) // BLOCK_BITS + 1, BLOCK_BITS // 8), np.uint8)
        packed.ravel()[: (len(bits) + 7) // 8] = np.packbits(bits)
        blocks = [pa.compress(block, "zstd", asbytes=True) for block in packed]
        ones = np.cumsum(
            [0, *np.bitwise_count(packed.view(np.uint64)).sum(axis=1).tolist()]
        )
        offsets = np.cumsum([0, *map(len, blocks)])
        return cls(ones, offsets, np.frombuffer(b"".join(blocks), np.uint8))

    def unpacked(self, size: int) -> np.ndarray:
        """Decompress the plane and return its first `size` bits."""
        return np.concatenate([self._block(i) for i in range(len(self.ones) - 1)])[
            :size
        ]

    def rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of set bits before each position, and the bit at that position."""
        block_ids, bit_offsets = np.divmod(positions, BLOCK_BITS)
        ranks = self.ones[block_ids]
        bit_values = np.zeros(len(positions), bool)
        for bits, query_idx in self._blocks_of(block_ids):
            ranks[query_idx] += np.searchsorted(
                np.flatnonzero(bits), bit_offsets[query_idx]
            )
            bit_values[query_idx] = bits[bit_offsets[query_idx]]
        return ranks, bit_values

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        cum_counts = (
            self.ones if bit else BLOCK_BITS * np.arange(len(self.ones)) - self.ones
        )
        block_ids = np.searchsorted(cum_counts, ranks, side="right") - 1
        positions = block_ids * BLOCK_BITS
        local_ranks = ranks - cum_counts[block_ids]
        for bits, query_idx in self._blocks_of(block_ids):
            positions[query_idx] += np.flatnonzero(bits == bit)[local_ranks[query_idx]]
        return positions

    def _blocks_of(
        self, block_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Decompress each requested block once and pair it with its indices in `block_ids`."""
        order = np.argsort(block_ids, kind="stable")
        unique_ids, group_starts = np.unique(block_ids[order], return_index=True)
        return zip(map(self._block, unique_ids), np.split(order, group_starts[1:]))

    def _block(self, block_id: int) -> np.ndarray:
        block = self.blocks[self.offsets[block_id] : self.offsets[block_id + 1]]
        decompressed = pa.decompress(block, BLOCK_BITS // 8, "zstd")
        return np.unpackbits(np.frombuffer(decompressed, np.uint8)).view(bool)


@dataclass(frozen=True)
class WaveletMatrix:
    """A compressed sequence of `size` ids.

    `alphabet` lists the distinct ids by descending frequency, and `planes` encodes each entry's
    index in that list.
    """

    size: int
    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        """Build a matrix from a non-empty id array, breaking frequency ties by ascending id."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code[ids], []
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(ids), alphabet.astype(ids.dtype), planes)

    def unpacked(self) -> np.ndarray:
        """Decode the full sequence."""
        codes = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked(self.size)
            num_zeros = self._zeros(plane)
            partitioned, codes = codes, np.empty_like(codes)
            codes[np.flatnonzero(~bits)] = partitioned[:num_zeros]
            codes[np.flatnonzero(bits)] = partitioned[num_zeros:] | (1 << shift)
        return self.alphabet[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            ones, bits = plane.rank(positions)
            positions = np.where(bits, self._zeros(plane) + ones, positions - ones)
            codes = 2 * codes + bits
        return self.alphabet[codes]

    def count(self, wanted: int, start: int = 0, end: int | None = None) -> int:
        """Count the occurrences of id `wanted` in the half-open range [`start`, `end`)."""
        return len(self._descend(wanted, start, self.size if end is None else end))

    def positions(self, wanted: int) -> np.ndarray:
        """Return the positions of id `wanted` in ascending order."""
        leaf_range = self._descend(wanted, 0, self.size)
        indices = np.arange(leaf_range.start, leaf_range.stop)
        for plane, bit in reversed(self._path(wanted) if leaf_range else []):
            indices = plane.select(bit, indices - bit * self._zeros(plane))
        return indices

    def _descend(self, wanted: int, start: int, end: int) -> range:
        """Map the occurrences of id `wanted` in [`start`, `end`) to their leaf-level range."""
        if wanted not in self.alphabet:
            return range(0)
        bounds = np.clip([start, end], 0, self.size)
        for plane, bit in self._path(wanted):
            ones, _ = plane.rank(bounds)
            bounds = self._zeros(plane) + ones if bit else bounds - ones
        return range(*bounds)

    def _path(self, wanted: int) -> list[tuple[BitPlane, bool]]:
        code = int(np.argmax(self.alphabet == wanted))
        depth = len(self.planes)
        return [
            (plane, bool(code >> depth - i & 1))
            for i, plane in enumerate(self.planes, 1)
        ]

    def _zeros(self, plane: BitPlane) -> int:
        return self.size - int(plane.ones[-1])
