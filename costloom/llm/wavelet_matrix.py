"""A wavelet matrix over token ids (Claude, Navarro and Ordóñez, 2015).

Stores one bit plane per id bit, most significant first. Between planes, the ids are stably
partitioned by the current bit, zeros before ones. Rank queries map a position from one plane to
the next, so the same bits both store and index the sequence.
"""

import struct
from functools import cached_property

import numpy as np
import zstandard

MAGIC = b"WVM1"
HEADER = "<4sQB"  # Magic bytes, number of ids, number of planes.
BLOCK_WORDS = 8


class BitPlane:
    """A bit vector with rank and select, backed by one cumulative popcount per 512-bit block."""

    def __init__(self, words: np.ndarray, length: int):
        self.words, self.length = words, length

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        packed = np.zeros(
            (len(bits) // (64 * BLOCK_WORDS) + 1) * 8 * BLOCK_WORDS, np.uint8
        )
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        return cls(packed.view("<u8"), len(bits))

    def bits(self) -> np.ndarray:
        packed = self.words.view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    @cached_property
    def _ones_before_block(self) -> np.ndarray:
        popcounts = (
            np.bitwise_count(self.words)
            .reshape(-1, BLOCK_WORDS)
            .sum(axis=1, dtype=np.int64)
        )
        return np.concatenate([[0], np.cumsum(popcounts)])

    @property
    def zeros(self) -> int:
        return self.length - int(self._ones_before_block[-1])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        blocks, bit_offsets = np.divmod(positions, 64 * BLOCK_WORDS)
        prefix_lengths = np.clip(
            bit_offsets[:, None] - 64 * np.arange(BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.words.reshape(-1, BLOCK_WORDS)[blocks] << (64 - prefix_lengths)
        return self._ones_before_block[blocks] + np.bitwise_count(words).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: bool, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = self._ones_before_block
        if not bit:
            block_ranks = np.arange(len(block_ranks)) * 64 * BLOCK_WORDS - block_ranks
        blocks = np.searchsorted(block_ranks, ranks, "right") - 1
        words = self.words.reshape(-1, BLOCK_WORDS)[blocks]
        words = words if bit else ~words
        remaining = ranks - block_ranks[blocks]
        popcounts = np.bitwise_count(words).astype(np.int64)
        skip_mask = popcounts.cumsum(axis=1) <= remaining[:, None]
        remaining = remaining - (popcounts * skip_mask).sum(axis=1)
        word_offsets = skip_mask.sum(axis=1)
        word = words[np.arange(len(words)), word_offsets]
        positions = (blocks * BLOCK_WORDS + word_offsets) * 64
        for width in (32, 16, 8, 4, 2, 1):
            lower_popcount = np.bitwise_count(word & np.uint64((1 << width) - 1))
            in_upper_half = lower_popcount <= remaining
            word = np.where(in_upper_half, word >> np.uint64(width), word)
            positions = positions + in_upper_half * width
            remaining = remaining - in_upper_half * lower_popcount
        return positions

    def follow(self, bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


class WaveletMatrix:
    """An indexed sequence of non-negative ids. Each lookup takes one step per plane."""

    def __init__(self, planes: list[BitPlane]):
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        planes = []
        for shift in reversed(range(max_id.bit_length())):
            bits = ids & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(planes)

    def to_bytes(self) -> bytes:
        """Serialize as a header followed by all planes in one checksummed Zstandard frame."""
        words = np.concatenate([plane.words for plane in self.planes])
        frame = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(
            words.tobytes()
        )
        return struct.pack(HEADER, MAGIC, self.length, len(self.planes)) + frame

    @classmethod
    def from_bytes(cls, data: bytes) -> "WaveletMatrix":
        magic, length, num_planes = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        words = np.frombuffer(
            zstandard.decompress(data[struct.calcsize(HEADER) :]), "<u8"
        )
        return cls(
            [
                BitPlane(plane_words, length)
                for plane_words in words.reshape(num_planes, -1)
            ]
        )

    def to_array(self) -> np.ndarray:
        """Decode all ids. Inverting each plane's permutation is much faster than per-id access."""
        dtype = np.min_scalar_type((1 << len(self.planes)) - 1)
        ids = np.zeros(self.length, dtype)
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            partitioned_ids = ids
            ids = np.empty_like(ids)
            ids[np.flatnonzero(~bits)] = partitioned_ids[: plane.zeros]
            ids[np.flatnonzero(bits)] = partitioned_ids[plane.zeros :] | (1 << shift)
        return ids

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the id at each position."""
        ids = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            ids = ids << 1 | bits
            positions = plane.follow(bits, positions)
        return ids

    def _final_range(
        self, ids: np.ndarray, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each id's occurrences in `[start, end)` to their range after the last plane."""
        low = np.full(len(ids), start)
        high = np.full(len(ids), end)
        for shift, plane in zip(reversed(range(len(self.planes))), self.planes):
            bits = (ids >> shift) & 1 == 1
            low = plane.follow(bits, low)
            high = plane.follow(bits, high)
        return low, np.where(ids >> len(self.planes) == 0, high, low)

    def count(
        self, ids: np.ndarray, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Count the occurrences of each id in `[start, end)`."""
        low, high = self._final_range(ids, start, self.length if end is None else end)
        return high - low

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the positions of `token_id` in ascending order."""
        low, high = self._final_range(np.array([token_id]), 0, self.length)
        positions = np.arange(low[0], high[0])
        for shift, plane in enumerate(reversed(self.planes)):
            bit = (token_id >> shift) & 1 == 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions
