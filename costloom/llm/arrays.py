"""Ragged arrays backed by flat NumPy arrays, and vectorized hashing utilities."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_binary(cls, column: pa.Array, dtype=np.uint8) -> "Ragged":
        """Interpret the bytes of a string or binary column as `dtype`. Nulls become empty rows."""
        column = _combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> "Ragged":
        column = _combine_chunks(column)
        offsets = column.offsets.to_numpy().astype(np.int64)
        return cls(column.flatten().to_numpy(), offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        data = np.ascontiguousarray(self.values).view(np.uint8)
        offsets = self.offsets.astype(np.int64) * self.values.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owners_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[row_indices]
        return self.from_lengths(
            self.values[concat_ranges(self.offsets[row_indices], lengths)], lengths
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return self.from_lengths(self.values[mask], self.sums(mask))

    def sums(self, terms: np.ndarray, dtype=np.int64) -> np.ndarray:
        """Return the per-row sums of `terms`, which must be aligned with `values`."""
        totals = np.zeros(len(self), dtype)
        nonempty_rows = np.flatnonzero(self.lengths)
        totals[nonempty_rows] = np.add.reduceat(
            terms, self.offsets[nonempty_rows], dtype=dtype
        )
        return totals


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    ends = np.cumsum(lengths, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - ends + lengths, lengths
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def dictionary_encode(values: np.ndarray | pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values` and return the indices and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(_combine_chunks(values))
    return encoded.indices.to_numpy(), encoded.dictionary


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def read_64bit_windows(values: np.ndarray, dtype: str = "<u8") -> np.ndarray:
    """Read the eight bytes starting at each element as one integer, zero-padding past the end."""
    padded = np.concatenate([values, np.zeros(8, values.dtype)])
    return np.ndarray(len(values), dtype, padded, strides=values.itemsize)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of `window_size` hashes."""
    window_count = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:window_count].copy()
    for offset in range(1, window_size):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + window_count]
    return mix64(combined)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that delimit words: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_runs(texts: Ragged, mask: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return the starts (grouped by text) and lengths of the maximal runs of True in `mask`."""
    continues_run = np.zeros(len(mask) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    lengths = np.flatnonzero(mask & ~continues_run[1:]) + 1 - starts
    return Ragged(starts, np.searchsorted(starts, texts.offsets)), lengths


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of all the bytes in each span. Spans must not be empty."""
    blocks = read_64bit_windows(data)
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO_64
    active_spans = np.flatnonzero(lengths <= LONG_WORD_BYTES)
    offset = 0
    while len(active_spans):
        remaining_bytes = lengths[active_spans] - offset
        excess_bits = (np.maximum(8 - remaining_bytes, 0) * 8).astype(np.uint64)
        block = blocks[starts[active_spans] + offset] << excess_bits
        hashes[active_spans] = mix64(hashes[active_spans] ^ block)
        active_spans = active_spans[remaining_bytes > 8]
        offset = offset + 8
    for span in np.flatnonzero(lengths > LONG_WORD_BYTES):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each string. The input must not contain nulls."""
    utf32_bytes = (
        Ragged.from_binary(texts).values.tobytes().decode().encode("utf-32-le")
    )
    return Ragged.from_lengths(
        np.frombuffer(utf32_bytes, "<u4"), pc.utf8_length(texts).to_numpy()
    )


def map_characters(
    char_codes: np.ndarray, func: Callable[[str], int], dtype
) -> np.ndarray:
    """Map code points through a lookup table, calling `func` once per distinct character."""
    lookup_table = np.zeros(int(char_codes.max(initial=127)) + 1, dtype)
    lookup_codes = [*range(128), *pc.unique(char_codes[char_codes > 127]).to_pylist()]
    lookup_table[lookup_codes] = [func(chr(code)) for code in lookup_codes]
    return lookup_table.take(char_codes)
