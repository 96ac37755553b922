"""Word shingles and their HyperMinHash sketches (Yu and Weber, 2017).

The leading bits of a shingle's hash select a bucket, and each bucket stores its minimum hash in a
floating-point-style register: the leading-zero count followed by a 10-bit mantissa. A register
therefore takes 16 bits regardless of set size. An empty bucket's register is 0.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    run_start_mask,
    find_runs,
    is_whitespace,
    mix64,
    concat_ranges,
    span_hashes,
    window_hashes,
)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
FRACTION_BITS = 52


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles of `width` words as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than `width` words produces one shingle, and a
    text with no words produces none.
    """
    lowered = Ragged.from_binary(pc.ascii_lower(texts))
    starts, lengths = find_runs(lowered, ~is_whitespace(lowered.values))
    counts = starts.lengths
    # Zero-pad each text to complete short shingles and prevent shingles from spanning texts.
    text_offsets = starts.offsets[:-1] + (width - 1) * np.arange(len(starts))
    word_hashes = np.zeros(len(lengths) + (width - 1) * len(starts), np.uint64)
    word_hashes[concat_ranges(text_offsets, counts)] = span_hashes(
        lowered.values, starts.values, lengths
    )
    counts = np.maximum(counts - width + 1, counts > 0)
    shingles = Ragged.from_lengths(
        window_hashes(word_hashes, width)[concat_ranges(text_offsets, counts)], counts
    )
    for row in shingles:
        row.sort()
    return shingles.where(_run_start_mask_by_row(shingles, shingles.values))


def _run_start_mask_by_row(rows: Ragged, values: np.ndarray) -> np.ndarray:
    is_run_start = run_start_mask(values)
    is_run_start[rows.offsets[:-1][rows.lengths > 0]] = True
    return is_run_start


def compute_sketches(shingle_sets: Ragged) -> np.ndarray:
    """Compute one row of HyperMinHash registers for each sorted shingle set."""
    buckets = (shingle_sets.values >> np.uint64(64 - BUCKET_BITS)).astype(np.int16)
    min_indices = np.flatnonzero(_run_start_mask_by_row(shingle_sets, buckets))
    fraction = (
        shingle_sets.values[min_indices] << np.uint64(BUCKET_BITS)
    ) >> np.uint64(64 - FRACTION_BITS)
    significand, bit_length = np.frexp((fraction | np.uint64(1)).astype(np.float64))
    leading_zeros = FRACTION_BITS - bit_length
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    row_indices = Ragged(
        min_indices, np.searchsorted(min_indices, shingle_sets.offsets)
    ).owners()
    registers = np.zeros((len(shingle_sets), BUCKETS), np.uint16)
    registers[row_indices, buckets[min_indices]] = (
        (leading_zeros + 1) << MANTISSA_BITS
    ) | mantissa
    return registers


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its fixed pseudorandom probe order."""
    probe_order = (
        mix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
        .reshape(BUCKETS, -1)
        .argsort(axis=1)
    )
    densified = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for source_buckets in probe_order.T:
        if not len(rows):
            break
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        still_empty = np.flatnonzero(fill_values == 0)
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    return densified


def choose_band_width(threshold: float, false_negative_rate: float) -> int:
    """Return the widest LSH band that meets `false_negative_rate` at `threshold`, or 1 if none."""
    widths = range(1, BUCKETS + 1)
    valid_widths = (
        n for n in widths if (1 - threshold**n) ** (BUCKETS // n) <= false_negative_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each sketch into one LSH key per band of `width` registers."""
    num_bands = BUCKETS // width
    densified = _densify(registers)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for i in range(width):
        keys = mix64(keys + densified[:, i * num_bands : (i + 1) * num_bands])
    return keys.view(np.int64)


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum hash is approximately exponentially distributed. Two minima collide if they
    fall in the same quantization interval, and the interval width halves with each leading zero.
    """
    rate = size / BUCKETS
    other_rates = other_sizes[:, None] / BUCKETS
    lower_bounds = 0.5 ** np.arange(1, 33)
    both_above = np.exp(-(rate + other_rates) * lower_bounds)
    both_within = (
        rate * other_rates / (rate + other_rates) * (both_above - both_above**2)
    )
    return BUCKETS * (both_within * lower_bounds).sum(axis=1) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the collision-corrected Jaccard similarity between one set and several others.

    Return the estimates and, for each pair, the number of buckets non-empty in either sketch.
    """
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    num_matches = np.count_nonzero(other_registers == registers, axis=1) - (
        BUCKETS - num_occupied
    )
    return (
        num_matches - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied
