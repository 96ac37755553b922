"""Split texts into overlapping fragments so identical byte strings are shuffled to the same task.

A window is a substring of `width` bytes. Its anchor (minimizer) is the minimum hash of its q-grams,
so identical windows have the same anchor regardless of position. Adjacent windows usually share an
anchor and are shuffled together as one fragment.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from costloom.llm.arrays import (
    GOLDEN_RATIO_64,
    MIX_MULTIPLIERS,
    Ragged,
    run_start_mask,
    read_64bit_windows,
    mix64,
    concat_ranges,
)

CACHE_SIZED_BYTES = 1 << 15


class Fragments(NamedTuple):
    """Runs of consecutive windows, each with a start offset, window count and partitioning hash."""

    starts: np.ndarray
    windows: np.ndarray
    routes: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Fragments":
        return self._make(column[selection] for column in self)

    def in_parts(self, size: int) -> Iterator["Fragments"]:
        return (
            self.take(slice(start, start + size))
            for start in range(0, len(self.starts), size)
        )


def anchor_bytes(width: int) -> int:
    """Return the q-gram length. Half a window rarely repeats by chance, yet many windows share it."""
    return max(1, width // 2)


def windows_per_anchor(width: int) -> int:
    """Return the number of windows containing a given q-gram. Fragments average half as many."""
    return width - anchor_bytes(width) + 1


def _block_offsets(length: int) -> list[int]:
    """Return the start offsets of the 8-byte blocks that cover `length` bytes."""
    return [*range(0, length - 8, 8), max(length - 8, 0)]


def _hash_blocks(blocks: np.ndarray, length: int) -> np.ndarray:
    blocks = (blocks << np.uint64(8 * max(8 - length, 0))) * MIX_MULTIPLIERS[0]
    blocks ^= blocks >> 32
    return blocks


def _find_anchors(data: np.ndarray, width: int) -> np.ndarray:
    """Return the anchor (minimum q-gram hash) of each window in `data`."""
    qgram_bytes = anchor_bytes(width)
    qgrams_per_window = windows_per_anchor(width)
    block_hashes = _hash_blocks(read_64bit_windows(data), qgram_bytes)
    hashes = np.zeros(len(data) - qgram_bytes + 1, np.uint64)
    for offset in _block_offsets(qgram_bytes):
        hashes += block_hashes[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
    covered = 1
    while covered < qgrams_per_window:
        step = min(covered, qgrams_per_window - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def split_into_fragments(texts: Ragged, width: int) -> Fragments:
    """Return fragments in text order. Each window within a text belongs to exactly one fragment."""
    num_windows = max(len(texts.values) - width + 1, 0)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, num_windows, CACHE_SIZED_BYTES):
        chunk_anchors = _find_anchors(
            texts.values[chunk_start : chunk_start + CACHE_SIZED_BYTES + width - 1],
            width,
        )
        is_start = run_start_mask(chunk_anchors)
        low, high = np.searchsorted(
            texts.offsets, [chunk_start, chunk_start + len(chunk_anchors)]
        )
        is_start[texts.offsets[low:high] - chunk_start] = True
        start_indices = np.flatnonzero(is_start)
        starts.append(start_indices + chunk_start)
        anchors.append(chunk_anchors[start_indices])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    last_window_starts = texts.offsets[texts.owners_of(starts) + 1] - width
    ends = np.minimum(np.append(starts[1:], num_windows), last_window_starts + 1)

    # Periodic text can keep the same anchor indefinitely, so split long runs.
    max_windows = windows_per_anchor(width)
    split_counts = np.maximum(-((starts - ends) // max_windows), 0)
    starts = starts.repeat(split_counts) + max_windows * concat_ranges(
        np.zeros_like(split_counts), split_counts
    )
    window_counts = np.minimum(ends.repeat(split_counts) - starts, max_windows)
    return Fragments(starts, window_counts, mix64(anchors).repeat(split_counts))


def explode_windows(data: np.ndarray, fragments: Fragments, width: int) -> Fragments:
    """Return one fragment per window, with a partitioning hash computed from all of its bytes."""
    starts = concat_ranges(fragments.starts, fragments.windows)
    blocks = read_64bit_windows(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in _block_offsets(width):
        hashes = (
            hashes + _hash_blocks(blocks[starts + offset], width)
        ) * GOLDEN_RATIO_64
    return Fragments(starts, np.ones_like(starts), mix64(hashes))
