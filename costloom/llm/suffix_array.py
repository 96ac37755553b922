"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

from costloom.llm.arrays import run_start_mask, read_64bit_windows


def sort_suffixes(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `data`, sorted by the first `depth` bytes, and bucket pointers.

    A suffix's bucket pointer is the 1-based position where its bucket starts. Two suffixes of at
    least `depth` bytes share a pointer if and only if their first `depth` bytes are equal.

    Suffixes are initially bucketed by their first q-gram. Suffixes in a bucket share the prefix
    sorted so far, so their order is determined by the pointers of the suffixes after that prefix.
    Each iteration sorts all unresolved buckets by those pointers and then updates them, which
    multiplies the sorted prefix length. Singleton buckets are final and are skipped from then on.
    """
    num_suffixes = len(data)
    prefix_len = min(depth, 8)
    suffix_array = np.arange(num_suffixes)
    slots = np.arange(num_suffixes)
    suffixes = np.arange(num_suffixes)
    keys = read_64bit_windows(data, ">u8").astype(np.uint64) >> np.uint64(
        64 - 8 * prefix_len
    )
    pointers = np.zeros(num_suffixes + depth, np.uint64)
    pointer_bits = max(num_suffixes.bit_length(), 1)
    while True:
        sort_order = np.argsort(keys)
        suffix_array[slots] = suffixes = suffixes[sort_order]
        is_bucket_start = run_start_mask(keys[sort_order])
        pointers[suffixes] = np.maximum.accumulate((slots + 1) * is_bucket_start)
        unresolved = np.flatnonzero(~(is_bucket_start & np.roll(is_bucket_start, -1)))
        if prefix_len == depth or not len(unresolved):
            return suffix_array, pointers[:num_suffixes].view(np.int64)

        slots = slots[unresolved]
        suffixes = suffixes[unresolved]
        keys, sorted_len = pointers[suffixes], prefix_len
        for _ in range(64 // pointer_bits - 1):
            if prefix_len < depth:
                offset = min(prefix_len, depth - sorted_len)
                keys = (keys << np.uint64(pointer_bits)) | pointers[offset:][suffixes]
                prefix_len = offset + sorted_len
