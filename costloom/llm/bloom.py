"""A Bloom filter built in parallel segments and broadcast as a size-bounded bitmap."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from costloom.llm.arrays import GOLDEN_RATIO_64, Ragged, mix64, run_offsets
from costloom.llm.batches import Columns, map_partitions

CELLS_PER_KEY = 10
MAX_FILTER_BYTES = 128 << 20
SEGMENT_BYTES = 1 << 16
CELL_COUNT = np.dtype([("cell", "<u4"), ("count", "u1")])


@dataclass(frozen=True)
class _FilterLayout:
    """Counting Bloom filter layout. Each key increments `probes` cells, saturating at `times`."""

    segments: int
    segment_cells: int
    probes: int
    times: int

    def cells(self, keys: pa.Array) -> np.ndarray:
        """Return a row of cell indices per key by double hashing. Digests use their first 8 bytes."""
        if pa.types.is_integer(keys.type):
            int_keys = keys.fill_null(0).to_numpy().view(np.uint64)
        else:
            digests = Ragged.from_binary(keys, np.uint64)
            int_keys = digests.values[digests.offsets[:-1]]
        base_hashes = mix64(int_keys[:, None] + GOLDEN_RATIO_64)
        probe_hashes = base_hashes + mix64(base_hashes) * np.arange(
            self.probes, dtype=np.uint64
        )
        return (probe_hashes % np.uint64(self.segments * self.segment_cells)).astype(
            np.int64
        )

    def count_cells(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield sparse cell counts for each batch, one row per non-empty segment."""
        for batch in batches:
            cells, counts = np.unique(self.cells(batch[0]), return_counts=True)
            segments, cells = np.divmod(cells, self.segment_cells)
            records = np.rec.fromarrays(
                [cells, np.minimum(counts, self.times)], dtype=CELL_COUNT
            )
            offsets = run_offsets(segments)
            yield {
                "segment": segments[offsets[:-1]],
                "cells": Ragged(records, offsets).to_binary(),
            }

    def merge_segment(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Merge one segment's partial counts into a bitmap of the cells that reach `times`."""
        counts = np.zeros(self.segment_cells, np.int64)
        segment = None
        for batch in batches:
            segment = batch["segment"][:1]
            records = Ragged.from_binary(batch["cells"], CELL_COUNT).values
            np.add.at(counts, records["cell"], records["count"].astype(np.int64))
        if segment is not None:
            yield {
                "segment": segment,
                "bits": [np.packbits(counts >= self.times).tobytes()],
            }


def build_bloom_filter(
    keys: DataFrame,
    num_keys: int,
    min_count: int = 1,
    max_bytes: int = MAX_FILTER_BYTES,
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side predicate for keys that may occur at least `min_count` times.

    `keys` must have `num_keys` rows and a single column of bigints or binary digests. There are no
    false negatives. The false positive rate is about 1%, or higher if `max_bytes` caps the filter.
    """
    num_bytes = max(1, min(max_bytes, math.ceil(num_keys * CELLS_PER_KEY / 8)))
    num_segments = math.ceil(num_bytes / SEGMENT_BYTES)
    num_probes = max(1, round(num_bytes * 4 / max(num_keys, 1)))
    layout = _FilterLayout(
        num_segments, num_bytes // num_segments * 8, num_probes, min_count
    )
    partial_counts = map_partitions(
        keys, layout.count_cells, "segment int, cells binary"
    )
    partitioned = partial_counts.repartitionById(num_segments, "segment")
    merged = map_partitions(
        partitioned, layout.merge_segment, "segment int, bits binary"
    ).toArrow()
    bitmap = np.zeros((num_segments, num_bytes // num_segments), np.uint8)
    for segment, bits in zip(
        merged["segment"].to_pylist(), Ragged.from_binary(merged["bits"])
    ):
        bitmap[segment] = bits
    broadcast_bitmap = keys.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def might_contain(lookup_keys: pa.Array) -> pa.Array:
        cells = layout.cells(lookup_keys)
        return pa.array(
            (broadcast_bitmap.value[cells >> 3] & (0x80 >> (cells & 7))).all(axis=1)
        )

    return might_contain
