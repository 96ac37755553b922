"""Substring deduplication with suffix arrays: remove passages found in an earlier document.

A corpus-wide suffix array does not fit on one machine, so it is sharded with Spark. Each suffix is
partitioned by its anchor, a q-gram near its start (see `fragments`), and only the bytes needed for
comparison are shuffled. Suffixes with matching prefixes always share a shard, so results are exact.

1. Write the documents once, as compressed blocks.
2. Count the anchors. A suffix whose anchor occurs in only one document cannot match another
   document, so it skips the shuffle. This applies to most of a corpus.
3. Sort the remaining suffixes within each shard by bucket-pointer refinement. In each final
   bucket, mark all suffixes as repeats except those from the earliest document.
4. Group the repeats by source block and remove them from the text.

Anchors and fragments are deduplicated within each block before the shuffle. Hot anchors that would
still cause skew are split into individual windows and distributed across all shards.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costloom.llm.arrays import (
    Ragged,
    find_runs,
    mix64,
    dictionary_encode,
    concat_ranges,
    run_offsets,
)
from costloom.llm.batches import (
    Columns,
    split_batches,
    prepare_corpus,
    freeing_shuffles,
    map_partitions,
    get_shuffle_partitions,
    to_batch,
)
from costloom.llm.fragments import (
    Fragments,
    split_into_fragments,
    explode_windows,
    windows_per_anchor,
)
from costloom.llm.suffix_array import sort_suffixes
from costloom.session import checkpoint

BLOCK_BYTES = 4 << 20
SHARD_BYTES = 16 << 20
SORT_BYTES = 1 << 17
FRAGMENTS_PER_BATCH = 1 << 14

ALONE, SHARED, CROWDED = range(3)
NO_DOC_ID = np.iinfo(np.int64).max
HEADER_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<u4"), ("windows", "<u2"), ("lane", "u1")]
)

# A run of windows in a block. If `twin` is `CONFIRMED_REPEAT`, they are known repeats; otherwise
# they inherit the repeat status of the identical windows starting at offset `twin`.
RUN_DTYPE = np.dtype([("start", "<u4"), ("windows", "<u4"), ("twin", "<u4")])
CONFIRMED_REPEAT = np.iinfo(np.uint32).max

MAX_MIN_BYTES = 1 << 15
RESULT_SCHEMA = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _serialize_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[Columns]:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in split_batches(batches, block_bytes):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
            writer.write_batch(batch)
        text_bytes = len(Ragged.from_binary(batch["text"]).values)
        yield {"text_bytes": [text_bytes], "content": [sink.getvalue().to_pybytes()]}


def _deserialize_block(content: pa.Scalar) -> tuple[pa.RecordBatch, Ragged]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(content.as_buffer(), options=options).read_next_batch()
    return batch, Ragged.from_binary(batch["text"])


def _compress(rows: Ragged) -> list[bytes]:
    """Compress each row with zstd; Spark's shuffle compression leaves short text twice as large."""
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(row) for row in rows]


def _decompress(column: pa.Array) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    rows = (decompressor.decompress(row) for row in column.to_pylist() if row)
    return np.frombuffer(b"".join(rows), np.uint8)


def _has_earlier_doc(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose group contains a smaller `doc_id`."""
    min_doc_ids = np.full(group_ids.max(initial=0) + 1, NO_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    return doc_ids > min_doc_ids[group_ids]


def _merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group and return them in sorted order."""
    group_ids = group_ids.astype(np.int64) << 32
    starts = np.sort(group_ids + starts)
    ends = np.sort(group_ids + ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_start]
    ends = ends[np.roll(is_start, -1)]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _group_runs_by_block(
    block_ids: np.ndarray, starts: np.ndarray, num_windows: np.ndarray | int
) -> Columns:
    codes, distinct_ids = dictionary_encode(block_ids)
    codes, starts, ends = _merge_spans(codes, starts, starts + num_windows)
    runs = np.rec.fromarrays(
        [starts, ends - starts, np.full(len(starts), CONFIRMED_REPEAT)], dtype=RUN_DTYPE
    )
    offsets = run_offsets(codes)
    return {
        "block": distinct_ids.take(codes[offsets[:-1]]),
        "runs": Ragged(runs, offsets).to_binary(),
    }


def _deduplicate_fragments(fragments: pa.Table) -> tuple[pa.Table, Columns]:
    """Drop duplicates of earlier documents' fragments; return the rest and the dropped runs."""
    codes, _ = dictionary_encode(fragments["bytes"])
    is_repeat = _has_earlier_doc(codes, fragments["doc_id"].to_numpy())
    locations = (
        fragments[name].to_numpy()[is_repeat] for name in ("block", "start", "windows")
    )
    return fragments.filter(~is_repeat), _group_runs_by_block(*locations)


def _deduplicate_within_block(fragments: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return a block's distinct fragments, plus runs describing the duplicates.

    A duplicate within the same document inherits the repeat status of the copy that is shuffled.
    """
    fragments, confirmed = _deduplicate_fragments(fragments)
    codes, distinct = dictionary_encode(fragments["bytes"])
    starts = fragments["start"].to_numpy()
    canonical_starts = np.empty(len(distinct), np.int64)
    canonical_starts[codes] = starts
    runs = np.rec.fromarrays(
        [starts, fragments["windows"].to_numpy(), canonical_starts[codes]],
        dtype=RUN_DTYPE,
    )
    duplicate_runs = [
        Ragged.from_binary(confirmed["runs"], RUN_DTYPE).values,
        runs[runs.twin != starts],
    ]
    return fragments.filter(runs.twin == starts), np.concatenate(duplicate_runs)


def _repeated_window_mask(runs: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of the byte offsets in a block where a repeated window starts."""
    confirmed = runs[runs["twin"] == CONFIRMED_REPEAT]
    linked = runs[runs["twin"] != CONFIRMED_REPEAT]
    is_repeat = np.zeros(size, bool)
    is_repeat[concat_ranges(confirmed["start"], confirmed["windows"])] = True
    targets, sources = (
        concat_ranges(linked[field], linked["windows"]) for field in ("start", "twin")
    )
    # Propagate twice: a referenced fragment may itself have been split into deduplicated windows.
    for _ in range(2):
        is_repeat[targets] = is_repeat[sources]
    return is_repeat


@dataclass(frozen=True)
class _PassageSearch:
    """Executor-side stages of the repeated passage search, in execution order."""

    width: int
    shards: int
    crowd: int
    whole_characters: bool

    def _shard_of(self, routing_keys: np.ndarray) -> np.ndarray:
        """Map routing keys to shards monotonically, so sorted keys are grouped by shard."""
        return (((routing_keys >> 32) * np.uint64(self.shards)) >> 32).astype(np.int32)

    def _by_anchor(self, texts: Ragged) -> tuple[Fragments, np.ndarray]:
        fragments = split_into_fragments(texts, self.width)
        fragments = fragments.take(np.argsort(fragments.routes))
        return fragments, run_offsets(fragments.routes)

    def list_anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each block's anchor counts by shard. An anchor in only one document counts once."""
        for batch in batches:
            for block_id, content in zip(batch["block"].to_pylist(), batch["content"]):
                _, texts = _deserialize_block(content)
                fragments, offsets = self._by_anchor(texts)
                min_starts = np.minimum.reduceat(fragments.starts, offsets[:-1])
                max_starts = np.maximum.reduceat(fragments.starts, offsets[:-1])
                counts = np.diff(offsets).astype(np.uint32)
                repeated = np.flatnonzero(counts > 1)
                in_single_doc = texts.owners_of(
                    min_starts[repeated]
                ) == texts.owners_of(max_starts[repeated])
                counts[repeated[in_single_doc]] = 1
                anchors = fragments.routes[offsets[:-1]]
                shard_ids = self._shard_of(anchors)
                shard_offsets = run_offsets(shard_ids)
                yield {
                    "shard": shard_ids[shard_offsets[:-1]],
                    "block": np.full(len(shard_offsets) - 1, block_id),
                    "anchors": Ragged(
                        anchors.astype(np.uint32), shard_offsets
                    ).to_binary(),
                    "counts": Ragged(counts, shard_offsets).to_binary(),
                }

    def count_anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Classify each block's anchors in this shard as `ALONE`, `SHARED` or `CROWDED`.

        Anchors are compared on the low 32 bits of their hash. A collision only causes a fragment
        to be shuffled unnecessarily.
        """
        if not (batches := list(batches)):
            return
        table = pa.Table.from_batches(batches)
        anchors = Ragged.from_binary(table["anchors"], np.uint32)
        codes, _ = dictionary_encode(anchors.values)
        totals = np.bincount(
            codes, Ragged.from_binary(table["counts"], np.uint32).values
        )
        states = np.select([totals > self.crowd, totals > 1], [CROWDED, SHARED], ALONE)
        block_states = Ragged(states.astype(np.uint8)[codes], anchors.offsets)
        yield {
            "block": table["block"],
            "shard": table["shard"],
            "states": block_states.to_binary(),
        }

    def _with_bytes(
        self, block_id: int, doc_ids: np.ndarray, texts: Ragged, fragments: Fragments
    ) -> pa.Table:
        lengths = fragments.windows + self.width - 1
        content = Ragged.from_lengths(
            texts.values[concat_ranges(fragments.starts, lengths)], lengths
        )
        return pa.table(
            {
                "block": np.full(len(lengths), block_id),
                "doc_id": doc_ids[texts.owners_of(fragments.starts)],
                "start": fragments.starts,
                "windows": fragments.windows,
                "route": fragments.routes,
                "lane": fragments.routes.astype(np.uint8),
                "bytes": content.to_binary(),
            }
        )

    def _to_shards(self, fragments: pa.Table) -> Columns:
        fragments = fragments.take(np.argsort(fragments["route"].to_numpy()))
        shard_ids = self._shard_of(fragments["route"].to_numpy())
        shard_offsets = run_offsets(shard_ids)
        headers = np.rec.fromarrays(
            [fragments[name].to_numpy() for name in HEADER_DTYPE.names],
            dtype=HEADER_DTYPE,
        )
        content = Ragged.from_binary(fragments["bytes"])
        return {
            "shard": shard_ids[shard_offsets[:-1]],
            "block": fragments["block"].take(shard_offsets[:-1]),
            "heads": Ragged(headers, shard_offsets).to_binary(),
            "bytes": _compress(Ragged(content.values, content.offsets[shard_offsets])),
            "runs": pa.nulls(len(shard_offsets) - 1),
        }

    def send_fragments(
        self, block: pa.Table, anchor_states: pa.Table
    ) -> Iterator[Columns]:
        """Yield a block's distinct fragments by shard, then runs for duplicates found locally."""
        block_id = block["block"][0].as_py()
        batch, texts = _deserialize_block(block["content"][0])
        doc_ids = batch["doc_id"].fill_null(NO_DOC_ID).to_numpy()
        local_runs = []

        def deduplicate(fragments: Fragments) -> pa.Table:
            distinct, runs = _deduplicate_within_block(
                self._with_bytes(block_id, doc_ids, texts, fragments)
            )
            local_runs.append(runs.tobytes())
            return distinct

        fragments, offsets = self._by_anchor(texts)
        states = Ragged.from_binary(anchor_states.sort_by("shard")["states"]).values
        states = states.repeat(np.diff(offsets))
        for chunk in fragments.take(states == SHARED).in_parts(FRAGMENTS_PER_BATCH):
            yield self._to_shards(deduplicate(chunk))
        for chunk in fragments.take(states == CROWDED).in_parts(FRAGMENTS_PER_BATCH):
            distinct = deduplicate(chunk).select(["start", "windows", "route"])
            hot_fragments = Fragments._make(
                column.to_numpy() for column in distinct.columns
            )
            for subchunk in hot_fragments.in_parts(
                FRAGMENTS_PER_BATCH // windows_per_anchor(self.width) + 1
            ):
                yield self._to_shards(
                    deduplicate(explode_windows(texts.values, subchunk, self.width))
                )
        yield {
            "shard": self._shard_of(mix64(np.array([block_id], np.uint64))),
            "block": [block_id],
            "heads": [b""],
            "bytes": [b""],
            "runs": [b"".join(local_runs)],
        }

    def find_repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Find the repeated windows in one shard and yield them as runs grouped by block."""
        buffer = []
        buffered_bytes = 0
        max_bytes = SHARD_BYTES
        for batch in batches:
            local_runs = batch.filter(batch["runs"].is_valid())
            yield {"block": local_runs["block"], "runs": local_runs["runs"]}
            buffer.append(self._received(batch))
            buffered_bytes += buffer[-1].nbytes
            if buffered_bytes > max_bytes:
                fragments, repeats = _deduplicate_fragments(pa.concat_tables(buffer))
                yield repeats
                buffer = [fragments]
                buffered_bytes = fragments.nbytes
                max_bytes = max(max_bytes, 2 * buffered_bytes)
        if buffer:
            fragments, repeats = _deduplicate_fragments(pa.concat_tables(buffer))
            buffer.clear()
            yield repeats
            yield self._search_suffixes(fragments)

    def _received(self, batch: pa.RecordBatch) -> pa.Table:
        headers = Ragged.from_binary(batch["heads"], HEADER_DTYPE)
        lengths = headers.values["windows"].astype(np.int64) + self.width - 1
        return pa.table(
            {
                **{name: headers.values[name].copy() for name in HEADER_DTYPE.names},
                "block": batch["block"].to_numpy().repeat(headers.lengths),
                "bytes": Ragged.from_lengths(
                    _decompress(batch["bytes"]), lengths
                ).to_binary(),
            }
        )

    def _search_suffixes(self, fragments: pa.Table) -> Columns:
        """Find repeated windows by suffix-sorting a few lanes at a time to fit in the CPU cache.

        This is safe because identical windows always hash to the same lane.
        """
        fragments = fragments.sort_by("lane")
        content = Ragged.from_binary(fragments["bytes"])
        doc_ids = fragments["doc_id"].to_numpy()
        num_windows = content.lengths - self.width + 1
        lane_offsets = run_offsets(fragments["lane"].to_numpy())
        boundaries = lane_offsets[
            run_offsets(content.offsets[lane_offsets[:-1]] // SORT_BYTES)
        ]
        repeats = [np.zeros(0, np.int64)]
        for start_row, end_row in zip(boundaries, boundaries[1:]):
            start_byte = content.offsets[start_row]
            end_byte = content.offsets[end_row]
            _, buckets = sort_suffixes(content.values[start_byte:end_byte], self.width)
            suffixes = concat_ranges(
                content.offsets[start_row:end_row], num_windows[start_row:end_row]
            )
            suffix_doc_ids = doc_ids[start_row:end_row].repeat(
                num_windows[start_row:end_row]
            )
            repeats.append(
                suffixes[
                    _has_earlier_doc(buckets[suffixes - start_byte], suffix_doc_ids)
                ]
            )
        repeats = np.concatenate(repeats)
        row_indices = content.owners_of(repeats)
        starts = (
            fragments["start"].to_numpy()[row_indices]
            + repeats
            - content.offsets[row_indices]
        )
        return _group_runs_by_block(
            fragments["block"].to_numpy()[row_indices], starts, 1
        )

    def cut_repeats(self, block: pa.Table, repeats: pa.Table) -> Iterator[Columns]:
        batch, texts = _deserialize_block(block["content"][0])
        runs = Ragged.from_binary(repeats["runs"], RUN_DTYPE).values
        starts, num_windows = find_runs(
            texts, _repeated_window_mask(runs, len(texts.values))
        )
        starts, ends = starts.values, starts.values + num_windows + self.width - 1
        if self.whole_characters:
            is_continuation = np.append(texts.values >> 6 == 0b10, False)
            for _ in range(3):
                starts = starts - is_continuation[starts]
                ends = ends + is_continuation[ends]
        row_indices, starts, ends = _merge_spans(texts.owners_of(starts), starts, ends)
        boundaries = np.concatenate(
            [[0], np.stack([starts, ends], 1).ravel(), [len(texts.values)]]
        )
        keep_mask = (np.arange(len(boundaries) - 1) % 2 == 0).repeat(
            np.diff(boundaries)
        )
        relative_spans = [
            starts - texts.offsets[row_indices],
            ends - texts.offsets[row_indices],
        ]
        yield {
            **{name: batch[name] for name in batch.column_names},
            "n_bytes": texts.lengths,
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(row_indices, np.arange(len(texts) + 1)).astype(
                    np.int32
                ),
                pa.StructArray.from_arrays(relative_spans, ["start", "end"]),
            ),
            "kept": texts.where(keep_mask).to_binary(),
        }


def _map_blocks_with_messages(
    blocks: DataFrame,
    messages: DataFrame,
    func: Callable[[pa.Table, pa.Table], Iterator[Columns]],
    schema: StructType,
) -> DataFrame:
    """Cogroup blocks and messages and apply `func`. Message size is bounded by block size."""
    arrow_schema = to_arrow_schema(schema)

    def process_block(block: pa.Table, block_messages: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_batch(x, arrow_schema) for x in func(block, block_messages)],
            arrow_schema,
        )

    return (
        blocks.groupBy("block")
        .cogroup(messages.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _remove_repeats(
    df: DataFrame, min_bytes: int, whole_characters: bool, block_bytes: int
) -> DataFrame:
    """Remove repeated passages, replacing the `text` column with the `RESULT_SCHEMA` columns."""
    if not 1 <= min_bytes <= MAX_MIN_BYTES:
        raise ValueError(f"min_bytes must be between 1 and {MAX_MIN_BYTES}")
    serialized_df = map_partitions(
        df,
        lambda batches: _serialize_blocks(batches, block_bytes),
        "text_bytes long, content binary",
    )
    blocks = checkpoint(
        serialized_df.withColumn("block", F.monotonically_increasing_id())
    )
    text_bytes = blocks.agg(F.sum("text_bytes")).first()[0] or 0
    num_shards = max(
        get_shuffle_partitions(df.sparkSession), math.ceil(text_bytes / SHARD_BYTES)
    )
    anchors_per_shard = 2 * text_bytes // windows_per_anchor(min_bytes) // num_shards
    search = _PassageSearch(
        min_bytes, num_shards, max(anchors_per_shard // 8, 2), whole_characters
    )

    anchors = map_partitions(
        blocks,
        search.list_anchors,
        "shard int, block long, anchors binary, counts binary",
    ).repartitionById(num_shards, "shard")
    anchor_states = map_partitions(
        anchors, search.count_anchors, "block long, shard int, states binary"
    )
    with freeing_shuffles(df.sparkSession):
        anchor_states = checkpoint(anchor_states)
    fragment_schema = StructType.fromDDL(
        "shard int, block long, heads binary, bytes binary, runs binary"
    )
    fragments = _map_blocks_with_messages(
        blocks, anchor_states, search.send_fragments, fragment_schema
    )
    repeats = map_partitions(
        fragments.repartitionById(num_shards, "shard"),
        search.find_repeats,
        "block long, runs binary",
    )
    output_schema = StructType(
        [*df.drop("text").schema, *StructType.fromDDL(RESULT_SCHEMA)]
    )
    return _map_blocks_with_messages(blocks, repeats, search.cut_repeats, output_schema)


def find_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the `kept` text bytes for each row.

    A byte of UTF-8 text is removed if it lies in a substring of length `min_bytes` that also occurs
    in a document with a smaller `doc_id`. Matches use the original input and never cross document
    boundaries. Spans are maximal and end-exclusive. Rows with the same `doc_id` are not
    deduplicated against each other, and a null `doc_id` sorts last.
    """
    return _remove_repeats(prepare_corpus(docs), min_bytes, False, block_bytes)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove repeated passages from `text`, preserving all other columns of `docs`.

    Removed spans are extended to character boundaries so the text remains valid UTF-8. Documents
    whose text is entirely removed are dropped; empty and null texts pass through unchanged.
    """
    corpus = prepare_corpus(docs, with_rows=True)
    # Clear the text in the passthrough `row` struct, preserving only whether it was null.
    corpus = corpus.withColumn(
        "row", F.col("row").withField("text", F.expr("left(row.text, 0)"))
    )
    deduplicated_df = _remove_repeats(corpus, min_bytes, True, block_bytes)
    updated_row = F.col("row").withField(
        "text", F.expr("row.text || CAST(kept AS STRING)")
    )
    retained_df = deduplicated_df.where("n_bytes = 0 OR length(kept) > 0")
    return retained_df.select(updated_row.alias("row")).select("row.*")
