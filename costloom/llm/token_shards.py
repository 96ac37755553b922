"""Sharded storage for a tokenized corpus, with reads, counts and search on the compressed data.

Each shard is a single-row Parquet file containing complete documents in ascending `doc_id` order:

| Column | Description |
|---|---|
| `shard` | shard id, monotonically increasing in corpus order |
| `n_tokens` | number of tokens in the shard |
| `doc_ids`, `lengths` | id and token count of each document |
| `matrix` | token ids, as a compressed wavelet matrix (see `wavelet_matrix`) |

Spark writes and commits the files, so any file system works and an executor failure leaves no
partial shards. Corpus offsets are not stored in the shards; they are derived from `n_tokens`.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm.arrays import Ragged, concat_ranges
from costloom.llm.batches import Columns, split_batches, prepare_corpus, map_partitions
from costloom.llm.tokenizing import (
    ENCODE_BYTES,
    ids_crc32,
    load_library_encoder,
    append_end_id,
)
from costloom.llm.wavelet_matrix import WaveletMatrix
from costloom.operators.frames import aggregate
from costloom.operators.skew import with_running_sum, skew_join

SHARD_TOKENS = 1 << 21
SHARD_SCHEMA = "n_tokens long, doc_ids array<long>, lengths array<long>, matrix binary"


@dataclass(frozen=True)
class Shard:
    """An in-memory shard. Document `doc_ids[i]` spans tokens `offsets[i]:offsets[i + 1]`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    matrix: WaveletMatrix


def _build_shard_row(documents: pa.Table) -> Columns:
    ids = Ragged.from_lists(documents["ids"])
    return {
        "n_tokens": [len(ids.values)],
        "doc_ids": [documents["doc_id"].to_pylist()],
        "lengths": [ids.lengths],
        "matrix": [WaveletMatrix.of(ids.values).to_bytes()],
    }


def _build_shards(
    encoded_tables: Iterator[pa.Table], shard_tokens: int
) -> Iterator[Columns]:
    """Group complete documents into shards, flushing each once it reaches `shard_tokens`."""
    buffer = None
    for documents in encoded_tables:
        buffer = documents if buffer is None else pa.concat_tables([buffer, documents])
        offsets = Ragged.from_lists(buffer["ids"]).offsets
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + shard_tokens))
        ) < len(offsets):
            yield _build_shard_row(buffer.slice(start, end - start))
            start = end
        buffer = buffer.slice(start)
    if buffer:
        yield _build_shard_row(buffer)


def _map_shards(
    shards: DataFrame, func: Callable[[Shard], Columns], schema: str
) -> DataFrame:
    """Apply `func` to each shard and add the shard id to its output rows."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row in range(len(batch)):
                lengths = batch["lengths"][row].values.to_numpy()
                matrix = WaveletMatrix.from_bytes(batch["matrix"][row].as_py())
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                columns = func(Shard(batch["doc_ids"][row].values, offsets, matrix))
                num_rows = len(next(iter(columns.values())))
                yield {
                    "shard": np.full(num_rows, batch["shard"][row].as_py()),
                    **columns,
                }

    return map_partitions(shards, process_partition, f"shard long, {schema}")


@dataclass(frozen=True)
class TokenShards:
    """A directory of token shard files."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        end_id: int,
        tokenizer_path: str | None = None,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenShards":
        """Tokenize each row, append `end_id`, and write the shards to a new directory.

        Empty or null text is encoded as just `end_id`. A null `doc_id` sorts first. Rows with the
        same `doc_id` are all written, ordered by text hash.
        """
        if end_id < 0 or shard_tokens < 1:
            raise ValueError(
                "end_id must not be negative, and a shard must hold a token"
            )
        encoder = load_library_encoder(docs.sparkSession, tokenizer_path)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            for batch in split_batches(batches, ENCODE_BYTES):
                ids = append_end_id(encoder.get().encode(batch["text"]), end_id)
                yield pa.table({"doc_id": batch["doc_id"], "ids": ids.to_lists()})

        keyed_df = prepare_corpus(docs).withColumn("tie", F.xxhash64("text"))
        sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        shards = map_partitions(
            sorted_df,
            lambda batches: _build_shards(encode(batches), shard_tokens),
            SHARD_SCHEMA,
        )
        shards_with_ids = shards.select(
            F.monotonically_increasing_id().alias("shard"), "*"
        )
        shards_with_ids.write.option("maxRecordsPerFile", 1).parquet(path)
        return cls(docs.sparkSession, path)

    def _files(self) -> DataFrame:
        return self.spark.read.schema(f"shard long, {SHARD_SCHEMA}").parquet(self.path)

    def manifest(self) -> DataFrame:
        """Return each `shard` with its `n_tokens` and its corpus token offset, `shard_start`."""
        sizes = self._files().select("shard", "n_tokens")
        # The upper bits of a shard id are the partition id of the task that wrote it.
        cumulative_df = with_running_sum(
            sizes, [], "shard", "shiftright(shard, 33)", "n_tokens", "shard_end"
        )
        return cumulative_df.selectExpr(
            "shard", "n_tokens", "shard_end - n_tokens AS shard_start"
        )

    def _along_corpus(self, df: DataFrame, position_col: str) -> DataFrame:
        """Convert `position_col` from a shard-relative offset to a corpus offset."""
        joined_df = skew_join(df, self.manifest().drop("n_tokens"), ["shard"])
        shifted_df = joined_df.withColumn(
            position_col, F.col(position_col) + F.col("shard_start")
        )
        return shifted_df.drop("shard", "shard_start")

    def documents(self, with_ids: bool = False) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens`, `ids_crc32` and optionally `ids` per document."""

        def decode_shard(shard: Shard) -> Columns:
            ids = Ragged(shard.matrix.to_array().astype(np.int32), shard.offsets)
            return {
                "doc_id": shard.doc_ids,
                "start": ids.offsets[:-1],
                "n_tokens": ids.lengths,
                "ids_crc32": ids_crc32(ids),
                "ids": ids.to_lists(),
            }

        schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
        schema += ", ids array<int>" if with_ids else ""
        return self._along_corpus(
            _map_shards(self._files(), decode_shard, schema), "start"
        )

    def excerpt(self, doc_id: int, start: int, length: int) -> DataFrame:
        """Return `offset` and `token_id` for up to `length` tokens of a document from `start`."""

        def read_tokens(shard: Shard) -> Columns:
            doc_indices = np.flatnonzero(
                pc.equal(shard.doc_ids, doc_id).fill_null(False)
            )
            counts = np.clip(np.diff(shard.offsets)[doc_indices] - start, 0, length)
            offsets = concat_ranges(np.full(len(doc_indices), start), counts)
            positions = shard.offsets[doc_indices].repeat(counts) + offsets
            return {"offset": offsets, "token_id": shard.matrix.access(positions)}

        matching_shards = self._files().where(F.array_contains("doc_ids", doc_id))
        return _map_shards(
            matching_shards, read_tokens, "offset long, token_id int"
        ).drop("shard")

    def count(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the number of `occurrences` of each requested `token_id`."""
        distinct_ids = np.unique(np.array(token_ids, np.int64))
        counts = _map_shards(
            self._files(),
            lambda shard: {
                "token_id": distinct_ids,
                "occurrences": shard.matrix.count(distinct_ids),
            },
            "token_id int, occurrences long",
        )
        return aggregate(counts, ["token_id"], occurrences="sum(occurrences)")

    def find(self, token_id: int) -> DataFrame:
        """Return `doc_id`, document `offset` and corpus `position` per occurrence of a token."""

        def find_occurrences(shard: Shard) -> Columns:
            positions = shard.matrix.occurrences(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            offsets = positions - shard.offsets[doc_indices]
            return {
                "doc_id": shard.doc_ids.take(doc_indices),
                "offset": offsets,
                "position": positions,
            }

        matches = _map_shards(
            self._files(), find_occurrences, "doc_id long, offset long, position long"
        )
        return self._along_corpus(matches, "position")
