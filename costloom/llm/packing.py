"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Bin packing needs only the piece lengths. Pieces are hash-partitioned into shards of bounded size,
so each shard is a representative sample that packs as efficiently as the full corpus. Each shard is
packed by one task (see `bin_search`). Every row is packed, even if its `doc_id` is null or
duplicated. An empty or null text produces only the end-of-sequence (EOS) token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm import bin_search
from costloom.llm.arrays import Ragged, concat_ranges
from costloom.llm.batches import Columns, split_batches, prepare_corpus, map_partitions
from costloom.llm.tokenizing import (
    ENCODE_BYTES,
    ids_crc32,
    load_library_encoder,
    append_end_id,
)
from costloom.operators.frames import aggregate
from costloom.session import materialize

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    Each shard leaves about one sequence partially filled, so larger shards pack slightly better.
    """

    capacity: int = 2048
    end_id: int = 0
    tokenizer_path: str | None = None
    shard_pieces: int = 1 << 15
    max_sweeps: int = 40

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Pack one shard into sequences. The result is independent of input row order."""
        if not (batches := list(batches)):
            return
        sort_keys = [
            (name, "ascending")
            for name in ("doc_id", "piece", "length", "ids_crc32", "key")
        ]
        pieces = pa.Table.from_batches(batches).sort_by(sort_keys)
        lengths = pieces["length"].to_pylist()
        bins = bin_search.best_fit_decreasing(lengths, self.capacity)
        bins = bin_search.improve_packing(bins, lengths, self.capacity, self.max_sweeps)
        packed = Ragged.from_lengths(
            np.concatenate(bins), [len(items) for items in bins]
        )
        pieces, sequence_indices = pieces.take(packed.values), packed.owners()
        token_offsets = (
            np.cumsum(pieces["length"].to_numpy()) - pieces["length"].to_numpy()
        )
        yield {
            **{name: pieces[name] for name in pieces.column_names},
            "sequence_id": (pieces["shard"][0].as_py() << 32) + sequence_indices,
            "offset": token_offsets - token_offsets[packed.offsets[sequence_indices]],
        }


def _split_into_pieces(
    docs: DataFrame, packing: PackingConfig, with_ids: bool
) -> tuple[DataFrame, int]:
    """Tokenize documents and split them into pieces, each with a unique `key`.

    Return the materialized pieces and their count.
    """
    encoder = load_library_encoder(docs.sparkSession, packing.tokenizer_path)

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, ENCODE_BYTES):
            token_ids = append_end_id(
                encoder.get().encode(batch["text"]), packing.end_id
            )
            piece_counts = -(-token_ids.lengths // packing.capacity)
            doc_indices = np.arange(len(token_ids)).repeat(piece_counts)
            piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            ends = (
                token_ids.offsets[doc_indices + 1]
                - (piece_counts[doc_indices] - 1 - piece_indices) * packing.capacity
            )
            pieces = Ragged(token_ids.values, np.concatenate([[0], ends]))
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": pieces.offsets[:-1] - token_ids.offsets[doc_indices],
                "length": pieces.lengths,
                "ids_crc32": ids_crc32(pieces),
                "ids": pieces.to_lists(),
            }

    pieces_df = map_partitions(
        prepare_corpus(docs),
        tokenize_and_split,
        f"{PIECE_SCHEMA}, ids array<int>" if with_ids else PIECE_SCHEMA,
    )
    return materialize(pieces_df.withColumn("key", F.monotonically_increasing_id()))


def _assign_to_sequences(
    pieces_df: DataFrame, num_pieces: int, packing: PackingConfig
) -> DataFrame:
    num_shards = max(1, math.ceil(num_pieces / packing.shard_pieces))
    shard_expr = F.expr(
        f"CAST(pmod(xxhash64(doc_id, piece, key), {num_shards}) AS INT)"
    )
    sharded_df = (
        pieces_df.drop("ids")
        .withColumn("shard", shard_expr)
        .repartitionById(num_shards, "shard")
    )
    return map_partitions(
        sharded_df,
        packing.place,
        f"{PIECE_SCHEMA}, sequence_id long, offset long, key long",
    )


def plan_sequences(
    docs: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return each piece's `doc_id`, `piece`, `start`, `length`, `ids_crc32` and sequence position.

    The EOS token is appended to each document's token IDs. Documents that exceed the capacity are
    split into full-length pieces, except that the first may be shorter. `sequence_id` and `offset`
    give each piece's position. Sequences are filled contiguously from offset 0.
    """
    return _assign_to_sequences(
        *_split_into_pieces(docs, packing, with_ids=False), packing
    ).drop("key")


def pack_sequences(
    docs: DataFrame, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `ids`, and per-piece `doc_ids` and `offsets`."""
    pieces_df, num_pieces = _split_into_pieces(docs, packing, with_ids=True)
    assigned_df = _assign_to_sequences(pieces_df, num_pieces, packing).join(
        pieces_df.select("key", "ids"), "key"
    )
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return aggregate(assigned_df, ["sequence_id"], parts=sorted_pieces_expr).selectExpr(
        "sequence_id",
        "flatten(parts.ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )
