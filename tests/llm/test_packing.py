import random
import struct
import zlib
from collections import Counter

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from costloom.llm import queries
from costloom.llm.bin_search import best_fit_decreasing, improve_packing
from costloom.llm.packing import PackingConfig, pack_sequences, plan_sequences
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def bin_totals(bins, lengths) -> list[int]:
    return [sum(lengths[item] for item in items) for items in bins]


def assert_valid_plan(pieces, token_ids_by_doc: dict, capacity: int) -> int:
    """Assert that the packing plan is valid and return the number of sequences."""
    covered_tokens = Counter()
    piece_counts = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = token_ids_by_doc[piece.doc_id][
            piece.start : piece.start + piece.length
        ]
        assert (piece.piece, piece.start) == (
            piece_counts[piece.doc_id],
            covered_tokens[piece.doc_id],
        )
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *token_ids)
        )
        assert piece.length == capacity or piece.piece == 0
        covered_tokens[piece.doc_id] += piece.length
        piece_counts[piece.doc_id] += 1
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset
            == sequence_lengths[piece.sequence_id]
            <= capacity - piece.length
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert covered_tokens == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 40), max_size=60))
def test_local_search_preserves_items_and_never_reduces_squared_fill(lengths):
    initial_bins = best_fit_decreasing(lengths, 40)
    bins = improve_packing(initial_bins, lengths, 40, max_sweeps=20)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < fill <= 40 for fill in bin_totals(bins, lengths))
    assert sum(f * f for f in bin_totals(bins, lengths)) >= sum(
        f * f for f in bin_totals(initial_bins, lengths)
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [4, 4, 3, 3, 3, 3]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (len(initial_bins), len(improve_packing(initial_bins, lengths, 10, 5))) == (
        3,
        2,
    )
    lengths = random.Random(0).choices(range(400, 900), k=3_000)
    initial_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert (
        len(improve_packing(initial_bins, lengths, 2048, 40))
        < 1.01 * lower_bound
        < 1.04 * lower_bound
        < len(initial_bins)
    )


def test_plan_is_valid_for_edge_case_texts_across_shards(spark, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(3_000, 1),
        " a" * 63,
        " a" * 64,
        *(generate_text(n, n) for n in range(40)),
    ]
    pieces = plan_sequences(
        documents(spark, texts), PackingConfig(64, shard_pieces=50)
    ).collect()
    assert_valid_plan(
        pieces, {doc_id: [*ids_of(text), 0] for doc_id, text in enumerate(texts)}, 64
    )


def test_packing_preserves_rows_with_null_or_duplicate_ids(spark, ids_of):
    texts = ["one two", "one two", "three", None]
    doc_ids = [1, 1, None, 2]
    [sequence] = pack_sequences(documents(spark, texts, doc_ids)).collect()
    ends = [*sequence.offsets[1:], len(sequence.ids)]
    actual = [
        (doc_id, sequence.ids[start:end])
        for doc_id, start, end in zip(sequence.doc_ids, sequence.offsets, ends)
    ]
    expected = [(doc_id, [*ids_of(text), 0]) for doc_id, text in zip(doc_ids, texts)]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert plan_sequences(documents(spark, [])).collect() == []


def test_query_returns_valid_near_optimal_packing(spark, medium_dir, ids_of):
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    token_ids_by_doc = {doc["doc_id"]: [*ids_of(doc["text"]), 0] for doc in docs}
    num_sequences = assert_valid_plan(
        queries.sequence_plan(spark, medium_dir).collect(), token_ids_by_doc, 2048
    )
    assert num_sequences <= sum(map(len, token_ids_by_doc.values())) / 2048 + 2
