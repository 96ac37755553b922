import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm import queries
from costloom.llm.repeated_passages import (
    remove_repeated_passages,
    find_repeated_passages,
)
from costloom.llm.suffix_array import sort_suffixes
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


def brute_force_deduplicate(texts: dict, width: int) -> dict:
    """Return the removed spans and retained bytes for each document ID."""
    seen_windows, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [data[i : i + width] for i in range(len(data) - width + 1)]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + width] = b"\1" * width
        seen_windows.update(windows)
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results[doc_id] = [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained_bytes
    return results


def assert_matches_brute_force(spark, texts, width, **options):
    ids = random.Random(1).sample(range(-len(texts), len(texts)), len(texts))
    rows_by_id = collect_by_id(
        find_repeated_passages(documents(spark, texts, ids), width, **options)
    )
    assert {
        doc_id: ([(span["start"], span["end"]) for span in row["spans"]], row["kept"])
        for doc_id, row in rows_by_id.items()
    } == brute_force_deduplicate(dict(zip(ids, texts)), width)


@settings(deadline=None)
@given(st.text("ab", max_size=40), st.integers(1, 9), st.integers(1, 120))
def test_suffixes_are_sorted_and_bucketed_by_prefix(pattern, repeats, depth):
    data = (pattern * repeats + "c" + pattern * repeats).encode()
    order, buckets = sort_suffixes(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth] for start in range(len(data))]
    sorted_prefixes = sorted(prefixes)
    assert [prefixes[start] for start in order] == sorted_prefixes
    assert buckets.tolist() == [
        sorted_prefixes.index(prefix) + 1 for prefix in prefixes
    ]


def test_shared_passages_duplicates_and_edge_cases_match_brute_force(spark):
    passage = generate_text(60, "passage", "south")
    texts = [
        f"{generate_text(20, n)} {passage[n % 7 :]} {generate_text(20, -n)}"
        for n in range(1, 120)
    ]
    texts += (
        [generate_text(80, "copied")] * 40
        + EDGE_CASE_TEXTS * 2
        + ["ab" * 40_000, "ba" * 30, "a" * 49] * 2
    )
    texts += [
        generate_text(30_000, "long"),
        generate_text(30_000, "long")[5_000:90_000],
    ]
    assert_matches_brute_force(spark, texts, 50, block_bytes=20_000)


@pytest.mark.parametrize("width", [1, 9, 17])
def test_custom_widths_match_brute_force_on_small_alphabet(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(200))) for _ in range(40)]
    assert_matches_brute_force(spark, texts, width, block_bytes=1_000)


def test_handles_long_single_character_runs_shared_by_many_documents(spark):
    texts = [
        "=" * 60,
        "=" * 4_000_000,
        "-" * 4_000_000,
        *["-" * 55 + "=" * 55] * 12_000,
    ]
    result = find_repeated_passages(documents(spark, texts))
    retained_lengths_df = result.selectExpr("doc_id", "length(kept) AS left").where(
        "left > 0"
    )
    assert dict(retained_lengths_df.collect()) == {0: 60, 2: 4_000_000}


def test_rows_with_same_id_are_not_deduplicated_and_null_ids_sort_last(spark):
    text = generate_text(30, 1)
    rows = find_repeated_passages(
        documents(spark, [text] * 4, [5, 5, 6, None])
    ).collect()
    retained_texts = sorted((str(row.doc_id), bytes(row.kept).decode()) for row in rows)
    assert retained_texts == [("5", text), ("5", text), ("6", ""), ("None", "")]


def test_removal_preserves_columns_and_utf8_boundaries(spark):
    shared = generate_text(30, 1)
    docs = documents(spark, [f"é{shared}é", f"1 ĩ{shared}è 2", shared, None, ""])
    deduplicated_df = remove_repeated_passages(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert {
        doc_id: (row["text"], row["kept"])
        for doc_id, row in collect_by_id(deduplicated_df).items()
    } == {
        0: (f"é{shared}é", "extra"),
        1: ("1  2", "extra"),
        3: (None, "extra"),
        4: ("", "extra"),
    }


def test_handles_empty_input_and_null_text(spark):
    assert find_repeated_passages(documents(spark, [])).collect() == []
    assert find_repeated_passages(documents(spark, [None])).first().n_bytes == 0


def test_passage_removal_query_matches_brute_force(spark, medium_dir):
    table = pq.read_table(f"{medium_dir}/documents.parquet").to_pydict()
    expected = brute_force_deduplicate(dict(zip(table["doc_id"], table["text"])), 50)
    assert {
        doc_id: (row["n_removed"], row["n_spans"], row["kept_sha256"])
        for doc_id, row in collect_by_id(
            queries.passage_removal(spark, medium_dir)
        ).items()
    } == {
        doc_id: (
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, (spans, retained_bytes) in expected.items()
    }
