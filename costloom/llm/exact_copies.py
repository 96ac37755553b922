"""Exact deduplication by two-pass Bloom filtering.

The first pass inserts each text's SHA-256 into a counting Bloom filter that saturates at two. A
duplicate digest increments all of its cells at least twice, so the bitmap of saturated cells has no
false negatives. The second pass checks every row against that bitmap. Only candidate duplicates are
shuffled and compared by full digest; all other rows skip the shuffle.

Texts are duplicates if they match after ASCII lowercasing, with null treated as empty. The row with
the largest `doc_id` in each group is kept; a null `doc_id` ranks lowest.
"""

import hashlib
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.arrays import Ragged
from costloom.llm.batches import Columns, prepare_corpus, map_texts
from costloom.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from costloom.operators.frames import aggregate, with_columns
from costloom.operators.skew import skew_join
from costloom.session import materialize


def _hash_texts(texts: pa.Array) -> pa.Array:
    lowercased = Ragged.from_binary(pc.ascii_lower(texts))
    return pa.array([hashlib.sha256(text).digest() for text in lowercased], pa.binary())


def _build_digests_and_filter(
    docs: DataFrame, max_filter_bytes: int
) -> tuple[DataFrame, Callable[[pa.Array], pa.Array]]:
    """Return the materialized digests and an executor-side predicate for candidate duplicates."""
    hashed = map_texts(
        prepare_corpus(docs),
        lambda texts: {"digest": _hash_texts(texts)},
        "digest binary",
    )
    digests, num_rows = materialize(hashed)
    return digests, build_bloom_filter(
        digests.select("digest"), num_rows, 2, max_filter_bytes
    )


def find_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every input row.

    Rows with the same `doc_id` and text each count toward `group_size` and appear in the output.
    `max_filter_bytes` caps the broadcast bitmap. A corpus too large for that cap produces more false
    positives and shuffles more digests, but the result is the same.
    """
    digests, might_be_duplicate = _build_digests_and_filter(docs, max_filter_bytes)
    is_candidate = F.arrow_udf(might_be_duplicate, "boolean")("digest")
    unique_docs = with_columns(
        digests.where(~is_candidate), keep_id="doc_id", group_size="1L"
    )
    candidates = digests.where(is_candidate)
    groups = aggregate(
        candidates, ["digest"], keep_id="max(doc_id)", group_size="count(*)"
    )
    return unique_docs.unionByName(
        skew_join(candidates, groups, ["digest"])
    ).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns of `docs`.

    Map-side aggregation means that even a huge duplicate group shuffles only one row per task.
    """
    _, might_be_duplicate = _build_digests_and_filter(docs, max_filter_bytes)

    def flag_candidates(texts: pa.Array) -> Columns:
        digests = _hash_texts(texts)
        return {"digest": digests, "suspect": might_be_duplicate(digests)}

    flagged = map_texts(
        prepare_corpus(docs, with_rows=True),
        flag_candidates,
        "digest binary, suspect boolean",
    )
    deduplicated = aggregate(
        flagged.where("suspect"),
        ["digest"],
        row="max_by(row, struct(doc_id, hash(row.text)))",
    )
    return (
        flagged.where("NOT suspect").select("row.*").union(deduplicated.select("row.*"))
    )
