import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from costloom.llm import queries
from costloom.llm.token_shards import TokenShards
from costloom.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5_000])
@pytest.mark.parametrize("alphabet", [1, 7, 50_257, 200_000])
def test_wavelet_matrix_queries_match_numpy(length, alphabet):
    ids = (np.random.default_rng(length).random(length) ** 4 * alphabet).astype(
        np.int64
    )
    matrix = WaveletMatrix.from_bytes(WaveletMatrix.of(ids).to_bytes())
    assert (
        matrix.to_array().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_ids = np.array([0, 1, 3, -1, 2**20, *ids[:3]])
    start = length // 3
    end = length // 2
    assert matrix.count(query_ids).tolist() == [(ids == id_).sum() for id_ in query_ids]
    assert matrix.count(query_ids, start, end).tolist() == [
        (ids[start:end] == id_).sum() for id_ in query_ids
    ]
    for id_ in query_ids.tolist():
        assert matrix.occurrences(id_).tolist() == np.flatnonzero(ids == id_).tolist()


def test_shards_support_read_count_find_and_excerpt(spark, tmp_path, ids_of):
    texts = [
        "no id",
        *EDGE_CASE_TEXTS,
        generate_text(9_000, 1),
        *(generate_text(n, n) for n in range(50)),
        "dup",
        "dup",
    ]
    doc_ids = [None, *range(-5, len(texts) - 8), 2**40, 2**40]
    docs = documents(spark, texts[::-1], doc_ids[::-1])
    TokenShards.write(docs, str(tmp_path / "shards"), end_id=2, shard_tokens=300)
    assert len(list((tmp_path / "shards").glob("*.parquet"))) > 10

    shards = TokenShards(spark, str(tmp_path / "shards"))
    expected = [[*ids_of(text), 2] for text in texts]
    stream = np.concatenate(expected)
    starts = np.cumsum([0, *map(len, expected)]).tolist()
    rows = shards.documents(with_ids=True).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.ids) for r in rows] == list(
        zip(doc_ids, starts, expected)
    )
    assert dict(shards.count([2, 13, 7]).collect()) == {
        n: (stream == n).sum() for n in (2, 13, 7)
    }
    eos_matches = [
        (r.doc_id, r.offset, r.position)
        for r in shards.find(2).orderBy("position").collect()
    ]
    assert eos_matches == [
        (doc_id, len(ids) - 1, end - 1)
        for doc_id, ids, end in zip(doc_ids, expected, starts[1:])
    ]
    excerpt = shards.excerpt(doc_ids[9], start=100, length=5).collect()
    assert dict(excerpt) == {offset: expected[9][offset] for offset in range(100, 105)}


def test_handles_empty_input(spark, tmp_path):
    shards = TokenShards.write(documents(spark, []), str(tmp_path / "shards"), end_id=2)
    assert shards.documents().collect() == []


def test_shard_contents_match_reference_tokenizer(spark, medium_dir, ids_of):
    rows_by_id = collect_by_id(queries.token_shard_contents(spark, medium_dir))
    start = 0
    for doc in (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = [*ids_of(doc["text"]), 2]
        row = rows_by_id[doc["doc_id"]]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (
            start,
            len(ids),
            checksum,
        )
        start += len(ids)
