import hashlib
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costloom.llm import bpe, queries, tokenizing
from costloom.llm.tokenizing import TokenizerFile, load_library_encoder
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\v\x1c\x85\xa0 　 .,'sé名1_",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module")
def codec():
    return bpe.BytePairCodec(TokenizerFile.read())


@pytest.fixture(scope="module")
def encoders(spark, codec):
    return [codec, load_library_encoder(spark).get()]


@settings(deadline=None, max_examples=300)
@given(st.lists(edge_case_texts, min_size=1, max_size=5))
def test_both_encoders_match_whole_text_encoding(encoders, ids_of, texts):
    for encoder in encoders:
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == list(
            map(ids_of, texts)
        )


def test_encodes_varying_word_lengths_and_tied_merge_ranks(codec, ids_of):
    letters = "".join(filter(str.isalpha, generate_text(4_000, 1)))
    texts = [
        word[:n] for word in (letters, "a" * 200, "=" * 200) for n in range(1, 130)
    ]
    texts += [letters, "名" * 3_000, " " * 5_000]
    assert [ids.tolist() for ids in codec.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_full_cache_does_not_affect_encoding(codec, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_CHUNKS", 50)
    for seed in range(5):
        text = generate_text(200, seed)
        assert codec.encode(pa.array([text])).values.tolist() == ids_of(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.read(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_edge_case_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(100_000, 1, "east"), "twice", "twice"]
    doc_ids = [None, *range(len(texts) - 3), 99, 99]
    decoded = bpe.decode_ids(
        bpe.encode_texts(documents(spark, texts, doc_ids))
    ).collect()
    expected = [(doc_id, text or "") for doc_id, text in zip(doc_ids, texts)]
    assert sorted(map(tuple, decoded), key=str) == sorted(expected, key=str)
    assert bpe.decode_ids(bpe.encode_texts(documents(spark, []))).collect() == []


def test_decoding_invalid_utf8_and_unknown_ids_matches_library(
    spark, tokenizer, ids_of
):
    token_id_lists = [ids_of("😀")[:1], ids_of("名前")[1:], [50256, 99_999, 0], None]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, ids array<int>"
    )
    rows_by_id = collect_by_id(bpe.decode_ids(encoded_df))
    for doc_id, token_ids in enumerate(token_id_lists):
        assert rows_by_id[doc_id]["text"] == tokenizer.decode(
            token_ids or [], skip_special_tokens=False
        )


def test_query_matches_library(spark, medium_dir, ids_of):
    rows_by_id = collect_by_id(queries.bpe_round_trip(spark, medium_dir))
    for doc in pq.read_table(f"{medium_dir}/documents.parquet").to_pylist():
        token_ids = ids_of(doc["text"])
        row = rows_by_id[doc["doc_id"]]
        assert row["n_tokens"] == len(token_ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(",".join(map(str, token_ids)).encode()).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
