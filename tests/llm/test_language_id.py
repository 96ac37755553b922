from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from costloom.llm import queries
from costloom.llm.kneser_ney import KneserNey, extract_char_ngrams, build_lookups
from costloom.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_identifier,
)
from tests.llm.corpora import collect_by_id, documents, generate_text


def fit_model(text: str) -> KneserNey:
    return KneserNey.fit(
        *np.unique(extract_char_ngrams(pa.array([text])).values, return_counts=True)
    )


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = (count_of_counts[1] + 1) / (
        count_of_counts[1] + 2 * count_of_counts[2] + 2
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_kneser_ney():
    train_text = "   the cat sat on the mat at the café "
    query_text = "   that cot sé "
    counts = Counter(train_text[i : i + 4] for i in range(len(train_text) - 3))
    ngrams = extract_char_ngrams(pa.array(["12 That... COT, sé"])).values
    expected = [
        reference_probability(counts, query_text[i : i + 4])
        for i in range(len(query_text) - 3)
    ]
    assert fit_model(train_text).probabilities(build_lookups(ngrams)) == pytest.approx(
        expected, rel=1e-5
    )


@pytest.mark.parametrize("context", [" th", "zzz", "zer"])
def test_probabilities_sum_to_one(context):
    packed_context = int.from_bytes(context.encode("utf-16-le"), "little")
    ngrams = np.arange(2**16, dtype=np.uint64) << np.uint64(48) | np.uint64(
        packed_context
    )
    assert fit_model(generate_text(300, 1)).probabilities(
        build_lookups(ngrams)
    ).sum() == pytest.approx(1, rel=1e-5)


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["north", "south"] * 120
    texts = [generate_text(20 + n, n, language) for n, language in enumerate(languages)]
    return documents(spark, [*texts, None, "abc"], lang=[*languages, "north", None])


def test_identifies_known_languages_and_rejects_unknown(spark, labelled):
    texts = [
        generate_text(30, "a"),
        generate_text(60_000, "b", "south"),
        generate_text(30, "c", "east"),
        "zxq kvvp " * 9,
    ]
    docs_df = documents(
        spark, [*texts, None, "", "12 + 3 😀", texts[0]], [*range(7), None]
    )
    identifier = train_identifier(labelled)
    rows_by_id = collect_by_id(identify_languages(docs_df, identifier))
    predicted_langs = [
        rows_by_id[doc_id]["lang_pred"] for doc_id in (0, 1, 4, 5, 6, None)
    ]
    assert predicted_langs == ["north", "south", "und", "und", "und", "north"]
    assert {rows_by_id[2]["lang_pred"], rows_by_id[3]["lang_pred"]} <= {
        "north",
        "south",
    }
    assert (
        0
        == rows_by_id[4]["score"]
        < rows_by_id[2]["score"]
        < 0.01
        < rows_by_id[0]["score"]
        <= 1
    )
    identified_df = drop_unidentified(docs_df.union(docs_df), identifier)
    assert identified_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in identified_df.collect()) == {
        0: 2,
        1: 2,
        None: 2,
    }


def test_model_size_respects_max_grams(spark, labelled):
    identifier = train_identifier(labelled, max_grams=300)
    assert (
        200 < sum(len(m.levels[-1].discounted.hashes) for m in identifier.models) <= 300
    )
    docs_df = documents(spark, [generate_text(30, "new", "south")])
    assert identify_languages(docs_df, identifier).first().lang_pred == "south"


def test_predicts_undetermined_without_training_data(spark):
    empty_df = documents(spark, [], lang=[])
    identifier = train_identifier(empty_df)
    assert identify_languages(empty_df, identifier).collect() == []
    predictions_df = identify_languages(
        documents(spark, ["word", "1"]), identifier
    ).orderBy("doc_id")
    assert [(r.lang_pred, r.rejected) for r in predictions_df.collect()] == [
        ("und", False),
        ("und", True),
    ]


def test_held_out_accuracy(spark, medium_dir):
    labels_df = queries.read_documents(spark, medium_dir).select("doc_id", "lang")
    predictions_df = queries.document_languages(spark, medium_dir).where("held_out")
    rows = predictions_df.join(labels_df, "doc_id").collect()
    assert np.mean([row.lang == row.lang_pred for row in rows]) > 0.97
    assert np.mean([row.rejected for row in rows]) < 0.01


def test_rejects_unseen_language_with_same_script(spark, medium_dir):
    docs_df = queries.read_documents(spark, medium_dir)
    predictions_df = identify_languages(
        docs_df, train_identifier(docs_df.where("lang != 'de'"))
    )
    rows = predictions_df.join(docs_df.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([row.rejected for row in rows if row.lang == "de"]) > 0.9
    assert np.mean([row.rejected for row in rows if row.lang != "de"]) < 0.01
