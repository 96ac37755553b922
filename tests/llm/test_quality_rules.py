import numpy as np
import pytest

from costloom.llm import queries
from costloom.llm.quality_rules import LabelModel, score_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    collect_by_id,
    documents,
    generate_text,
    words,
)


def test_label_model_estimates_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6, 0.9])
    true_labels = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.01)
    assert model.shares == pytest.approx([0.3, 0.7], abs=0.01)


def test_quality_metrics_match_hand_computed_values(spark):
    text = "a b c d e f g h é\n \n#1 <x>\n \n#1 <x>\nz a b c d e f g h"
    [row] = score_quality(documents(spark, [text])).collect()
    assert (row.n_words, row.word_chars, row.n_symbols) == (22, 28, 6)
    assert (row.n_dup_lines, row.n_repeat_words, row.base_failed, row.kept) == (
        1,
        16,
        True,
        False,
    )


def test_single_negative_vote_does_not_reject_document(spark):
    low_quality_texts = [
        " ".join(f"{word}$$$" for word in words(50, 1)),
        "!! ".join(words(50, 2)).upper(),
    ]
    texts = [
        generate_text(60, "caps").upper(),
        *low_quality_texts,
        generate_text(19, 0),
        *(generate_text(60, n) for n in range(60)),
    ]
    rows_by_id = collect_by_id(score_quality(documents(spark, texts)))
    assert -1 in rows_by_id[0]["votes"]
    assert [
        doc_id for doc_id, row in sorted(rows_by_id.items()) if not row["kept"]
    ] == [1, 2, 3]


def test_edge_case_texts_match_reference_sql(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 8,
        "x " * 9,
        "a\r\na\na\r\n",
        ("w" * 70 + "\n") * 30,
    ]
    docs = documents(spark, [*texts, generate_text(1_500, 1) * 2])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.quality_verdicts(spark, str(tmp_path))
    assert_matches_sql(result, queries.BASE_QUALITY_SQL, str(tmp_path))


def test_handles_duplicate_and_null_ids_long_texts_and_empty_input(spark):
    docs = documents(spark, [generate_text(100_000, 1)] * 3, [1, 1, None])
    assert [(r.n_words, r.kept) for r in score_quality(docs).collect()] == [
        (100_000, True)
    ] * 3
    assert score_quality(documents(spark, [])).collect() == []


def test_quality_verdicts_match_reference_sql_and_labels(spark, small_dir, large_dir):
    result = queries.quality_verdicts(spark, small_dir)
    assert_matches_sql(result, queries.BASE_QUALITY_SQL, small_dir)
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    base_passed_df = queries.quality_verdicts(spark, large_dir).where("NOT base_failed")
    rows = base_passed_df.select("doc_id", "kept").join(labels, "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.05
