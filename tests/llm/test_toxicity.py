import pyarrow as pa

from costloom.llm import queries
from costloom.llm.toxicity import (
    FtrlConfig,
    extract_hashed_features,
    score_toxicity,
    train_toxicity,
)
from costloom.operators.frames import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

LABEL_COLUMNS = {"doc_id": "bigint", "toxic": "int"}


def remark(n: int) -> tuple[str, int]:
    """Return a synthetic (text, label) pair. One word and one ordered skip-gram are toxic."""
    phrases = ["GROBBLE!", f"go {n} away", f"away {n} go", "go", "away", "fine"]
    return f"{generate_text(20, n)} {phrases[n % 6]} {generate_text(20, -n)}", int(
        n % 6 < 2
    )


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["a b c d", "", "e", "Ünder, LONGERWORD"]
    batch_features = extract_hashed_features(pa.array(texts))
    assert batch_features.lengths.tolist() == [4 + 3 + 2 + 1, 0, 1, 2 + 3 + 5 + 1]
    for features, text in zip(batch_features, texts):
        assert (
            features.tolist()
            == extract_hashed_features(pa.array([text.lower()])).values.tolist()
        )


def test_learns_unigrams_and_skip_grams_across_shards(spark):
    texts, toxic = zip(*map(remark, range(900)))
    labels = create_local_dataframe(
        spark, [*enumerate(toxic[:720]), (0, 0), (800, None), (None, 1)], LABEL_COLUMNS
    )
    docs = documents(
        spark, [*texts, *EDGE_CASE_TEXTS, f"{generate_text(200, 0) * 200} grobble"]
    )
    model = train_toxicity(docs, labels, FtrlConfig(shard_bytes=100_000))
    rows_by_id = collect_by_id(score_toxicity(docs, model))
    expected = [*toxic[720:], *[0] * len(EDGE_CASE_TEXTS), 1]
    assert [rows_by_id[n]["predicted"] for n in range(720, len(rows_by_id))] == expected
    assert all(0 <= row["score"] <= 1 for row in rows_by_id.values())
    assert len(model.features) < 200


def test_learns_toxicity_from_word_density(spark):
    """The synthetic insult is non-toxic when it occurs only once or sparsely in a long text."""
    toxic = [n % 2 for n in range(400)]
    texts = [
        generate_text(60, n) + " snarp" * (1 + 3 * label)
        for n, label in enumerate(toxic)
    ]
    docs = documents(spark, [*texts, f"{generate_text(2_000, 0)} snarp " * 4])
    model = train_toxicity(
        docs, create_local_dataframe(spark, [*enumerate(toxic[:300])], LABEL_COLUMNS)
    )
    rows_by_id = collect_by_id(score_toxicity(docs, model))
    assert [rows_by_id[n]["predicted"] for n in range(300, 401)] == [*toxic[300:], 0]


def test_scores_default_to_half_without_training_examples(spark):
    empty_df = documents(spark, [])
    model = train_toxicity(
        empty_df, create_local_dataframe(spark, [(1, 1)], LABEL_COLUMNS)
    )
    assert score_toxicity(empty_df, model).collect() == []
    scored_df = score_toxicity(documents(spark, ["a", "a", None], [1, 1, None]), model)
    assert [(row.score, row.predicted) for row in scored_df.collect()] == [(0.5, 0)] * 3


def test_held_out_precision_and_recall(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out_df = queries.toxicity_scores(spark, large_dir).where("held_out")
    rows = held_out_df.join(labels, "doc_id").collect()
    true_positives = sum(row.predicted * row.toxic for row in rows)
    assert true_positives > 0.95 * sum(row.predicted for row in rows)
    assert true_positives > 0.9 * sum(row.toxic for row in rows)
