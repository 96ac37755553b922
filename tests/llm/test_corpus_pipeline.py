import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from costloom.session import materialize
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

PASSAGE = generate_text(60, "passage")
CLEAN_TEXTS = [generate_text(80, n) for n in range(120)]
DIRTY_TEXTS = {
    120: "zxq kvvp jjjg " * 20,
    121: None,
    122: CLEAN_TEXTS[0].upper(),
    123: f"{CLEAN_TEXTS[1]} thing",
    124: f"{generate_text(80, 'a')}\n{PASSAGE}",
    125: f"{generate_text(80, 'b')} {PASSAGE}",
}


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    texts = [*CLEAN_TEXTS, *DIRTY_TEXTS.values()]
    docs_df = documents(spark, texts, lang=["north"] * 120 + [None] * 6)
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    remaining_df, dropped_ids_by_stage = docs_df, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_rows = collect_by_id(remaining_df)
        remaining_df, _ = materialize(stage(spark, remaining_df, ""))
        assert remaining_df.dtypes == docs_df.dtypes
        dropped_ids_by_stage.append(
            input_rows.keys() - collect_by_id(remaining_df).keys()
        )
    assert dropped_ids_by_stage == [{120, 121}, {0}, {123}, set()]
    output_rows = collect_by_id(remaining_df)
    assert {
        doc_id: row["text"]
        for doc_id, row in output_rows.items()
        if row["text"] != texts[doc_id]
    } == {125: f"{generate_text(80, 'b')} "}
    assert all(row["n_chars"] == len(row["text"]) for row in output_rows.values())

    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_by_id(corpus_pipeline.run(spark, str(tmp_path))).keys()
        == output_rows.keys()
    )


@pytest.mark.parametrize("index, rows", [(0, 6), (1, 9), (2, 11), (3, 11), (4, 11)])
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, index, rows):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    doc_ids = [*range(8), 8, 8, None]
    docs_df = documents(spark, texts, doc_ids, lang=[None, "north"] * 5 + [None])
    _, stage = corpus_pipeline.STAGES[index]
    assert len(stage(spark, docs_df, "").collect()) == rows
    assert stage(spark, docs_df.limit(0), "").collect() == []
