import pytest

from costloom.llm import exact_copies, queries
from costloom.llm.exact_copies import (
    MAX_FILTER_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpora import (
    assert_matches_sql,
    collect_by_id,
    documents,
    generate_text,
)

TEXTS = [
    "Abc",
    "aBC",
    "abc ",
    "É",
    "é",
    None,
    "",
    *["hot"] * 300,
    *[generate_text(50_000, 1)] * 2,
]
KEEP_IDS = [1, 1, 2, 3, 4, 6, 6, *[306] * 300, 308, 308]


@pytest.mark.parametrize("filter_bytes", [1, MAX_FILTER_BYTES])
def test_duplicate_groups_are_exact_regardless_of_filter_saturation(
    spark, filter_bytes
):
    rows_by_id = collect_by_id(
        find_exact_duplicates(documents(spark, TEXTS), filter_bytes)
    )
    assert [
        (r["keep_id"], r["group_size"], r["kept"])
        for _, r in sorted(rows_by_id.items())
    ] == [
        (keep_id, KEEP_IDS.count(keep_id), keep_id == doc_id)
        for doc_id, keep_id in enumerate(KEEP_IDS)
    ]


def test_filter_has_few_false_positives(spark):
    docs_df = documents(spark, [f"text {n % 4_900}" for n in range(5_000)])
    digests_df, may_be_duplicate = exact_copies._build_digests_and_filter(
        docs_df, MAX_FILTER_BYTES
    )
    assert 200 <= may_be_duplicate(digests_df.toArrow()["digest"]).true_count < 300


def test_deduplication_keeps_one_full_row_per_text(spark):
    texts = ["a", "A", "b", "b", "c", "C", "d", None]
    docs_df = documents(spark, texts, [1, 2, 3, 3, None, 4, None, 5])
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    texts = {
        doc_id: row["text"] for doc_id, row in collect_by_id(deduplicated_df).items()
    }
    assert texts == {2: "A", 3: "b", 4: "C", None: "d", 5: None}
    duplicate_rows = (
        find_exact_duplicates(docs_df)
        .where("doc_id = 3")
        .select("group_size", "kept")
        .collect()
    )
    assert list(map(tuple, duplicate_rows)) == [(2, True)] * 2


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.exact_copy_groups(spark, medium_dir)
    assert_matches_sql(result_df, queries.EXACT_COPY_GROUPS_SQL, medium_dir)
