"""Helpers for building and checking small test corpora. All text is synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from costloom.operators.frames import with_columns
from tests.compare import assert_same_rows

SYLLABLES = {
    "north": ["th", "er", "on", "ing", "wh", "ea", "st", "ly"],
    "south": ["ció", "ña", "rr", "do", "que", "í", "as", "mi"],
    "east": ["жи", "ка", "но", "ст", "ый", "ре", "до", "ш"],
}
EDGE_CASE_TEXTS = [None, "", " \n\t ", "x", "é", "\x00\x00", "😀 名前    ٣", "12 34 !?"]
CONFLICTING_COLUMN_NAMES = """row kept score digest suspect label toxic block shard spans ids key tie votes
    component component_id n_bytes n_words length start rejected lang_pred _key_hash a.b""".split()


def words(num_words: int, seed: object, language: str = "north") -> list[str]:
    rng = random.Random(str(seed))
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: object, language: str = "north") -> str:
    """Generate text with ten words per sentence and three sentences per line."""
    word_list = words(num_words, seed, language)
    sentences = [
        " ".join(word_list[i : i + 10]).capitalize() + "."
        for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def documents(
    spark: SparkSession, texts: list, doc_ids: list | None = None, **string_columns
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns that collide with operator columns."""
    columns = {
        "doc_id": pa.array(
            range(len(texts)) if doc_ids is None else doc_ids, pa.int64()
        ),
        **{
            name: pa.array(values, pa.string())
            for name, values in {"text": texts, **string_columns}.items()
        },
    }
    df = spark.createDataFrame(pa.table(columns)).coalesce(3)
    return with_columns(df, **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "'extra'"))


def collect_by_id(result_df: DataFrame) -> dict:
    rows = result_df.toArrow().to_pylist()
    assert len(rows) == len({row["doc_id"] for row in rows})
    return {row["doc_id"]: row for row in rows}


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches a DuckDB query over `documents` on the query's columns."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(result_df.select(expected.column_names).toArrow(), expected)
