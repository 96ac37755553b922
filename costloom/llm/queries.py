"""Queries that run each operator on a full table in `data_dir`, hashing large output columns.

The `documents` table has columns `doc_id`, `text` and `lang`; `labels` has `doc_id` and `toxic`.
The SQL constants are DuckDB reference queries for the results that can be expressed in SQL.
"""

from pyspark.sql import DataFrame, SparkSession

from costloom.llm import (
    bpe,
    exact_copies,
    language_id,
    near_copies,
    packing,
    quality_rules,
    repeated_passages,
    toxicity,
)
from costloom.llm.token_shards import TokenShards
from costloom.operators.frames import ensure_parallelism
from costloom.session import new_shared_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/documents.parquet"))


def _in_fold(fold: int, num_folds: int) -> str:
    return f"(crc32(CAST(doc_id AS STRING)) % {num_folds}) <=> {fold}"


def passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return repeated_passages.find_repeated_passages(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS BIGINT) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a 0.85 similarity threshold."""
    config = near_copies.SimilarityConfig(shingle_words=3, threshold=0.85)
    return near_copies.find_near_duplicates(read_documents(spark, data_dir), config)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = language_id.train_identifier(docs.where(f"NOT {held_out}"))
    return language_id.identify_languages(docs, model).selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(f"NOT {held_out}")
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity(docs, labels)
    ).selectExpr("doc_id", f"{held_out} AS held_out", "score", "predicted")


def sequence_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment when packed into 2,048-token sequences."""
    return packing.plan_sequences(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    return bpe.encode_texts(
        read_documents(spark, data_dir), with_decoded=True
    ).selectExpr(
        "doc_id",
        "CAST(size(ids) AS BIGINT) AS n_tokens",
        "sha2(array_join(CAST(ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_shard_contents(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the documents as token shards and read back the per-document metadata."""
    path = path or new_shared_path(spark, "token-shards")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return TokenShards.write(docs, path, end_id=2).documents()


BASE_QUALITY_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS start,
           unnest([words[i:i + 7] FOR i IN range(1, len(words) - 6)]) AS content
    FROM texts),
repeats AS (
    SELECT doc_id, count(DISTINCT start + shift) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1), range(8) s(shift)
    GROUP BY doc_id),
counted AS (
    SELECT *, [line FOR line IN string_split(text, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts LEFT JOIN repeats USING (doc_id))
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counted"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the quality rules."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = quality_rules.score_quality(read_documents(spark, data_dir))
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


EXACT_COPY_GROUPS_SQL = """
WITH hashed AS (
    SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                    'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, text_sha256
FROM hashed WINDOW copies AS (PARTITION BY text_sha256)"""


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    return exact_copies.find_exact_duplicates(read_documents(spark, data_dir))
