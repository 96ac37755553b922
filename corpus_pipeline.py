"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
including extra ones. The first stage drops texts with no letters, including null and empty texts,
and the second deduplicates rows; later stages pass both kinds through if they receive them. No
stage drops a row for a null in any other column, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm import (
    exact_copies,
    language_id,
    near_copies,
    packing,
    repeated_passages,
)
from costloom.llm.queries import read_documents
from costloom.session import new_shared_path, temporary_steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the documents' labels and drop unidentified documents."""
    return language_id.drop_unidentified(docs, language_id.train_identifier(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return exact_copies.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (0.8 similarity on 5-word shingles)."""
    config = near_copies.SimilarityConfig(shingle_words=5, threshold=0.8)
    return near_copies.drop_near_duplicates(docs, config)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents, and drop documents left empty."""
    deduped_df = repeated_passages.remove_repeated_passages(docs, min_bytes=50)
    if "n_chars" not in deduped_df.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), F.col("n_chars"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences of 2,048 tokens."""
    return packing.plan_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in `sf_dir`, writing each output to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_shared_path(spark, name)
        with temporary_steps(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
