"""Language identification with one Kneser-Ney character model per language.

Each text is assigned the language with the lowest cross-entropy (bits per symbol). It is rejected
if that cross-entropy is still far above what is typical for the language. The rejection threshold
is calibrated on held-out labelled documents.

Spark counts the n-grams of all labelled documents. Only the models, whose size is bounded by
`max_grams`, are collected and broadcast.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.arrays import dictionary_encode
from costloom.llm.batches import (
    TEXT,
    Columns,
    WorkerSingleton,
    split_batches,
    prepare_corpus,
    map_partitions,
    map_texts,
)
from costloom.llm.kneser_ney import KneserNey, extract_char_ngrams, build_lookups
from costloom.operators.frames import aggregate, create_local_dataframe
from costloom.session import materialize

UNDETERMINED = "und"
MAX_NGRAMS = 2_000_000
NGRAM_BATCH_BYTES = 2 << 20
CALIBRATION_FOLDS = 10
MIN_CALIBRATION_DOCS = 5
# Text length at which sampling variance is assumed to equal between-document variance.
SHORT_TEXT_SYMBOLS = 200
MIN_SPREAD_BITS = 0.1


def _length_noise_factor(symbol_counts: np.ndarray) -> np.ndarray:
    """Return the cross-entropy standard deviation at each length, relative to a long text's."""
    return np.sqrt(1 + SHORT_TEXT_SYMBOLS / np.maximum(symbol_counts, 1))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, with the mean and standard deviation of in-language cross-entropy."""

    languages: list[str]
    models: list[KneserNey]
    means: np.ndarray
    spreads: np.ndarray

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per symbol indexed by (language, text), and each text's symbol count."""
        ngrams = extract_char_ngrams(texts)
        ngram_indices, unique_ngrams = dictionary_encode(ngrams.values)
        ngram_indices = ngram_indices.astype(np.intp)
        lookups = build_lookups(unique_ngrams.to_numpy())
        total_bits = np.zeros((len(self.models), len(ngrams)))
        for lang_index, model in enumerate(self.models):
            neg_log_probs = -np.log2(model.probabilities(lookups))
            total_bits[lang_index] = ngrams.sums(
                neg_log_probs.take(ngram_indices), np.float64
            )
        return total_bits / np.maximum(ngrams.lengths, 1), ngrams.lengths

    def judge(self, texts: pa.Array, false_rejection_rate: float) -> Columns:
        entropies, symbol_counts = self.cross_entropies(texts)
        has_no_letters = symbol_counts == 0
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
                "cross_entropy": pa.nulls(len(texts)),
                "rejected": has_no_letters,
            }
        best_lang = entropies.argmin(axis=0)
        min_entropy = entropies.min(axis=0)
        posterior = 1 / np.exp2((min_entropy - entropies) * symbol_counts).sum(axis=0)
        z_score = np.maximum(min_entropy - self.means[best_lang], 0) / (
            self.spreads[best_lang] * _length_noise_factor(symbol_counts)
        )
        # Cantelli's inequality bounds the fraction of in-language documents with a higher z-score.
        tail_bound = 1 / (1 + z_score**2)
        labels = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": labels.take(
                np.where(has_no_letters, len(self.languages), best_lang)
            ),
            "score": np.where(has_no_letters, 0, posterior * tail_bound),
            "cross_entropy": pa.array(min_entropy, mask=has_no_letters),
            "rejected": has_no_letters | (tail_bound < false_rejection_rate),
        }


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        lang_indices, languages = dictionary_encode(batch["lang"])
        group_keys = 2 * lang_indices + batch["calibrates"].to_numpy(
            zero_copy_only=False
        )
        for group_key in np.unique(group_keys).tolist():
            for chunk in split_batches(
                [batch.filter(group_keys == group_key)], NGRAM_BATCH_BYTES
            ):
                ngrams, counts = np.unique(
                    extract_char_ngrams(chunk["text"]).values, return_counts=True
                )
                yield {
                    "lang": pa.repeat(languages[group_key // 2], len(ngrams)),
                    "gram": ngrams.view(np.int64),
                    "in_all": counts,
                    "in_training": counts * (1 - group_key % 2),
                }


def _collect_top_ngrams(labelled_df: DataFrame, max_grams: int) -> pa.Table:
    """Collect the most frequent n-grams' counts, splitting `max_grams` evenly across languages."""
    partial_counts_df = map_partitions(
        labelled_df,
        _count_ngrams,
        "lang string, gram long, in_all long, in_training long",
    )
    counts_df = aggregate(
        partial_counts_df,
        ["lang", "gram"],
        in_all="sum(in_all)",
        in_training="sum(in_training)",
    )
    # Assign tiers by log frequency, using a hash to break ties among the many equally rare n-grams.
    tier = F.expr("floor(log2(in_all)) * 16 + pmod(xxhash64(gram), 16)")
    ngrams_df, _ = materialize(counts_df.withColumn("tier", tier))
    tier_sizes_by_lang = defaultdict(dict)
    for lang, tier, size in ngrams_df.groupBy("lang", "tier").count().collect():
        tier_sizes_by_lang[lang][tier] = size
    min_tiers = []
    for lang, tier_sizes in tier_sizes_by_lang.items():
        tiers = np.array(sorted(tier_sizes, reverse=True))
        selected_tiers = tiers[
            np.cumsum([tier_sizes[tier] for tier in tiers])
            <= max_grams // len(tier_sizes_by_lang)
        ]
        min_tiers.append((lang, int(selected_tiers.min(initial=tiers[0] + 1))))
    min_tiers_df = create_local_dataframe(
        labelled_df.sparkSession, min_tiers, {"lang": "string", "lowest": "bigint"}
    )
    return (
        ngrams_df.join(min_tiers_df, "lang")
        .where("tier >= lowest")
        .drop("tier", "lowest")
        .toArrow()
    )


def _build_uncalibrated_identifier(
    ngrams: pa.Table, count_col: str
) -> LanguageIdentifier:
    """Fit models from `count_col`. Infinite standard deviations disable outlier rejection."""
    languages = sorted(pc.unique(ngrams["lang"]).to_pylist())
    models = []
    for lang in languages:
        lang_ngrams = ngrams.filter(
            (pc.field("lang") == lang) & (pc.field(count_col) > 0)
        )
        models.append(
            KneserNey.fit(
                lang_ngrams["gram"].to_numpy().view(np.uint64),
                lang_ngrams[count_col].to_numpy(),
            )
        )
    return LanguageIdentifier(
        languages, models, np.zeros(len(languages)), np.full(len(languages), math.inf)
    )


def _compute_calibration(
    holdout_df: DataFrame, identifier: LanguageIdentifier
) -> dict[str, np.ndarray]:
    """Estimate each language's cross-entropy mean and standard deviation on held-out documents."""
    shared_identifier = WorkerSingleton(holdout_df.sparkSession, lambda: identifier)

    def score_texts(texts: pa.Array) -> Columns:
        entropies, symbol_counts = shared_identifier.get().cross_entropies(texts)
        return {
            "lang_pred": pa.array(shared_identifier.get().languages).take(
                entropies.argmin(axis=0)
            ),
            "bits": entropies.min(axis=0),
            "weight": np.where(
                symbol_counts > 0, _length_noise_factor(symbol_counts) ** -2, 0
            ),
        }

    scored_df = map_texts(
        holdout_df, score_texts, "lang_pred string, bits double, weight double"
    )
    moments_df = aggregate(
        scored_df.where("weight > 0 AND lang_pred = lang"),
        ["lang"],
        documents="count(*)",
        weights="sum(weight)",
        mean="sum(weight * bits) / sum(weight)",
        squares="sum(weight * bits * bits)",
    )
    means = identifier.means.copy()
    stddevs = identifier.spreads.copy()
    for row in moments_df.where(f"documents >= {MIN_CALIBRATION_DOCS}").collect():
        variance = max(row.squares - row.weights * row.mean**2, 0) / (row.documents - 1)
        lang_index = identifier.languages.index(row.lang)
        means[lang_index], stddevs[lang_index] = row.mean, max(
            math.sqrt(variance), MIN_SPREAD_BITS
        )
    return {"means": means, "spreads": stddevs}


def train_identifier(
    docs: DataFrame, max_grams: int = MAX_NGRAMS
) -> LanguageIdentifier:
    """Train an identifier on the `text` of every row with a non-null `lang`, including duplicates.

    About 10% of texts are held out for calibration, then included in the final models. The split
    uses a hash of the text so that duplicates stay together. Languages with too few calibration
    documents are never rejected.
    """
    labelled_df = (
        docs.selectExpr("CAST(lang AS STRING) AS lang", TEXT)
        .where("lang IS NOT NULL")
        .selectExpr("*", f"pmod(xxhash64(text), {CALIBRATION_FOLDS}) = 0 AS calibrates")
    )
    ngrams = _collect_top_ngrams(labelled_df, max_grams)
    identifier = _build_uncalibrated_identifier(ngrams, "in_all")
    if not identifier.languages:
        return identifier
    holdout_df = labelled_df.where("calibrates")
    return replace(
        identifier,
        **_compute_calibration(
            holdout_df, _build_uncalibrated_identifier(ngrams, "in_training")
        ),
    )


def _predict_languages(
    corpus_df: DataFrame, identifier: LanguageIdentifier, false_rejection_rate: float
) -> DataFrame:
    shared_identifier = WorkerSingleton(corpus_df.sparkSession, lambda: identifier)
    result_schema = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return map_texts(
        corpus_df,
        lambda texts: shared_identifier.get().judge(texts, false_rejection_rate),
        result_schema,
        NGRAM_BATCH_BYTES,
    )


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, false_rejection_rate: float = 0.005
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, `score`, `cross_entropy` and `rejected` for each row.

    Predictions depend only on the text, with ties broken alphabetically by language. The score
    ranges from 0 to 1 and is high when the language is much more likely than the alternatives and
    the cross-entropy is typical for it. At most `false_rejection_rate` of a language's documents
    are rejected, regardless of their distribution. Texts with no letters are labelled `und`, score
    0 and are rejected. An identifier with no trained languages labels every text `und` and rejects
    only those with no letters.
    """
    return _predict_languages(prepare_corpus(docs), identifier, false_rejection_rate)


def drop_unidentified(
    docs: DataFrame, identifier: LanguageIdentifier, false_rejection_rate: float = 0.005
) -> DataFrame:
    """Drop the rows of `docs` that `identify_languages` rejects and return the rest unchanged."""
    predictions_df = _predict_languages(
        prepare_corpus(docs, with_rows=True), identifier, false_rejection_rate
    )
    return predictions_df.where("NOT rejected").select("row.*")
