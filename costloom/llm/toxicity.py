"""Toxicity scores from logistic regression, trained with FTRL-Proximal (McMahan et al., 2013).

Features are hashed unigrams, stems (word prefixes), bigrams, and skip-bigrams with a gap of one or
two words. A word or stem that recurs frequently in a text adds an extra feature, since a single
mention may be harmless. Per-feature learning rates let the model learn a rare insult from few
examples. L1 regularization leaves nearly all weights at exactly zero, and only the non-zero weights
are collected and broadcast.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    run_start_mask,
    read_64bit_windows,
    find_runs,
    mix64,
    run_offsets,
    span_hashes,
)
from costloom.llm.batches import (
    BATCH_BYTES,
    DOC_ID_EXPR,
    Columns,
    WorkerSingleton,
    split_batches,
    prepare_corpus,
    map_partitions,
    map_texts,
)
from costloom.operators.frames import aggregate
from costloom.session import materialize

FEATURE_BITS = 22
BIAS = 1 << FEATURE_BITS
STEM_BYTES = range(4, 9)
PAIR_DISTANCES = (1, 2, 3)
# A feature is recurring if it occurs at least twice in a text and averages at least one occurrence
# per this many words.
RECURRENCE_WORDS = 300


def _add_recurrence_features(keys: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Deduplicate packed (text index, feature) keys and add a key for each recurring feature."""
    keys = np.sort(keys)
    offsets = run_offsets(keys)
    keys = keys[offsets[:-1]]
    term_counts = np.diff(offsets)
    doc_lengths = word_counts[keys.view(np.int64) >> FEATURE_BITS]
    recurring_keys = keys[
        (term_counts > 1) & (term_counts * RECURRENCE_WORDS >= doc_lengths)
    ]
    features = recurring_keys & np.uint64(BIAS - 1)
    recurrence_features = mix64(features + GOLDEN_RATIO_64) >> np.uint64(
        64 - FEATURE_BITS
    )
    return np.concatenate([keys, recurring_keys - features + recurrence_features])


def extract_hashed_features(texts: pa.Array) -> Ragged:
    """Return the distinct hashed features of each text. Words are lowercased alphanumeric runs."""
    data = Ragged.from_binary(pc.utf8_lower(texts))
    is_word_byte = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])
    starts, lengths = find_runs(data, is_word_byte.take(data.values))
    word_hashes = span_hashes(data.values, starts.values, lengths)
    prefixes = read_64bit_windows(data.values)[starts.values]
    text_keys = starts.owners().astype(np.uint64) << np.uint64(FEATURE_BITS)
    hash_shift = np.uint64(64 - FEATURE_BITS)
    keys = [text_keys | (word_hashes >> hash_shift)]
    for length in STEM_BYTES:
        eligible_indices = np.flatnonzero(lengths >= length)
        stem_hashes = mix64(prefixes[eligible_indices] << np.uint64(64 - 8 * length))
        keys.append(text_keys[eligible_indices] | (stem_hashes >> hash_shift))
    keys = [_add_recurrence_features(np.concatenate(keys), starts.lengths)]
    for distance in PAIR_DISTANCES:
        pair_hashes = mix64(
            word_hashes[:-distance] * GOLDEN_RATIO_64
            + word_hashes[distance:]
            + np.uint64(distance)
        )
        same_text = text_keys[:-distance] == text_keys[distance:]
        keys.append((text_keys[distance:] | (pair_hashes >> hash_shift))[same_text])
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    keys = keys[run_start_mask(keys)]
    offsets = np.searchsorted(keys, np.arange(len(data) + 1) << FEATURE_BITS)
    return Ragged((keys & (BIAS - 1)).astype(np.int32), offsets)


def _sigmoid(logits):
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class FtrlConfig:
    """Training configuration for the classifier.

    At most `max_examples` labelled documents are sampled by a hash of their ids. They are
    partitioned into shards of about `shard_bytes` of text, one task trains on each shard, and the
    resulting weights are averaged. `alpha`, `beta`, `l1` and `l2` are the paper's hyperparameters.
    """

    max_examples: int = 40_000
    shard_bytes: int = 16 << 20
    epochs: int = 6
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 2.5
    l2: float = 0.1
    prior_examples: float = 4.0

    def _weights(self, z: np.ndarray, sqrt_n: np.ndarray, l1: np.ndarray) -> np.ndarray:
        """Compute the closed-form proximal update. A weight is exactly zero when `|z| <= l1`."""
        return (np.clip(z, -l1, l1) - z) / ((self.beta + sqrt_n) / self.alpha + self.l2)

    def _feature_values(
        self, examples: list[np.ndarray], labels: np.ndarray
    ) -> np.ndarray:
        """Return each feature's absolute smoothed log odds ratio (Wang and Manning, 2012).

        This down-weights neutral words, so they don't outweigh a single insult in a long text.
        Features seen in only one example are set to zero, since they could only overfit to it.
        """
        counts = np.zeros((2, BIAS + 1), np.int32)
        for features, label in zip(examples, labels):
            counts[label, features] += 1
        prior = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        repeated_features = np.flatnonzero(counts[0] + counts[1] > 1)
        lift = counts[:, repeated_features] / prior + self.prior_examples
        values = np.zeros(BIAS + 1, np.float32)
        values[repeated_features], values[BIAS] = np.abs(np.log(lift[1] / lift[0])), 1
        return values

    def learn(self, examples: list[np.ndarray], labels: np.ndarray) -> Columns:
        """Train for `epochs` passes with one update per example and return the non-zero weights."""
        values = self._feature_values(examples, labels)
        features = np.flatnonzero(values)
        feature_to_index = np.cumsum(values != 0, dtype=np.int32) - 1
        examples = [
            feature_to_index[np.append(example[values[example] != 0], BIAS)]
            for example in examples
        ]
        values, base_l1 = values[features], self.l1 * (features != BIAS)
        z = np.zeros(len(features))
        sqrt_n = np.zeros(len(features))
        l1 = base_l1
        rng = np.random.default_rng(0)
        for epoch in range(1, self.epochs + 1):
            # Noise in z grows with the square root of the update count, so scale l1 to match.
            l1 = base_l1 * math.sqrt(epoch)
            for example_index in rng.permutation(len(examples)):
                indices = examples[example_index].astype(np.intp)
                x = values[indices]
                old_z = z[indices]
                old_sqrt_n = sqrt_n[indices]
                weights = self._weights(old_z, old_sqrt_n, l1[indices])
                gradient = (_sigmoid((weights * x).sum()) - labels[example_index]) * x
                sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
                z[indices] = (
                    old_z + gradient - (new_sqrt_n - old_sqrt_n) / self.alpha * weights
                )
        weights = self._weights(z, sqrt_n, l1) * values
        return {"feature": features[weights != 0], "weight": weights[weights != 0]}

    def learn_shard(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        examples, labels = [], []
        for batch in split_batches(batches, BATCH_BYTES):
            examples += extract_hashed_features(batch["text"])
            labels += batch["label"].to_pylist()
        if examples:
            yield self.learn(examples, np.array(labels))


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the features with non-zero weights, including the bias (at most 2^22 + 1)."""

    features: np.ndarray
    weights: np.ndarray

    def dense(self) -> np.ndarray:
        weights = np.zeros(BIAS + 1, np.float32)
        weights[self.features] = self.weights
        return weights


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has a non-null `toxic` value in `labels`.

    If an id has multiple labels, the maximum is used and applies to every row with that id.
    With no labelled documents, the model scores everything 0.5.
    """
    valid_labels = labels.selectExpr(
        DOC_ID_EXPR, "CAST(CAST(toxic AS INT) > 0 AS INT) AS label"
    ).dropna()
    sampled_labels = (
        aggregate(valid_labels, ["doc_id"], label="max(label)")
        .join(docs.selectExpr(DOC_ID_EXPR), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    examples, _ = materialize(
        prepare_corpus(docs).join(F.broadcast(sampled_labels), "doc_id")
    )
    text_bytes = examples.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(1, math.ceil(text_bytes / config.shard_bytes))
    partitioned = examples.repartitionById(num_shards, F.hash("doc_id"))
    sorted_examples = partitioned.sortWithinPartitions("doc_id", "text")
    shard_weights = map_partitions(
        sorted_examples, config.learn_shard, "feature int, weight double"
    )
    avg_weights = aggregate(
        shard_weights, ["feature"], weight=f"sum(weight) / {num_shards}"
    ).toArrow()
    return ToxicityModel(
        avg_weights["feature"].to_numpy(),
        avg_weights["weight"].to_numpy().astype(np.float32),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if `score >= threshold`) for each row.

    The score depends only on the text. A text with no words is scored from the bias alone.
    """
    shared_weights = WorkerSingleton(docs.sparkSession, model.dense)

    def score_batch(texts: pa.Array) -> Columns:
        features = extract_hashed_features(texts)
        weights = shared_weights.get()
        return {
            "score": _sigmoid(
                features.sums(weights[features.values], float) + weights[BIAS]
            )
        }

    scored = map_texts(prepare_corpus(docs), score_batch, "score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
