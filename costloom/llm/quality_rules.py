"""Quality filtering by weak supervision (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule is a labelling function that votes positive, votes negative or abstains; none is a hard
filter. Expectation-maximisation estimates each rule's accuracy from the agreement between rules,
without labels. The weighted votes give the probability that a document is good.

The model is fitted on the full corpus. Spark counts documents per vote pattern, and only those
counts (at most 3 ** len(rules) rows) are collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from costloom.llm import text_statistics
from costloom.llm.arrays import Ragged
from costloom.llm.batches import prepare_corpus, map_texts
from costloom.operators.frames import with_columns
from costloom.session import materialize


class QualityRule(NamedTuple):
    """A pair of SQL predicates over the text statistics. If neither holds, the rule abstains."""

    name: str
    against: str
    in_favour: str = "false"

    @property
    def vote(self) -> str:
        return (
            f"CASE WHEN {self.against} THEN -1 WHEN {self.in_favour} THEN 1 ELSE 0 END"
        )


# Votes are assumed to be conditionally independent, so only one rule can vote positive for each
# feature group: characters, sentences and words.
RULES = (
    QualityRule(
        "letters", "n_letters < 0.75 * word_chars", "n_letters > 0.88 * word_chars"
    ),
    QualityRule("symbols", "n_symbols > 0.1 * n_words"),
    QualityRule("punctuation", "n_punctuation > 0.6 * n_words"),
    QualityRule("capitals", "n_capitals > 0.5 * n_letters"),
    QualityRule("digits", "n_digits > 0.3 * word_chars"),
    QualityRule(
        "sentences",
        "n_sentence_ends > 0.5 * n_words OR n_words > 100 * (n_sentence_ends + 1)",
        "n_words BETWEEN 4 * n_sentence_ends + 1 AND 40 * n_sentence_ends",
    ),
    QualityRule("exclamations", "n_exclamations > 0.2 * n_words"),
    QualityRule(
        "top_word", "n_top_word > 0.25 * n_words + 2", "n_top_word < 0.15 * n_words"
    ),
    QualityRule("lettered_words", "n_lettered_words < 0.8 * n_words"),
    QualityRule("word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    QualityRule("vocabulary", "n_distinct_words * n_distinct_words < n_words"),
    QualityRule(
        "repetition", "n_dup_lines > 0.3 * n_lines OR n_repeat_words > 0.2 * n_words"
    ),
)
MAX_RULES = 12
BASE_FAILED_EXPR = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Pseudocounts for each rule's votes (negative, abstain, positive) on bad and good documents. They
# initialise EM and break the symmetry between the two classes.
PRIOR_VOTES = np.array([[4.0, 5.0, 1.0], [0.2, 5.0, 4.8]])[:, None, :]
MAX_ITERATIONS, TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class LabelModel:
    """Class priors (`shares`: bad, good) and vote probabilities by class and rule (`chances`).

    Each rule detects only some kinds of low-quality text, so its accuracy is estimated separately
    for each class: a rule can have low recall on bad documents and still have high precision.
    """

    shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def from_tallies(
        cls, class_counts: np.ndarray, vote_counts: np.ndarray
    ) -> "LabelModel":
        class_counts = class_counts + 1
        vote_counts = vote_counts + PRIOR_VOTES
        return cls(
            class_counts / class_counts.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )

    @property
    def accuracies(self) -> np.ndarray:
        """Each rule's probability of voting correctly when it doesn't abstain."""
        joint_bad, joint_good = self.shares[:, None, None] * self.chances
        return (joint_bad[:, 0] + joint_good[:, 2]) / (
            1 - joint_bad[:, 1] - joint_good[:, 1]
        )

    @property
    def prior(self) -> float:
        return float(np.log(self.shares[1] / self.shares[0]))

    @property
    def evidence(self) -> np.ndarray:
        """Log-odds contributions by rule and vote. Only negative votes can lower the odds."""
        log_ratios = np.log(self.chances[1] / self.chances[0])
        return log_ratios.clip([-np.inf, 0, 0], [0, np.inf, np.inf])

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit the model with EM from the distinct vote patterns and their document counts."""
        one_hot_votes = votes[:, :, None] == [-1, 0, 1]
        model = cls.from_tallies(np.zeros(2), np.zeros((2, *one_hot_votes.shape[1:])))
        for _ in range(MAX_ITERATIONS):
            prob_good = 1 / (
                1 + np.exp(-model.prior - np.tensordot(one_hot_votes, model.evidence))
            )
            expected_counts = counts * np.stack([1 - prob_good, prob_good])
            previous_model = model
            model = cls.from_tallies(
                expected_counts.sum(axis=1),
                np.tensordot(expected_counts, one_hot_votes, 1),
            )
            if np.abs(model.chances - previous_model.chances).max() < TOLERANCE:
                break
        return model

    def posterior_sql(self) -> str:
        evidence_expr = "".join(
            f" + array({negative}D, {abstain}D, {positive}D)[votes[{rule_index}] + 1]"
            for rule_index, (negative, abstain, positive) in enumerate(
                self.evidence.tolist()
            )
        )
        return f"1 / (1 + exp(-({self.prior}D{evidence_expr})))"


def apply_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return `doc_id`, text statistics and the rules' `votes` (-1, 0 or 1) for each row."""
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    stats_schema = ", ".join(f"{name} long" for name in text_statistics.STATISTICS)
    stats_df, _ = materialize(
        map_texts(prepare_corpus(docs), text_statistics.measure, stats_schema)
    )
    return with_columns(
        stats_df, votes=f"array({', '.join(rule.vote for rule in rules)})"
    )


def fit_label_model(
    votes_df: DataFrame, rules: Sequence[QualityRule] = RULES
) -> LabelModel:
    patterns = votes_df.groupBy("votes").count().toArrow()
    votes = Ragged.from_lists(patterns["votes"]).values.reshape(-1, len(rules))
    sort_indices = np.lexsort(votes.T)
    return LabelModel.fit(
        votes[sort_indices], patterns["count"].to_numpy()[sort_indices]
    )


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Return the output of `apply_rules` with the posterior `quality`, `base_failed` and `kept`.

    A text fails the base checks if it has fewer than 20 words (including null and empty texts) or
    if more than 30% of its words are in repeated 8-word windows. Other texts are kept if their
    quality is at least `min_quality`. Each row is scored and counted separately, regardless of its
    `doc_id`.
    """
    votes_df = apply_rules(docs, rules)
    quality_expr = fit_label_model(votes_df, rules).posterior_sql()
    scored_df = with_columns(
        votes_df, quality=quality_expr, base_failed=BASE_FAILED_EXPR
    )
    return with_columns(
        scored_df, kept=f"NOT base_failed AND quality >= {min_quality!r}"
    )
