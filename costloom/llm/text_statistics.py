"""Text statistics used by the quality rules, computed over batches of complete texts."""

import string

import numpy as np
import pyarrow as pa

from costloom.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    code_points,
    find_runs,
    is_whitespace,
    map_characters,
    concat_ranges,
    run_offsets,
    span_hashes,
    window_hashes,
)
from costloom.llm.batches import Columns

REPEAT_WORDS = 8
WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?。！？।؟"

CHARACTER_COUNTS = {
    "word_chars": lambda character: character not in WHITESPACE,
    "n_symbols": lambda character: character in SYMBOLS,
    "n_letters": str.isalpha,
    "n_capitals": str.isupper,
    "n_digits": str.isdigit,
    "n_punctuation": lambda character: character in string.punctuation,
    "n_sentence_ends": lambda character: character in SENTENCE_ENDS,
    "n_exclamations": lambda character: character == "!",
}
STATISTICS = [
    "n_words",
    *CHARACTER_COUNTS,
    "n_lettered_words",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "n_top_word",
]


def _character_class_mask(character: str) -> int:
    return sum(
        predicate(character) << bit
        for bit, predicate in enumerate(CHARACTER_COUNTS.values())
    )


def _count_hash_frequencies(hashes: Ragged) -> Ragged:
    """Count the occurrences of each distinct hash within each row."""
    salted = Ragged(
        hashes.values + hashes.owners().astype(np.uint64) * GOLDEN_RATIO_64,
        hashes.offsets,
    )
    for row in salted:
        row.sort()
    boundaries = run_offsets(salted.values)
    return Ragged(np.diff(boundaries), np.searchsorted(boundaries, hashes.offsets))


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text."""
    ngram_counts = np.maximum(word_hashes.lengths - REPEAT_WORDS + 1, 0)
    starts = concat_ranges(word_hashes.offsets[:-1], ngram_counts)
    row_indices = np.arange(len(word_hashes), dtype=np.uint64).repeat(ngram_counts)
    ngram_hashes = window_hashes(word_hashes.values, REPEAT_WORDS)[starts] + row_indices
    sort_order = np.argsort(ngram_hashes)
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[sort_order]) == 0)
    repeat_starts = starts[
        sort_order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_covered = np.zeros(len(word_hashes.values), bool)
    for shift in range(REPEAT_WORDS):
        is_covered[repeat_starts + shift] = True
    return word_hashes.sums(is_covered)


def _count_characters(texts: pa.Array) -> Columns:
    chars = code_points(texts)
    class_bits = map_characters(chars.values, _character_class_mask, np.uint8)
    masks = {
        name: class_bits & (1 << bit) != 0 for bit, name in enumerate(CHARACTER_COUNTS)
    }
    word_starts, _ = find_runs(chars, masks["word_chars"])
    has_letter = np.logical_or.reduceat(masks["n_letters"], word_starts.values)
    counts = {name: chars.sums(mask, np.int32) for name, mask in masks.items()}
    return {**counts, "n_lettered_words": word_starts.sums(has_letter)}


def measure(texts: pa.Array) -> Columns:
    """Compute `STATISTICS` per text. Words split on ASCII whitespace; blank lines are ignored."""
    data = Ragged.from_binary(texts)
    word_starts, word_lengths = find_runs(data, ~is_whitespace(data.values))
    word_hashes = Ragged(
        span_hashes(data.values, word_starts.values, word_lengths), word_starts.offsets
    )
    word_frequencies = _count_hash_frequencies(word_hashes)
    top_word_counts = np.zeros(len(word_hashes), np.int64)
    np.maximum.at(top_word_counts, word_frequencies.owners(), word_frequencies.values)

    line_starts, line_lengths = find_runs(data, data.values != ord("\n"))
    first_word = np.searchsorted(word_starts.values, line_starts.values)
    has_word = first_word < np.searchsorted(
        word_starts.values, line_starts.values + line_lengths
    )
    line_hashes = span_hashes(data.values, line_starts.values, line_lengths)
    lines = Ragged(line_hashes, line_starts.offsets).where(has_word)
    return {
        **_count_characters(texts),
        "n_words": word_hashes.lengths,
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths - _count_hash_frequencies(lines).lengths,
        "n_repeat_words": _count_repeated_words(word_hashes),
        "n_distinct_words": word_frequencies.lengths,
        "n_top_word": top_word_counts,
    }
