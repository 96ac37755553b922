"""Character language models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999).

Text is lowercased, and each run of non-letters is collapsed to a single space. Each symbol takes
16 bits, so a 4-gram packs into a 64-bit integer with its first symbol in the lowest bits. A right
shift gives the next lower-order n-gram, and a bit mask gives its context.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costloom.llm.arrays import (
    Ragged,
    code_points,
    read_64bit_windows,
    map_characters,
    mix64,
)

ORDER = 4
SYMBOL_BITS = 16
SPACE = ord(" ")
SURROGATES = range(0xD800, 0xE000)


def _encode_symbol(character: str) -> int:
    """Encode a character as a 16-bit symbol, lowercasing letters and mapping the rest to a space.

    Letters above U+FFFF are mapped into the surrogate range, which no valid character uses.
    """
    if not character.isalpha():
        return SPACE
    code_point = ord(character.lower()[0])
    return (
        code_point
        if code_point < 1 << SYMBOL_BITS
        else SURROGATES[code_point % len(SURROGATES)]
    )


def extract_char_ngrams(texts: pa.Array) -> Ragged:
    """Return the n-gram ending at each symbol of each text. Texts with no letters produce none."""
    prefix, suffix, separator = (
        pa.scalar(x, texts.type) for x in (" " * (ORDER - 1), " ", "")
    )
    chars = code_points(pc.binary_join_element_wise(prefix, texts, suffix, separator))
    symbols = map_characters(chars.values, _encode_symbol, np.dtype("<u2"))
    keep_mask = symbols != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[chars.offsets[:-1, None] + np.arange(ORDER - 1)] = True
    padded = Ragged(symbols, chars.offsets).where(keep_mask)
    within_text = np.ones(len(padded.values), bool)
    within_text[padded.offsets[1:, None] - np.arange(1, ORDER)] = False
    ngrams = read_64bit_windows(padded.values).copy()[within_text]
    return Ragged.from_lengths(ngrams, padded.lengths - (ORDER - 1))


def _context(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)


class HashArray(NamedTuple):
    """A read-only map backed by parallel arrays of sorted key hashes and their values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = mix64(keys)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), default, np.float32)
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class NgramLevel(NamedTuple):
    """Discounted probabilities and backoff weights for one n-gram order.

    P(symbol | context) = discounted[ngram] + backoff[context] * P(symbol | shorter context).
    """

    discounted: HashArray
    backoff: HashArray


class NgramLookup(NamedTuple):
    """A batch's distinct n-grams of one order, hashed once and reused across languages."""

    grams: np.ndarray
    contexts: np.ndarray
    context_of_gram: np.ndarray
    gram_of_asked: np.ndarray


def build_lookups(ngrams: np.ndarray) -> list[NgramLookup]:
    """Build the lookups needed to score `ngrams`, one per order, starting with unigrams."""
    lookups = []
    for order in range(ORDER, 0, -1):
        hashes, ngram_indices = np.unique(mix64(ngrams), return_inverse=True)
        unique_ngrams = np.empty_like(hashes)
        unique_ngrams[ngram_indices] = ngrams
        contexts, context_indices = np.unique(
            mix64(_context(unique_ngrams, order)), return_inverse=True
        )
        lookups.append(NgramLookup(hashes, contexts, context_indices, ngram_indices))
        ngrams = unique_ngrams >> np.uint64(SYMBOL_BITS)
    return lookups[::-1]


@dataclass(frozen=True)
class KneserNey:
    levels: list[NgramLevel]

    @classmethod
    def fit(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Fit a model to distinct 4-grams and their counts.

        Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
        """
        levels = []
        for order in range(ORDER, 0, -1):
            num_singletons = np.count_nonzero(counts == 1)
            num_doubletons = np.count_nonzero(counts == 2)
            discount = (num_singletons + 1) / (num_singletons + 2 * num_doubletons + 2)
            contexts, context_indices, successor_counts = np.unique(
                _context(ngrams, order), return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_indices, counts)
            discounted = HashArray.of(
                ngrams, (counts - discount) / totals[context_indices]
            )
            levels.append(
                NgramLevel(
                    discounted,
                    HashArray.of(contexts, discount * successor_counts / totals),
                )
            )
            ngrams, counts = np.unique(
                ngrams >> np.uint64(SYMBOL_BITS), return_counts=True
            )
        return cls(levels[::-1])

    def probabilities(self, lookups: list[NgramLookup]) -> np.ndarray:
        """Return the probability of each queried n-gram's last symbol given its context."""
        probs = 0.5**SYMBOL_BITS
        for level, lookup in zip(self.levels, lookups):
            backoff = level.backoff.get(lookup.contexts, 1)[lookup.context_of_gram]
            interpolated = level.discounted.get(lookup.grams, 0) + backoff * np.float64(
                probs
            )
            probs = interpolated[lookup.gram_of_asked]
        return probs
