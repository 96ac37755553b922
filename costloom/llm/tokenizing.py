"""Batched byte-level BPE tokenization that encodes each distinct word only once.

Texts are split into chunks at boundaries where the pre-tokenizer's regex always splits. Encoding
the chunks independently therefore gives the same ids as encoding the full text, and each worker
can serve nearly all chunks from a bounded cache.
"""

import json
import os
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from costloom.llm.arrays import Ragged, is_whitespace, dictionary_encode
from costloom.llm.batches import WorkerSingleton

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ENCODE_BYTES = 4 << 20
CACHE_CHUNKS = 1 << 19
CACHE_BYTES = 48 << 20
CHUNKS_PER_CALL = 1 << 13

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a `tokenizers` JSON file for a plain byte-level BPE tokenizer."""

    content: str

    @classmethod
    def read(cls, path: str | None = None) -> "TokenizerFile":
        """Load and validate a tokenizer file, by default `DEFAULT_TOKENIZER` in `TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        unsupported_flags = ("single_word", "lstrip", "rstrip")
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or any(model.get(option) for option in unsupported_options)
            or any(
                token[flag]
                for token in config["added_tokens"]
                for flag in unsupported_flags
            )
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        return cls(json.dumps({**config, "truncation": None, "padding": None}))

    def settings(self) -> dict:
        return json.loads(self.content)


class CachingEncoder:
    """Text encoder that caches token ids per chunk and calls `encode_chunks` for cache misses."""

    def __init__(
        self, tokenizer_file: TokenizerFile, encode_chunks: Callable[[pa.Array], Ragged]
    ):
        self._encode_chunks = encode_chunks
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._uses = np.zeros(0, np.int64)
        added_token_chars = "".join(
            token["content"] for token in tokenizer_file.settings()["added_tokens"]
        )
        self._openers = [
            ord(delimiter)
            for delimiter in " \n\t,."
            if delimiter not in added_token_chars
        ]

    def _cut(self, texts: Ragged) -> np.ndarray:
        """Find chunk boundaries: whitespace after non-whitespace, and `,` or `.` after a letter."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        for delimiter in self._openers:
            is_boundary[:-1] |= data == delimiter
        is_boundary[:2] = False
        candidates = np.flatnonzero(is_boundary)
        prev_bytes = data[candidates - 1]
        after_letter = ((prev_bytes | 0x20) >= ord("a")) & (
            (prev_bytes | 0x20) <= ord("z")
        )
        ambiguous = candidates[~after_letter]
        prev_bytes = prev_bytes[~after_letter]
        after_unicode_space = (prev_bytes >= 0x80) & np.isin(
            data[ambiguous - 2], WIDE_SPACE_BYTES
        )
        is_boundary[ambiguous] = (
            is_whitespace(data[ambiguous]) & (prev_bytes > 0x20) & ~after_unicode_space
        )
        is_boundary[texts.offsets] = True
        return np.flatnonzero(is_boundary)

    def _slots(self, distinct_chunks: pa.Array) -> np.ndarray:
        """Return the cache index of each chunk, encoding and inserting any that are missing."""
        # Build the hash table on the batch, which is cheaper than rehashing the larger cache.
        batch_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(batch_indices >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[batch_indices[hits]] = hits
        self._uses[hits] += 1
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._chunks) + np.arange(len(misses))
        new_chunks = distinct_chunks.take(misses)
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(new_chunks).to_lists()]
        )
        self._uses = np.append(self._uses, np.zeros(len(new_chunks), np.int64))
        return cache_indices

    def _evict(self) -> None:
        """When the cache is full, evict the least frequently used chunks down to half capacity."""
        if (
            len(self._chunks) > CACHE_CHUNKS
            or self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES
        ):
            keep_indices = np.argsort(-self._uses)[: CACHE_CHUNKS // 2]
            max_entry_bytes = (
                5 * pc.binary_length(self._chunks).to_numpy()[keep_indices]
            )
            keep_indices = np.sort(
                keep_indices[np.cumsum(max_entry_bytes) <= CACHE_BYTES // 2]
            )
            self._chunks, self._ids = self._chunks.take(keep_indices), self._ids.take(
                keep_indices
            )
            self._uses = self._uses[keep_indices]

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, without adding special tokens."""
        data = Ragged.from_binary(texts)
        boundaries = self._cut(data)
        codes, distinct_chunks = dictionary_encode(
            Ragged(data.values, boundaries).to_binary()
        )
        cache_indices = self._slots(distinct_chunks)
        ids = Ragged.from_lists(self._ids).take(cache_indices).take(codes)
        self._evict()
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, data.offsets)]
        )


def load_library_encoder(
    spark: SparkSession, tokenizer_path: str | None = None
) -> WorkerSingleton:
    """Return a per-worker `CachingEncoder` backed by the `tokenizers` library."""
    tokenizer_file = TokenizerFile.read(tokenizer_path)

    def build_encoder() -> CachingEncoder:
        tokenizer = Tokenizer.from_str(tokenizer_file.content)

        def encode_chunks(chunks: pa.Array) -> Ragged:
            ids = [np.zeros(0, np.int32)]
            lengths = [np.zeros(0, np.int64)]
            for start in range(0, len(chunks), CHUNKS_PER_CALL):
                batch = (
                    chunks.slice(start, CHUNKS_PER_CALL)
                    .cast(pa.large_string())
                    .to_pylist()
                )
                encoding = tokenizer.encode(
                    batch, is_pretokenized=True, add_special_tokens=False
                )
                ids.append(np.array(encoding.ids, np.int32))
                lengths.append(np.bincount(encoding.word_ids, minlength=len(batch)))
            return Ragged.from_lengths(np.concatenate(ids), np.concatenate(lengths))

        return CachingEncoder(tokenizer_file, encode_chunks)

    return WorkerSingleton(spark, build_encoder)


def ids_crc32(ids: Ragged) -> list[int]:
    """Return the CRC-32 of each row's ids, encoded as little-endian unsigned 32-bit integers."""
    return [zlib.crc32(row) for row in Ragged(ids.values.astype("<u4"), ids.offsets)]


def append_end_id(ids: Ragged, end_id: int) -> Ragged:
    return Ragged.from_lengths(
        np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
    )
