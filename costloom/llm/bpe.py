"""Byte-level BPE encoding and decoding with contiguous rank arrays.

Each word starts as one token per byte. One array holds the tokens and another holds the merge rank
of each adjacent pair. Encoding repeatedly scans for the lowest rank, merges that pair and
recomputes the two adjacent ranks, until no pair can be merged. Merge steps are vectorized by
stacking words of equal length into a matrix. Scanning is quadratic in word length, so the rare long
words use a heap to apply the same merges.
"""

import heapq
import unicodedata

import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costloom.llm.arrays import Ragged, dictionary_encode
from costloom.llm.batches import Columns, WorkerSingleton, prepare_corpus, map_texts
from costloom.llm.tokenizing import ENCODE_BYTES, CachingEncoder, TokenizerFile

# Pre-tokenization pattern that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SHORT_WORD_BYTES = 96
NO_RANK = np.iinfo(np.int32).max


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map vocabulary symbols to bytes. Visible Latin-1 maps to itself; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    remapped = {chr(256 + index): byte for index, byte in enumerate(non_printable)}
    return {chr(byte): byte for byte in printable} | remapped


class BytePairCodec:
    """BPE encoder and decoder whose output matches the `tokenizers` library for the same file."""

    def __init__(self, tokenizer_file: TokenizerFile):
        config = tokenizer_file.settings()
        symbol_to_byte = _build_symbol_to_byte_map()
        vocab = config["model"]["vocab"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            id_: bytes(map(symbol_to_byte.get, token)) for token, id_ in vocab.items()
        }
        id_to_bytes |= {id_: token.encode() for token, id_ in self._added.items()}
        self._spellings = pa.array(
            [id_to_bytes.get(id_, b"") for id_ in range(max(id_to_bytes) + 1)]
        )
        self._byte_ids = np.zeros(256, np.int32)
        self._byte_ids[list(symbol_to_byte.values())] = [
            vocab[symbol] for symbol in symbol_to_byte
        ]

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        pairs = [vocab[left] << 32 | vocab[right] for left, right in merges]
        self._rank_of_pair = {pair: rank for rank, pair in enumerate(pairs)}
        sorted_pairs = sorted(
            [*self._rank_of_pair.items(), (np.iinfo(np.int64).max, NO_RANK)]
        )
        self._pairs, self._pair_ranks = np.array(sorted_pairs).T.copy()

        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first))})"
        )
        self._word_pattern = regex.compile(WORD_PATTERN)
        self._encoder = CachingEncoder(tokenizer_file, self._encode_chunks)

    def encode(self, texts: pa.Array) -> Ragged:
        return self._encoder.encode(texts)

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        token_bytes = Ragged.from_binary(self._spellings.take(ids.values))
        texts = Ragged(token_bytes.values, token_bytes.offsets[ids.offsets])
        return pa.array(
            [text.tobytes().decode(errors="replace") for text in texts], pa.string()
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize text that contains no added tokens.

        Regex engines disagree on recently added Unicode characters, so text containing them falls
        back to the `tokenizers` engine that the vocabulary was built for.
        """
        if (
            text.isascii()
            or text.isprintable()
            or "Cn" not in map(unicodedata.category, text)
        ):
            return self._word_pattern.findall(text)
        pre_tokenizer = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(WORD_PATTERN), "isolated"
        )
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]

    def _words(self, chunk: str) -> list[str]:
        if not (self._added and self._added_pattern.search(chunk)):
            return self._split(chunk)
        parts = self._added_pattern.split(chunk)
        return [
            w
            for part in parts
            for w in ([part] if part in self._added else self._split(part))
        ]

    def _encode_chunks(self, chunks: pa.Array) -> Ragged:
        chunk_words = [
            self._words(chunk) for chunk in chunks.cast(pa.large_string()).to_pylist()
        ]
        words = pa.array(chunk_words, pa.list_(pa.large_string()))
        indices, distinct_words = dictionary_encode(words.flatten())
        ids = self._encode_words(distinct_words).take(indices)
        return Ragged(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words into a buffer with one slot per byte, then drop each word's unused slots."""
        word_bytes = Ragged.from_binary(words)
        tokens = Ragged(self._byte_ids[word_bytes.values], word_bytes.offsets)
        output = Ragged(
            np.full(len(word_bytes.values), -1, np.int32), word_bytes.offsets
        )
        self._merge_short_words(tokens, output.values)
        for word_index in np.flatnonzero(word_bytes.lengths > SHORT_WORD_BYTES):
            ids = self._merge_long_word(tokens[word_index].tolist())
            output[word_index][: len(ids)] = ids
        for token, id_ in self._added.items():
            if (word_index := words.index(token).as_py()) >= 0:
                output[word_index][0], output[word_index][1:] = id_, -1
        return output.where(output.values >= 0)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32) | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], NO_RANK
        )

    def _merge_short_words(self, words: Ragged, output: np.ndarray) -> None:
        """Apply vectorized merges. Each step drops a matrix column and adds words of the new width."""
        lengths = words.lengths
        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=0))
        starts = np.zeros(0, np.int64)
        tokens, ranks = np.zeros((0, max_width), np.int32), np.zeros(
            (0, max_width), np.int64
        )
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_starts = words.offsets[:-1][lengths == width]
            new_tokens = words.values[new_starts[:, None] + columns]
            new_ranks = np.full(new_tokens.shape, NO_RANK)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            starts = np.concatenate([starts, new_starts])
            tokens, ranks = np.vstack([tokens, new_tokens]), np.vstack(
                [ranks, new_ranks]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_ranks == NO_RANK
            output[starts[done, None] + columns] = tokens[done]
            starts, tokens, ranks, merge_pos, min_ranks = (
                x[~done] for x in (starts, tokens, ranks, merge_pos, min_ranks)
            )

            rows = np.arange(len(merge_pos))
            shift_mask = columns[:-1] >= merge_pos[:, None]
            tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(shift_mask, ranks[:, 1:], ranks[:, :-1])
            tokens[rows, merge_pos] = self._merged[min_ranks]
            for boundary in (merge_pos - 1, merge_pos):
                in_bounds = (boundary >= 0) & (boundary < width - 2)
                row, left = rows[in_bounds], boundary[in_bounds]
                ranks[row, left] = self._ranks(tokens[row, left], tokens[row, left + 1])

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        num_tokens = len(tokens)
        prev_index = list(range(-1, num_tokens))
        next_index = list(range(1, num_tokens + 1))

        def get_rank(left: int) -> int:
            if left < 0 or tokens[left] < 0 or next_index[left] == num_tokens:
                return NO_RANK
            return self._rank_of_pair.get(
                tokens[left] << 32 | tokens[next_index[left]], NO_RANK
            )

        heap = [
            rank << 32 | left
            for left in range(num_tokens)
            if (rank := get_rank(left)) != NO_RANK
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(left) != rank:
                continue
            right = next_index[left]
            tokens[left], tokens[right] = int(self._merged[rank]), -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for boundary in (prev_index[left], left):
                if (rank := get_rank(boundary)) != NO_RANK:
                    heapq.heappush(heap, rank << 32 | boundary)
        return [token for token in tokens if token >= 0]


def _load_codec(spark: SparkSession, tokenizer_path: str | None) -> WorkerSingleton:
    tokenizer_file = TokenizerFile.read(tokenizer_path)
    return WorkerSingleton(spark, lambda: BytePairCodec(tokenizer_file))


def encode_texts(
    docs: DataFrame, tokenizer_path: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Return `doc_id` and token `ids` for every row, even if `doc_id` is null or duplicated.

    No special tokens, truncation or padding are applied. An added token that appears literally in
    the text is encoded as its id. `with_decoded` adds a `decoded` column with the ids decoded back
    to text, avoiding a second round trip to Python.
    """
    codec = _load_codec(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> Columns:
        ids = codec.get().encode(texts)
        return {
            "ids": ids.to_lists(),
            "decoded": codec.get().decode(ids) if with_decoded else None,
        }

    result_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    return map_texts(prepare_corpus(docs), encode, result_schema, ENCODE_BYTES)


def decode_ids(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id` and the `text` decoded from `ids` per row. Null ids decode to empty text."""
    codec = _load_codec(encoded.sparkSession, tokenizer_path)

    def decode(ids: pa.Array) -> pa.Array:
        return codec.get().decode(Ragged.from_lists(ids))

    ids = F.expr("CAST(array_compact(coalesce(ids, array())) AS ARRAY<BIGINT>)")
    return encoded.select("doc_id", F.arrow_udf(decode, "string")(ids).alias("text"))
