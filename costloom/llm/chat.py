"""Format conversations as training text, with a loss mask and a list of attachments.

Conversations can be arbitrarily long, so they are split at turn boundaries into segments that are
formatted by separate tasks. Nearly every conversation fits in a single segment.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costloom.llm.batches import BATCH_BYTES, Columns, map_partitions
from costloom.llm.bloom import build_bloom_filter
from costloom.llm.chat_template import (
    TokenRates,
    TranscriptBuilder,
    parse_turns,
    parse_part,
    unescape,
)
from costloom.session import materialize

SEGMENT_TURNS = 256
SEGMENT_CHARS = 1 << 20
ROWS_PER_BATCH = 512

SEGMENT_SCHEMA = """
    conv_id long, segment struct<turns: long, part: int>, surely_whole boolean, n_turns long,
    text string, loss_spans array<struct<start: long, end: long>>,
    attachments array<struct<type: string, uri: string, start: long, tokens: long>>,
    attachment_tokens long"""
DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, n_attachments long, attachment_tokens long"""


def _map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[Iterator[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Stream consecutive rows with equal keys through `func` without buffering entire groups."""

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            b.slice(i, ROWS_PER_BATCH)
            for b in batches
            for i in range(0, len(b), ROWS_PER_BATCH)
        )
        groups = groupby(
            (row for chunk in chunks for row in chunk.to_pylist()), itemgetter(*keys)
        )
        buffer, buffered_chars = [], 0
        for result in (result for _, group in groups for result in func(group)):
            buffer.append(result)
            buffered_chars += len(result.get("text", ""))
            if buffered_chars >= BATCH_BYTES or len(buffer) >= ROWS_PER_BATCH:
                yield {name: [row[name] for row in buffer] for name in result}
                buffer, buffered_chars = [], 0
        if buffer:
            yield {name: [row[name] for row in buffer] for name in buffer[0]}

    return map_partitions(df, process_partition, schema)


def wrap_text_as_parts(conversations: DataFrame) -> DataFrame:
    """Convert each turn's plain `text` column to a `parts` array with a single text part."""
    parts_expr = "array(named_struct('type', 'text', 'text', make_valid_utf8(CAST(text AS STRING))))"
    return conversations.selectExpr("conv_id", "turn", "role", f"{parts_expr} AS parts")


def format_conversations(
    messages: DataFrame,
    rates: TokenRates = TokenRates(),
    segment_turns: int = SEGMENT_TURNS,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Format conversations as training text, returning one row per segment.

    `messages` must have `conv_id`, `turn`, `role` and `parts`; other columns are ignored. Each part
    is a struct with a `type` and that type's fields (see `chat_template`).

    The output includes `conv_id`, `segment`, `n_turns`, `text`, `loss_spans` and `attachments`.
    Concatenating `text` in `segment` order gives the full conversation. Loss spans cover only the
    assistant's text. Each attachment records its placeholder offset and expanded token count.
    Nearly all single-segment conversations are flagged `surely_whole`, so consumers can skip
    regrouping them.

    Every row is a turn, including duplicates. A null `turn` sorts last, and ties are broken by role
    and then content. Null roles, texts and parts are treated as empty, and rows with a null
    `conv_id` form one conversation. Turns are never split, regardless of length.
    """

    def build_segments(turns: Iterator[dict]) -> Iterator[dict]:
        transcript, part_index = TranscriptBuilder(rates), 0
        for turn, next_turn in pairwise(chain(turns, [None])):
            transcript.add_turn(
                turn["role"], [parse_part(x) for x in turn["parts"] or () if x]
            )
            if next_turn is None or transcript.length >= segment_chars:
                yield {
                    "conv_id": turn["conv_id"],
                    "segment": {"turns": turn["turns"], "part": part_index},
                    "surely_whole": part_index == 0
                    and next_turn is None
                    and not turn["is_long"],
                    "n_turns": transcript.turns,
                    "text": "".join(transcript.pieces),
                    "loss_spans": transcript.loss_spans,
                    "attachments": transcript.attachments,
                    "attachment_tokens": sum(
                        x["tokens"] for x in transcript.attachments
                    ),
                }
                transcript, part_index = TranscriptBuilder(rates), part_index + 1

    turns = messages.selectExpr(
        "CAST(conv_id AS BIGINT) AS conv_id",
        f"coalesce(CAST(turn AS BIGINT), {2**63 - 1}) AS turn",
        "make_valid_utf8(coalesce(CAST(role AS STRING), '')) AS role",
        "parts",
    ).selectExpr("*", f"turn DIV {segment_turns} AS turns")
    might_be_long = build_bloom_filter(
        *materialize(turns.where("turns != 0").select("conv_id").distinct())
    )
    keys = ["conv_id", "turns"]
    flagged_turns = turns.withColumn(
        "is_long", F.arrow_udf(might_be_long, "boolean")("conv_id")
    )
    sorted_turns = flagged_turns.repartition(*keys).sortWithinPartitions(
        *keys, "turn", "role", "parts"
    )
    return _map_groups(sorted_turns, keys, build_segments, SEGMENT_SCHEMA)


def _digest_conversation(segments: Iterator[dict]) -> Iterator[dict]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = Counter(n_turns=0, loss_chars=0)
    for segment in segments:
        for role, content in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{content}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_attachments"] += len(segment["attachments"])
        totals["attachment_tokens"] += segment["attachment_tokens"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    yield {"conv_id": segment["conv_id"], **totals, **digests}


def audit_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute counts and checksums to reconcile with the source.

    `turns_sha256` covers the role and the content of each turn, each followed by a line feed.
    `loss_chars` and `loss_sha256` cover the unescaped text under the loss mask. Hashing is
    sequential, so a single task streams through each conversation one segment at a time.
    """
    segmented = formatted.where("NOT surely_whole").repartition("conv_id")
    ordered_dfs = formatted.where("surely_whole"), segmented.sortWithinPartitions(
        "conv_id", "segment"
    )
    whole_digests, segmented_digests = (
        _map_groups(df, ["conv_id"], _digest_conversation, DIGEST_SCHEMA)
        for df in ordered_dfs
    )
    return whole_digests.union(segmented_digests)
