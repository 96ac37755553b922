"""Typed message parts and the chat template used to render and parse them.

    [SYSTEM]…[/SYSTEM][INST]What is in [IMAGE]?[/INST][ANSWER]A cat.</s>[ROLE]tool[SAYS]…[/ROLE]

Control tokens in message content are escaped by inserting a backslash after their first character,
even if backslashes are already there. This prevents control token injection and ensures that all
text round-trips exactly.
"""

import math
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol

TURN_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
ROLE = "[ROLE]"
SAYS = "[SAYS]"
END_ROLE = "[/ROLE]"
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
CONTROL_TOKENS = [
    "<s>",
    *sum(TURN_MARKERS.values(), ()),
    ROLE,
    SAYS,
    END_ROLE,
    *PLACEHOLDERS.values(),
]
TRAINED_ROLE = "assistant"


def _compile_control_pattern(suffix: str) -> re.Pattern:
    """Compile a regex for the first character of a control token (escaped or not) plus `suffix`."""
    return re.compile(
        "|".join(
            rf"{re.escape(token[0])}{suffix}(?=\\*{re.escape(token[1:])})"
            for token in CONTROL_TOKENS
        )
    )


TO_ESCAPE = _compile_control_pattern("")
TO_UNESCAPE = _compile_control_pattern(r"\\")


def escape(text: str) -> str:
    return TO_ESCAPE.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    return TO_UNESCAPE.sub(lambda match: match[0][0], text)


class PartVisitor(Protocol):
    def visit_text(self, part: "TextPart") -> None: ...
    def visit_image(self, part: "ImagePart") -> None: ...
    def visit_audio(self, part: "AudioPart") -> None: ...
    def visit_document(self, part: "DocumentPart") -> None: ...


class TextPart(NamedTuple):
    text: str | None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_text(self)


class ImagePart(NamedTuple):
    uri: str | None
    width: int | None = None
    height: int | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_image(self)


class AudioPart(NamedTuple):
    uri: str | None
    seconds: float | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_audio(self)


class DocumentPart(NamedTuple):
    uri: str | None
    pages: int | None = None

    def accept(self, visitor: PartVisitor) -> None:
        visitor.visit_document(self)


Part = TextPart | ImagePart | AudioPart | DocumentPart
PART_TYPES = {
    "text": TextPart,
    "image": ImagePart,
    "audio": AudioPart,
    "document": DocumentPart,
}


def parse_part(record: Mapping) -> Part:
    """Parse a message part. An unknown `type` defaults to document if it has a `uri`, else text."""
    part_cls = PART_TYPES.get(record.get("type")) or (
        DocumentPart if record.get("uri") else TextPart
    )
    return part_cls(*map(record.get, part_cls._fields))


@dataclass(frozen=True)
class TokenRates:
    """A model's token rates for attachments, with defaults for missing attachment sizes."""

    patch_pixels: int = 28
    per_second: float = 25
    per_page: int = 768
    default_pixels: int = 448
    default_seconds: float = 30
    default_pages: int = 1


def _size_or_default(size: float | None, default: float) -> float:
    return size if size is not None and 0 < size < 2**31 else default


@dataclass
class TranscriptBuilder:
    """Visitor that renders turns in order. Offsets are in code points from the transcript start."""

    rates: TokenRates
    pieces: list[str] = field(default_factory=list)
    length: int = 0
    turns: int = 0
    loss_spans: list[dict] = field(default_factory=list)
    attachments: list[dict] = field(default_factory=list)
    _unwritten: list[str] = field(default_factory=list)
    _trained: bool = False

    def add_turn(self, role: str, parts: Sequence[Part]) -> None:
        start_marker, end_marker = TURN_MARKERS.get(role) or (
            f"{ROLE}{escape(role)}{SAYS}",
            END_ROLE,
        )
        self._trained = role == TRAINED_ROLE
        self._write_marker(start_marker)
        for part in parts:
            part.accept(self)
        self._write_marker(end_marker)
        self.turns += 1

    def visit_text(self, part: TextPart) -> None:
        # Buffer adjacent text parts and escape them together, as a control token could span them.
        self._unwritten.append(part.text or "")

    def visit_image(self, part: ImagePart) -> None:
        dims = (
            _size_or_default(dim, self.rates.default_pixels)
            for dim in (part.width, part.height)
        )
        num_patches = math.prod(
            math.ceil(dim / self.rates.patch_pixels) for dim in dims
        )
        self._attach("image", part.uri, num_patches)

    def visit_audio(self, part: AudioPart) -> None:
        seconds = float(_size_or_default(part.seconds, self.rates.default_seconds))
        self._attach("audio", part.uri, math.ceil(seconds * self.rates.per_second))

    def visit_document(self, part: DocumentPart) -> None:
        num_pages = _size_or_default(part.pages, self.rates.default_pages)
        self._attach("document", part.uri, math.ceil(num_pages * self.rates.per_page))

    def _attach(self, part_type: str, uri: str | None, num_tokens: int) -> None:
        self._write_marker(PLACEHOLDERS[part_type])
        start = self.length - len(PLACEHOLDERS[part_type])
        self.attachments.append(
            {"type": part_type, "uri": uri, "start": start, "tokens": num_tokens}
        )

    def _write_marker(self, marker: str) -> None:
        """Flush the buffered text, then append `marker`."""
        text = escape("".join(self._unwritten))
        if text and self._trained:
            self.loss_spans.append(
                {"start": self.length, "end": self.length + len(text)}
            )
        self.pieces += [text, marker]
        self.length += len(text) + len(marker)
        self._unwritten.clear()


def parse_turns(transcript: str) -> Iterator[tuple[str, str]]:
    """Yield each turn's role and unescaped content. Attachments appear as their placeholders."""
    position = 0
    while position < len(transcript):
        for role, (start_marker, end_marker) in TURN_MARKERS.items():
            if transcript.startswith(start_marker, position):
                start = position + len(start_marker)
                break
        else:
            if not transcript.startswith(ROLE, position):
                raise ValueError(f"no turn starts at position {position}")
            role_end = transcript.index(SAYS, position)
            role = unescape(transcript[position + len(ROLE) : role_end])
            end_marker = END_ROLE
            start = role_end + len(SAYS)
        end = transcript.index(end_marker, start)
        yield role, unescape(transcript[start:end])
        position = end + len(end_marker)
