"""Chat template that serializes typed content parts into a single string and parses it back.

    <turn role="user">What is this?<image tokens="256"/></turn>
    <turn role="assistant">A meter &amp; its seal.</turn>

Every control string begins with `<`, which is always escaped in input data. This prevents a text
or role from injecting turn delimiters or attachment placeholders.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import ceil, isfinite

TURN_START = '<turn role="{}">'
TURN_END = "</turn>\n"
PLACEHOLDER = '<{} tokens="{}"/>'
TURN_PATTERN = re.compile(r'<turn role="([^"]*)">(.*?)</turn>\n', re.DOTALL)
PLACEHOLDER_PATTERN = re.compile(r"<[^>]*/>")
# Cap attachment sizes so that token counts always fit in 64 bits.
MAX_AMOUNT = 2**31


@dataclass(frozen=True)
class ChatTemplate:
    """Settings for the role to train on and the token count of each attachment type."""

    trained_role: str = "assistant"
    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 1024
    # Fallback for attachments whose size is missing or not a positive number.
    default_tokens: int = 256


class ConversationFlattener:
    """Content part visitor that renders conversation turns into a single formatted string.

    Offsets are in code points. `loss_spans` holds the half-open ranges of the trained role's text;
    `attachments` holds the metadata of each placeholder, in order.
    """

    def __init__(self, template: ChatTemplate) -> None:
        self._template = template
        self._pieces = []
        self._is_trained = False
        self.length = 0
        self.turns = 0
        self.loss_spans = []
        self.attachments = []

    @property
    def text(self) -> str:
        return "".join(self._pieces)

    def add_turn(self, role: str | None, parts: list[Mapping | None] | None) -> None:
        self._is_trained = role == self._template.trained_role
        self._write(TURN_START.format(escape(role or "").replace('"', "&quot;")))
        for part in filter(None, parts or []):
            self.visit(part)
        self._write(TURN_END)
        self.turns += 1

    def visit(self, part: Mapping) -> None:
        """Dispatch on part type, treating a missing type as text and an unknown one as a document."""
        getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_document)(part)

    def visit_text(self, part: Mapping) -> None:
        start = self.length
        self._write(escape(part.get("text") or ""))
        if self._is_trained and self.length > start:
            self.loss_spans.append({"start": start, "end": self.length})

    def visit_image(self, part: Mapping) -> None:
        patch_size = self._template.patch_pixels
        patch_cols, patch_rows = (
            ceil(_get_clamped_amount(part, dim) / patch_size)
            for dim in ("width", "height")
        )
        self._attach("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Mapping) -> None:
        num_tokens = ceil(
            _get_clamped_amount(part, "seconds") * self._template.tokens_per_second
        )
        self._attach("audio", part, num_tokens)

    def visit_document(self, part: Mapping) -> None:
        self._attach(
            "document",
            part,
            _get_clamped_amount(part, "pages") * self._template.tokens_per_page,
        )

    def _attach(self, attachment_type: str, part: Mapping, num_tokens: int) -> None:
        num_tokens = num_tokens or self._template.default_tokens
        attachment = {
            "type": attachment_type,
            "uri": part.get("uri"),
            "start": self.length,
            "tokens": num_tokens,
        }
        self.attachments.append(attachment)
        self._write(PLACEHOLDER.format(attachment_type, num_tokens))

    def _write(self, fragment: str) -> None:
        self._pieces.append(fragment)
        self.length += len(fragment)


def escape(text: str) -> str:
    return text.replace("&", "&amp;").replace("<", "&lt;")


def unescape(text: str) -> str:
    return text.replace("&quot;", '"').replace("&lt;", "<").replace("&amp;", "&")


def parse_turns(formatted_text: str) -> Iterator[tuple[str, str]]:
    """Yield the original role and text of each turn, with attachment placeholders removed."""
    for role, body in TURN_PATTERN.findall(formatted_text):
        yield unescape(role), unescape(PLACEHOLDER_PATTERN.sub("", body))


def _get_clamped_amount(part: Mapping, field_name: str) -> float:
    value = part.get(field_name) or 0
    return min(value, MAX_AMOUNT) if isfinite(value) and value > 0 else 0
