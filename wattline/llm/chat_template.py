"""Chat template that serializes each turn as ``<turn>role<text>content</turn>`` followed by a newline.

Roles and texts are escaped by doubling backslashes and inserting one after the ``<`` of anything that looks like a
delimiter. This prevents content from closing its turn or injecting another, and is fully reversible.
"""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

OPEN = "<turn>"
BODY = "<text>"
CLOSE = "</turn>\n"
_TURN_PATTERN = re.compile(f"{OPEN}(.*?){BODY}(.*?){CLOSE}", re.DOTALL)


class Turn(NamedTuple):
    """A conversation turn: the speaker's role and the message text."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape backslashes and template delimiters."""
    return re.sub(r"<(?=/?turn>|text>)", r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Reverse ``escape``."""
    return re.sub(r"\\(.)", r"\1", text)


def render_turn(turn: Turn) -> str:
    """Render a turn with the chat template."""
    return f"{OPEN}{escape(turn.role)}{BODY}{escape(turn.text)}{CLOSE}"


def text_span(rendered_turn: str) -> tuple[int, int]:
    """Return the ``[start, end)`` code point offsets of the escaped text in a rendered turn."""
    return rendered_turn.index(BODY) + len(BODY), len(rendered_turn) - len(CLOSE)


def parse(formatted_text: str) -> list[Turn]:
    """Parse a formatted conversation into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted_text)
    ]


def extract_masked_texts(
    formatted_text: str, spans: Iterable[tuple[int, int]]
) -> Iterator[str]:
    """Yield the unescaped text of each span in a loss mask."""
    return (unescape(formatted_text[start:end]) for start, end in spans)
