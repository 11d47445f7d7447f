"""The default chat template (ChatML), ``<|im_start|>role\\ntext<|im_end|>\\n`` per turn, and its lossless parser."""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import quote, unquote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
MARKER_OPENING = re.compile(r"<(?=\\*+\|)")
ESCAPED_OPENING = re.compile(r"<\\(?=\\*+\|)")

# A (role, text) pair.
Turn = tuple[str, str]


def render(turns: Sequence[Turn]) -> str:
    """Render turns that have already been escaped."""
    return "".join([f"{TURN_START}{role}\n{text}{TURN_END}\n" for role, text in turns])


def escape(turn: Turn) -> Turn:
    """Escape a turn to prevent injection of turn markers.

    In the text, a backslash is inserted after each ``<`` that is followed by zero or more backslashes
    and a ``|``, so that ``<|`` never occurs. The role is percent-encoded.
    """
    role, text = turn
    return quote(role, safe=""), MARKER_OPENING.sub(r"<\\", text)


def unescape_text(text: str) -> str:
    return ESCAPED_OPENING.sub("<", text)


def parse(formatted: str) -> list[Turn]:
    """Parse a formatted conversation back into its original turns."""
    turns, position = [], 0
    while position < len(formatted):
        if not (match := TURN_PATTERN.match(formatted, position)):
            raise ValueError(f"no whole turn begins at character {position}")
        turns.append((unquote(match[1]), unescape_text(match[2])))
        position = match.end()
    return turns
