"""Chat template for formatting and parsing conversation turns.

A turn consists of ``<|im_start|>ROLE``, a newline, its text, ``<|im_end|>`` and a newline. Text is
escaped to prevent special token injection: wherever ``<`` is followed by zero or more backslashes
and ``|``, an extra backslash is inserted between them. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from urllib.parse import quote, unquote

START, END = "<|im_start|>", "<|im_end|>"
TURN_SUFFIX = f"{END}\n"

_CONTROL_PATTERN = re.compile(r"<(?=\\*+\|)")
_ESCAPED_PATTERN = re.compile(r"<\\(?=\\*+\|)")


def escape(text: str) -> str:
    """Escape any sequence that could be mistaken for a special token."""
    return _CONTROL_PATTERN.sub(r"<\\", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED_PATTERN.sub("<", text)


def opening(role: str) -> str:
    """Return the header that precedes a turn's text."""
    return f"{START}{quote(role, safe='')}\n"


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted turns into their original ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(START).partition("\n")
        for turn in formatted.split(TURN_SUFFIX)[:-1]
    )
    return [(unquote(role), unescape(text)) for role, _, text in turns]
