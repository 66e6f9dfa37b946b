"""A plain-text chat template that round-trips losslessly.

Each turn is rendered as ``### role: text</turn>`` followed by a newline. A backslash escapes the
next character, so message content cannot be mistaken for a turn delimiter.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(r"### ((?:[^:\\]|\\.)*+): (.*?)</turn>\n", re.DOTALL)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def render_turns(turns: Sequence[Turn]) -> str:
    """Render a conversation as a single string."""
    return "".join(
        f"### {_escape_role(role)}: {escape(text)}</turn>\n" for role, text in turns
    )


def parse_turns(formatted: str) -> list[Turn]:
    """Parse the output of ``render_turns`` back into turns."""
    turns, position = [], 0
    while position < len(formatted):
        match = _TURN_PATTERN.match(formatted, position)
        if not match:
            raise ValueError(f"No turn starts at character {position}")
        turns.append(Turn(*map(unescape, match.groups())))
        position = match.end()
    return turns


def escape(text: str) -> str:
    """Escape backslashes and turn delimiters."""
    return (
        text.replace("\\", "\\\\").replace("##", "#\\#").replace("</turn>", "<\\/turn>")
    )


def unescape(text: str) -> str:
    """Reverse ``escape`` to recover the original text."""
    return _ESCAPE_PATTERN.sub(r"\1", text)


def _escape_role(role: str) -> str:
    return escape(role).replace(":", "\\:")
