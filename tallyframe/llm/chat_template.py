"""A lossless chat template that escapes message text to prevent marker injection.

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[SAYS]42[/ROLE]

Markers and other control strings in the text are escaped by inserting a backslash after their first character. If
that position already has backslashes, one more is added, so removing one always restores the original text.
"""

import re
from collections.abc import Iterable
from typing import NamedTuple

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", "</s>"),
}
OTHER_ROLE = "[ROLE]"
OTHER_TEXT = "[SAYS]"
OTHER_END = "[/ROLE]"
MARKERS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    OTHER_ROLE,
    OTHER_TEXT,
    OTHER_END,
)

_MARKER_PATTERN = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in ROLE_MARKERS.items()}


class Turn(NamedTuple):
    """The role and text of a single conversation turn."""

    role: str
    text: str


class ChatTemplate:
    """Render and parse chats. Pass the tokenizer's special tokens as ``control_strings`` to escape them as well."""

    def __init__(self, control_strings: Iterable[str] = ()):
        token_parts = [
            (re.escape(token[0]), re.escape(token[1:]))
            for token in sorted({*MARKERS, *control_strings})
        ]
        self._to_escape = re.compile(
            "|".join(rf"{first}(?=\\*{rest})" for first, rest in token_parts)
        )
        self._escaped = re.compile(
            "|".join(rf"{first}\\(?=\\*{rest})" for first, rest in token_parts)
        )

    def escape(self, text: str) -> str:
        """Escape all markers and control strings in ``text``."""
        return self._to_escape.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        """Restore the original text. The inverse of ``escape``."""
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(
        self, turns: Iterable[Turn], continued: bool = False
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the start and end offsets of each assistant reply, in order.

        The BOS token is omitted when the conversation is ``continued`` from earlier turns.
        """
        prefix = "" if continued else BOS_TOKEN
        parts = [prefix]
        offset = len(prefix)
        reply_spans = []
        for role, text in turns:
            opening, closing = ROLE_MARKERS.get(role) or (
                OTHER_ROLE + self.escape(role) + OTHER_TEXT,
                OTHER_END,
            )
            body = self.escape(text)
            if role == ASSISTANT:
                reply_spans.append(
                    (offset + len(opening), offset + len(opening) + len(body))
                )
            parts += opening, body, closing
            offset += len(opening) + len(body) + len(closing)
        return "".join(parts), reply_spans

    def parse(self, rendered: str) -> list[Turn]:
        """Parse a rendered conversation into turns. The inverse of ``render``."""
        parts = _MARKER_PATTERN.split(rendered)
        turns = []
        custom_role = ""
        for marker, body in zip(parts[1::2], map(self.unescape, parts[2::2])):
            if marker == OTHER_ROLE:
                custom_role = body
            elif marker == OTHER_TEXT or marker in _ROLE_BY_MARKER:
                turns.append(Turn(_ROLE_BY_MARKER.get(marker, custom_role), body))
        return turns
