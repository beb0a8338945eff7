"""Single-pass HTML tokenizer. As in browsers, unterminated markup consumes the rest of the page."""

import html
import re
from collections.abc import Iterator
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        (?P<end>/?) (?P<name>[a-zA-Z][^\s/>]*+)
        (?P<rest>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) (?P<closed>>?)
      | !--(?: -?> | .*?(?:--!?>|\Z) )
      | [!?/][^>]*+>?
    )""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")

# Elements whose content is not parsed as markup. Character references are decoded only in the escapable ones.
_ESCAPABLE_RAW_TEXT_TAGS = ("title", "textarea")
_RAW_TEXT_TAGS = (
    *_ESCAPABLE_RAW_TEXT_TAGS,
    "script",
    "style",
    "xmp",
    "iframe",
    "noembed",
    "noframes",
    "noscript",
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}[\s/>]|\Z", re.IGNORECASE) for name in _RAW_TEXT_TAGS
}


class Tag(NamedTuple):
    """A start or end tag with a lowercase name."""

    name: str
    attributes: dict[str, str]
    is_end: bool = False
    closes_itself: bool = False


def tokenize_html(page: str) -> Iterator[Tag | str]:
    """Yield tag and text tokens, skipping comments, declarations and unterminated tags."""
    page = (
        page.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    pos = 0
    while match := _MARKUP_PATTERN.search(page, pos):
        if pos < match.start():
            yield _unescape(page[pos : match.start()])
        pos = match.end()
        slash, name, raw_attrs, closed = match.groups()
        if not closed:
            continue
        tag = Tag(
            name.lower(),
            _parse_attributes(raw_attrs) if raw_attrs else {},
            bool(slash),
            raw_attrs.endswith("/"),
        )
        yield tag
        if tag.name in _RAW_TEXT_END_PATTERNS and not tag.is_end:
            end = (
                pos
                if tag.closes_itself
                else _RAW_TEXT_END_PATTERNS[tag.name].search(page, pos).start()
            )
            yield (
                _unescape(page[pos:end])
                if tag.name in _ESCAPABLE_RAW_TEXT_TAGS
                else page[pos:end]
            )
            yield tag._replace(is_end=True)
            pos = end
    if pos < len(page):
        yield _unescape(page[pos:])


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse tag attributes, keeping the first occurrence of each name."""
    return {
        name.lower(): _unescape("".join(value))
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(source))
    }


def _unescape(text: str) -> str:
    return (
        html.unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", text))
        if "&" in text
        else text
    )
