"""Determine element visibility from tags, attributes, inline styles and simple stylesheet rules."""

import re
from collections import defaultdict

from tallyframe.llm.html.tree import Element

# Elements that browsers do not render, or whose content is only a fallback.
_UNRENDERED_TAGS = frozenset(
    """audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style template title
    video""".split()
)

_COMMENT_PATTERN = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_BRACE_PATTERN = re.compile(r"([{}])")
_SIMPLE_SELECTOR_PATTERN = re.compile(r"[\w-]*(?:[.#][\w-]+)?")
_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|opacity|white-space)\s*:\s*([\w.-]+)\s*(!\s*important)?"
)
_ZERO_OPACITY_PATTERN = re.compile(r"0*\.?0+")


class Styles:
    """A page's CSS rules with selectors of the form ``tag``, ``.class``, ``#id``, ``tag.class`` or ``tag#id``.

    Other selectors and conditional rules depend on the client or on scripts. They are ignored, so text stays visible.
    """

    def __init__(self, stylesheet: str):
        self._rules: dict[str, dict[tuple[str, bool], tuple[int, str]]] = defaultdict(
            dict
        )
        tokens = _BRACE_PATTERN.split(_COMMENT_PATTERN.sub("", stylesheet))
        depth = 0
        for i in range(1, len(tokens), 2):
            selectors = tokens[i - 1].rpartition(";")[2].strip()
            if tokens[i] == "{" and depth == 0 and not selectors.startswith("@"):
                self._add_rule(i, selectors, tokens[i + 1].lower())
            depth = max(0, depth + (1 if tokens[i] == "{" else -1))

    def of(self, element: Element) -> dict[str, str]:
        """Resolve text-related CSS properties by ``!important``, then inline style, specificity and source order."""
        attributes = element.attributes
        if not self._rules and "style" not in attributes:
            return {}
        classes = [f".{name}" for name in attributes.get("class", "").split()]
        id_selector = f"#{attributes.get('id', '')}"
        tag = element.tag
        by_specificity = (
            [tag],
            classes,
            [tag + name for name in classes],
            [id_selector],
            [tag + id_selector],
        )
        declarations = [
            (important, specificity, order, name, value)
            for specificity, selectors in enumerate(by_specificity)
            for selector in selectors
            for (name, important), (order, value) in self._rules.get(
                selector, {}
            ).items()
        ]
        for order, (name, value, important) in enumerate(
            _DECLARATION_PATTERN.findall(attributes.get("style", "").lower())
        ):
            declarations.append(
                (bool(important), len(by_specificity), order, name, value)
            )
        return {name: value for *_, name, value in sorted(declarations)}

    def _add_rule(self, order: int, selectors: str, block: str) -> None:
        declarations = {
            (name, bool(important)): (order, value)
            for name, value, important in _DECLARATION_PATTERN.findall(block)
        }
        for selector in map(str.strip, selectors.split(",") if declarations else ()):
            if _SIMPLE_SELECTOR_PATTERN.fullmatch(selector):
                self._rules[selector] |= declarations


def is_rendered(element: Element, style: dict[str, str]) -> bool:
    """Return False if the element's whole subtree is hidden. Ignores ``visibility``, which children can override."""
    if (
        element.tag in _UNRENDERED_TAGS
        or "opacity" in style
        and _ZERO_OPACITY_PATTERN.fullmatch(style["opacity"])
    ):
        return False
    if "display" in style:
        return style["display"] != "none"
    return "hidden" not in element.attributes and (
        element.tag != "dialog" or "open" in element.attributes
    )


def visible_children(element: Element) -> list[Element | str]:
    """Return all children, or only the summary for a closed ``details`` element."""
    if element.tag == "details" and "open" not in element.attributes:
        return [
            child
            for child in element.children
            if not isinstance(child, str) and child.tag == "summary"
        ][:1]
    return element.children
