"""Build an element tree from possibly malformed HTML, inferring omitted optional tags."""

from collections import defaultdict
from collections.abc import Iterable

from tallyframe.llm.html.tokens import Tag, tokenize_html

# These element sets come from the parsing and rendering sections of the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CELL_TAGS = frozenset({"td", "th"})
ROW_GROUP_TAGS = frozenset({"thead", "tbody", "tfoot"})
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form
    header hgroup hr legend li listing main menu nav ol p pre search section summary table ul xmp""".split()
)
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_FOREIGN_TAGS = ("svg", "math")
_DEFAULT_SCOPE = ("table", "td", "th", "caption", "template", "object", "button")
_TABLE_SCOPE = ("table", "template")
_LIST_SCOPE = (*_DEFAULT_SCOPE, "ul", "ol", "menu", "dl")

# A start tag closes the nearest open element in the first set, unless a scope boundary in the second set intervenes.
_IMPLIED_END_TAGS = {
    "li": (("li",), _LIST_SCOPE),
    "a": (("a",), BLOCK_TAGS | CELL_TAGS),
    "option": (("option",), ("select",)),
    "optgroup": (("optgroup",), ("select",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), _LIST_SCOPE)),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
}

# As in browsers, reopen only the few most recent unclosed formatting elements.
_MAX_REOPENED_ELEMENTS = 3


class Element:
    """An HTML element with a tag name, attributes and children (elements or text strings)."""

    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: dict[str, str] | None = None):
        self.tag = tag
        self.attributes = attributes or {}
        self.children: list[Element | str] = []


def parse(html: str) -> tuple[Element, str]:
    """Parse HTML into its body element and concatenated stylesheet text. Accepts any string."""
    builder = _TreeBuilder()
    for token in tokenize_html(html):
        if isinstance(token, str):
            builder.add_text(token)
        elif token.is_end:
            builder.end_tag(token.name)
        else:
            builder.start_tag(token)
    return builder.open[0], "".join(builder.style_sheets)


class _TreeBuilder:
    """Incremental tree builder. Open element depths are indexed by tag, so lookups never scan the stack."""

    def __init__(self):
        self.open = [Element("body")]
        self.style_sheets: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._interrupted: list[Element] = []

    def start_tag(self, token: Tag) -> None:
        """Open an element, first closing any open elements that cannot contain it."""
        tag = token.name
        if tag in ("html", "head", "body", "colgroup"):
            return
        if tag in _TABLE_PART_TAGS:
            if not self._depth(("table",), ("template",)):
                return
            self._prepare_table_for(tag)
        else:
            if tag in _IMPLIED_END_TAGS:
                self._end(*_IMPLIED_END_TAGS[tag])
            if tag in BLOCK_TAGS:
                self._end(("p",), _DEFAULT_SCOPE)
                current_tag = self.open[-1].tag
                if tag in HEADING_TAGS and current_tag in HEADING_TAGS:
                    self._close_from(len(self.open) - 1)
                elif tag == "table" and current_tag in _TABLE_STRUCTURE_TAGS:
                    self._end(("table",), ())
            else:
                self._resume_formatting()
        self._start(Element(tag, token.attributes))
        if token.closes_itself and self._depth(_FOREIGN_TAGS, ()):
            self._end((tag,), _DEFAULT_SCOPE)

    def end_tag(self, tag: str) -> None:
        """Close an element and its open descendants. End tags with no match in scope are ignored."""
        if tag == "br":
            self.start_tag(Tag(tag, {}))
        elif tag == "p":
            if not self._end(("p",), _DEFAULT_SCOPE):
                self._attach(Element("p"))
        elif tag in _TABLE_PART_TAGS or tag == "table":
            self._end((tag,), _TABLE_SCOPE)
        elif tag in BLOCK_TAGS:
            self._end(
                HEADING_TAGS if tag in HEADING_TAGS else (tag,),
                _LIST_SCOPE if tag == "li" else _DEFAULT_SCOPE,
            )
        elif pending := [
            element for element in self._interrupted if element.tag == tag
        ]:
            self._interrupted.remove(pending[-1])
        elif tag in _FORMATTING_TAGS or tag == "span":
            self._end_inline(tag)
        else:
            self._end((tag,), () if tag == "template" else _DEFAULT_SCOPE)

    def add_text(self, data: str) -> None:
        """Add text to the current element."""
        current_tag = self.open[-1].tag
        if current_tag == "style":
            if (
                not self._depth(("template",), ())
                and self.open[-1].attributes.get("media") != "print"
            ):
                self.style_sheets.append(data)
        elif current_tag not in _TABLE_STRUCTURE_TAGS or not data.isspace():
            self._resume_formatting()
            self._attach(data)

    def _depth(self, tags: Iterable[str], scope_tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                depth = max(depth, depths[-1])
        return (
            0
            if 0 < depth < len(self.open) - 1 and self._depth(scope_tags, ()) > depth
            else depth
        )

    def _end(self, tags: Iterable[str], scope_tags: Iterable[str]) -> bool:
        depth = self._depth(tags, scope_tags)
        if depth:
            self._close_from(depth)
        return depth > 0

    def _end_inline(self, tag: str) -> None:
        """Close an inline element, keeping a misnested child block open, as in ``<b><p>one</b> two</p>``."""
        depth = self._depth((tag,), _DEFAULT_SCOPE)
        if not depth:
            return
        block = self.open[-1]
        is_misnested = depth == len(self.open) - 2 and block.tag in BLOCK_TAGS
        inline_element = self.open[depth]
        self._close_from(depth)
        if is_misnested:
            inline_element.children.pop()
            clone = Element(tag, inline_element.attributes)
            clone.children, block.children = block.children, [clone]
            self._start(block)

    def _close_from(self, depth: int) -> None:
        closed = self.open[depth:]
        del self.open[depth:]
        for element in closed:
            self._depths[element.tag].pop()
        if closed and (
            closed[0].tag in _TABLE_PART_TAGS or closed[0].tag in _DEFAULT_SCOPE
        ):
            self._interrupted = []
        elif len(closed) > 1:
            unclosed = [
                element for element in closed[1:] if element.tag in _FORMATTING_TAGS
            ]
            self._interrupted = (unclosed + self._interrupted)[-_MAX_REOPENED_ELEMENTS:]

    def _resume_formatting(self) -> None:
        if self._interrupted:
            pending, self._interrupted = self._interrupted, []
            for element in pending:
                # A formatting element without attributes cannot affect text visibility or layout.
                if element.attributes:
                    self._start(Element(element.tag, element.attributes))

    def _prepare_table_for(self, tag: str) -> None:
        """Close and open elements until the current element is a valid parent for this table tag."""
        parents = (
            _TABLE_STRUCTURE_TAGS
            if tag in CELL_TAGS
            else ROW_GROUP_TAGS | {"table"} if tag == "tr" else ("table",)
        )
        self._close_from(self._depth(parents, ()) + 1)
        if self.open[-1].tag == "table" and (tag == "tr" or tag in CELL_TAGS):
            self._start(Element("tbody"))
        if self.open[-1].tag != "tr" and tag in CELL_TAGS:
            self._start(Element("tr"))

    def _start(self, element: Element) -> None:
        self._attach(element)
        if element.tag not in VOID_TAGS:
            self._depths[element.tag].append(len(self.open))
            self.open.append(element)

    def _attach(self, child: Element | str) -> None:
        """Append a child node. Content misplaced between table cells moves before the table (foster parenting)."""
        if self.open[-1].tag in _TABLE_STRUCTURE_TAGS and (
            isinstance(child, str) or child.tag not in _TABLE_PART_TAGS
        ):
            self.open[self._depths["table"][-1] - 1].children.insert(-1, child)
        else:
            self.open[-1].children.append(child)
