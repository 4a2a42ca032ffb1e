"""Parse HTML into a tree of visible content, inferring omitted tags.

Implements the subset of the HTML standard's tree construction rules that affects text extraction.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from rookwatch.llm.html_style import HIDDEN_STYLE_VALUES, StyleSheet

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("ul ol menu dir".split())
PREFORMATTED = frozenset("pre listing xmp textarea".split())
ROW_GROUPS = frozenset("thead tbody tfoot".split())
CELLS = frozenset("td th".split())
BLOCKS = (
    HEADINGS
    | LISTS
    | frozenset(
        """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split()
    )
)
TABLE_PARTS = ROW_GROUPS | CELLS | {"tr", "caption"}

_VOID = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_RAW_TEXT = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in "script style title textarea xmp iframe noembed noframes noscript".split()
}
_INVISIBLE = frozenset(
    "script style title template iframe noembed noframes noscript datalist rp svg canvas audio "
    "video".split()
)
# Scope barriers: tags inside one of these elements cannot close that element's ancestors.
_SCOPE = CELLS | {"table", "caption", "template", "object", "button"}
_BARRIERS = {
    "#table": frozenset({"table", "template"}),
    "#scope": _SCOPE,
    "#list": _SCOPE | LISTS | {"dl"},
    "#block": _SCOPE | BLOCKS | TABLE_PARTS,
}
# Each start tag implicitly closes the nearest listed element, unless the barrier is in between.
_CLOSED_BY_START = {
    "li": (("li",), "#list"),
    "a": (("a",), "#block"),
    "option": (("option",), "#block"),
    "optgroup": (("optgroup",), "#block"),
    "tr": (("tr", "caption"), "#table"),
    "table": (("table",), "#scope"),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), "#block")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), "#list")),
    **dict.fromkeys(CELLS, ((*CELLS, "caption"), "#table")),
    **dict.fromkeys(ROW_GROUPS, ((*ROW_GROUPS, "caption"), "#table")),
}
# These tags are skipped, so their content parses the same even if they are misplaced or omitted.
_IMPLIED = frozenset("html head body colgroup".split())

# No branch backtracks, so matching takes linear time even on malformed markup.
_MARKUP = re.compile(
    r"""<(?:
        (?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)
            (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"?|=\s*+'[^']*+'?|=)*+)>?
        | !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_DECLARATION = re.compile(r"(?:^|;)\s*+([a-z-]++)\s*+:\s*+([^\s;!]++)")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(slots=True)
class Element:
    """An HTML element with its resolved `style`. Its `children` are elements or text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    style: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    shows_text: bool = True


def parse_page(html: str) -> tuple[Element, str | None]:
    """Return the body tree with hidden content removed, and the page title (None if absent)."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder = _TreeBuilder(StyleSheet(html))
    title = None
    pos = 0
    while match := _MARKUP.search(html, pos):
        builder.add_text(_decode_entities(html[pos : match.start()]))
        pos = match.end()
        tag = (match["tag"] or "html").lower()
        if tag in _IMPLIED:
            continue
        if match["closing"]:
            builder.end(tag)
            continue
        builder.start(tag, match["attributes"])
        if tag in _RAW_TEXT and not builder.is_open("svg"):
            raw_text = html[pos : _RAW_TEXT[tag].search(html, pos).start()]
            pos += len(raw_text)
            builder.add_text(
                _decode_entities(raw_text) if tag == "textarea" else raw_text
            )
            if tag == "title" and title is None:
                title = " ".join(_decode_entities(raw_text).split())
    builder.add_text(_decode_entities(html[pos:]))
    return builder.body, title


class _TreeBuilder:
    """Tree builder that indexes its stack of open elements by tag for constant-time lookups."""

    def __init__(self, stylesheet: StyleSheet) -> None:
        self.body = Element("body")
        self._sheet = stylesheet
        self._stack = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._indexes: dict[str, list[list[int]]] = {}

    def is_open(self, tag: str) -> bool:
        return self._depths[tag][-1] > 0

    def add_text(self, text: str) -> None:
        parent = self._stack[-1]
        if text and not _is_collapsed(parent):
            parent.children.append(text if parent.shows_text else " ")

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in TABLE_PARTS and not self.is_open("table"):
            self.add_text(" ")
            return
        if tag in BLOCKS:
            self._close(("svg",), "#block")
        if tag in _CLOSED_BY_START:
            self._close(*_CLOSED_BY_START[tag])
        if tag in BLOCKS:
            self._close(("p",), "#scope")
        if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
            self._close(HEADINGS, "#scope")
        if tag in CELLS and self._depths["tr"][-1] < self._depths["table"][-1]:
            self.start("tr")
        if tag == "tr" and self._nearest(ROW_GROUPS) < self._depths["table"][-1]:
            self.start("tbody")

        parent = self._stack[-1]
        element = _build_element(tag, raw_attributes, self._stack[-1], self._sheet)
        if _is_displayed(element) and (tag == "summary" or not _is_collapsed(parent)):
            parent.children.append(element)
        is_self_closing = raw_attributes.endswith("/") and (
            tag == "svg" or self.is_open("svg")
        )
        if tag not in _VOID and not is_self_closing:
            for depths in self._indexes_of(tag):
                depths.append(len(self._stack))
            self._stack.append(element)

    def end(self, tag: str) -> None:
        if tag == "br":
            self.start(tag)
        elif tag == "template":
            self._close((tag,), tag)
        elif tag == "table" or tag in TABLE_PARTS:
            self._close((tag,), "#table")
        elif tag == "li":
            self._close((tag,), "#list")
        elif tag in BLOCKS or tag in _SCOPE or tag in _INVISIBLE:
            if (
                not self._close(HEADINGS if tag in HEADINGS else (tag,), "#scope")
                and tag == "p"
            ):
                self._stack[-1].children.append(Element("p"))
        else:
            self._close((tag,), "#block")

    def _close(self, tags: Iterable[str], barrier: str) -> bool:
        """Close the nearest element in `tags` and its descendants, unless `barrier` is nearer."""
        depth = self._nearest(tags)
        if not depth or depth < self._depths[barrier][-1]:
            return False
        while len(self._stack) > depth:
            for depths in self._indexes_of(self._stack.pop().tag):
                depths.pop()
        return True

    def _nearest(self, tags: Iterable[str]) -> int:
        return max([self._depths[tag][-1] for tag in tags])

    def _indexes_of(self, tag: str) -> list[list[int]]:
        if tag not in self._indexes:
            barriers = [name for name, members in _BARRIERS.items() if tag in members]
            self._indexes[tag] = [self._depths[name] for name in (tag, *barriers)]
        return self._indexes[tag]


def _build_element(
    tag: str, raw_attributes: str, parent: Element, stylesheet: StyleSheet
) -> Element:
    matches = reversed(_ATTRIBUTE.findall(raw_attributes)) if raw_attributes else ()
    attributes = {
        name.lower(): "".join(value_groups) for name, *value_groups in matches
    }
    style = (
        dict(_DECLARATION.findall(attributes["style"].lower()))
        if "style" in attributes
        else {}
    )
    stylesheet.apply(tag, attributes, style)
    visibility = style.get("visibility")
    is_hidden = visibility in HIDDEN_STYLE_VALUES["visibility"] or not parent.shows_text
    return Element(
        tag, attributes, style, shows_text=visibility == "visible" or not is_hidden
    )


def _is_displayed(element: Element) -> bool:
    return not (
        element.tag in _INVISIBLE
        or "hidden" in element.attributes
        or element.style.get("display") == "none"
        or element.style.get("opacity") in ("0", "0.0")
        or (element.tag == "dialog" and "open" not in element.attributes)
    )


def _is_collapsed(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", text)) if "&" in text else text
    )
