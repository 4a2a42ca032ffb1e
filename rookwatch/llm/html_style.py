"""Determine which elements are hidden by a page's embedded style sheets.

Only selectors made of a tag, classes and an id can hide an element. Context-dependent selectors
can only make it visible again, so text is kept in ambiguous cases. Device- and state-specific
rules, such as `@media` and `:hover`, are ignored, and external style sheets are not fetched.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

# CSS properties that control visibility, mapped to the values that hide an element.
HIDDEN_STYLE_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}

# Style sheets nested in a comment or in any of the other elements listed here do not apply.
_STYLE_ELEMENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(style|script|noscript|template|textarea)(?=[\s>])([^>]*+)>?(.*?)(?:</\1|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_CONDITIONAL_MEDIA = re.compile(
    r"""(?i)media\s*+=\s*+["']?+(?!(?:all|screen)(?:["']|$))"""
)
_COMMENT_OR_STRING = re.compile(
    r"""/\*.*?(?:\*/|\Z)|"[^"\n]*+"?|'[^'\n]*+'?""", re.DOTALL
)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_DECLARATION = re.compile(r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([a-z-]++)\s*+(!)?")
_PSEUDO_SELECTOR = re.compile(r"::|:(?:hover|focus|active|target|checked|before|after)")
_SELECTOR_CONDITION = re.compile(r"\([^)]*+\)?|\[[^\]]*+\]?|:[\w-]++")
_SIMPLE_SELECTOR = re.compile(r"[.#]?[\w-]++")


class _Rule(NamedTuple):
    """A CSS declaration for elements matching all `parts`. Rules sort by ascending precedence."""

    is_important: bool
    specificity: tuple[int, int, int]
    place: int
    name: str
    value: str
    parts: frozenset[str]


class StyleSheet:
    """Visibility rules collected from `style` elements anywhere in a page."""

    def __init__(self, html: str) -> None:
        self._by_part: dict[str, list[_Rule]] = defaultdict(list)
        for rule in _parse_rules(html):
            rarest_part = min(rule.parts, key=lambda part: len(self._by_part[part]))
            self._by_part[rarest_part].append(rule)

    def apply(
        self, tag: str, attributes: Mapping[str, str], style: dict[str, str]
    ) -> None:
        """Merge the winning rules into `style`. Only `!important` rules override inline values."""
        if not self._by_part:
            return
        classes = (f".{name}" for name in attributes.get("class", "").split())
        parts = {tag, f"#{attributes.get('id', '')}", *classes}
        matching_rules = (
            r for part in parts for r in self._by_part.get(part, ()) if r.parts <= parts
        )
        for name, rule in {rule.name: rule for rule in sorted(matching_rules)}.items():
            if rule.is_important or name not in style:
                # CSS margins are ignored, so applying `display: inline` would merge adjacent words.
                style[name] = (
                    rule.value if name == "visibility" or rule.value == "none" else ""
                )


def _parse_rules(html: str) -> Iterator[_Rule]:
    declarations = (
        (selectors, *declaration)
        for tag, attributes, css in _STYLE_ELEMENT.findall(html)
        if tag.lower() == "style" and not _CONDITIONAL_MEDIA.search(attributes)
        for selectors, block in _iter_top_level_blocks(css)
        for declaration in _parse_declarations(block)
    )
    for source_order, (selectors, name, value, is_important) in enumerate(declarations):
        for selector in _SELECTOR_CONDITION.sub(
            "?", _PSEUDO_SELECTOR.sub("!", selectors)
        ).split(","):
            subject = re.split(r"[\s>+~]", selector := selector.strip())[-1]
            parts = _SIMPLE_SELECTOR.findall(subject)
            is_unconditional = "".join(parts) == selector
            if (
                parts
                and "!" not in selector
                and (is_unconditional or value not in HIDDEN_STYLE_VALUES[name])
            ):
                class_specificity = selector.count(".") + selector.count("?")
                specificity = (
                    selector.count("#"),
                    class_specificity,
                    len(_SIMPLE_SELECTOR.findall(selector)),
                )
                parts = frozenset(
                    part if part[0] in ".#" else part.lower() for part in parts
                )
                yield _Rule(is_important, specificity, source_order, name, value, parts)


def _parse_declarations(block: str) -> list[tuple[str, str, bool]]:
    """Return the last normal and last `!important` value of each visibility property in a block."""
    last_values = {
        (name, bool(priority)): value
        for name, value, priority in _DECLARATION.findall(block.lower())
    }
    return [
        (name, value, is_important)
        for (name, is_important), value in last_values.items()
    ]


def _iter_top_level_blocks(css: str) -> Iterator[tuple[str, str]]:
    """Yield the selectors and declarations of each top-level rule, skipping at-rules."""
    depth, selectors = 0, ""
    for text, brace in _UP_TO_BRACE.findall(_COMMENT_OR_STRING.sub("", css)):
        if brace == "{" and depth == 0:
            selectors = text.rpartition(";")[2]
        elif brace != "{" and depth == 1 and "@" not in selectors:
            yield selectors, text
        depth = depth + 1 if brace == "{" else max(depth - 1, 0)
