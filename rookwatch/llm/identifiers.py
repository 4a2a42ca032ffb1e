"""Detect direct personal identifiers (PII) in text in linear time."""

import re
from collections.abc import Iterator, Sequence
from string import ascii_letters, digits
from typing import NamedTuple

IDENTIFIER_KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A text span, given as code point offsets with an exclusive `end`."""

    kind: str
    start: int
    end: int


def find_identifiers(text: str, name_pattern: re.Pattern | None = None) -> list[Span]:
    """Return spans for `IDENTIFIER_KINDS` and kind `name`, ordered by start and then by kind.

    Each kind is matched independently from left to right, and matches that fail validation are
    dropped. A number can therefore be missed when it merges with an adjacent one. Identifiers
    detected only after the other spans are masked are added with kind `exposed`.
    """
    spans = list(_iter_matches(text))
    spans += [
        Span("name", *match.span())
        for match in (name_pattern.finditer(text) if name_pattern else ())
    ]
    new_spans = spans
    while new_spans:
        new_spans = [
            span._replace(kind="exposed")
            for span in _iter_matches(mask_spans(text, spans))
        ]
        spans += new_spans
    return sorted(spans, key=lambda span: span.start)


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace every character covered by a span with NUL."""
    parts, pos = [], 0
    for _, start, end in sorted(spans, key=lambda span: span.start):
        if end > pos:
            parts += text[pos:start], "\0" * (end - max(start, pos))
            pos = end
    return "".join([*parts, text[pos:]])


def normalise_entity(text: str, span: Span) -> str:
    """Return a span's canonical value: digits only for cards and phones, otherwise lowercase."""
    raw_value = text[span.start : span.end]
    return (
        _extract_digits(raw_value)
        if span.kind in ("card", "phone")
        else raw_value.lower()
    )


def compile_name_pattern(names: Sequence[str]) -> re.Pattern | None:
    """Compile a case-insensitive, whole-word regex for `names` that prefers the longest match."""
    alternation = "|".join(
        map(re.escape, sorted(filter(None, names), key=len, reverse=True))
    )
    return (
        re.compile(rf"(?<!\w)(?:{alternation})(?!\w)", re.IGNORECASE)
        if alternation
        else None
    )


def _iter_matches(text: str) -> Iterator[Span]:
    yield from _find_emails(text)
    for match in _IP.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield Span("ip", *match.span())
    for match in _CARD.finditer(text):
        if 14 <= len(card_number := _extract_digits(match[0])) <= 19 and _passes_luhn(
            card_number
        ):
            yield Span("card", *match.span())
    for match in _PHONE.finditer(text):
        if 10 <= len(_extract_digits(match[0])) <= 15:
            yield Span("phone", *match.span())


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, anchoring on `@` to avoid testing every long word as a local part."""
    min_start = 0
    for match in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : match.start()].rstrip(_LOCAL_PART))
        min_start = match.start()
        if start < match.start():
            yield Span("email", start, match.end())
            min_start = match.end()


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(number: str) -> bool:
    doubled_digits = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled_digits)) % 10 == 0
