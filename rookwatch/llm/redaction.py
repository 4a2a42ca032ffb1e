"""Per-text sanitisation steps: entity extraction, term extraction and redaction."""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rookwatch.llm.batches import Words, chunks, to_python_strings, struct_array
from rookwatch.llm.identifiers import (
    Span,
    normalise_entity,
    find_identifiers,
    mask_spans,
)

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
# A word is generalised to its stem, the prefix of this many characters.
STEM_CHARS = 3

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
# A term is a 53-bit hash, which leaves this many bits of an int64 for the text index.
_TEXT_BITS = 10
_MAX_BUFFERED_TERMS = 1 << 22


@dataclass(frozen=True)
class Redactor:
    """Detects and redacts entities in batches of text. `names` matches extra entities to redact."""

    names: re.Pattern | None

    def is_sensitive(self, texts: pa.Array) -> pa.Array:
        """Return whether each text contains an entity."""
        flags = np.zeros(len(texts), bool)
        prefilter_pattern = "." if self.names else "[0-9@]"
        indices = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter_pattern))
        matches = (
            find_identifiers(text, self.names)
            for text in to_python_strings(texts.take(indices))
        )
        flags[indices.to_numpy()] = list(map(bool, matches))
        return pa.array(flags)

    def entities(self, texts: pa.Array) -> pa.Array:
        """Return the distinct normalised entities in each text."""
        entity_lists = [
            sorted(
                {
                    normalise_entity(text, span)
                    for span in find_identifiers(text, self.names)
                }
            )
            for text in to_python_strings(texts)
        ]
        return pa.array(entity_lists, pa.list_(pa.string()))

    def rewrite(self, texts: pa.Array, revealing_terms: pa.Array) -> pa.StructArray:
        """Redact entities and `revealing_terms`. Return each `text` and its replaced `spans`."""
        redacted, all_spans = [], []
        for text, terms in zip(to_python_strings(texts), revealing_terms.to_pylist()):
            spans = find_identifiers(text, self.names)
            replacements = [(span, f"[{span.kind.upper()}]") for span in spans]
            replacements += (
                _iter_term_replacements(mask_spans(text, spans), terms) if terms else ()
            )
            replacements.sort(key=lambda replacement: replacement[0].start)
            redacted.append(_apply_replacements(text, replacements))
            all_spans.append([span for span, _ in replacements])
        return struct_array(
            text=redacted, spans=pa.array(all_spans, pa.list_(_SPAN_TYPE))
        )


def list_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct terms (word and stem hashes) in each text."""
    term_lists = []
    for terms, text_indices, num_texts in _iter_distinct_terms(texts):
        order = np.argsort(text_indices, kind="stable")
        offsets = np.searchsorted(text_indices[order], np.arange(num_texts + 1)).astype(
            np.int32
        )
        term_lists.append(pa.ListArray.from_arrays(offsets, terms[order]))
    return pa.concat_arrays(term_lists)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies (`term_docs`) for each `term`."""
    buffer: list[np.ndarray] = []
    for batch in batches:
        for chunk in chunks(batch["text"]):
            buffer += (
                terms for terms, _, _ in _iter_distinct_terms(batch["text"][chunk])
            )
            if sum(map(len, buffer)) > _MAX_BUFFERED_TERMS:
                yield _flush_term_counts(buffer)
    if buffer:
        yield _flush_term_counts(buffer)


def _flush_term_counts(buffer: list[np.ndarray]) -> pa.RecordBatch:
    """Count the terms in `buffer` and clear it."""
    terms = np.concatenate(buffer)
    buffer.clear()
    terms, counts = np.unique(terms, return_counts=True)
    return pa.record_batch({"term": terms, "term_docs": counts})


def _iter_distinct_terms(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield (terms, text indices, text count) for each chunk, with terms deduplicated per text."""
    for start in range(0, len(texts), 1 << _TEXT_BITS):
        words = Words(
            to_python_strings(texts[start : start + (1 << _TEXT_BITS)]), _is_word_char
        )
        pairs = np.sort(
            np.array(_extract_terms(words)) << _TEXT_BITS | words.text, axis=None
        )
        pairs = pairs[np.diff(pairs, prepend=-1) > 0]
        yield pairs >> _TEXT_BITS, pairs & ((1 << _TEXT_BITS) - 1), len(words.counts)


def _extract_terms(words: Words) -> list[np.ndarray]:
    """Return two arrays of term hashes: one for the words and one for their stems."""
    stems = words.affixes(slice(None), STEM_CHARS)[-1]
    return [
        (hashes >> (_TEXT_BITS + 1)).view(np.int64) for hashes in (words.hashes, stems)
    ]


def _is_word_char(char: str) -> bool:
    return unicodedata.category(char)[0] in "LMN"


def _iter_term_replacements(
    text: str, revealing_terms: Sequence[int]
) -> Iterator[tuple[Span, str]]:
    """Yield a replacement that generalises each revealing word to its stem.

    The word is removed instead if its stem is also revealing or is the whole word.
    """
    words = Words([text], _is_word_char)
    is_revealing_word, is_revealing_stem = (
        np.isin(terms, revealing_terms) for terms in _extract_terms(words)
    )
    word_indices = np.flatnonzero(is_revealing_word)
    starts, ends = (offsets.tolist() for offsets in words.offsets(word_indices))
    for start, end, should_remove in zip(starts, ends, is_revealing_stem[word_indices]):
        if should_remove or end - start <= STEM_CHARS:
            yield Span("removed", start, end), "[REMOVED]"
        else:
            yield Span(
                "generalised", start, end
            ), f"{text[start : start + STEM_CHARS]}*"


def _apply_replacements(text: str, replacements: Sequence[tuple[Span, str]]) -> str:
    """Apply replacements already sorted by start offset. Overlapping spans use the first one."""
    parts, cursor = [], 0
    for span, replacement in replacements:
        if span.start >= cursor:
            parts += text[cursor : span.start], replacement
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
