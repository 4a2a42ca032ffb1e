"""Detect licence statements using prioritised signature rules.

Each text is tokenised into words, and only rules whose keyword appears are evaluated. Detections
contained in a longer one are suppressed, and remaining overlaps are resolved in favour of the
earlier rule.

Uses only built-in Spark functions and requires no shuffle.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.llm.documents import split_words, with_struct_fields
from rookwatch.llm.license_signatures import SIGNATURES, Signature
from rookwatch.plans.columns import let

_RULES_SCHEMA = """array<struct<
    priority: int, label: string, keyword: string, pattern: string, confidence: double,
    pinned: boolean>>"""


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Match `signatures`, given in descending priority, against each full `text`, and add:

    - `n_words`: the word count, or 0 for null or empty text;
    - `detections`: matches sorted by position, with zero-based word offsets `start` and `end`
      (exclusive), and the rule's `priority`, `label`, `confidence` and `pinned`. Pinned
      detections are never suppressed;
    - `labels`: the sorted distinct labels;
    - `score`: the highest confidence, or 0 if there are no detections.

    Returns one row per input row. Existing columns with the same names are replaced.
    """
    rule_dicts = [
        {"priority": i, **rule._asdict()} for i, rule in enumerate(signatures)
    ]
    rules = F.from_json(F.lit(json.dumps(rule_dicts)), _RULES_SCHEMA)
    keywords = F.split(
        F.lit(" ".join(sorted({rule.keyword for rule in signatures}))), " "
    )

    def scan(words: Column) -> Column:
        def detect(found_keywords: Column) -> Column:
            candidate_rules = F.filter(
                rules, lambda rule: F.array_contains(found_keywords, rule["keyword"])
            )
            return F.when(
                F.size(found_keywords) > 0, _detect_licenses(words, candidate_rules)
            ).otherwise(F.array())

        def summarise(detections: Column) -> Column:
            return F.struct(
                F.size(words).cast("long").alias("n_words"),
                detections.alias("detections"),
                F.sort_array(F.array_distinct(detections["label"])).alias("labels"),
                F.coalesce(F.array_max(detections["confidence"]), F.lit(0.0)).alias(
                    "score"
                ),
            )

        return let(let(F.array_intersect(words, keywords), detect), summarise)

    return with_struct_fields(docs, let(split_words("text"), scan))


def _detect_licenses(words: Column, rules: Column) -> Column:
    """Return sorted matches of `rules`, suppressing nested matches and lower-priority overlaps."""

    def match_all(text: Column) -> Column:
        return F.sort_array(
            F.flatten(F.transform(rules, lambda rule: _match_rule(text, rule)))
        )

    def strictly_contains(other: Column, current: Column) -> Column:
        covers = (other["start"] <= current["start"]) & (other["end"] >= current["end"])
        return covers & (
            other["end"] - other["start"] > current["end"] - current["start"]
        )

    def takes_precedence(other: Column, current: Column) -> Column:
        overlaps = (other["start"] < current["end"]) & (other["end"] > current["start"])
        return overlaps & (other["priority"] < current["priority"])

    matches = let(F.array_join(words, " "), match_all)
    outermost = let(
        matches, lambda detections: _suppress_overlaps(detections, strictly_contains)
    )
    return let(
        outermost, lambda detections: _suppress_overlaps(detections, takes_precedence)
    )


def _match_rule(text: Column, rule: Column) -> Column:
    """Return the whole-word matches of `rule` with their word offsets.

    Matches are located by wrapping them in `<` and `>`, which cannot occur in a word.
    """
    pattern = F.concat(F.lit("(?<![^ ])(?:"), rule["pattern"], F.lit(")(?![^ ])"))
    rule_fields = [
        rule[name].alias(name) for name in ("priority", "label", "confidence", "pinned")
    ]

    def extract_spans(marked_words: Column) -> Column:
        starts = F.transform(
            marked_words, lambda word, i: F.when(word.startswith("<"), i)
        )
        ends = F.transform(
            marked_words, lambda word, i: F.when(word.endswith(">"), i + 1)
        )
        return F.zip_with(
            F.array_compact(starts),
            F.array_compact(ends),
            lambda start, end: F.struct(
                start.alias("start"), end.alias("end"), *rule_fields
            ),
        )

    def extract_spans_if_matched(marked_text: Column) -> Column:
        return F.when(
            marked_text.contains("<"), let(F.split(marked_text, " "), extract_spans)
        ).otherwise(F.array())

    return let(F.regexp_replace(text, pattern, F.lit("<$0>")), extract_spans_if_matched)


def _suppress_overlaps(
    detections: Column, suppresses: Callable[[Column, Column], Column]
) -> Column:
    """Drop each unpinned detection that another unpinned detection `suppresses`.

    `detections` must be sorted. The starts of overlapping detections differ by less than the
    maximum span length, and each rule has at most one match starting at a given word. Each
    detection is therefore compared with a bounded number of neighbours, regardless of the total.
    """
    max_span_length = F.array_max(
        F.transform(detections, lambda span: span["end"] - span["start"])
    )

    def filter_detections(window_radius: Column) -> Column:
        def should_keep(current: Column, i: Column) -> Column:
            neighbours = F.slice(
                detections,
                F.greatest(i - window_radius, F.lit(0)) + 1,
                2 * window_radius + 1,
            )
            is_suppressed = F.exists(
                neighbours, lambda other: ~other["pinned"] & suppresses(other, current)
            )
            return current["pinned"] | ~is_suppressed

        return F.filter(detections, should_keep)

    return let(
        max_span_length * F.size(F.array_distinct(detections["priority"])),
        filter_detections,
    )
