"""Test PII detection against reference regexes, and disclosure risk on hand-written cases. All PII is synthetic."""

import hashlib
import random
import re

from rookwatch.llm.identifiers import IDENTIFIER_KINDS, find_identifiers, mask_spans
from rookwatch.llm.queries import personal_data
from rookwatch.llm.sanitisation import sanitise
from tests.compare import collect_by_key, collect_dicts
from tests.llm.corpus import frame, generate_text, read_rows

CARD_NUMBER = "4111 1111 1111 1111"
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, candidate: str) -> bool:
    digits = [int(char) for char in reversed(candidate) if char.isdigit()]
    luhn_sum = sum(digits[0::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in digits[1::2]
    )
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_find_identifiers_matches_reference_regexes():
    fragments = [
        *"@.+- (a1é٣",
        "a@b.c",
        "10.0.0.1",
        "256",
        "000",
        CARD_NUMBER,
        "+1 (555) 555-0100",
    ]
    rng = random.Random(0)
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(10)))
        spans = find_identifiers(text)
        assert [
            span for span in spans if span.kind in IDENTIFIER_KINDS
        ] == find_reference_spans(text)
        assert not find_reference_spans(mask_spans(text, spans))


def test_long_repetitive_input_is_scanned_in_linear_time():
    for fragment in ("a", "1", "1 ", "@a.b ", "+1"):
        assert find_identifiers(f"{fragment * 200_000} a@b.c")[-1].kind == "email"


def test_quasi_identifiers_are_generalised_or_removed(spark, either_size):
    # "Zorblat" and its stem occur only with Ann's email. So does "Lakeview", but its stem is
    # common. "Clinic" is itself common, and "quixotic" co-occurs with the email in only two documents.
    docs = [
        (1, "Zorblat Lakeview clinic quixotic ann@example.org"),
        (2, "ANN@example.org quixotic, lakeview clinic, zorblat"),
        (3, "the zorblat of Lakeview clinic: ann@example.org"),
        (4, "only the clinic of bob@example.org"),
        *((n, f"copied rareword {CARD_NUMBER}") for n in range(5, 10)),
        *((n, f"a clinic by the lake {generate_text(n, 5)}") for n in range(10, 60)),
    ]
    actual = collect_by_key(sanitise(frame(spark, "documents", docs)), "doc_id")
    assert [actual[n]["text"] for n in range(1, 6)] == [
        "[REMOVED] Lak* clinic quixotic [EMAIL]",
        "[EMAIL] quixotic, lak* clinic, [REMOVED]",
        "the [REMOVED] of Lak* clinic: [EMAIL]",
        "only the clinic of [EMAIL]",
        "copied rareword [CARD]",
    ]
    spans = [tuple(span.values()) for span in actual[1]["spans"]]
    assert spans == [("removed", 0, 7), ("generalised", 8, 16), ("email", 33, 48)]
    assert all(
        (actual[n]["text"], actual[n]["spans"]) == (text, []) for n, text in docs[9:]
    )


def test_disclosure_threshold_is_fraction_of_information_content(spark):
    # The name is in 4 of 64 documents (4 bits). "Oboe" is in those and 4 more, so it discloses 3 bits.
    docs = [(n, f"{'Jo Doe ' * (n < 4)}{'oboe ' * (n < 8)}{n}") for n in range(64)]
    for threshold, expected in ((0.74, "[NAME] [REMOVED] 0"), (0.76, "[NAME] oboe 0")):
        actual = collect_by_key(
            sanitise(frame(spark, "documents", docs), ["jo doe"], threshold), "doc_id"
        )
        assert (actual[0]["text"], actual[4]["text"]) == (expected, "oboe 4")


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, f"{long_text} 😀 10.0.0.1"),
        *[(None, f"{CARD_NUMBER} 10.0.0.2", "xx")] * 2,
    ]
    actual = collect_dicts(sanitise(frame(spark, "documents", docs)))
    actual.sort(key=lambda row: row["doc_id"] or 9)
    assert [row["text"] for row in actual] == [
        None,
        "",
        f"{long_text} 😀 [IP]",
        *["[EXPOSED] [IP]"] * 2,
    ]
    assert actual[2]["spans"] == [
        {"kind": "ip", "start": len(long_text) + 3, "end": len(long_text) + 11}
    ]
    assert (actual[4]["lang"], actual[4]["row"]) == ("xx", "own")
    assert sanitise(frame(spark, "documents", [])).collect() == []


def test_sample_data_matches_reference_regexes(spark, sample_folder):
    actual = collect_by_key(personal_data(spark, sample_folder), "doc_id")
    for doc in read_rows(sample_folder, "documents"):
        row, spans = actual[doc["doc_id"]], find_reference_spans(doc["text"])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in IDENTIFIER_KINDS
        )
        assert set(serialised_spans) <= set(row["spans"].split(",")) and bool(
            serialised_spans
        ) == bool(row["spans"])
