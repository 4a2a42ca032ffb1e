"""Test license signatures on known notices, and prefiltering and suppression against brute force."""

import random
import re

from rookwatch.llm.license_signatures import SIGNATURES, parse_signatures
from rookwatch.llm.licenses import scan_licenses
from rookwatch.llm.queries import license_labels
from tests.compare import collect_by_key, collect_dicts
from tests.llm.corpus import frame, read_rows, write_corpus

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "Licensed under the Apache License, Version 2.0. All rights reserved.": [
        "all-rights-reserved",
        "apache-2",
    ],
    "under the GNU General Public License, version 3.": ["gpl-3"],
    "under the GNU General Public License": ["gpl"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the GNU General Public License as published by the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version": [
        "gpl-2-or-later"
    ],
    "see https://creativecommons.org/licenses/by-nc-sa/4.0/": ["cc-by-nc-sa-4"],
    "Creative Commons Attribution-ShareAlike 3.0, or CC0 1.0": ["cc-by-sa-3", "cc0"],
    "the 3-clause BSD License and the MIT\nlicence": ["bsd-3-clause", "mit"],
    "Tous droits réservés": ["all-rights-reserved"],
    "Wir kommen mit dem Apache; submit license plates; a gnu eclipsed the sun": [],
}


def detect_licenses_brute_force(text: str, signatures) -> list[tuple]:
    """Match every signature, then suppress overlapping detections by pairwise comparison."""
    spans = [
        (
            text.count(" ", 0, match.start()),
            text.count(" ", 0, match.end()) + 1,
            priority,
        )
        for priority, rule in enumerate(signatures)
        for match in re.finditer(rf"(?<![^ ])(?:{rule.pattern})(?![^ ])", text)
    ]
    for suppresses in (
        lambda a, b: a[0] <= b[0] and b[1] <= a[1] and a[:2] != b[:2],
        lambda a, b: a[0] < b[1] and b[0] < a[1] and a[2] < b[2],
    ):
        spans = [
            span
            for span in spans
            if not any(suppresses(other, span) for other in spans)
        ]
    return sorted(spans)


def get_detection_spans(row: dict) -> list[tuple]:
    return [
        (span["start"], span["end"], span["priority"]) for span in row["detections"]
    ]


def test_every_signature_pattern_requires_its_keyword():
    assert len({rule.pattern for rule in SIGNATURES}) == len(SIGNATURES) > 300
    for rule in SIGNATURES:
        required_text = re.compile(rule.pattern).pattern
        num_removed = 1
        while num_removed:
            required_text, num_removed = re.subn(
                r"\([^()]*\)(\?|\{[\d,]+\})?", " ", required_text
            )
        assert rule.keyword in required_text.split()


def test_detects_known_license_notices(spark):
    results = collect_dicts(
        scan_licenses(frame(spark, "documents", enumerate(NOTICES)))
    )
    assert {row["text"]: row["labels"] for row in results} == NOTICES
    assert (results[0]["score"], results[-1]["score"]) == (1, 0)
    for row in results:
        words = re.findall(WORD_PATTERN, row["text"].lower())
        assert get_detection_spans(row) == detect_licenses_brute_force(
            " ".join(words), SIGNATURES
        )


def test_suppression_matches_brute_force(spark):
    rules = parse_signatures(
        "p <a> b\nq b <c>\nr <b>\ns <d>( \\S+){0,6} a\nt a <b>\nu c <c>", 0.5
    )
    rng = random.Random(5)
    texts = [
        " ".join(rng.choices("aabbccde", k=rng.randrange(150))) for _ in range(100)
    ]
    for row in collect_dicts(
        scan_licenses(frame(spark, "documents", enumerate(texts)), rules)
    ):
        assert get_detection_spans(row) == detect_licenses_brute_force(
            row["text"], rules
        )


def test_base_phrases_and_edge_case_documents(spark, tmp_path):
    docs = [
        (1, None),
        (2, " ,"),
        (
            3,
            "é: CC BY-NC-SA, UNDER the MIT_license; cc by ncé, apache license version 20",
        ),
        (4, "cc by nc " * 20_000),
        *[(None, "Apache License, Version 2")] * 2,
    ]
    result_df = license_labels(
        spark, write_corpus(tmp_path / "odd", documents=docs)
    ).drop("score")
    assert list(map(tuple, result_df.collect())) == [
        (1, 0, 0, None, None, "", ""),
        (2, 0, 0, None, None, "", ""),
        (3, 16, 2, 1, 5, "cc-by-nc,mit", "apache,cc-by,cc-by-nc,cc-by-nc-sa,mit"),
        (4, 60_000, 20_000, 0, 59_997, "cc-by-nc", "cc-by-nc"),
        *[(None, 4, 1, 0, 0, "apache-2", "apache-2")] * 2,
    ]
    assert license_labels(spark, write_corpus(tmp_path / "empty")).collect() == []


def test_detects_base_phrases_in_sample_data(spark, sample_folder):
    results = collect_by_key(license_labels(spark, sample_folder), "doc_id")
    phrase_pattern = (
        r"(?<![^ ])(under the mit license|apache license version 2|cc by nc)(?![^ ])"
    )
    for doc in read_rows(sample_folder, "documents"):
        words = re.findall(WORD_PATTERN, doc["text"].lower())
        row = results[doc["doc_id"]]
        assert row["n_words"] == len(words)
        assert row["n_base"] == len(re.findall(phrase_pattern, " ".join(words)))
        assert bool(row["labels"]) == bool(
            {"license", "licensed", "reserved"} & set(words)
        )
