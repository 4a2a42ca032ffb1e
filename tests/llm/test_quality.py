"""Test the factorisation machine against its definition, and quality scoring on held-out data."""

import zlib
from itertools import combinations

import numpy as np

from rookwatch.llm.factorisation import FactorisationMachine, SparseRows
from rookwatch.llm.quality import fit_quality_model, score_quality
from rookwatch.llm.queries import quality_scores
from tests.compare import assert_same_rows, collect_by_key, collect_dicts
from tests.llm.corpus import frame, generate_text, read_rows, write_corpus


def test_margins_match_explicit_pairwise_interactions():
    rng = np.random.default_rng(2)
    model = FactorisationMachine(rng.normal(size=9), rng.normal(size=(3, 9)))
    features = np.array([0, 3, 4, 8, 2, 1, 5])
    values = rng.normal(size=7)
    margins = model.margins(SparseRows(np.array([0, 4, 5]), features, values))
    scaled_factors = (model.factors[:, features] * values).T
    for margin, row in zip(margins, ([0, 1, 2, 3], [4], [5, 6])):
        interactions = sum(
            scaled_factors[a] @ scaled_factors[b] for a, b in combinations(row, 2)
        )
        assert np.isclose(
            margin, model.weights[features[row]] @ values[row] + interactions
        )


def test_learns_interaction_between_word_and_source(spark):
    cases = [("red", "a", 1), ("red", "b", 0), ("tan", "a", 0), ("tan", "b", 1)] * 50
    docs = frame(
        spark,
        "documents",
        [(n, case[0], None, case[1]) for n, case in enumerate(cases)],
    )
    labels = frame(spark, "labels", [(n, case[2]) for n, case in enumerate(cases)])
    scored = score_quality(docs, fit_quality_model(docs, labels, metadata=["source"]))
    assert all(round(row.score) == cases[row.doc_id][2] for row in scored.collect())


def test_handles_edge_cases_and_ignores_held_out_labels(spark, tmp_path):
    docs = [
        (n, generate_text(n, 60) if n % 2 else f"{generate_text(n, 1)}!!! " * 60)
        for n in range(60)
    ]
    docs += [
        (60, None),
        (61, ""),
        (62, generate_text(62, 200_000)),
        (None, "\0"),
        docs[1],
        docs[1],
    ]
    labels = [(n, n % 2) for n in range(60)] + [(1, 1), (2, None), (None, 0), (999, 1)]
    perturbed_labels = [
        (n, 0 if zlib.crc32(str(n).encode()) % 3 == 1 else q) for n, q in labels
    ]
    baseline, perturbed = (
        collect_dicts(
            quality_scores(
                spark, write_corpus(tmp_path / name, documents=docs, labels=label_rows)
            )
        )
        for name, label_rows in (("one", labels), ("other", perturbed_labels))
    )
    assert_same_rows(baseline, perturbed)
    assert len(baseline) == len(docs) and all(
        0 <= row["score"] <= 1 for row in baseline
    )
    assert [row["predicted"] for row in baseline[:60]] == [n % 2 for n in range(60)]
    assert baseline[60]["score"] == baseline[61]["score"]


def test_score_defaults_to_half_without_training_labels(spark, tmp_path):
    assert quality_scores(spark, write_corpus(tmp_path / "empty")).collect() == []
    [row] = quality_scores(
        spark, write_corpus(tmp_path / "one", documents=[(1, "a")])
    ).collect()
    assert (row.score, row.predicted) == (0.5, 1)


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    results = collect_by_key(quality_scores(spark, sample_folder), "doc_id")
    held_out = [
        row
        for row in read_rows(sample_folder, "labels")
        if results[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        predicted = [
            results[row["doc_id"]]["predicted"]
            for row in held_out
            if row["quality"] == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0
