"""Test CRF inference against brute force, and language identification on held-out data."""

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from rookwatch.llm.crf import SequenceBatch, LinearChainCRF
from rookwatch.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from rookwatch.llm.queries import document_languages, language_model
from tests.compare import collect_by_key, collect_dicts
from tests.llm.corpus import SYLLABLES, frame, generate_text, read_rows

LABELLED_DOCS = [
    (n, generate_text(n, 40, lang), lang) for n, lang in enumerate(list(SYLLABLES) * 20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_docs = [(90, None, "zz"), (91, "123", "zz"), (92, "no label", None)]
    return fit_language_model(frame(spark, "documents", LABELLED_DOCS + invalid_docs))


@pytest.mark.parametrize("stretch", [1, 2, 3, 128])
def test_forward_backward_matches_brute_force(stretch):
    rng = np.random.default_rng(1)
    crf = LinearChainCRF(rng.normal(size=(3, 8)), rng.normal(size=(3, 3)))
    indices = np.arange(8)
    posterior = crf.infer(
        SequenceBatch(np.array([3, 1, 4]), indices, indices, indices), stretch
    )
    marginals = posterior.marginals()
    transition_counts = posterior.transition_counts()

    expected_marginals = np.zeros((3, 8))
    expected_counts = np.zeros((3, 3))
    for sequence in ([0, 1, 2], [3], [4, 5, 6, 7]):
        paths = list(product(range(3), repeat=len(sequence)))
        scores = [
            crf.weights[path, sequence].sum()
            + sum(crf.transitions[t] for t in pairwise(path))
            for path in paths
        ]
        for path, probability in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            expected_marginals[path, sequence] += probability
            for transition in pairwise(path):
                expected_counts[transition] += probability
    assert np.allclose(marginals, expected_marginals)
    assert np.allclose(transition_counts, expected_counts)


@pytest.mark.parametrize("telling", [0, 500, 999])
def test_single_informative_token_determines_labels_of_long_sequence(telling):
    crf = LinearChainCRF(np.array([[0.0, 0.0], [0.0, 9.0]]), 12 * np.eye(2))
    token_ids = (np.arange(1000) == telling).astype(int)
    batch = SequenceBatch(np.array([1000]), token_ids, np.arange(2), np.arange(2))
    marginals = crf.infer(batch).marginals()
    assert marginals[1].min() > 0.99
    assert np.allclose(marginals, crf.infer(batch, stretch=1000).marginals(), rtol=1e-9)


def test_detects_language_switches_at_word_boundaries(spark, model):
    first = generate_text(100, 12, "aa")
    second = generate_text(101, 6, "bb")
    third = generate_text(102, 6, "cc").upper()
    docs = frame(spark, "documents", [(1, f"😀 {first}, {second}. {third}!")])
    [row] = collect_dicts(identify_languages(docs, model))
    segments = [
        (span["lang"], row["text"][span["start"] : span["end"]])
        for span in row["lang_spans"]
    ]
    assert segments == [("aa", first), ("bb", second), ("cc", third)]
    assert (row["lang_pred"], row["score"]) == ("aa", pytest.approx(0.5, abs=0.02))


def test_handles_edge_case_documents(spark, model):
    long_text = f"{generate_text(1, 5000, 'aa')} {generate_text(2, 200_000, 'cc')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 \0"),
        (4, long_text),
        *[(None, generate_text(3, 9, "bb"), "aa")] * 2,
    ]
    results = collect_dicts(
        identify_languages(frame(spark, "documents", rows), model).drop("text")
    )
    assert [row["lang_pred"] for row in results] == [
        "und",
        "und",
        "und",
        "cc",
        "bb",
        "bb",
    ]
    assert [row["n_words"] for row in results] == [0, 0, 0, 205_000, 9, 9]
    assert [row["score"] for row in results[:3]] == [0, 0, 0]
    assert results[4] == results[5]


def test_drops_documents_without_dominant_language(spark, model):
    mixed_text = " ".join(generate_text(5, 10, lang) for lang in SYLLABLES)
    docs = frame(
        spark,
        "documents",
        [(1, None), (2, "42"), (3, mixed_text), (4, generate_text(6, 3, "cc"))],
    )
    assert (
        collect_dicts(filter_by_language_score(docs, model)) == collect_dicts(docs)[3:]
    )


def test_language_is_undetermined_without_training_labels(spark):
    model = fit_language_model(frame(spark, "documents", []))
    docs = frame(spark, "documents", [(1, "words"), (2, None)])
    results = identify_languages(docs, model).collect()
    assert {(row.lang_pred, row.score) for row in results} == {("und", 0)}
    assert [row.doc_id for row in filter_by_language_score(docs, model).collect()] == [
        1
    ]


def test_small_training_sample_includes_every_language(spark):
    rows = [
        *[(0, generate_text(0, 30, "aa"), "aa")] * 300,
        (1, generate_text(1, 30, "bb"), "bb"),
    ]
    model = fit_language_model(frame(spark, "documents", rows), docs_per_language=2)
    assert model.languages == ("aa", "bb")


def test_held_out_rows_are_excluded_from_training(spark):
    held_out = [
        row for row in LABELLED_DOCS if zlib.crc32(str(row[0]).encode()) % 5 == 0
    ]
    train = [row for row in LABELLED_DOCS if row not in held_out]
    mislabelled = [(doc_id, text, "zz") for doc_id, text, _ in held_out]
    baseline, perturbed = (
        language_model(frame(spark, "documents", r))
        for r in (train, mislabelled + train)
    )
    assert np.array_equal(baseline.field.weights, perturbed.field.weights)


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    results = collect_by_key(document_languages(spark, sample_folder), "doc_id")
    docs = read_rows(sample_folder, "documents")
    held_out = [doc for doc in docs if results[doc["doc_id"]]["held_out"]]
    assert len(held_out) > 150
    assert (
        np.mean(
            [results[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out]
        )
        >= 0.98
    )
    assert all(0 <= row["score"] <= 1 for row in results.values())
