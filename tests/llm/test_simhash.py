"""Test SimHash fingerprints and near-duplicate clustering against a brute-force reference."""

import random
import re
from collections.abc import Iterable

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rookwatch.llm.popcount_grid import embed, find_spanning_edges
from rookwatch.llm.queries import simhash_groups
from rookwatch.llm.simhash import drop_near_duplicates
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.corpus import frame, generate_text, read_rows, write_corpus

LONG_TEXT = generate_text(1, 60_000)
EDGE_CASE_DOCS = [
    (9, None),
    (8, " \t\n"),
    (7, "One\x0bTWO"),
    (6, "one two"),
    (5, "É\xa0one two three"),
    (5, "é\xa0one two three\x1ffour"),
    (4, LONG_TEXT),
    (3, f"{LONG_TEXT} and more"),
    *[(2, "a b c d")] * 3,
]


def compute_reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_close_pairs(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    bits = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    index_pairs = np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
    return [(fingerprints[a], fingerprints[b]) for a, b in index_pairs]


def find_reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def cluster_docs_brute_force(docs: list[tuple]) -> list[dict]:
    hashed_docs = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in docs
    ]
    fingerprints = [fp for _, fp in hashed_docs]
    components = find_reference_components(
        fingerprints, find_close_pairs(fingerprints, 3)
    )
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fp:016x}",
            "component_id": min(
                other_id
                for other_id, other_fp in hashed_docs
                if other_fp in components[fp]
            ),
        }
        for doc_id, fp in hashed_docs
    ]


def generate_chained_fingerprints() -> list[int]:
    """Generate random walks of 1-5 bit flips per step, plus a dense cluster in one finest-level grid cell."""
    rng = random.Random(7)
    fingerprints = {0, 2**64 - 1}
    for _ in range(100):
        fingerprint = rng.getrandbits(64)
        for _ in range(10):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 5))
            )
            fingerprints.add(fingerprint)
    fingerprints |= {
        sum(rng.choice([1, 2, 4]) << 4 * n for n in range(8)) for _ in range(300)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


def test_manhattan_distance_is_lower_bound_on_hamming_distance():
    fingerprints = np.array(generate_chained_fingerprints()[::4])
    points = embed(fingerprints).astype(int)
    manhattan = np.abs(points[:, :, None] - points[:, None, :]).sum(axis=0)
    assert (
        manhattan
        <= np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    ).all()


@pytest.mark.parametrize(
    ("max_distance", "tile_size"), [(3, None), (3, 40), (4, 200), (0, 200)]
)
def test_spanning_edges_preserve_connected_components(
    spark, as_if_large, max_distance, tile_size
):
    fingerprints = generate_chained_fingerprints()
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = find_spanning_edges(
        fingerprints_df, len(fingerprints), max_distance, tile_size
    ).collect()
    assert find_reference_components(fingerprints, edges) == find_reference_components(
        fingerprints, find_close_pairs(fingerprints, max_distance)
    )


def test_handles_edge_case_rows(spark, tmp_path):
    result_df = simhash_groups(
        spark, write_corpus(tmp_path / "odd", documents=EDGE_CASE_DOCS)
    )
    assert_same_rows(result_df, cluster_docs_brute_force(EDGE_CASE_DOCS))
    assert simhash_groups(spark, write_corpus(tmp_path / "empty")).collect() == []


def test_deduplication_keeps_one_row_per_cluster(spark, either_size):
    docs_df = frame(
        spark, "documents", [*EDGE_CASE_DOCS, (None, "a b c d"), *[(None, "no id")] * 2]
    )
    rows = collect_dicts(docs_df)
    assert_same_rows(
        drop_near_duplicates(docs_df), [rows[n] for n in (1, 3, 4, 5, 7, 8, 12)]
    )


def test_sample_data_matches_brute_force(spark, sample_folder, as_if_large):
    docs = [
        (doc["doc_id"], doc["text"]) for doc in read_rows(sample_folder, "documents")
    ]
    assert_same_rows(
        simhash_groups(spark, sample_folder), cluster_docs_brute_force(docs)
    )
