"""Test encoding against the reference tokenizer, and packing via round trips and a best-fit baseline."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rookwatch.llm.packing import assemble_sequences, pack_pieces
from rookwatch.llm.packing_plan import plan_sequences
from rookwatch.llm.queries import packed_pieces
from rookwatch.llm.tokens import (
    DEFAULT_TOKENIZER,
    Encoder,
    default_tokenizer_file,
    tokenize_documents,
)
from tests.compare import assert_same_rows, collect_dicts
from tests.llm.corpus import frame, generate_text, read_rows


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (space for space in free_space if space >= length), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    return len(free_space)


def count_sequences(pieces: list[dict], capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and fits within `capacity`."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)]
        assert sum(lengths) <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    fragments = [
        *" \n\t\r\0\x1f\x85\xa0 \u3000 é’日😀<1.!a",
        "  ",
        " ",
        "'s",
        "'ll",
        "The",
    ]
    fragments.append("<|endoftext|>")
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(6000)]
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    empty_texts = pa.array(["", ""])
    encoded = encoder.encode(
        [pa.array(texts)[:999], empty_texts, pa.array(texts)[999:]]
    )
    actual = [
        ids[a:b].tolist() for ids, offsets in encoded for a, b in pairwise(offsets)
    ]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert actual[:999] + actual[1001:] == [encoding.ids for encoding in expected]
    assert [offsets.tolist() for _, offsets in encoder.encode([empty_texts])] == [
        [0, 0, 0]
    ]


def test_gaps_are_filled_by_singles_then_pairs_then_triples():
    histogram = Counter([100, 100, 70, 30, 61, 20, 19, 55, 15, 15, 15, 52, 9])
    assert plan_sequences(histogram, 100) == [
        ((100,), 2),
        ((70, 30), 1),
        ((61, 20, 19), 1),
        ((55, 15, 15, 15), 1),
        ((52, 9), 1),
    ]


def test_exact_fit_outperforms_best_fit_and_scales_to_large_counts():
    lengths = [44, 44, 32, 32, 24, 24]
    assert count_best_fit_bins(lengths, 100) == 3
    assert plan_sequences(dict.fromkeys(lengths, 10**12), 100) == [
        ((44, 32, 24), 10**12)
    ]


def test_plan_assigns_each_piece_exactly_once():
    rng = random.Random(1)
    for _ in range(300):
        capacity = rng.randint(1, 60)
        histogram = {
            rng.randint(1, capacity): rng.choice([1, 2, 3, 50]) for _ in range(12)
        }
        assigned_counts = Counter()
        for lengths, num_sequences in plan_sequences(histogram, capacity):
            assert 0 < sum(lengths) <= capacity and num_sequences > 0
            assigned_counts.update(lengths * num_sequences)
        assert assigned_counts == histogram


def test_packing_round_trips_edge_case_documents(spark, encode, as_if_large):
    docs = [
        (1, None),
        (2, ""),
        (3, generate_text(3, 30_000)),
        (4, " a" * 63),
        (5, " a" * 64),
        (None, "x"),
    ]
    docs += [(n, "the same few words") for n in range(10, 200)]
    pieces = tokenize_documents(
        frame(spark, "documents", [*docs, docs[-1]]), capacity=64
    )
    packed = pack_pieces(pieces, capacity=64)
    packed_rows = collect_dicts(packed)
    count_sequences(packed_rows, 64)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }

    restored = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece["piece"]):
        ids = np.frombuffer(sequences[piece["sequence_id"]], "<u4")
        restored[piece["doc_id"]].append(
            ids[piece["offset"] :][: piece["length"]].tolist()
        )
    assert [list(map(len, restored[doc_id])) for doc_id in (1, 4, 5)] == [
        [1],
        [64],
        [1, 64],
    ]
    assert restored[199].pop() == encode(docs[-1][1])
    expected = {doc_id: encode(text) for doc_id, text in docs}
    assert {doc_id: sum(parts, []) for doc_id, parts in restored.items()} == expected
    assert_same_rows(pack_pieces(packed.repartition(3), capacity=64), packed_rows)


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_pieces(tokenize_documents(frame(spark, "documents", []))).collect() == []
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.range(1, 10).toDF("length"), capacity=8)


def test_uses_no_more_sequences_than_best_fit_on_sample_data(
    spark, sample_folder, encode
):
    pieces = collect_dicts(packed_pieces(spark, sample_folder))
    ids_by_doc = {
        doc["doc_id"]: encode(doc["text"])
        for doc in read_rows(sample_folder, "documents")
    }
    for piece in pieces:
        expected_ids = ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
    lengths = [piece["length"] for piece in pieces]
    assert sum(lengths) == sum(map(len, ids_by_doc.values()))
    assert count_sequences(pieces, 1024) <= count_best_fit_bins(lengths, 1024)
