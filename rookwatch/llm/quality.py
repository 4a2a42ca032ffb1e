"""A quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.llm.batches import (
    Words,
    hash_to_bucket,
    combine_hashes,
    to_python_strings,
    struct_array,
    make_text_udf,
)
from rookwatch.llm.documents import lot, with_struct_fields
from rookwatch.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)

# Words use a separate bucket range to avoid hash collisions with the few categorical features.
_WORD_BITS, _TRAIT_BITS = 15, 12
_NUM_STATISTICS = 12
NUM_FEATURES = (1 << _WORD_BITS) + (1 << _TRAIT_BITS) + _NUM_STATISTICS
_CHARACTER_CLASSES = (str.isupper, str.isalpha, str.isdigit, "\n".__eq__, str.isspace)
_BATCH_ROWS = 100


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the categorical `metadata` columns used with the text."""

    machine: FactorisationMachine
    metadata: Sequence[str | Column]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str | Column] = (),
    sample_size: int = 4000,
    rank: int = 4,
) -> QualityModel:
    """Fit a classifier on the binary `labels.quality` column, joined to `docs` on `doc_id`.

    Training uses at most `sample_size` labelled documents, sampled by id hash. Executors encode
    each full text as at most `NUM_FEATURES` values. Null labels are ignored, and multiple labels
    for the same id are averaged. If there are no labels, every score is 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(lot("doc_id"), "doc_id")
        .limit(sample_size)
    )
    encode_udf = make_text_udf(
        _encode_features, "features array<int>, values array<float>"
    )
    sample = (
        docs.select("doc_id", "text", _hash_metadata(metadata).alias("metadata"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .distinct()
        .withColumn("encoded", encode_udf("text", "metadata"))
        .select(lot("doc_id", "text").alias("lot"), "quality", "encoded")
        .orderBy("lot")
        .limit(sample_size)
        .toArrow()
    )
    batches = [
        (_decode_features(batch["encoded"]), batch["quality"].to_numpy())
        for batch in sample.combine_chunks().to_batches(_BATCH_ROWS)
        if len(batch)
    ]
    return QualityModel(
        fit_factorisation_machine(batches, NUM_FEATURES, rank), metadata
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column with the predicted probability that quality is 1, without a shuffle.

    Null text is scored as empty text, and null metadata is treated as its own category.
    Returns one row per input row and overwrites any existing `score` column.
    """
    machine = model.machine

    def score_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        return pa.array(
            machine.probabilities(_extract_features(texts, metadata)).round(9)
        )

    scores = make_text_udf(score_batch, "double")(
        "text", _hash_metadata(model.metadata)
    )
    return with_struct_fields(docs, F.struct(scores.alias("score")))


def _hash_metadata(metadata: Sequence[str | Column]) -> Column:
    """Return an array of a constant intercept hash followed by one hash per metadata column."""
    hashes = [F.xxhash64(F.lit(index), column) for index, column in enumerate(metadata)]
    return F.array(F.xxhash64(F.lit(-1)), *hashes)


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse rows of unit-norm word features, metadata, and raw and binned statistics."""
    words = Words(to_python_strings(texts), lambda char: not char.isspace())
    row_offsets = np.arange(len(texts))[:, None] * NUM_FEATURES
    occurrence_keys = words.text * NUM_FEATURES + hash_to_bucket(
        words.hashes, _WORD_BITS
    )
    word_keys, term_counts = np.unique(occurrence_keys, return_counts=True)
    term_freqs = term_counts / words.counts[word_keys // NUM_FEATURES]

    stats = _compute_text_statistics(words, word_keys // NUM_FEATURES, term_freqs)
    bin_hashes = combine_hashes(
        (16 * np.sqrt(stats)).astype(np.uint64), np.arange(_NUM_STATISTICS, dtype="u8")
    )
    metadata_hashes = (
        metadata.flatten().to_numpy().view(np.uint64).reshape(len(texts), -1)
    )
    category_buckets = hash_to_bucket(
        np.hstack([bin_hashes, metadata_hashes]), _TRAIT_BITS
    )
    category_keys = np.unique(row_offsets + (1 << _WORD_BITS) + category_buckets)
    stat_keys = row_offsets + np.arange(NUM_FEATURES - _NUM_STATISTICS, NUM_FEATURES)

    keys = np.concatenate([word_keys, category_keys, stat_keys.ravel()])
    values = np.concatenate(
        [np.sqrt(term_freqs), np.full(len(category_keys), 0.5), stats.ravel()]
    )
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    return SparseRows(
        np.searchsorted(keys, row_offsets.ravel()), keys % NUM_FEATURES, values[order]
    )


def _compute_text_statistics(
    words: Words, text_indices: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute character class, length and repetition statistics in [0, 1] for each text.

    `term_freqs` holds each distinct word's relative frequency in the text given by `text_indices`.
    """
    characters = words.characters
    num_texts = len(words.counts)
    num_classes = len(_CHARACTER_CLASSES) + 2
    classes = characters.map(_character_class, np.int64)[1:]
    classes += np.repeat(np.arange(num_texts) * num_classes, characters.lengths + 1)
    class_counts = np.bincount(classes, minlength=num_texts * num_classes).reshape(
        num_texts, num_classes
    )[:, :-1]

    is_same_text = np.diff(words.text) == 0
    bigrams = words.text[1:] << 32 | hash_to_bucket(
        combine_hashes(words.hashes[:-1], words.hashes[1:]), 32
    )
    bigrams = np.sort(bigrams[is_same_text])
    repeated_bigrams = np.bincount(bigrams[1:] >> 32, np.diff(bigrams) == 0, num_texts)
    adjacent_repeats = np.bincount(
        words.text[1:], is_same_text & (np.diff(words.hashes) == 0), num_texts
    )
    word_characters = np.bincount(words.text, words.ends - words.starts, num_texts)
    word_counts = np.maximum(words.counts, 1)
    return np.column_stack(
        [
            class_counts / np.maximum(characters.lengths, 1)[:, None],
            np.tanh(np.log1p(words.counts) / 10),
            np.tanh(word_characters / word_counts / 12),
            np.bincount(text_indices, minlength=num_texts) / word_counts,
            np.sqrt(np.bincount(text_indices, term_freqs**2, num_texts)),
            repeated_bigrams / word_counts,
            adjacent_repeats / word_counts,
        ]
    )


def _character_class(char: str) -> int:
    """Return the index of the first matching character class.

    Two extra classes follow `_CHARACTER_CLASSES`: other symbols, then the NUL text separator.
    """
    matches = [predicate(char) for predicate in _CHARACTER_CLASSES]
    return [*matches, char != "\0", True].index(True)


def _encode_features(texts: pa.Array, metadata: pa.Array) -> pa.StructArray:
    rows = _extract_features(texts, metadata)
    offsets = np.append(rows.starts, len(rows.features)).astype(np.int32)
    return struct_array(
        features=pa.ListArray.from_arrays(offsets, rows.features.astype(np.int32)),
        values=pa.ListArray.from_arrays(offsets, rows.values.astype(np.float32)),
    )


def _decode_features(encoded: pa.StructArray) -> SparseRows:
    features, values = encoded.flatten()
    offsets = features.offsets.to_numpy()
    return SparseRows(
        offsets[:-1] - offsets[0],
        features.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
