"""Word-level language identification with support for code-switched text.

A conditional random field (CRF) labels each word using its affixes, character n-grams, lexicon
membership and neighbouring labels. Corpora only provide document-level labels, so the CRF is
trained on synthetic code-switched text built by interleaving runs of words from those documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.llm.batches import (
    Words,
    hash_to_bucket,
    distinct,
    combine_hashes,
    concat_ranges,
    to_python_strings,
    struct_array,
    make_text_udf,
)
from rookwatch.llm.crf import SequenceBatch, LinearChainCRF, fit_crf
from rookwatch.llm.documents import lot, with_struct_fields
from rookwatch.plans.joins import Lookup

UNDETERMINED = "und"
RESULT_SCHEMA = """
    lang_pred string, score double, n_words long,
    lang_spans array<struct<start: long, end: long, lang: string>>"""

_FEATURE_BITS = 17
_MAX_AFFIX_LENGTH = 4
_MIN_LEXICON_COUNT = 3
_MEAN_RUN_WORDS = 12
_BATCH_WORDS = 4096


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of frequent `words`, each with a profile hash of the languages that use it."""

    words: np.ndarray
    profiles: np.ndarray

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the language profile for each word hash, or 0 for out-of-vocabulary words."""
        if not len(self.words):
            return np.zeros_like(hashes)
        indices = np.searchsorted(self.words, hashes).clip(max=len(self.words) - 1)
        return np.where(self.words[indices] == hashes, self.profiles[indices], 0)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification CRF, where label n corresponds to `languages[n]`."""

    languages: tuple[str, ...]
    lexicon: Lexicon
    field: LinearChainCRF | None

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return a language prediction matching `RESULT_SCHEMA` for each text."""
        words = Words(to_python_strings(texts), str.isalpha)
        label_names = pa.array([*self.languages, UNDETERMINED])
        marginals = np.zeros((1, len(words.text)))
        if self.field and len(words.text):
            batch = _build_sequence_batch(
                words, np.arange(len(words.text)), words.counts, self.lexicon
            )
            marginals = self.field.infer(batch).marginals()
        expected_counts = np.array(
            [np.bincount(words.text, row, len(texts)) for row in marginals]
        )
        predicted_labels = np.where(
            words.counts > 0, expected_counts.argmax(axis=0), len(self.languages)
        )
        return struct_array(
            lang_pred=label_names.take(predicted_labels),
            score=(expected_counts.max(axis=0) / np.maximum(words.counts, 1)).round(6),
            n_words=words.counts,
            lang_spans=_build_language_spans(
                words, marginals.argmax(axis=0), label_names
            ),
        )


def fit_language_model(
    labelled_docs: DataFrame, docs_per_language: int = 400, excerpt_chars: int = 800
) -> LanguageModel:
    """Fit a model on the `text` and `lang` columns, ignoring rows where either is null.

    Training uses a sample balanced across languages, capped at `docs_per_language` documents times
    the number of languages. Each document contributes up to `excerpt_chars` characters from a
    pseudorandom offset. Sampling is deterministic given the texts and labels. If the input has no
    labelled words, returns an empty model with no languages.
    """
    sample = _sample_by_language(labelled_docs, docs_per_language, excerpt_chars)
    sample = [row for row in sample if any(map(str.isalpha, row.excerpt))]
    languages = tuple(sorted({row.lang for row in sample}))
    words = Words([row.excerpt for row in sample], str.isalpha)
    labels = np.array([languages.index(row.lang) for row in sample], np.int64)[
        words.text
    ]
    lexicon = _build_lexicon(words.hashes, labels, len(languages))
    if not languages:
        return LanguageModel((), lexicon, None)

    word_indices = _interleave_word_runs(words, np.random.default_rng(0))
    batches = [
        (
            _build_sequence_batch(words, indices, np.array([len(indices)]), lexicon),
            labels[indices],
        )
        for indices in np.array_split(
            word_indices, len(word_indices) // _BATCH_WORDS + 1
        )
    ]
    crf = fit_crf(batches, len(languages), 1 << _FEATURE_BITS)
    return LanguageModel(languages, lexicon, crf)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label each word in `text` and add the `RESULT_SCHEMA` columns. Requires no shuffle.

    `lang_pred` is the language with the highest expected fraction of words, and `score` is that
    fraction; ties are broken alphabetically. `lang_spans` holds the single-language spans as code
    point offsets with exclusive ends. The result is `und` with score 0 if the text is null or has
    no letters, or if the model has no languages. Returns one row per input row, overwriting any
    existing columns with the same names.
    """
    return with_struct_fields(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows whose dominant language scores at least `min_score`, without adding columns.

    Texts with no letters are always dropped. If the model has no languages, it cannot score the
    remaining rows, so they are all kept.
    """
    scored_docs = docs.select(
        F.struct("*").alias("row"), F.inline(F.array(_predict_language(model)))
    )
    meets_threshold = F.col("score") >= (min_score if model.languages else 0)
    return scored_docs.filter((F.col("n_words") > 0) & meets_threshold).select("row.*")


def _predict_language(model: LanguageModel) -> Column:
    return make_text_udf(model.identify, RESULT_SCHEMA)("text")


def _sample_by_language(
    labelled_docs: DataFrame, docs_per_language: int, excerpt_chars: int
) -> list:
    docs = labelled_docs.select("lang", "text").filter(F.col("lang").isNotNull())
    docs = docs.filter(F.col("text").rlike(r"\p{L}")).withColumn("lot", lot("text"))
    lang_stats = docs.groupBy("lang").agg(
        F.count("*").alias("size"), F.min("lot").alias("least")
    )
    lang_stats = Lookup(lang_stats, "lang")
    # Approximate rank of each document within its language. The first has rank exactly 0.
    approx_rank = (F.col("lot") - F.col("least")) * F.col("size")
    num_offsets = F.greatest(F.length("text") - excerpt_chars, F.lit(0)) + 1
    start = F.pmod(F.xxhash64("lot"), num_offsets).cast("int") + 1
    excerpt = F.substr("text", start, F.lit(excerpt_chars))
    return (
        lang_stats.join(docs, spread_by="lot")
        .filter(
            (approx_rank < docs_per_language) | (F.col("size") <= docs_per_language)
        )
        .select(approx_rank.alias("place"), "lang", excerpt.alias("excerpt"))
        .distinct()
        .orderBy("place", "lang", "excerpt")
        .limit(docs_per_language * lang_stats.rows)
        .collect()
    )


def _build_lexicon(
    hashes: np.ndarray, labels: np.ndarray, num_languages: int
) -> Lexicon:
    vocabulary, word_ids = np.unique(hashes, return_inverse=True)
    profiles = np.zeros_like(vocabulary)
    for label in range(num_languages):
        counts = np.bincount(word_ids[labels == label], minlength=len(vocabulary))
        profiles = np.where(
            counts >= _MIN_LEXICON_COUNT, combine_hashes(profiles, label + 1), profiles
        )
    return Lexicon(vocabulary[profiles > 0], profiles[profiles > 0])


def _interleave_word_runs(words: Words, rng: np.random.Generator) -> np.ndarray:
    """Return a permutation of word indices that interleaves short runs from different texts."""
    is_split_point = rng.random(len(words.text)) < 1 / _MEAN_RUN_WORDS
    run_starts = np.flatnonzero(is_split_point | (np.diff(words.text, prepend=-1) > 0))
    run_order = rng.permutation(len(run_starts))
    return concat_ranges(
        run_starts[run_order], np.diff(run_starts, append=len(words.text))[run_order]
    )


def _build_sequence_batch(
    words: Words,
    word_indices: np.ndarray,
    sequence_lengths: np.ndarray,
    lexicon: Lexicon,
) -> SequenceBatch:
    """Build CRF input sequences from `word_indices`, extracting features once per distinct word."""
    unique_indices, word_ids = distinct(words.hashes[word_indices])
    unique_indices = word_indices[unique_indices]
    word_lengths = words.ends[unique_indices] - words.starts[unique_indices]
    char_indices = concat_ranges(words.starts[unique_indices], word_lengths)
    # A code point fits in 21 bits. Zero padding marks word boundaries in the n-grams.
    unigrams = words.points[char_indices]
    bigrams = unigrams | (words.points[char_indices - 1] + 1) << 21
    trigrams = bigrams | (words.points[char_indices + 1] + 1) << 42
    char_features = [combine_hashes(ngrams) for ngrams in (unigrams, bigrams, trigrams)]
    word_features = [
        *words.affixes(unique_indices, _MAX_AFFIX_LENGTH),
        *words.affixes(unique_indices, _MAX_AFFIX_LENGTH, from_end=True),
        lexicon.look_up(words.hashes[unique_indices]),
    ]
    unique_ids = np.arange(len(unique_indices))
    feature_word_ids = [np.repeat(unique_ids, word_lengths)] * len(char_features) + [
        unique_ids
    ] * len(word_features)
    return SequenceBatch(
        lengths=sequence_lengths[sequence_lengths > 0],
        kinds=word_ids,
        features=hash_to_bucket(
            np.concatenate(char_features + word_features), _FEATURE_BITS
        ),
        owners=np.concatenate(feature_word_ids),
    )


def _build_language_spans(
    words: Words, labels: np.ndarray, label_names: pa.Array
) -> pa.ListArray:
    """Group consecutive words with the same label into language spans for each text."""
    run_keys = words.text * len(label_names) + labels
    first_indices = np.flatnonzero(np.diff(run_keys, prepend=-1))
    last_indices = np.flatnonzero(np.diff(run_keys, append=-1))
    spans = struct_array(
        start=words.offsets(first_indices)[0],
        end=words.offsets(last_indices)[1],
        lang=label_names.take(labels[first_indices]),
    )
    list_offsets = np.searchsorted(
        words.text[first_indices], np.arange(len(words.counts) + 1)
    )
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), spans)
