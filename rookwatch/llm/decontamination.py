"""Detect benchmark passages in training documents by winnowing (Schleimer et al., SIGMOD 2003).

Winnowing selects the minimum hash from each sliding window of word k-grams. The selection depends
only on those k-grams, so a document containing a benchmark window shares its fingerprint.
Candidates are found by joining on fingerprint, extended to the full window, and verified by exact
word comparison. There are no false negatives, and hash collisions cannot cause false positives.

This module uses only built-in Spark functions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.llm.documents import (
    document_key,
    input_partition_id,
    split_words,
    exclude_documents,
)
from rookwatch.plans.columns import let
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import write_and_reload

# Texts are winnowed in overlapping chunks to bound the array sizes per row.
_CHUNK_WORDS = 512
# A k-gram's position is packed into these low bits, below its hash, so ties go to the leftmost.
_POSITION_BITS = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Match each document's `text` against all `window_size`-word windows of benchmark `text`.

    A shorter benchmark item forms a single window; an item with null text or no words has none.
    Returns one row per row of `docs`, including duplicates, with:

    - `doc_id` and `n_words`, which is 0 for null text;
    - `hits`: the `start` and exclusive `end` of each match, as zero-based word offsets;
    - `n_hit`: the number of words covered by at least one match;
    - `item_ids`: sorted, distinct IDs of matched items. Null-ID items match but are not listed.

    Other columns are ignored. Only the words around candidate hits are shuffled, not full texts.
    """
    word_counts, matches = _find_hits(docs, benchmark, window_size)
    hits, item_ids = (
        F.coalesce(name, F.array()).alias(name) for name in ("hits", "item_ids")
    )
    n_hit = F.zeroifnull("n_hit").alias("n_hit")
    return word_counts.join(matches, "key", "left").select(
        "key.doc_id", "n_words", hits, n_hit, item_ids
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Return the rows of `docs` for which `find_contamination` finds no hits, unchanged."""
    _, matches = _find_hits(docs, benchmark, window_size)
    return exclude_documents(docs, matches.select("key"))


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return `n_words` per row and the hits per matched `key`, scanning the texts only once."""
    passages = Lookup(_build_benchmark_windows(benchmark, window_size), "passage")
    words = F.split("passage", " ")
    lengths = passages.table.agg(F.collect_set(F.size(words))).first()[0]
    spans = sorted(
        {_guarantee_threshold(length, window_size) for length in lengths}
        or {window_size},
        reverse=True,
    )
    index = Lookup(
        _build_fingerprint_index(passages.table.select(words.alias("words")), spans),
        "fingerprint",
    )

    fingerprints, is_candidate = index.probe(
        _fingerprints(docs, spans, window_size), F.col("fingerprint")
    )
    is_doc_sentinel = F.col("fingerprint").isNull() & (F.col("base") == 0)
    context_start = F.greatest(F.col("position") - window_size + 1, F.lit(0))
    candidates = write_and_reload(
        fingerprints.filter(is_candidate | is_doc_sentinel).select(
            "key",
            "n_words",
            "fingerprint",
            (F.col("base") + context_start).alias("base"),
            (F.col("position") - context_start).alias("position"),
            F.slice(
                "words", context_start + 1, F.when(is_candidate, 2 * window_size - 1)
            ).alias("words"),
        )
    )
    word_counts = candidates.filter(is_doc_sentinel).select("key", "n_words")
    return word_counts, _verify_candidates(
        candidates.filter(~is_doc_sentinel).drop("n_words"), index, passages
    )


def _verify_candidates(
    candidates: DataFrame, index: Lookup, passages: Lookup
) -> DataFrame:
    """Compare the words around each candidate with benchmark windows sharing its fingerprint."""
    start = F.col("position") - F.col("offset")
    length = F.col("length")
    doc_offset = (F.col("base") + start).cast("long")
    salt = F.struct("key", "base", input_partition_id())
    candidate_passages = (
        index.join(candidates, spread_by=salt)
        .select("*", F.inline("shapes"))
        .filter((start >= 0) & (start + length <= F.size("words")))
        .select(
            "key",
            "base",
            F.struct(
                doc_offset.alias("start"), (doc_offset + length).alias("end")
            ).alias("hit"),
            F.array_join(F.slice("words", start + 1, length), " ").alias("passage"),
        )
    )
    item_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids"))))
    return (
        passages.join(candidate_passages, spread_by=salt)
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set("hit")).alias("hits"), item_ids.alias("item_ids")
        )
        .withColumn("n_hit", _count_covered_words(F.col("hits")))
    )


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct benchmark window as a `passage`, with the `item_ids` containing it."""

    def build_passages(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_size + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, window_size), " ")
        )

    return (
        benchmark.select(
            "item_id",
            F.explode(let(split_words("text"), build_passages)).alias("passage"),
        )
        .filter(F.col("passage") != "")
        .groupBy("passage")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _guarantee_threshold(length: int, window_size: int) -> int:
    """Return the winnowing guarantee threshold for a passage of `length` words.

    Lengths below `window_size` round down to a power of two, so short items share a few thresholds.
    """
    return window_size if length == window_size else 1 << (length.bit_length() - 1)


def _build_fingerprint_index(windows: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Map each fingerprint to its `shapes`: distinct (fingerprint offset, window length) pairs.

    The number of pairs stays small no matter how many windows share a fingerprint.
    """
    words = F.col("words")
    packed = F.coalesce(*(F.get(_winnow(words, span), 0) for span in spans))
    fingerprint, position = _unpack_fingerprint(F.col("pick"))
    alignment = F.struct(position.alias("offset"), F.size(words).alias("length"))
    fingerprinted = windows.withColumn("pick", packed)
    return fingerprinted.groupBy(fingerprint).agg(
        F.collect_set(alignment).alias("shapes")
    )


def _fingerprints(docs: DataFrame, spans: Sequence[int], window_size: int) -> DataFrame:
    """Return each `fingerprint` and its `position` in a chunk of `words` starting at word `base`.

    Each chunk also emits a sentinel row with a null fingerprint, so no document is dropped.
    """

    def split_into_chunks(words: Column) -> Column:
        n_words = F.size(words).cast("long").alias("n_words")

        def build_chunk(offset: Column) -> Column:
            chunk_words = F.slice(words, offset + 1, _CHUNK_WORDS + window_size - 1)
            return F.struct(n_words, offset.alias("base"), chunk_words.alias("words"))

        return F.transform(
            F.sequence(F.lit(0), F.size(words), F.lit(_CHUNK_WORDS)), build_chunk
        )

    sentinel = F.array(F.lit(None).cast("long"))
    return (
        docs.select(document_key(), "text")
        .select("key", F.inline(let(split_words("text"), split_into_chunks)))
        .withColumn(
            "picks",
            F.concat(sentinel, *(_winnow(F.col("words"), span) for span in spans)),
        )
        .withColumn("pick", F.explode_outer("picks"))
        .select("key", "n_words", "base", "words", *_unpack_fingerprint(F.col("pick")))
    )


def _winnow(words: Column, span: int) -> Column:
    """Select packed fingerprints. Each run of `span` words yields one, regardless of context."""
    ngram_size = span // 2 + 1
    hashes = _sliding_reduce(
        F.transform(words, lambda word: F.xxhash64(word)), ngram_size, F.xxhash64
    )
    packed = F.transform(
        hashes, lambda h, pos: F.shiftleft(h, _POSITION_BITS).bitwiseOR(pos)
    )
    return F.array_distinct(_sliding_reduce(packed, span - ngram_size + 1, F.least))


def _sliding_reduce(
    values: Column, size: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Reduce each sliding window of `size` values by combining its halves, which may overlap."""
    if size == 1:
        return values

    def combine_halves(halves: Column) -> Column:
        n_windows = F.greatest(F.size(halves) - size // 2, F.lit(0))
        left = F.slice(halves, 1, n_windows)
        right = F.slice(halves, size // 2 + 1, n_windows)
        return F.zip_with(left, right, lambda x, y: combine(x, y))

    return let(_sliding_reduce(values, size - size // 2, combine), combine_halves)


def _unpack_fingerprint(packed: Column) -> tuple[Column, Column]:
    position = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
    return F.shiftright(packed, _POSITION_BITS).alias("fingerprint"), position.alias(
        "position"
    )


def _count_covered_words(hits: Column) -> Column:
    """Count the words covered by at least one interval in `hits`, which must be sorted."""

    def merge_hit(acc: Column, hit: Column) -> Column:
        end = F.greatest(acc["end"], hit["end"])
        n_covered = acc["words"] + end - F.greatest(acc["end"], hit["start"])
        return F.struct(n_covered.alias("words"), end.alias("end"))

    return F.aggregate(hits, F.expr("struct(0L AS words, 0L AS end)"), merge_hit)[
        "words"
    ]
