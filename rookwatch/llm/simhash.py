"""Near-duplicate document detection using SimHash fingerprints (Charikar, STOC 2002)."""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rookwatch.graph.connectivity import label_components
from rookwatch.llm.batches import make_text_udf
from rookwatch.llm.documents import (
    document_key,
    input_partition_id,
    to_keyed_rows,
    anti_join_keys,
)
from rookwatch.llm.popcount_grid import find_spanning_edges
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import (
    materialize,
    materialize_with_count,
    write_and_reload,
)

SEED = 42
# Maximum number of bits that a one-byte counter can sum without overflow.
_MAX_BYTE_COUNT = 255


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash as a signed long: the bitwise majority of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, with A to Z lowercased. Repeated shingles count each time.
    A text with fewer than `shingle_words` words is one shingle. Null text or no words gives 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        packed = b"".join(
            _majority_bits(_hash_shingles(text, shingle_words)) for text in encoded
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return make_text_udf(compute_fingerprints, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and near-duplicate group (`component_id`).

    Groups are the connected components of fingerprints within Hamming distance `max_distance`.
    `component_id` is the group's minimum `doc_id`, and is null only if all its ids are null.
    Texts without words are grouped like any other. Duplicate rows are preserved, and other columns
    are ignored. Identical fingerprints are merged first, and no text is shuffled.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the minimum `doc_id`, unchanged, from each of the `near_duplicate_groups`.

    If that row is duplicated, one copy is kept. Texts without a duplicate are rarely shuffled.
    """
    key = F.col("key")
    is_canonical = F.col("key") == F.col("keeper")
    duplicate_keys = Lookup(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("key", is_canonical.alias("stays"))
        .count()
        .filter(~F.col("stays") | (F.col("count") > 1))
        .drop("count"),
        "key",
    )
    keyed_rows = to_keyed_rows(docs)
    deduplicated = (
        anti_join_keys(
            duplicate_keys.prefilter(keyed_rows, key),
            duplicate_keys.table.filter(~F.col("stays")),
        )
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
    )
    return (
        duplicate_keys.bypass(keyed_rows, key).unionByName(deduplicated).select("row.*")
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and its group's canonical key (`keeper`)."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = write_and_reload(docs.select(document_key(), fingerprint_col))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes, num_nodes = materialize_with_count(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("claim"), F.count("*").alias("rows")
        )
    )
    edges = find_spanning_edges(nodes, num_nodes, max_distance)
    nodes = materialize(label_components(nodes, "fingerprint", edges))

    # Most documents have no duplicates, so only join back the groups with multiple rows.
    groups = nodes.groupBy("group").agg(
        F.min("claim").alias("claim"), F.sum("rows").alias("rows")
    )
    groups = groups.filter(F.col("rows") > 1).select(
        "group", F.col("claim.key").alias("keeper")
    )
    members = Lookup(groups, "group").join(nodes, spread_by="fingerprint")
    canonical_keys = Lookup(members.select("fingerprint", "keeper"), "fingerprint")
    joined = canonical_keys.join(
        fingerprints, "left", spread_by=F.struct("key", input_partition_id())
    )
    return joined.withColumn("keeper", F.coalesce("keeper", "key"))


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )


def _majority_bits(hashes: np.ndarray) -> bytes:
    """Return the bits set in over half of the hashes, summing eight byte counters per uint64."""
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    partial_sums = np.add.reduceat(bits, np.arange(0, len(hashes), _MAX_BYTE_COUNT))
    return np.packbits(
        partial_sums.view(np.uint8).sum(axis=0) > len(hashes) // 2
    ).tobytes()
