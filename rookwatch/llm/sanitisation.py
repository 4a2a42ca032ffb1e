"""Redact personal data and the terms that could disclose it (Sánchez and Batet, JASIST 2016).

An entity `c` has information content `-log p(c)`, where `p` is the relative document frequency.
The amount that a term `t` discloses is their pointwise mutual information (PMI),
`log p(c, t) / (p(c) p(t))`. A term that exceeds the disclosure threshold for an entity in the same
text is generalised, or removed if its generalisation also exceeds the threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.llm.batches import make_text_udf
from rookwatch.llm.documents import input_partition_id
from rookwatch.llm.identifiers import compile_name_pattern
from rookwatch.llm.redaction import SPANS_SCHEMA, Redactor, count_terms, list_terms
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import write_and_reload


def sanitise(
    docs: DataFrame,
    names: Sequence[str] = (),
    max_disclosure: float = 0.95,
    min_support: int = 3,
) -> DataFrame:
    """Redact each `text` and add the replaced `spans`, with offsets into the original text.

    Args:
        names: Entities to redact in addition to emails, IP addresses, and card and phone numbers.
        max_disclosure: Fraction of an entity's information content a term may disclose, below 1.
        min_support: Minimum number of distinct texts in which a term and an entity must co-occur.
            Without it, every rare word would be flagged, as would the words of duplicate texts.

    An entity is replaced with its kind, e.g. `[EMAIL]`, and a word with its stem, e.g. `Smi*`, or
    `[REMOVED]`. Texts without entities, including null and empty ones, are unchanged and have no
    spans. Returns one row per input row, preserving other columns and overwriting any existing
    `spans` column. Counts cover all documents, but only texts with entities are stored or shuffled.
    """
    redactor = Redactor(compile_name_pattern(names))
    docs = docs.drop("spans")
    is_sensitive = make_text_udf(redactor.is_sensitive, "boolean")("text")
    text_id = F.xxhash64("text").alias("text_id")
    sensitive_docs = write_and_reload(
        docs.filter(is_sensitive).select(text_id, F.struct("*").alias("row"))
    )

    cooccurrences = _find_cooccurrences(
        sensitive_docs.select("text_id", "row.text"), redactor, min_support
    )
    revealing_terms = Lookup(
        _find_revealing_terms(cooccurrences, docs, max_disclosure, min_support),
        "text_id",
    )
    redact_udf = make_text_udf(redactor.rewrite, f"text string, spans {SPANS_SCHEMA}")
    redacted_docs = (
        revealing_terms.join(
            sensitive_docs,
            "left",
            spread_by=F.struct(F.to_json("row"), input_partition_id()),
        )
        .select("row", F.inline(F.array(redact_udf("row.text", "terms"))))
        .withColumn("row", F.col("row").withField("text", F.col("text")))
        .select("row.*", "spans")
    )
    return (
        docs.filter(~is_sensitive)
        .withColumn("spans", F.array().cast(SPANS_SCHEMA))
        .union(redacted_docs)
    )


def _find_cooccurrences(
    texts: DataFrame, redactor: Redactor, min_support: int
) -> DataFrame:
    """Pair each distinct text's terms with its entities that occur in at least `min_support` texts.

    Entities that occur in exactly the same texts have identical statistics, so they are collapsed
    into one group (`circle`). This avoids row explosion for texts with long lists of addresses.
    """
    entities = make_text_udf(redactor.entities, "array<string>")("text")
    mentions = write_and_reload(
        texts.select("text_id", F.explode_outer(entities).alias("entity"))
        .groupBy("text_id", "entity")
        .agg(F.count("*").alias("copies"))
    )
    entity_groups = (
        mentions.groupBy("entity")
        .agg(
            F.bit_xor("text_id").alias("circle"),
            F.sum("copies").alias("entity_docs"),
            F.count("*").alias("texts"),
        )
        .filter(F.col("texts") >= min_support)
    )
    groups_by_text = (
        Lookup(entity_groups, "entity")
        .join(mentions, spread_by="text_id")
        .groupBy("text_id", "copies")
        .agg(F.collect_set(F.struct("circle", "entity_docs")).alias("circles"))
    )
    group_lookup = Lookup(groups_by_text, "text_id")
    distinct_texts = group_lookup.prefilter(texts, F.col("text_id")).dropDuplicates(
        ["text_id"]
    )
    return write_and_reload(
        distinct_texts.join(group_lookup.table, "text_id")
        .withColumn("terms", make_text_udf(list_terms, "array<long>")("text"))
        .select("text_id", "copies", "terms", F.inline("circles"))
        .withColumn("term", F.explode_outer("terms"))
        .withColumn("pair", F.xxhash64("circle", "term"))
        .select("text_id", "copies", "pair", "term", "entity_docs")
    )


def _find_revealing_terms(
    cooccurrences: DataFrame, docs: DataFrame, max_disclosure: float, min_support: int
) -> DataFrame:
    """Return the `terms` of each `text_id` that exceed `max_disclosure` for any of its entities."""
    pairs = write_and_reload(
        cooccurrences.groupBy("pair", "term", "entity_docs")
        .agg(F.count("*").alias("texts"), F.sum("copies").alias("joint_docs"))
        .filter(F.col("texts") >= min_support)
    )
    doc_freqs = Lookup(
        docs.select("text")
        .mapInArrow(count_terms, "term long, term_docs long")
        .groupBy("term")
        .agg(F.sum("term_docs").alias("term_docs"))
        .join(pairs.select("term").distinct(), "term"),
        "term",
    )
    info_content = F.log(F.lit(docs.count()) / F.col("entity_docs"))
    pmi = info_content + F.log(F.col("joint_docs") / F.col("term_docs"))
    revealing_pairs = doc_freqs.join(pairs, spread_by="pair").filter(
        pmi > max_disclosure * info_content
    )
    return (
        Lookup(revealing_pairs.select("pair"), "pair")
        .join(cooccurrences, "left_semi", spread_by="text_id")
        .groupBy("text_id")
        .agg(F.collect_set("term").alias("terms"))
    )
