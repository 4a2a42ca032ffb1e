"""Queries that run each operator on a corpus directory, with equivalent SQL where possible.

The directory contains the tables `documents`, `labels`, `benchmark`, `pages` and `embeddings`.
Long outputs such as spans and token ids are reported as digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch.llm.decontamination import find_contamination
from rookwatch.llm.documents import read_corpus_table
from rookwatch.llm.html_text import extract_text
from rookwatch.llm.identifiers import IDENTIFIER_KINDS
from rookwatch.llm.language import LanguageModel, fit_language_model, identify_languages
from rookwatch.llm.license_signatures import SIGNATURES, parse_signatures
from rookwatch.llm.licenses import scan_licenses
from rookwatch.llm.packing import pack_pieces
from rookwatch.llm.quality import fit_quality_model, score_quality
from rookwatch.llm.sanitisation import sanitise
from rookwatch.llm.search import quantise, top_inner_products
from rookwatch.llm.simhash import near_duplicate_groups
from rookwatch.llm.tokens import tokenize_documents
from rookwatch.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

# Every occurrence of these phrases is reported, even inside a more specific licence match.
BASE_PHRASES = """
mit      under the <mit> license
apache-2 <apache> license version 2
cc-by-nc cc by <nc>
"""


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the title and visible text of each page."""
    pages = read_corpus_table(spark, corpus_dir, "pages")
    return extract_text(pages).select("page_id", "url", "title", "text")


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, with a fifth of the documents `held_out` from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return identify_languages(docs, language_model(docs)).select(
        "doc_id",
        _is_held_out(0, of=5),
        "lang_pred",
        "score",
        "n_words",
        _format_spans("lang_spans", "lang"),
    )


def language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language identification model on the training split of `document_languages`."""
    return fit_language_model(docs.filter(~_is_held_out(0, of=5)))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the position of each piece."""
    pieces = tokenize_documents(read_corpus_table(spark, corpus_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each `vec_id` divisible by 50."""
    vectors = quantise(read_corpus_table(spark, corpus_dir, "embeddings"))
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5"""


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Summarise the PII identifiers in each document and list the `spans` sanitisation replaces."""
    docs = read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    counts = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in IDENTIFIER_KINDS
    ]
    digest = F.sha2(_format_spans("base", "kind"), 256).alias("base_sha256")
    sanitised = sanitise(docs).withColumn("base", filter_spans(*IDENTIFIER_KINDS))
    return sanitised.select("doc_id", *counts, digest, _format_spans("spans", "kind"))


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page. Pages that match no rule are allowed."""
    pages = read_corpus_table(spark, corpus_dir, "pages")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules (verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
parts AS (
    SELECT row_number() OVER () AS number, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p LEFT JOIN rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY number ORDER BY length(rule) DESC) = 1"""


def license_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Detect the licences in each document, reporting `BASE_PHRASES` matches separately."""
    signatures = (*parse_signatures(BASE_PHRASES, 0.85, pinned=True), *SIGNATURES)
    scanned = scan_licenses(
        read_corpus_table(spark, corpus_dir, "documents"), signatures
    )
    return scanned.withColumn(
        "base", F.filter("detections", lambda d: d["pinned"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").cast("long").alias("first_word"),
        F.array_max("base.start").cast("long").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, with a third of the labels `held_out` from training."""
    docs, labels = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    length_bucket = F.floor(F.log2(F.coalesce("n_chars", F.length("text"))))
    model = fit_quality_model(
        docs, labels.filter(~_is_held_out(1, of=3)), metadata=[length_bucket]
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out(1, of=3), "score", predicted
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a benchmark 10-gram."""
    docs, benchmark = (
        read_corpus_table(spark, corpus_dir, t) for t in ("documents", "benchmark")
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, {_WORDS_SQL} AS words FROM documents
), items AS (
    SELECT *, least(len(words), 10) AS size
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark)
), windows AS (
    SELECT item_id, size, array_to_string(words[start + 1 : start + size], ' ') AS passage
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS start FROM items WHERE size > 0)
), runs AS (
    SELECT number, start, size, array_to_string(words[start + 1 : start + size], ' ') AS passage
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS start
          FROM docs, (SELECT DISTINCT size FROM windows))
), found AS (
    SELECT number, count(DISTINCT word) AS n_hit,
           list_sort(list_distinct(list(item_id::VARCHAR))) AS ids
    FROM (SELECT number, item_id, unnest(range(start, start + size)) AS word
          FROM runs JOIN windows USING (passage, size))
    GROUP BY number
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       found.number IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (number)"""


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, corpus_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def _is_held_out(fold: int, of: int) -> Column:
    """Flag documents whose id hashes to `fold`, given `of` folds. A null id yields null."""
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")


def _format_spans(spans_col: str, label_field: str) -> Column:
    """Format an array of spans as comma-separated `label:start:end` entries."""
    parts = F.transform(
        spans_col, lambda s: F.concat_ws(":", s[label_field], s["start"], s["end"])
    )
    return F.array_join(parts, ",").alias(spans_col)
