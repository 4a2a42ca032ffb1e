"""Pipeline that turns raw documents into packed training sequences using `rookwatch.llm`.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns, including any extra ones. An empty input passes
through every stage and produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch.llm.decontamination import drop_contaminated
from rookwatch.llm.documents import read_corpus_table
from rookwatch.llm.language import filter_by_language_score
from rookwatch.llm.packing import pack_pieces
from rookwatch.llm.queries import language_model
from rookwatch.llm.sanitisation import sanitise
from rookwatch.llm.simhash import drop_near_duplicates
from rookwatch.llm.tokens import tokenize_documents
from rookwatch.plans.lineage import write_and_reload


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null text, no letters, or no language matching half of their words."""
    return filter_by_language_score(docs, language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash (Hamming distance <= 3), keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and recompute `n_chars` for the affected documents. No rows are dropped."""
    sanitised_df = sanitise(
        docs.select("text", F.struct("*").dropFields("text").alias("rest"))
    )
    updated_cols = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        redacted_length = F.when(F.size("spans") > 0, F.length("text"))
        updated_cols["n_chars"] = redacted_length.otherwise(F.col("rest.n_chars"))
    columns = [
        updated_cols.get(name, F.col("rest")[name]).alias(name) for name in docs.columns
    ]
    return sanitised_df.select(*columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token `ids` and position in a 1024-token sequence."""
    return pack_pieces(tokenize_documents(docs)).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii", remove_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir))
    return docs
