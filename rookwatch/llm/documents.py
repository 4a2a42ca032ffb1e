"""Shared helpers for document DataFrames, implemented with built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch.plans.joins import Lookup
from rookwatch.sources.store import get_table_path

# All non-alphanumeric ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read a Parquet table from a corpus directory without enforcing a schema."""
    return spark.read.parquet(get_table_path(corpus_dir, table_name))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def split_words(text: str | Column) -> Column:
    """Tokenise text on non-alphanumeric ASCII characters, lowercasing only ASCII letters.

    Null yields an empty array. Using `translate` and splitting on spaces is twice as fast as regex.
    """
    replacements = ascii_lowercase + " " * len(_SEPARATORS)
    normalised = F.translate(
        F.coalesce(text, F.lit("")), ascii_uppercase + _SEPARATORS, replacements
    )
    return F.array_remove(F.split(normalised, " "), "")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    fields = F.inline(F.array(struct_col))
    field_names = df.select(fields).columns
    other_cols = [
        name.replace("`", "``")
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*(f"`{name}`" for name in other_cols), fields)


def document_key() -> Column:
    """Build a composite `key` that distinguishes texts even if `doc_id` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("key")


def input_partition_id() -> Column:
    """Return each row's input partition ID as `part`, which is stable across task retries.

    As a salt, it distributes even rows that are identical in every column.
    """
    return F.spark_partition_id().alias("part")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's `key`, with its columns nested in `row` to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose key is in `keys`. Only documents that may match are shuffled."""
    keyed_docs = to_keyed_rows(docs)
    exclusions = Lookup(keys, "key")
    key = F.col("key")
    if exclusions.is_small:
        return exclusions.join(keyed_docs, "left_anti").select("row.*")
    unmatched = anti_join_keys(exclusions.prefilter(keyed_docs, key), exclusions.table)
    return exclusions.bypass(keyed_docs, key).unionByName(unmatched).select("row.*")


def anti_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti join on `key`, using a left join so that Spark cannot push it below a prefilter."""
    joined = df.join(keys.select("key", F.lit(True).alias("listed")), "key", "left")
    return joined.filter(F.col("listed").isNull()).drop("listed")


def lot(*columns: str | Column) -> Column:
    """Hash `columns` to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
