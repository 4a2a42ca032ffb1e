"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}
# Added to every table to test for collisions with column names that the operators use.
CONFLICTING_COLUMN_NAMES = "key row score spans words rank fingerprint count length host title offset lot".split()

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni".split(),
    "bb": "sch ber ung ein lich keit ö".split(),
    "cc": "eau oi é que ment ou è".split(),
}


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing values with nulls."""
    records = [
        dict(zip(SCHEMAS[name], row)) | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "own")
        for row in rows
    ]
    schema = pa.schema(
        SCHEMAS[name] | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
    )
    return pa.Table.from_pylist(records, schema)


def frame(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples using `table`."""
    return spark.createDataFrame(table(name, rows)).coalesce(2)


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, ())), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read all rows of a corpus table as dictionaries."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in a corpus folder and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate `num_words` random words in a synthetic language."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))
