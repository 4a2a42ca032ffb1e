"""Exact top-k inner product search: each query block searches each vector block's M-tree."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from rookwatch.llm.metric_tree import MetricTree
from rookwatch.plans.lineage import materialize_with_count
from rookwatch.session import get_shuffle_partitions

_QUERIES_PER_QUEUE = 512


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return `vec_id` and a `vector` of `floor(scale * x)` for each component of `embedding`.

    Embeddings that are null or contain a null, infinite or NaN component are dropped.
    """
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform(values, lambda x: F.floor(scale * x))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    block_rows: int = 32_768,
    page_size: int = 128,
) -> DataFrame:
    """Return the top `k` inner products per query: `query_id`, 1-based `rank`, `vec_id`, `score`.

    Both inputs have a `vec_id` and an integer `vector`. A query never matches its own id, ties go
    to the smaller id, and fewer than `k` candidates give fewer rows. Rows with a null id or vector
    are dropped, and ids are deduplicated by keeping the maximum vector. Shorter vectors are
    zero-padded. Scores that overflow are clamped to the 64-bit range.

    A task holds at most roughly `block_rows` vectors and as many queries. Blocks are assigned by
    id hash, so duplicate vectors do not cause skew.
    """
    vectors, vector_count = materialize_with_count(_deduplicate_vectors(vectors))
    queries, query_count = materialize_with_count(_deduplicate_vectors(queries))
    num_query_blocks = query_count // block_rows + 1
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_vector_blocks = max(
        vector_count // block_rows + 1, parallelism // num_query_blocks
    )

    def search_block(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        results = [
            dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
        ]
        if len(vector_block) and len(query_block):
            dim = max(
                pc.max(pc.list_value_length(t["vector"])).as_py()
                for t in (vector_block, query_block)
            )
            tree = MetricTree(*_to_numpy(vector_block, dim), page_size)
            for start in range(0, len(query_block), _QUERIES_PER_QUEUE):
                query_batch = query_block.slice(start, _QUERIES_PER_QUEUE)
                results.append(tree.search(*_to_numpy(query_batch, dim), k))
        return pa.concat_tables(map(pa.table, results))

    num_pairs = num_vector_blocks * num_query_blocks
    num_partitions = min(
        num_pairs, max(parallelism, get_shuffle_partitions(vectors.sparkSession))
    )
    first_pair = F.pmod(F.xxhash64("vec_id"), num_vector_blocks) * num_query_blocks
    vector_groups = _group_by_block_pair(
        vectors,
        F.sequence(first_pair, first_pair + num_query_blocks - 1),
        num_partitions,
    )
    first_pair = F.pmod(F.xxhash64("vec_id"), num_query_blocks)
    query_groups = _group_by_block_pair(
        queries,
        F.sequence(first_pair, F.lit(num_pairs - 1), F.lit(num_query_blocks)),
        num_partitions,
    )
    candidates = vector_groups.cogroup(query_groups).applyInArrow(
        search_block, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    non_null = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    return non_null.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _group_by_block_pair(
    df: DataFrame, pair_ids: Column, num_partitions: int
) -> GroupedData:
    """Replicate each row to its (vector block, query block) pairs and group by pair."""
    replicated = df.withColumn("pairing", F.explode(pair_ids))
    replicated = replicated.withColumn(
        "task", (F.col("pairing") % num_partitions).cast("int")
    )
    return replicated.repartitionById(num_partitions, "task").groupBy("task", "pairing")


def _to_numpy(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and a matrix with one vector per row, zero-padded to `dim` columns."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    return table["vec_id"].to_numpy(), matrix
