"""Pack document pieces into as few training sequences as possible.

A single packing plan is built from the length histogram of the whole corpus. Each piece is then
assigned a slot by its row number among pieces of the same length, which requires one shuffle.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rookwatch.llm.packing_plan import Pattern, plan_sequences
from rookwatch.plans.lineage import write_and_reload
from rookwatch.session import get_shuffle_partitions

_SALT_BUCKETS_PER_PARTITION = 8


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset`, filling sequences contiguously from 0.

    Each `length` must be between 1 and `capacity`. Duplicate rows are placed separately, empty
    input gives empty output, and existing columns with the same names are replaced. The result is
    independent of row order and partitioning. The data collected and broadcast is bounded by
    `capacity` and the number of shuffle partitions.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    hashed_df = write_and_reload(
        pieces.select(
            "length", F.xxhash64("*").alias("lot"), F.struct("*").alias("row")
        )
    )
    histogram = dict(hashed_df.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length is not None and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    slots_df = _build_slots(spark, plan_sequences(histogram, capacity))
    slot_idx = F.col("number") - F.col("first_number")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_idx, F.col("copies")
    )
    offset = F.col("first_offset") + slot_idx % F.col("copies") * F.col("length")
    return (
        _number_within_length(hashed_df, histogram)
        .join(F.broadcast(slots_df), "length")
        .filter((slot_idx >= 0) & (slot_idx < F.col("copies") * F.col("sequences")))
        .select("row.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and ordered `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            ids.alias("ids"),
        )
    )


def _number_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based row `number` within each length, salting frequent lengths to avoid skew."""
    spark = df.sparkSession
    bucket_size = (
        sum(histogram.values())
        // (_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))
        + 1
    )
    buckets_per_length = [
        (length, count // bucket_size + 1) for length, count in histogram.items()
    ]
    salted_df = df.join(
        F.broadcast(_create_dataframe(spark, buckets_per_length, "length", "lanes")),
        "length",
    )
    salted_df = salted_df.withColumn("lane", F.pmod("lot", "lanes"))

    bucket_offsets, running_counts = [], Counter()
    for length, bucket, count in sorted(
        salted_df.groupBy("length", "lane").count().collect()
    ):
        bucket_offsets.append((length, bucket, running_counts[length]))
        running_counts[length] += count
    idx_in_bucket = (
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("lot")) - 1
    )
    bucket_offsets = F.broadcast(
        _create_dataframe(spark, bucket_offsets, "length", "lane", "before")
    )
    return salted_df.join(bucket_offsets, ["length", "lane"]).withColumn(
        "number", F.col("before") + idx_in_bucket
    )


def _build_slots(spark: SparkSession, patterns: Sequence[Pattern]) -> DataFrame:
    """Map ranges of piece numbers to sequences and offsets, with one row per pattern and length."""
    slots = []
    assigned_counts = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, copies in Counter(lengths).items():
            slots.append(
                (
                    length,
                    assigned_counts[length],
                    first_sequence,
                    offset,
                    copies,
                    n_sequences,
                )
            )
            assigned_counts[length] += copies * n_sequences
            offset += copies * length
        first_sequence += n_sequences
    column_names = (
        "length",
        "first_number",
        "first_sequence",
        "first_offset",
        "copies",
        "sequences",
    )
    return _create_dataframe(spark, slots, *column_names)


def _create_dataframe(
    spark: SparkSession, rows: Sequence[tuple[int, ...]], *column_names: str
) -> DataFrame:
    columns = [
        pa.array([row[i] for row in rows], pa.int64()) for i in range(len(column_names))
    ]
    return spark.createDataFrame(pa.table(columns, names=column_names))
