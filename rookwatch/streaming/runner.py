"""Helpers for reading file streams, running streaming queries and replaying stored tables."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rookwatch.sources.archives import stream_game_records


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: str | StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory in arrival order.

    Each micro-batch reads all new files, or at most `files_per_batch`. Job results do not
    depend on the batch size.
    """
    return (
        _create_stream_reader(spark, files_per_batch).schema(schema).parquet(input_dir)
    )


def read_archive_stream(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream game records from plain or compressed PGN files under a directory."""
    return stream_game_records(_create_stream_reader(spark, files_per_batch), input_dir)


def start(
    writer: DataStreamWriter, output: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, checkpointed under `name` in the output directory."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = f"{output}/_checkpoints/{name}"
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, num_splits: int
) -> list[DataFrame]:
    """Split a DataFrame into consecutive `arrival_col` ranges with roughly equal row counts."""
    percentiles = [i / num_splits for i in range(num_splits)]
    start_times = df.agg(
        F.percentile_approx(F.unix_micros(arrival_col), percentiles)
    ).first()[0]
    cutoffs = (start_times or [0] * num_splits)[1:]
    cutoff_filters = [
        F.col(arrival_col) >= F.timestamp_micros(F.lit(cutoff)) for cutoff in cutoffs
    ]
    bounds = [F.lit(True), *cutoff_filters, F.lit(False)]
    return [
        df.filter(reached_start & ~reached_end)
        for reached_start, reached_end in pairwise(bounds)
    ]


class ReplaySource(NamedTuple):
    """A stored table and the name of its arrival timestamp column, which must be non-null."""

    table: DataFrame
    arrival: str


def replay(
    job: Callable[..., Sequence[StreamingQuery]],
    output: str,
    *sources: ReplaySource,
    num_batches: int = 3,
) -> None:
    """Backfill a streaming job from stored tables in arrival order.

    `job` is called with one stream per source, followed by `output`. It is restarted for each
    batch and resumes from its checkpoint, as it would under a scheduler.
    """
    input_dirs = [f"{output}/inbox_{i}" for i in range(len(sources))]
    splits = [
        split_by_arrival_time(source.table, source.arrival, num_batches)
        for source in sources
    ]
    for batch_dfs in zip(*splits):
        streams = []
        for batch_df, input_dir in zip(batch_dfs, input_dirs):
            batch_df.write.mode("append").parquet(input_dir)
            streams.append(
                read_parquet_stream(batch_df.sparkSession, input_dir, batch_df.schema)
            )
        await_all(job(*streams, output))


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
