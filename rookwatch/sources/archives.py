"""Read and write PGN archives, stored as text files or as a table with one delivered file per row.

Both sources produce the same columns: `file_id`, `received_at` and `record`, the text of one game
starting at its `[Event` tag, with carriage returns and trailing whitespace removed.
"""

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from rookwatch.functions.pgn import RECORD_PREFIX
from rookwatch.functions.times import utc_date
from rookwatch.sources import files

_RECORD_SEPARATOR = f"\n{RECORD_PREFIX}"
_BYTE_ORDER_MARK = "\ufeff"
_SMALL_FILE_MAX_BYTES = 4 << 20

# Exported file names encode the delivery's file ID and arrival time in epoch microseconds.
_DELIVERY_FILENAME_FORMAT = "delivery_%d_at_%d.pgn"
_DELIVERY_FILENAME_PATTERN = r"^delivery_(-?\d+)_at_(-?\d+)\.pgn"


def split_pgn_files(deliveries: DataFrame) -> DataFrame:
    """Split the `content` of each delivered file into one row per PGN record."""
    content = F.col("content")
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return _split_into_records(
        deliveries, F.concat(F.lit("\n"), without_bom.otherwise(content))
    )


def read_archives(
    spark: SparkSession, directory: str, whole_up_to: int = _SMALL_FILE_MAX_BYTES
) -> DataFrame:
    """Read all text files under `directory`, plain or compressed, as PGN records.

    The result is the same whether a file is read whole or in chunks. Recovering trailing empty
    records takes two extra scans of the large and compressed files, so jobs that only need games
    should use `read_game_records`.
    """
    is_chunked = ~_is_small_uncompressed_file(whole_up_to)
    lines = spark.read.text(directory, lineSep="\n", recursiveFileLookup=True).filter(
        is_chunked
    )
    chunks = spark.read.text(
        directory, lineSep=_RECORD_SEPARATOR, recursiveFileLookup=True
    ).filter(is_chunked)
    return read_game_records(spark, directory, whole_up_to).unionByName(
        _find_trailing_empty_records(lines, chunks)
    )


def read_game_records(
    spark: SparkSession, directory: str, whole_up_to: int = _SMALL_FILE_MAX_BYTES
) -> DataFrame:
    """Read PGN records in one pass. Unlike `read_archives`, this may omit a bare `[Event` at EOF.

    Spark splits files at record boundaries, so large files are read in parallel and no task holds
    more than a few records in memory. Initializing that reader costs more than reading a small
    file, so `.pgn` files of at most `whole_up_to` bytes are read whole.

    For files not named by `export_pgn_files`, `file_id` is the hash of the path and `received_at`
    is the modification time.
    """
    is_small = _is_small_uncompressed_file(whole_up_to)
    small_files = spark.read.load(
        directory, "binaryFile", recursiveFileLookup=True
    ).filter(is_small)
    small_files = small_files.select(
        *_file_metadata_columns(), F.col("content").cast("string")
    )
    chunks = spark.read.text(
        directory, lineSep=_RECORD_SEPARATOR, recursiveFileLookup=True
    ).filter(~is_small)
    return split_pgn_files(small_files).unionByName(_chunks_to_records(chunks))


def stream_game_records(reader: DataStreamReader, directory: str) -> DataFrame:
    """Stream the `read_game_records` rows of incoming files, of any size or compression."""
    return _chunks_to_records(
        reader.text(directory, lineSep=_RECORD_SEPARATOR, recursiveFileLookup=True)
    )


def export_pgn_files(deliveries: DataFrame, directory: str) -> int:
    """Write each delivery as a text file in a monthly subdirectory and return the file count.

    File names use only the file ID and arrival time, because the sender's path may not be unique
    or safe. Each file is written to a temporary name and then renamed, so tasks are safe to retry.
    """
    files.create_directory(deliveries.sparkSession, directory)
    uri = re.sub(
        "^s3[an]:", "s3:", files.get_qualified_uri(deliveries.sparkSession, directory)
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        temp_name = f"_draft-{uuid.uuid4().hex}"
        for batch in batches:
            for month in batch["month"].unique():
                fs.create_dir(f"{root}/{month}")
            for month, name, content in zip(*batch.columns):
                with fs.open_output_stream(
                    f"{root}/{month}/{temp_name}", None
                ) as stream:
                    stream.write(content.as_buffer())
                fs.move(f"{root}/{month}/{temp_name}", f"{root}/{month}/{name}")
            yield batch.select(["name"])

    output_files = deliveries.filter(F.col("content").isNotNull()).select(
        F.trunc(utc_date("received_at"), "month").cast("string").alias("month"),
        F.format_string(
            _DELIVERY_FILENAME_FORMAT, "file_id", F.unix_micros("received_at")
        ).alias("name"),
        "content",
    )
    return output_files.mapInArrow(write_files, "name string").count()


def write_archives(records: DataFrame, directory: str, per_file: int = 10_000) -> None:
    """Overwrite `directory` with UTF-8 files of complete records, each followed by a blank line."""
    writer = (
        records.select("record")
        .write.mode("overwrite")
        .option("maxRecordsPerFile", per_file)
    )
    writer.text(directory, compression="none", lineSep="\n\n")


def verify_archives(records: DataFrame, directory: str) -> None:
    """Raise `OSError` unless `directory` contains each `record` once, intact, and nothing else.

    Both sides are split using the same rules, and only record digests are shuffled.
    """
    as_deliveries = records.selectExpr(
        "0 AS file_id", "NULL AS received_at", "record AS content"
    )
    expected = split_pgn_files(as_deliveries).withColumn("surplus", F.lit(-1))
    actual = read_game_records(records.sparkSession, directory).withColumn(
        "surplus", F.lit(1)
    )
    comparison_columns = F.md5("record").alias("digest"), "surplus"
    mismatch_count = (
        expected.select(*comparison_columns)
        .union(actual.select(*comparison_columns))
        .groupBy("digest")
        .agg(F.sum("surplus").alias("surplus"))
        .filter(F.col("surplus") != 0)
        .count()
    )
    if mismatch_count:
        raise OSError(
            f"{mismatch_count} records are missing, repeated or unknown below {directory}"
        )


def _is_small_uncompressed_file(max_bytes: int) -> Column:
    is_uncompressed = F.col("_metadata.file_name").endswith(".pgn")
    return is_uncompressed & (F.col("_metadata.file_size") <= max_bytes)


def _find_trailing_empty_records(lines: DataFrame, chunks: DataFrame) -> DataFrame:
    """Recover the empty record that the text reader skips when a file ends with a separator."""
    is_record_start = F.replace("value", F.lit("\r")).startswith(RECORD_PREFIX)
    expected = lines.filter(is_record_start).select(
        *_file_metadata_columns(), F.lit(1).alias("unread")
    )
    actual = _chunks_to_records(chunks).select("file_id", "received_at", F.lit(-1))
    return (
        expected.union(actual)
        .groupBy("file_id", "received_at")
        .agg(F.sum("unread").cast("int").alias("unread"))
        .withColumn(
            "record", F.explode(F.array_repeat(F.lit(RECORD_PREFIX.rstrip()), "unread"))
        )
        .drop("unread")
    )


def _file_metadata_columns() -> list[Column]:
    file_name = F.col("_metadata.file_name")
    file_id, received_micros = (
        F.nullif(
            F.regexp_extract(file_name, _DELIVERY_FILENAME_PATTERN, group), F.lit("")
        ).try_cast("bigint")
        for group in (1, 2)
    )
    received_at = F.coalesce(
        F.timestamp_micros(received_micros), "_metadata.file_modification_time"
    )
    return [
        F.coalesce(file_id, F.xxhash64("_metadata.file_path")).alias("file_id"),
        received_at.alias("received_at"),
    ]


def _chunks_to_records(chunks: DataFrame) -> DataFrame:
    """Convert chunks to records, restoring the separator before all but a file's first chunk."""
    block_start = F.col("_metadata.file_block_start")
    is_first_chunk = _differs_from_previous(
        F.xxhash64("_metadata.file_path", block_start)
    ) & (block_start == 0)
    flagged_chunks = chunks.select(
        *_file_metadata_columns(), is_first_chunk.alias("leads"), "value"
    )
    return _split_into_records(
        flagged_chunks,
        F.concat(F.when(F.col("leads"), "\n").otherwise(_RECORD_SEPARATOR), "value"),
    )


def _split_into_records(df: DataFrame, text: Column) -> DataFrame:
    """Return one record per separator in `text`, discarding anything before the first one."""
    segments = F.split(F.replace(text, F.lit("\r")), re.escape(_RECORD_SEPARATOR))
    record = F.expr(rf"trim(TRAILING ' \t\n' FROM '{RECORD_PREFIX}' || piece)")
    return (
        df.select(
            "file_id", "received_at", F.posexplode(segments).alias("position", "piece")
        )
        .filter(F.col("position") > 0)
        .select("file_id", "received_at", record.alias("record"))
    )


def _differs_from_previous(value: Column) -> Column:
    """Flag each task's first row and every row whose `value` differs from the previous row's.

    The text source exposes no row offsets, and `lag` would shuffle all the text. Only the integer
    `value` column is sent to Python.
    """

    @F.arrow_udf("boolean")
    def detect_changes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_value = pa.nulls(1, pa.int64())
        for values in batches:
            shifted = pa.concat_arrays([last_value, values])
            last_value = shifted[-1:]
            yield pc.not_equal(values, shifted[:-1]).fill_null(True)

    return detect_changes.asNondeterministic()(value)
