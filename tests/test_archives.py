"""Test splitting PGN archives into records. The malformed files are synthetic."""

import bz2
import gzip
import os

import pytest
from pyspark.sql import functions as F

from rookwatch import schemas
from rookwatch.queries.dataset import Dataset
from rookwatch.sources.archives import split_pgn_files, read_archives, export_pgn_files
from tests.compare import assert_same_rows, collect_dicts
from tests.rows import START_TIME, make_pgn_file, frame, record

RECORDS = [
    record(GameId=f"g{number}", EventDate="2025.04.01", White="Ève")
    for number in range(200)
]
ARCHIVE_TEXT = "\n\n".join(RECORDS) + "\n"


def texts(records_df) -> list[str]:
    return sorted(row["record"] for row in collect_dicts(records_df))


@pytest.mark.parametrize(
    ("content", "expected"),
    [
        (None, []),
        ("", []),
        ('; a remark\n[Event "a"]\n1. e4 \t\n\n', ['[Event "a"]\n1. e4']),
        (
            '\ufeff[Event "a"]\r\n\r\n1. e4\r\n[Event "b"]',
            ['[Event "a"]\n\n1. e4', '[Event "b"]'],
        ),
        (
            '[Event "a"]\n[EventDate "?"]\n{ [Event "b"] }',
            ['[Event "a"]\n[EventDate "?"]\n{ [Event "b"] }'],
        ),
        (
            '[Event "a"]\r[Event "b"]\u2028[Event "c"]',
            ['[Event "a"][Event "b"]\u2028[Event "c"]'],
        ),
    ],
)
def test_splits_records_only_on_event_tag_at_line_start(spark, content, expected):
    pgn_files_df = frame(
        spark, [make_pgn_file(content=content)], schemas.PGN_FILES_SCHEMA
    )
    assert texts(split_pgn_files(pgn_files_df)) == expected


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("split_bytes", [101, 1000, 7919])
def test_large_file_is_split_across_partitions(
    spark, configure, tmp_path, split_bytes, line_end
):
    content = '\ufeff"a remark that looks like the rest of a tag"]\n' + ARCHIVE_TEXT
    (tmp_path / "month.pgn").write_bytes(content.replace("\n", line_end).encode())
    configure("spark.sql.files.maxPartitionBytes", split_bytes)
    records_df = read_archives(spark, str(tmp_path), whole_up_to=100)
    assert texts(records_df) == sorted(RECORDS)
    assert records_df.select(F.spark_partition_id()).distinct().count() > 2


def test_compressed_and_nested_files_are_read_exactly_once(spark, tmp_path):
    (tmp_path / "a" / "b").mkdir(parents=True)
    compressors = {
        "x.pgn": bytes,
        "x.txt": bytes,
        "a/x.pgn.gz": gzip.compress,
        "a/b/x.pgn.bz2": bz2.compress,
    }
    for name, compress in compressors.items():
        (tmp_path / name).write_bytes(compress(f"\ufeff{ARCHIVE_TEXT}".encode()))
        os.utime(tmp_path / name, (0, START_TIME.timestamp()))
    records_df = read_archives(spark, str(tmp_path))
    assert texts(records_df) == sorted(RECORDS * 4)
    counts_per_file_df = (
        records_df.groupBy("file_id", "received_at").count().drop("file_id")
    )
    assert_same_rows(
        counts_per_file_df, [{"received_at": START_TIME, "count": 200}] * 4
    )


@pytest.mark.parametrize("whole_up_to", [0, 1 << 20])
def test_reads_file_truncated_after_event_tag_prefix(spark, tmp_path, whole_up_to):
    for suffix, compress in {
        "": bytes,
        ".gz": gzip.compress,
        ".bz2": bz2.compress,
    }.items():
        for number, text in enumerate(
            [f"{RECORDS[0]}\n[Event \n[Event ", "\ufeff[Event "]
        ):
            (tmp_path / f"{number}.pgn{suffix}").write_bytes(compress(text.encode()))
    actual = texts(read_archives(spark, str(tmp_path), whole_up_to))
    assert actual == ["[Event"] * 9 + [RECORDS[0]] * 3


@pytest.mark.parametrize("whole_up_to", [0, 1 << 20])
def test_exported_pgn_files_round_trip_to_same_records(
    spark, odd_folder, tmp_path, whole_up_to
):
    dataset = Dataset(spark, odd_folder)
    folder = str(tmp_path / "with space")
    for _ in range(2):
        export_pgn_files(dataset.deliveries, folder)
    assert_same_rows(read_archives(spark, folder, whole_up_to), dataset.records)
