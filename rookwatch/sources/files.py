"""File utilities for any Hadoop-compatible file system. None of them delete files."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rookwatch.session import get_shuffle_partitions


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of a path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def move(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    fs, source = _get_filesystem_and_path(spark, path)
    _, destination = _get_filesystem_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"cannot move {path} to {target}")


def list_matching_names(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """List the names of the entries directly under `root` that match a glob pattern."""
    fs, glob_path = _get_filesystem_and_path(spark, f"{root}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(glob_path) or []]


def hash_file_listing(spark: SparkSession, path: str) -> int | None:
    """Hash the path, size and mtime of every data file at or under `path` without reading it."""
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    # Coalesce, because Spark plans as many tasks as it would need to read the file contents.
    listing = listing.coalesce(get_shuffle_partitions(spark))
    return listing.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing one."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
