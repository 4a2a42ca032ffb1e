"""Spark session configuration tuned for these jobs. The settings do not affect results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Let Spark remove a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column slows the planning of iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A study has more distinct stages than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task write up to `folders` partitions concurrently, without sorting."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(conf_key)
    # Add one because Spark falls back to sorting as soon as a task reaches the writer limit.
    spark.conf.set(conf_key, folders + 1)
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def create_session_builder(app_name: str = "rookwatch") -> SparkSession.Builder:
    """Return a builder with `SPARK_CONF` applied; the caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF)
