"""Spark session configuration for the tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Results must not depend on the session time zone, so the tests use an unusual one. The other
# settings speed up the suite's many small jobs.
TEST_SPARK_CONF = {
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.shuffle.partitions": "4",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
}

# Force large-data query plans on small inputs: disable auto-broadcast joins and partition coalescing.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@contextmanager
def changed(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply `settings` to the session, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
