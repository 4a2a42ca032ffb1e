"""Helpers for overwriting Parquet tables and reading them from nested directories."""

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite the entire table at `path` with `df`. The success marker is written last."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_parquet_recursive(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read every `.parquet` file at or under `root` as one table, ignoring other files."""
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.parquet(root)
