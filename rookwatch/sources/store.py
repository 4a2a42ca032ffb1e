"""Named tables in folders: the table `games` of a folder is `<folder>/games.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rookwatch.plans.concurrency import run_concurrently
from rookwatch.schemas import TABLE_SCHEMAS
from rookwatch.sources import files
from rookwatch.sources.parquet import read_parquet_recursive, overwrite_table

Folders = str | Sequence[str]


def get_table_path(folder: str, name: str) -> str:
    """Return the path of table `name` in `folder`. It may be a single file or a directory."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def find_table_path(spark: SparkSession, folders: Folders, name: str) -> str:
    """Return the path of table `name` in the first of `folders` that contains it."""
    folders = [folders] if isinstance(folders, str) else folders
    for folder in folders:
        if files.exists(spark, get_table_path(folder, name)):
            return get_table_path(folder, name)
    raise FileNotFoundError(f"no table {name!r} in {', '.join(folders)}")


def read_table(spark: SparkSession, folders: Folders, name: str) -> DataFrame:
    """Read a table with its declared schema from the first of `folders` that contains it."""
    return read_parquet_recursive(
        spark, find_table_path(spark, folders, name), TABLE_SCHEMAS[name]
    )


def read_tables(spark: SparkSession, folders: Folders, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the order given."""
    return [read_table(spark, folders, name) for name in names]


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite a table and read it back for downstream steps."""
    overwrite_table(df, get_table_path(folder, name))
    return read_table(df.sparkSession, folder, name)


def write_tables(spark: SparkSession, folder: str, **tables: DataFrame) -> None:
    """Overwrite multiple independent tables concurrently."""
    run_concurrently(
        spark,
        lambda name: overwrite_table(tables[name], get_table_path(folder, name)),
        tables,
    )
