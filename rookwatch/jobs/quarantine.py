"""Data quality jobs that quarantine invalid input, with the rejection reason, for inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch.operators.records import rejected_records
from rookwatch.operators.validation import with_problems
from rookwatch.sources.archives import read_archives
from rookwatch.sources.store import Folders, read_table, write_table, write_tables


def quarantine_records(records: DataFrame, output: str) -> DataFrame:
    """Write raw records that cannot be parsed into games to `rejected_records` and return them."""
    return write_table(rejected_records(records), output, "rejected_records")


def check_archives(spark: SparkSession, archives: str, output: str) -> None:
    """Validate the PGN files under `archives` and write the `rejected_records` table."""
    quarantine_records(read_archives(spark, archives), output)


def check_games(spark: SparkSession, inputs: Folders, output: str) -> None:
    """Split games into `clean_games` and `quarantined_games`, which includes validation errors."""
    validated_games = with_problems(read_table(spark, inputs, "games"))
    is_valid = F.size("problems") == 0
    write_tables(
        spark,
        output,
        quarantined_games=validated_games.filter(~is_valid),
        clean_games=validated_games.filter(is_valid).drop("problems"),
    )
