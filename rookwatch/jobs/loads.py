"""Jobs that load a new batch of archives, games or lookup replies into the stored tables."""

from pyspark.sql import SparkSession

from rookwatch.jobs import incremental
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.records import parse_games
from rookwatch.sources.archives import read_game_records, export_pgn_files
from rookwatch.sources.layouts import write_partitioned_by_date
from rookwatch.sources.store import Folders, read_table, get_table_path, write_tables


def unpack_archives(spark: SparkSession, inputs: Folders, output: str) -> None:
    """Write the rows of `pgn_files` as PGN text files."""
    export_pgn_files(read_table(spark, inputs, "pgn_files"), output)


def store_games_by_day(spark: SparkSession, inputs: Folders, output: str) -> None:
    """Write `games` partitioned by date, overwriting any existing table."""
    write_partitioned_by_date(
        read_table(spark, inputs, "games"), get_table_path(output, "games")
    )


def load_games(
    spark: SparkSession, inputs: Folders, output: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Upsert the input `games` into the merged games table and update the player totals."""
    games = read_table(spark, inputs, "games")
    incremental.merge_games(games, output)
    incremental.update_player_totals(games, output, limits)


def load_archives(
    spark: SparkSession, archives: str, output: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Upsert new and corrected games from PGN files and update the player totals."""
    version = incremental.merge_games(
        parse_games(read_game_records(spark, archives)), output
    )
    upserted_games = incremental.game_table(spark, output).read_changes(version)
    incremental.update_player_totals(upserted_games, output, limits)


def load_replies(spark: SparkSession, inputs: Folders, output: str) -> None:
    """Upsert `lookup_replies` into the account status table."""
    incremental.update_account_status(
        read_table(spark, inputs, "lookup_replies"), output
    )


def publish_loads(spark: SparkSession, loads: str, output: str) -> None:
    """Write unversioned snapshots of the loaded `games` and `player_stats` for the analysis jobs."""
    games = incremental.game_table(spark, loads).read()
    stats = incremental.read_player_stats(spark, loads)
    write_tables(spark, output, games=games, player_stats=stats)
