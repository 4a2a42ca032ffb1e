"""Move analysis jobs. Each job overwrites its outputs, so reruns are idempotent.

`inputs` is the directory containing the input tables, or several directories searched in order.
"""

from pyspark.sql import SparkSession

from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators import accuracy
from rookwatch.operators.book import opening_book
from rookwatch.operators.cohorts import build_cohort_labels
from rookwatch.operators.exports import format_pgn_records, filter_games_by_players
from rookwatch.operators.games import slow_games
from rookwatch.sources.archives import verify_archives, write_archives
from rookwatch.sources.store import (
    Folders,
    read_table,
    read_tables,
    write_table,
    write_tables,
)


def build_opening_book(
    spark: SparkSession,
    inputs: Folders,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    common_above: int = 10,
) -> None:
    """Write the `opening_book` (common opening lines) and `book_exits` tables for slow games."""
    book = opening_book(
        slow_games(read_table(spark, inputs, "games"), limits), common_above
    )
    write_tables(spark, output, opening_book=book.lines, book_exits=book.exits)


def move_accuracy_report(
    spark: SparkSession, inputs: Folders, output: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Write the `game_accuracy`, `player_accuracy` and `cohort_accuracy` tables for slow games."""
    games, bots, confirmed = read_tables(spark, inputs, "games", "bots", "confirmed")
    filtered_games = slow_games(games, limits)
    labels = build_cohort_labels(bots, confirmed)
    per_game = write_table(
        accuracy.game_accuracy(filtered_games), output, "game_accuracy"
    )
    per_player = write_table(
        accuracy.player_accuracy(per_game, labels), output, "player_accuracy"
    )
    write_table(accuracy.cohort_accuracy(per_player), output, "cohort_accuracy")


def export_suspect_games(
    spark: SparkSession, inputs: Folders, output: str, limits: Limits = DEFAULT_LIMITS
) -> None:
    """Write the suspects' slow games to `suspect_games`, and as PGN files to `suspect_archives`.

    The PGN files are read back, and the job fails unless they contain each game exactly once.
    """
    games, suspects = read_tables(spark, inputs, "games", "suspects")
    suspect_games = filter_games_by_players(slow_games(games, limits), suspects)
    records = write_table(format_pgn_records(suspect_games), output, "suspect_games")
    archive_dir = f"{output.rstrip('/')}/suspect_archives"
    write_archives(records, archive_dir)
    verify_archives(records, archive_dir)
