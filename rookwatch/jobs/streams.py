"""Structured Streaming jobs that read new files from input directories.

By default, a job processes the available files and stops. With a trigger interval (`every`), it
keeps running. In both modes it resumes from the checkpoint in its output directory.
"""

from pyspark.sql import SparkSession

from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.schemas import GAMES_SCHEMA, LOOKUP_REPLIES_SCHEMA
from rookwatch.sources.store import Folders, read_table
from rookwatch.streaming import infractions, ingest, players, watchlist
from rookwatch.streaming.runner import (
    await_all,
    read_archive_stream,
    read_parquet_stream,
)


def stream_archives(
    spark: SparkSession,
    archives: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> None:
    """Incrementally ingest plain or compressed PGN files into the slow games table."""
    records = read_archive_stream(spark, archives)
    await_all(ingest.start_record_ingest(records, output, limits, every))


def stream_player_stats(
    spark: SparkSession,
    game_inbox: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> None:
    """Incrementally update each human player's metrics from the game stream."""
    games = read_parquet_stream(spark, game_inbox, GAMES_SCHEMA)
    await_all(players.start_player_stats(games, output, limits, every))


def stream_play_sessions(
    spark: SparkSession,
    game_inbox: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> None:
    """Sessionize the game stream for each human player."""
    games = read_parquet_stream(spark, game_inbox, GAMES_SCHEMA)
    await_all(players.start_play_sessions(games, output, limits, every))


def stream_gain_alerts(
    spark: SparkSession,
    game_inbox: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> None:
    """Emit an alert when a player's running totals first meet the flagging rule."""
    games = read_parquet_stream(spark, game_inbox, GAMES_SCHEMA)
    await_all(players.start_gain_alerts(games, output, limits, every))


def stream_infraction_windows(
    spark: SparkSession,
    game_inbox: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> None:
    """Monitor the rate of rules infractions in sliding windows."""
    games = read_parquet_stream(spark, game_inbox, GAMES_SCHEMA)
    await_all(infractions.start_infraction_windows(games, output, limits, every))


def stream_confirmed_infractions(
    spark: SparkSession,
    game_inbox: str,
    reply_inbox: str,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> None:
    """Join the infraction stream with streaming lookup replies that report the loser as marked."""
    games = read_parquet_stream(spark, game_inbox, GAMES_SCHEMA)
    replies = read_parquet_stream(spark, reply_inbox, LOOKUP_REPLIES_SCHEMA)
    await_all(
        infractions.start_confirmed_infractions(games, replies, output, limits, every)
    )


def stream_watchlist_move_times(
    spark: SparkSession,
    game_inbox: str,
    inputs: Folders,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> None:
    """Emit move-time statistics for incoming games of players in the `watchlist` table."""
    games = read_parquet_stream(spark, game_inbox, GAMES_SCHEMA)
    watched_players = read_table(spark, inputs, "watchlist")
    await_all(
        watchlist.start_watchlist_move_times(
            games, output, watched_players, limits, every
        )
    )
