"""Queries that run a full job in a new work directory and return its main output table."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.jobs import analysis, incremental, ingest
from rookwatch.jobs.study import run_study
from rookwatch.operators.cohorts import cohort_summary
from rookwatch.operators.histories import player_histories
from rookwatch.plans.lineage import new_work_dir
from rookwatch.queries.accounts import CONFIRMED_SQL
from rookwatch.queries.archives import PGN_GAMES_SQL, pgn_games
from rookwatch.queries.clocks import OWN_SIDE_MOVE_TIMES_SQL
from rookwatch.queries.cohorts import COHORT_SQL, COHORT_SUMMARY_SQL, COHORT_TTEST_SQL
from rookwatch.queries.dataset import Dataset, stage_input_tables
from rookwatch.queries.games import PLAYER_GAMES_SQL
from rookwatch.queries.players import (
    PLAYER_HISTORIES_SQL,
    PLAYER_STATS_SQL,
    player_stats,
)
from rookwatch.queries.screening import SUSPECTS_SQL, substitute_games_sql
from rookwatch.sources.store import read_table


def build_games_and_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Write slow games and player histories from the archives; return the histories."""
    output_dir = new_work_dir(spark, "games-and-histories")
    ingest.build_games_and_histories(
        spark, Dataset(spark, folder).archive_folder, output_dir
    )
    return read_table(spark, output_dir, "histories")


BUILD_GAMES_AND_HISTORIES_SQL = substitute_games_sql(
    PGN_GAMES_SQL, PLAYER_HISTORIES_SQL
)


def build_bots_and_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Write bot accounts and player metrics from the archives; return the metrics."""
    output_dir = new_work_dir(spark, "bots-and-stats")
    ingest.build_bots_and_player_stats(
        spark, Dataset(spark, folder).archive_folder, output_dir
    )
    return read_table(spark, output_dir, "player_stats")


BUILD_BOTS_AND_PLAYER_STATS_SQL = substitute_games_sql(PGN_GAMES_SQL, PLAYER_STATS_SQL)


def screen_players(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rating band summary, flagged players and suspects; return the suspects."""
    work_dir = stage_input_tables(spark, player_stats=player_stats(spark, folder))
    analysis.screen_players(spark, [work_dir, folder], work_dir)
    return read_table(spark, work_dir, "suspects")


SCREEN_PLAYERS_SQL = SUSPECTS_SQL


def confirm_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lookup requests and confirmed players; return the confirmed players."""
    work_dir = stage_input_tables(spark, suspects=Dataset(spark, folder).suspects)
    analysis.confirm_suspects(spark, [work_dir, folder], work_dir)
    return read_table(spark, work_dir, "confirmed")


CONFIRM_SUSPECTS_SQL = CONFIRMED_SQL


def compare_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cohort histories, move times and summary; return the summary."""
    data = Dataset(spark, folder)
    work_dir = stage_input_tables(
        spark,
        histories=player_histories(data.sides),
        bots=data.bots,
        player_stats=data.stats,
        confirmed=data.confirmed,
    )
    analysis.compare_cohorts(spark, [work_dir, folder], work_dir)
    return read_table(spark, work_dir, "cohort_summary")


COMPARE_COHORTS_SQL = COHORT_SUMMARY_SQL


def significance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the chart tables and t-test results; return the test results."""
    data = Dataset(spark, folder)
    work_dir = stage_input_tables(
        spark, player_stats=data.stats, cohort_summary=cohort_summary(data.compared)
    )
    analysis.significance_report(spark, [work_dir, folder], work_dir)
    return read_table(spark, work_dir, "cohort_tests")


SIGNIFICANCE_REPORT_SQL = COHORT_TTEST_SQL


def fair_play_study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the study end to end on the archives; return each player's verdict."""
    output_dir = new_work_dir(spark, "study")
    run_study(spark, Dataset(spark, folder).archive_folder, folder, output_dir)
    return read_table(spark, output_dir, "verdicts")


VERDICTS_SQL = f"""
WITH everyone AS (
    SELECT player, {COHORT_SQL} AS cohort
    FROM (SELECT DISTINCT player FROM ({PLAYER_GAMES_SQL}) WHERE player IS NOT NULL)),
paces AS (
    SELECT player, count(*) AS timed_games, avg(stddev) AS avg_move_stddev
    FROM ({OWN_SIDE_MOVE_TIMES_SQL}) JOIN everyone USING (player)
    WHERE cohort <> 'bot' GROUP BY player)
SELECT player,
       CASE WHEN cohort <> 'other' THEN cohort
            WHEN player IN (SELECT player FROM ({SUSPECTS_SQL})) THEN 'suspect'
            ELSE 'clear' END AS verdict,
       games_played, win_rate, elo_gain, coalesce(timed_games, 0) AS timed_games, avg_move_stddev
FROM everyone LEFT JOIN ({PLAYER_STATS_SQL}) USING (player) LEFT JOIN paces USING (player)"""

FAIR_PLAY_STUDY_SQL = substitute_games_sql(PGN_GAMES_SQL, VERDICTS_SQL)

MERGED_GAMES_SQL = f"""
WITH archived AS (SELECT * EXCLUDE (winner) FROM ({PGN_GAMES_SQL}))
SELECT *, if(game_id IN (SELECT game_id FROM games), 'replaced', 'inserted') AS origin FROM archived
UNION ALL SELECT *, 'kept' FROM games ANTI JOIN archived USING (game_id)"""


def merge_archive_games(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert archive games into a copy of the games table; return each game's merge status."""
    output_dir = new_work_dir(spark, "merged-games")
    incremental.merge_games(Dataset(spark, folder).games, output_dir)
    version = incremental.merge_games(pgn_games(spark, folder), output_dir)
    return incremental.read_games_with_merge_status(
        spark, output_dir, since=version
    ).select(
        "game_id",
        "origin",
        "white",
        "black",
        "result",
        "white_rating_diff",
        "black_rating_diff",
        "base_seconds",
        "termination",
        "stored_at",
    )


MERGE_ARCHIVE_GAMES_SQL = f"""
SELECT game_id, origin, white, black, result, white_rating_diff, black_rating_diff, base_seconds,
       termination, stored_at
FROM ({MERGED_GAMES_SQL})"""


def refresh_player_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update player totals with archive games; return the refreshed metrics."""
    output_dir = new_work_dir(spark, "player-totals")
    incremental.update_player_totals(Dataset(spark, folder).games, output_dir)
    version = incremental.update_player_totals(pgn_games(spark, folder), output_dir)
    return incremental.read_stats_with_games_added(spark, output_dir, since=version)


REFRESH_PLAYER_STATS_SQL = f"""
WITH merged AS ({MERGED_GAMES_SQL})
SELECT later.*, later.games_played - coalesce(earlier.games_played, 0) AS games_added
FROM ({substitute_games_sql("FROM merged", PLAYER_STATS_SQL)}) later
LEFT JOIN ({PLAYER_STATS_SQL}) earlier USING (player)"""
