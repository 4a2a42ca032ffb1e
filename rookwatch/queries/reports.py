"""Queries that prepare tables for charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch.operators import reports
from rookwatch.queries.clocks import BOT_MOVE_TIMES_SQL, bot_move_times
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.players import PLAYER_STATS_SQL, player_stats


def elo_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count players per floored average rating and number the rows by ascending rating."""
    return reports.elo_distribution(player_stats(spark, data_dir))


ELO_DISTRIBUTION_SQL = f"""
SELECT CAST(floor(avg_elo) AS BIGINT) AS elo, count(*) AS players,
       row_number() OVER (ORDER BY elo) AS place
FROM ({PLAYER_STATS_SQL}) WHERE avg_elo IS NOT NULL GROUP BY elo"""


def elo_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating distribution, sorted by rating for a line chart."""
    return reports.count_players_per_rating(player_stats(spark, data_dir)).orderBy(
        "elo"
    )


ELO_CURVE_SQL = f"SELECT elo, players FROM ({ELO_DISTRIBUTION_SQL}) ORDER BY elo"


def termination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count slow games per base time, pivoted by termination reason."""
    return reports.termination_counts(Dataset(spark, data_dir).games)


TERMINATION_COUNTS_SQL = """
SELECT base_seconds, count(*) FILTER (termination = 'Normal') AS normal,
       count(*) FILTER (termination = 'Time forfeit') AS time_forfeit,
       count(*) FILTER (termination = 'Abandoned') AS abandoned,
       count(*) FILTER (termination = 'Rules infraction') AS rules_infraction,
       count(*) FILTER (termination = 'Unterminated') AS unterminated,
       count(*) - normal - time_forfeit - abandoned - rules_infraction - unterminated AS unlisted
FROM games WHERE base_seconds > 300 GROUP BY base_seconds"""


def top_infraction_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten base times with the most games ended by a rules infraction."""
    return reports.top_infraction_controls(termination_counts(spark, data_dir))


TOP_INFRACTION_CONTROLS_SQL = f"""
SELECT base_seconds, rules_infraction,
       CAST(row_number() OVER (ORDER BY rules_infraction DESC, base_seconds) AS INT) AS place
FROM ({TERMINATION_COUNTS_SQL}) QUALIFY place <= 10"""


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null numeric player metrics with 0."""
    return reports.fill_missing(player_stats(spark, data_dir))


FILL_MISSING_SQL = f"""
SELECT player, games_played, win_rate, coalesce(avg_elo, 0) AS avg_elo,
       coalesce(avg_opponent_elo, 0) AS avg_opponent_elo, coalesce(elo_gain, 0) AS elo_gain
FROM ({PLAYER_STATS_SQL})"""

_TRUNCATED_COLUMNS_SQL = """player, games_played, CAST(trunc(win_rate) AS BIGINT) AS win_rate,
    CAST(trunc(avg_elo) AS BIGINT) AS avg_elo,
    CAST(trunc(avg_opponent_elo) AS BIGINT) AS avg_opponent_elo, elo_gain"""


def truncate_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate player metrics to integers, preserving nulls."""
    return reports.truncate_numbers(player_stats(spark, data_dir))


TRUNCATE_NUMBERS_SQL = f"SELECT {_TRUNCATED_COLUMNS_SQL} FROM ({PLAYER_STATS_SQL})"


def whole_number_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare player metrics for charting by filling nulls with 0 and truncating to integers."""
    return reports.truncate_numbers(fill_missing(spark, data_dir))


WHOLE_NUMBER_REPORT_SQL = f"SELECT {_TRUNCATED_COLUMNS_SQL} FROM ({FILL_MISSING_SQL})"


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of bot move times in a deterministic order."""
    move_times = bot_move_times(spark, data_dir)
    white_first = F.desc("side")
    top_rows = reports.select_top_n(move_times, "player", "game_id", white_first)
    return top_rows.select("place", *move_times.columns)


PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY player, game_id, side DESC) AS INT) AS place, *
FROM ({BOT_MOVE_TIMES_SQL}) QUALIFY place <= 5"""
