"""Queries that filter, reshape, write and validate the games table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch.jobs.quarantine import check_games
from rookwatch.operators import games
from rookwatch.plans.lineage import new_work_dir
from rookwatch.queries.dataset import Dataset
from rookwatch.sources import layouts
from rookwatch.sources.store import read_table


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the games table with its declared schema."""
    return Dataset(spark, folder).games


PARQUET_SCAN_SQL = "SELECT * FROM games"


def slow_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return games with a base time above 300 seconds."""
    return games.slow_games(Dataset(spark, folder).games)


SLOW_GAMES_SQL = "SELECT * FROM games WHERE base_seconds > 300"


def games_at_time_control(spark: SparkSession, folder: str) -> DataFrame:
    """Return games with a base time of 600 seconds."""
    return games.timed_games(Dataset(spark, folder).games)


GAMES_AT_TIME_CONTROL_SQL = "SELECT * FROM games WHERE base_seconds = 600"

ALL_SIDES_SQL = """
SELECT game_id, side, player, opponent, result,
       CASE result WHEN '1-0' THEN 1 WHEN '0-1' THEN 0 WHEN '1/2-1/2' THEN 2 END AS result_code,
       coalesce(title = 'BOT', false) AS is_bot, elo, opponent_elo, rating_diff,
       opponent_rating_diff, base_seconds, started_at
FROM (
    SELECT game_id, 'White' AS side, white AS player, black AS opponent, result,
           white_title AS title, white_elo AS elo, black_elo AS opponent_elo,
           white_rating_diff AS rating_diff, black_rating_diff AS opponent_rating_diff,
           base_seconds, started_at
    FROM games
    UNION ALL
    SELECT game_id, 'Black', black, white,
           CASE result WHEN '1-0' THEN '0-1' WHEN '0-1' THEN '1-0' ELSE result END,
           black_title, black_elo, white_elo, black_rating_diff, white_rating_diff,
           base_seconds, started_at
    FROM games)"""


def player_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per slow game and side, from that player's perspective."""
    return Dataset(spark, folder).sides.drop("seat")


PLAYER_GAMES_SQL = f"SELECT * FROM ({ALL_SIDES_SQL}) WHERE base_seconds > 300"


def white_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return slow games from White's perspective."""
    return games.select_side(slow_games(spark, folder), "White").drop("seat")


WHITE_VIEW_SQL = f"SELECT * FROM ({PLAYER_GAMES_SQL}) WHERE side = 'White'"


def black_view(spark: SparkSession, folder: str) -> DataFrame:
    """Return slow games from Black's perspective."""
    return games.select_side(slow_games(spark, folder), "Black").drop("seat")


BLACK_VIEW_SQL = f"SELECT * FROM ({PLAYER_GAMES_SQL}) WHERE side = 'Black'"


def result_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return result codes (1 win, 0 loss, 2 draw) per game and side, for all time controls."""
    return games.explode_sides(Dataset(spark, folder).games).select(
        "game_id", "side", "result_code"
    )


RESULT_CODES_SQL = f"SELECT game_id, side, result_code FROM ({ALL_SIDES_SQL})"


def own_result(spark: SparkSession, folder: str) -> DataFrame:
    """Return results per game and side, for all time controls; `1-0` means that side won."""
    return games.explode_sides(Dataset(spark, folder).games).select(
        "game_id", "side", "result"
    )


OWN_RESULT_SQL = f"SELECT game_id, side, result FROM ({ALL_SIDES_SQL})"


def human_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sides of slow games that have a non-null player and no BOT title."""
    return games.filter_human_sides(player_games(spark, folder)).drop("is_bot")


HUMAN_GAMES_SQL = f"""
SELECT * EXCLUDE (is_bot) FROM ({PLAYER_GAMES_SQL}) WHERE NOT is_bot AND player IS NOT NULL"""


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write games partitioned by date, then read them back and summarize each partition."""
    path = new_work_dir(spark, "games-by-day")
    layouts.write_partitioned_by_date(Dataset(spark, folder).games, path)
    return layouts.summarize_date_partitions(
        layouts.read_partitioned_by_date(spark, path)
    )


PARQUET_SINK_SQL = """
SELECT coalesce(strftime(timezone('UTC', started_at), '%Y-%m-%d'), 'unknown') AS game_date,
       count(*) AS games, count(*) FILTER (base_seconds > 300) AS slow_games,
       CAST(coalesce(sum(length(movetext)), 0) AS BIGINT) AS movetext_chars,
       min(game_id) AS first_game_id, max(game_id) AS last_game_id
FROM games GROUP BY 1"""


def game_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid and quarantined games separately; return one row per game and failed check."""
    output_dir = new_work_dir(spark, "checked-games")
    check_games(spark, folder, output_dir)
    quarantined = read_table(spark, output_dir, "quarantined_games")
    return quarantined.select("game_id", F.explode("problems").alias("problem"))


GAME_CHECKS_SQL = """
SELECT game_id, 'missing_player' AS problem FROM games WHERE white IS NULL OR black IS NULL
UNION ALL SELECT game_id, 'self_play' FROM games WHERE white = black
UNION ALL SELECT game_id, 'bad_result' FROM games
    WHERE result IS NULL OR result NOT IN ('1-0', '0-1', '1/2-1/2', '*')
UNION ALL SELECT game_id, 'missing_rating' FROM games WHERE white_elo IS NULL OR black_elo IS NULL
UNION ALL SELECT game_id, 'missing_base' FROM games WHERE base_seconds IS NULL
UNION ALL SELECT game_id, 'change_against_result' FROM games
    WHERE result = '1-0' AND (white_rating_diff < 0 OR black_rating_diff > 0)
       OR result = '0-1' AND (black_rating_diff < 0 OR white_rating_diff > 0)
UNION ALL SELECT game_id, 'infraction_without_loser' FROM games
    WHERE termination = 'Rules infraction' AND (result IS NULL OR result NOT IN ('1-0', '0-1'))
UNION ALL SELECT game_id, 'no_clocks' FROM games
    WHERE base_seconds IS NOT NULL
      AND NOT regexp_matches(coalesce(movetext, ''), '%clk [0-9]+:[0-9]+:[0-9]+')"""
