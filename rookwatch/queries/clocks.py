"""Queries for clock readings, move times and pace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch.functions.clocks import readings
from rookwatch.operators import move_times as times
from rookwatch.operators import pace
from rookwatch.operators.cohorts import (
    exclude_cohort,
    filter_cohort_sides,
    exclude_cohort_sides,
)
from rookwatch.operators.games import explode_sides, timed_games
from rookwatch.queries.cohorts import COHORT_SQL, build_t_test_sql
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.games import PLAYER_GAMES_SQL
from rookwatch.queries.players import BOT_ACCOUNTS_SQL, RATING_BANDS_SQL
from rookwatch.queries.screening import FLAGGED_PLAYERS_SQL


def clock_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's clock readings as strings."""
    readings_col = readings(F.col("movetext")).alias("readings")
    return Dataset(spark, folder).games.select("game_id", readings_col)


CLOCK_READINGS_SQL = """
SELECT game_id,
       regexp_extract_all(coalesce(movetext, ''), '%clk ([0-9]+:[0-9]+:[0-9]+)', 1) AS readings
FROM games"""

SINGLE_READINGS_SQL = f"""
WITH texts AS (
    SELECT game_id, generate_subscripts(readings, 1) AS ply, unnest(readings) AS reading
    FROM ({CLOCK_READINGS_SQL})),
seconds AS (
    SELECT game_id, ply, if(ply % 2 = 1, 'White', 'Black') AS side, (ply + 1) // 2 AS move_number,
           CAST(string_split(reading, ':') AS BIGINT[]) AS parts,
           3600 * parts[1] + 60 * parts[2] + parts[3] AS clock
    FROM texts)
SELECT *, lag(clock) OVER (PARTITION BY game_id, side ORDER BY ply) - clock AS used,
       abs(used) AS move_time
FROM seconds"""


def clock_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each game's clock readings in seconds."""
    return times.with_clocks(Dataset(spark, folder).games).select("game_id", "clocks")


CLOCK_SECONDS_SQL = f"""
SELECT game_id, coalesce(list(clock ORDER BY ply) FILTER (clock IS NOT NULL), []) AS clocks
FROM games LEFT JOIN ({SINGLE_READINGS_SQL}) USING (game_id) GROUP BY game_id"""

SIDE_CLOCKS_SQL = f"""
SELECT game_id, side,
       coalesce(list(clock ORDER BY ply) FILTER (clock IS NOT NULL), []) AS clocks,
       coalesce(list(move_time ORDER BY ply) FILTER (move_time IS NOT NULL), []) AS move_times,
       count(move_time) AS moves, if(moves > 1, avg(move_time), 0) AS mean,
       if(moves > 1, stddev_samp(move_time), 0) AS stddev
FROM (SELECT game_id, unnest(['White', 'Black']) AS side FROM games)
LEFT JOIN ({SINGLE_READINGS_SQL}) USING (game_id, side) GROUP BY game_id, side"""


def clocks_by_side(spark: SparkSession, folder: str) -> DataFrame:
    """Return clock readings in seconds per game and side."""
    return times.extract_side_clocks(Dataset(spark, folder).games).select(
        "game_id", "side", "clocks"
    )


CLOCKS_BY_SIDE_SQL = f"SELECT game_id, side, clocks FROM ({SIDE_CLOCKS_SQL})"


def move_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return clock readings and move times per game and side."""
    return times.with_move_times(clocks_by_side(spark, folder)).drop("mean", "stddev")


MOVE_TIMES_SQL = f"SELECT game_id, side, clocks, move_times FROM ({SIDE_CLOCKS_SQL})"


def move_time_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the move-time mean and standard deviation per game and side."""
    return times.with_move_times(clocks_by_side(spark, folder)).drop(
        "clocks", "move_times"
    )


MOVE_TIME_MOMENTS_SQL = f"SELECT game_id, side, mean, stddev FROM ({SIDE_CLOCKS_SQL})"


def game_move_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both sides' move-time mean and standard deviation, one row per game."""
    return times.game_move_time_stats(Dataset(spark, folder).games)


GAME_MOVE_TIME_STATS_SQL = f"""
SELECT game_id,
       max(mean) FILTER (side = 'White') AS white_mean,
       max(stddev) FILTER (side = 'White') AS white_stddev,
       max(mean) FILTER (side = 'Black') AS black_mean,
       max(stddev) FILTER (side = 'Black') AS black_stddev
FROM ({SIDE_CLOCKS_SQL}) GROUP BY game_id"""


def flatten_move_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four move-time statistics of each 600-second game as flat columns."""
    return times.game_move_time_stats(timed_games(Dataset(spark, folder).games))


FLATTEN_MOVE_TIMES_SQL = f"""
SELECT * FROM ({GAME_MOVE_TIME_STATS_SQL})
WHERE game_id IN (SELECT game_id FROM games WHERE base_seconds = 600)"""

TIMED_SIDES_SQL = f"""
SELECT * FROM ({PLAYER_GAMES_SQL}) WHERE base_seconds = 600 AND player IS NOT NULL"""


def own_side_move_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute move-time statistics per player and 600-second game."""
    return times.compute_side_move_time_stats(timed_games(Dataset(spark, folder).games))


OWN_SIDE_MOVE_TIMES_SQL = f"""
SELECT player, game_id, side, mean, stddev, CAST(moves AS INT) AS moves
FROM ({TIMED_SIDES_SQL}) JOIN ({SIDE_CLOCKS_SQL}) USING (game_id, side)"""


def bot_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bot's 600-second games from its perspective."""
    data = Dataset(spark, folder)
    return filter_cohort_sides(_get_timed_sides(data), data.bots)


BOT_GAMES_SQL = (
    f"SELECT * FROM ({TIMED_SIDES_SQL}) WHERE player IN ({BOT_ACCOUNTS_SQL})"
)


def confirmed_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return each confirmed non-bot player's 600-second games from their perspective."""
    data = Dataset(spark, folder)
    return filter_cohort_sides(
        _get_timed_sides(data), exclude_cohort(data.confirmed, data.bots)
    )


CONFIRMED_GAMES_SQL = (
    f"SELECT * FROM ({TIMED_SIDES_SQL}) WHERE {COHORT_SQL} = 'confirmed'"
)


def other_games(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `other` cohort's 600-second games from each player's perspective."""
    data = Dataset(spark, folder)
    return exclude_cohort_sides(_get_timed_sides(data), data.labels)


OTHER_GAMES_SQL = f"SELECT * FROM ({TIMED_SIDES_SQL}) WHERE {COHORT_SQL} = 'other'"


def bot_move_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute both sides' move-time statistics for each bot's 600-second games."""
    data = Dataset(spark, folder)
    return times.bot_move_times(data.games, data.bots)


BOT_MOVE_TIMES_SQL = f"""
SELECT player, game_id, side, base_seconds, white_mean, white_stddev, black_mean, black_stddev
FROM ({BOT_GAMES_SQL}) JOIN ({GAME_MOVE_TIME_STATS_SQL}) USING (game_id)"""


def confirmed_move_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute move-time statistics per confirmed non-bot player and 600-second game."""
    data = Dataset(spark, folder)
    return times.confirmed_move_times(data.games, data.bots, data.confirmed)


CONFIRMED_MOVE_TIMES_SQL = f"""
SELECT * EXCLUDE (moves) FROM ({OWN_SIDE_MOVE_TIMES_SQL}) WHERE {COHORT_SQL} = 'confirmed'"""


def other_move_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute move-time statistics per player and 600-second game for the `other` cohort."""
    data = Dataset(spark, folder)
    return times.other_move_times(data.games, data.bots, data.confirmed)


OTHER_MOVE_TIMES_SQL = f"""
SELECT * EXCLUDE (moves) FROM ({OWN_SIDE_MOVE_TIMES_SQL}) WHERE {COHORT_SQL} = 'other'"""


def player_pace_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each player's move times across their 600-second games."""
    return pace.build_pace_profiles(Dataset(spark, folder).games)


PLAYER_PACE_PROFILES_SQL = f"""
SELECT player, count(DISTINCT (game_id, side)) AS games, count(*) AS moves, avg(move_time) AS mean,
       stddev_samp(move_time) AS stddev, quantile_disc(move_time, 0.5) AS p50,
       stddev / nullif(mean, 0) AS variation, avg(CAST(move_time <= 1 AS INT)) AS instant_share
FROM ({TIMED_SIDES_SQL}) JOIN ({SINGLE_READINGS_SQL}) USING (game_id, side)
WHERE move_time IS NOT NULL GROUP BY player"""


def steady_pace_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Find non-bot players with unusually low move-time variation for their rating band."""
    data = Dataset(spark, folder)
    return pace.steady_pace_suspects(
        pace.build_pace_profiles(data.games), data.stats, data.bots
    )


STEADY_PACE_SUSPECTS_SQL = f"""
WITH paced AS (
    SELECT player, band, moves, variation,
           20 * count(*) OVER (PARTITION BY band ORDER BY variation)
               >= count(*) OVER (PARTITION BY band) AS reached
    FROM ({PLAYER_PACE_PROFILES_SQL}) JOIN ({RATING_BANDS_SQL}) USING (player)
    WHERE moves >= 100 AND variation IS NOT NULL AND band IS NOT NULL
      AND player NOT IN ({BOT_ACCOUNTS_SQL}))
SELECT player, band, moves, variation,
       min(variation) FILTER (reached) OVER (PARTITION BY band) AS variation_limit,
       player IN (SELECT player FROM ({FLAGGED_PLAYERS_SQL})) AS flagged
FROM paced QUALIFY variation <= variation_limit"""


def think_time_by_move(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate think time by cohort and move number."""
    data = Dataset(spark, folder)
    return pace.think_time_by_move(data.games, data.labels)


THINK_TIME_BY_MOVE_SQL = f"""
SELECT cohort, CAST(move_number AS INT) AS move_number, count(*) AS moves,
       avg(greatest(used + increment_seconds, 0)) AS mean,
       stddev_samp(greatest(used + increment_seconds, 0)) AS stddev, avg(clock) AS mean_clock
FROM (SELECT game_id, side, {COHORT_SQL} AS cohort FROM ({TIMED_SIDES_SQL}))
JOIN ({SINGLE_READINGS_SQL}) USING (game_id, side) JOIN games USING (game_id)
WHERE used IS NOT NULL AND increment_seconds IS NOT NULL GROUP BY 1, 2"""


def approx_move_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute percentiles of individual move times by cohort and base time."""
    data = Dataset(spark, folder)
    return pace.compute_move_time_quantiles(data.games, data.labels)


APPROX_MOVE_TIME_QUANTILES_SQL = f"""
SELECT cohort, base_seconds, moves, times[(10 * moves + 99) // 100] AS p10,
       times[(50 * moves + 99) // 100] AS p50, times[(90 * moves + 99) // 100] AS p90,
       times[(99 * moves + 99) // 100] AS p99
FROM (
    SELECT cohort, base_seconds, count(*) AS moves, list(move_time ORDER BY move_time) AS times
    FROM (SELECT *, {COHORT_SQL} AS cohort FROM ({PLAYER_GAMES_SQL}) WHERE player IS NOT NULL)
    JOIN ({SINGLE_READINGS_SQL}) USING (game_id, side)
    WHERE move_time IS NOT NULL GROUP BY 1, 2)"""


def move_time_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Run t-tests on move-time mean and standard deviation for `confirmed` vs. `other` players."""
    data = Dataset(spark, folder)
    return pace.run_move_time_t_test(data.games, data.labels)


MOVE_TIME_SUMMARY_SQL = f"""
WITH per_player AS (
    SELECT player, avg(mean) AS mean, avg(stddev) AS stddev
    FROM ({OWN_SIDE_MOVE_TIMES_SQL}) WHERE moves > 1 GROUP BY player),
metrics AS (
    SELECT cohort, unnest(['mean', 'stddev']) AS metric, unnest([mean, stddev]) AS value
    FROM (VALUES ('confirmed'), ('other')) cohorts(cohort)
    LEFT JOIN (SELECT *, {COHORT_SQL} AS cohort FROM per_player) USING (cohort))
SELECT cohort, metric, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS stddev
FROM metrics GROUP BY cohort, metric"""

MOVE_TIME_TTEST_SQL = build_t_test_sql(MOVE_TIME_SUMMARY_SQL)


def _get_timed_sides(data: Dataset) -> DataFrame:
    return explode_sides(timed_games(data.games)).drop("seat")
