"""Time-series queries over each player's games."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.operators import timelines
from rookwatch.operators.games import explode_sides
from rookwatch.queries.clocks import SINGLE_READINGS_SQL
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.games import ALL_SIDES_SQL, HUMAN_GAMES_SQL, PLAYER_GAMES_SQL

_GAME_ORDER_SQL = "ORDER BY started_at, game_id, side DESC"


def rating_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rating discontinuities between a player's consecutive games, at any time control."""
    return timelines.find_rating_discontinuities(
        explode_sides(Dataset(spark, data_dir).games)
    )


RATING_BREAKS_SQL = f"""
SELECT game_id, side, player, lag(game_id) OVER timeline AS previous_game_id,
       lag(CAST(elo AS BIGINT) + rating_diff) OVER timeline AS expected_elo, elo,
       elo - expected_elo AS gap
FROM ({ALL_SIDES_SQL}) WHERE player IS NOT NULL AND started_at IS NOT NULL
WINDOW timeline AS (PARTITION BY player {_GAME_ORDER_SQL})
QUALIFY gap <> 0"""


def win_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each human player's longest win streak."""
    return timelines.compute_win_streaks(Dataset(spark, data_dir).sides)


WIN_STREAKS_SQL = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY player {_GAME_ORDER_SQL}) AS number,
           number - row_number() OVER (PARTITION BY player, result_code {_GAME_ORDER_SQL}) AS run
    FROM ({HUMAN_GAMES_SQL}) WHERE started_at IS NOT NULL)
SELECT player, count(*) AS wins, arg_min(game_id, number) AS first_game_id,
       arg_max(game_id, number) AS last_game_id, CAST(sum(rating_diff) AS BIGINT) AS elo_gain,
       count(*) OVER (PARTITION BY player) AS streaks
FROM runs WHERE result_code = 1 GROUP BY player, run
QUALIFY row_number() OVER (PARTITION BY player ORDER BY count(*) DESC, run) = 1"""


def rating_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active human player's maximum rating drawdown, rise and rebound."""
    return timelines.compute_rating_swings(Dataset(spark, data_dir).sides)


RATING_SWINGS_SQL = f"""
SELECT player, count(*) AS games, max(fall) AS max_fall, max(rise) AS max_rise,
       max(least(fall, rise)) AS rebound
FROM (
    SELECT player, max(elo) OVER timeline - CAST(elo AS BIGINT) AS fall,
           max(elo) OVER (timeline ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
               - CAST(elo AS BIGINT) AS rise
    FROM ({HUMAN_GAMES_SQL}) WHERE started_at IS NOT NULL AND elo IS NOT NULL
    WINDOW timeline AS (PARTITION BY player {_GAME_ORDER_SQL}))
GROUP BY player HAVING count(*) > 10"""


def overlapping_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find human players with concurrent slow games, a sign of relayed moves."""
    return timelines.find_overlapping_games(Dataset(spark, data_dir).games)


OVERLAPPING_GAMES_SQL = f"""
WITH lengths AS (
    SELECT game_id, sum(greatest(used + coalesce(increment_seconds, 0), 0)) AS seconds
    FROM ({SINGLE_READINGS_SQL}) JOIN games USING (game_id) GROUP BY game_id HAVING seconds > 0),
periods AS (
    SELECT player, started_at, started_at + to_seconds(seconds) AS ended_at,
           row_number() OVER (PARTITION BY player {_GAME_ORDER_SQL}) AS number
    FROM ({HUMAN_GAMES_SQL}) JOIN lengths USING (game_id) WHERE started_at IS NOT NULL),
starts AS (
    SELECT player, count(*) AS in_progress FROM periods a JOIN periods b USING (player)
    WHERE b.number <= a.number AND b.ended_at > a.started_at GROUP BY player, a.number)
SELECT player, count(*) AS games, count(*) FILTER (in_progress > 1) AS overlapping_starts,
       max(in_progress) AS most_at_once
FROM starts GROUP BY player HAVING most_at_once > 1"""


def daily_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's daily open, high, low and close ratings and rating gain."""
    return timelines.daily_ratings(Dataset(spark, data_dir).sides)


DAILY_RATINGS_SQL = f"""
WITH sides AS (
    SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS game_date,
           CAST(coalesce(rating_diff, 0) AS BIGINT) AS change
    FROM ({PLAYER_GAMES_SQL})
    WHERE player IS NOT NULL AND started_at IS NOT NULL AND elo IS NOT NULL)
SELECT player, game_date, count(*) AS games, first(elo {_GAME_ORDER_SQL}) AS open_elo,
       last(elo + change {_GAME_ORDER_SQL}) AS close_elo, min(elo) AS low_elo, max(elo) AS high_elo,
       CAST(sum(change) AS BIGINT) AS elo_gain,
       CAST(sum(sum(change)) OVER (PARTITION BY player ORDER BY game_date) AS BIGINT)
           AS running_gain
FROM sides GROUP BY player, game_date"""


def score_over_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each active human player's actual score with their Elo expected score."""
    return timelines.compute_score_over_expectation(Dataset(spark, data_dir).sides)


SCORE_OVER_EXPECTATION_SQL = f"""
SELECT player, count(*) AS games, CAST(sum([0, 1, 0.5][result_code + 1]) AS DOUBLE) AS score,
       sum(e) AS expected,
       CASE WHEN sum(e * (1 - e)) >= 1e-9 THEN (score - expected) / sqrt(sum(e * (1 - e))) END AS z
FROM (
    SELECT *, 1 / (1 + 10 ** ((CAST(opponent_elo AS DOUBLE) - elo) / 400)) AS e
    FROM ({HUMAN_GAMES_SQL}))
WHERE result_code IS NOT NULL AND e IS NOT NULL GROUP BY player HAVING count(*) > 10"""
