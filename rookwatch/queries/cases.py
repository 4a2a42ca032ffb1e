"""Queries that compile case evidence and correct event standings."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.operators import cases
from rookwatch.queries.accounts import CONFIRMED_SQL
from rookwatch.queries.clocks import PLAYER_PACE_PROFILES_SQL
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.games import ALL_SIDES_SQL
from rookwatch.queries.screening import INFRACTION_PLAYERS_SQL, SUSPECTS_SQL
from rookwatch.queries.timelines import SCORE_OVER_EXPECTATION_SQL, WIN_STREAKS_SQL


def case_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of evidence per suspect, ranked by strength of evidence."""
    data = Dataset(spark, folder)
    return cases.build_case_files(data.games, data.suspects)


CASE_FILES_SQL = f"""
WITH evidence AS (
    SELECT player, by_stats, by_infraction, coalesce(infractions, 0) AS infractions, z,
           coalesce(wins, 0) AS longest_streak, coalesce(moves, 0) AS moves, variation
    FROM ({SUSPECTS_SQL})
    LEFT JOIN ({INFRACTION_PLAYERS_SQL}) USING (player)
    LEFT JOIN ({SCORE_OVER_EXPECTATION_SQL}) USING (player)
    LEFT JOIN ({WIN_STREAKS_SQL}) USING (player)
    LEFT JOIN ({PLAYER_PACE_PROFILES_SQL}) USING (player)),
files AS (
    SELECT *, if(by_stats, ['flagged'], []) || if(infractions >= 2, ['repeated_infractions'], [])
              || if(z >= 3, ['above_expectation'], [])
              || if(longest_streak >= 10, ['long_streak'], [])
              || if(variation < 0.5 AND moves >= 100, ['even_pace'], []) AS signals
    FROM evidence)
SELECT *, row_number() OVER (ORDER BY len(signals) DESC, round(z, 6) DESC, player) AS place
FROM files"""


def corrected_standings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's top three players, scoring confirmed players' games as forfeits."""
    data = Dataset(spark, folder)
    return cases.compute_corrected_standings(data.games, data.confirmed)


CORRECTED_STANDINGS_SQL = f"""
WITH confirmed AS ({CONFIRMED_SQL}),
sides AS (
    SELECT event, player, CAST([0, 1, 0.5][result_code + 1] AS DOUBLE) AS earned,
           if(opponent IN (FROM confirmed), 1, earned) AS due
    FROM ({ALL_SIDES_SQL}) JOIN games USING (game_id)
    WHERE event IS NOT NULL AND player IS NOT NULL AND result_code IS NOT NULL)
SELECT event, player, count(*) AS games, sum(due) AS points, sum(due - earned) AS restored,
       CAST(row_number() OVER (PARTITION BY event ORDER BY points DESC, count(*), player) AS INT)
           AS place
FROM sides ANTI JOIN confirmed USING (player) GROUP BY event, player QUALIFY place <= 3"""
