"""Queries that screen players by their results."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.operators import screening
from rookwatch.operators.players import sort_by_win_rate
from rookwatch.queries.archives import PGN_GAMES_SQL, pgn_games
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.games import HUMAN_GAMES_SQL, PLAYER_GAMES_SQL
from rookwatch.queries.players import (
    PLAYER_STATS_SQL,
    RATING_BANDS_SQL,
    player_stats,
    build_ratio_sql,
)

STEADY_GAIN_SQL = "elo_gain > 6 * games_played AND elo_gain < 10 * games_played"


def substitute_games_sql(games_sql: str, query_sql: str) -> str:
    """Wrap `query_sql` with a CTE that shadows the `games` table with `games_sql`."""
    return f"WITH games AS ({games_sql}) SELECT * FROM ({query_sql})"


def band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for win rate and rating gain per rating band."""
    return screening.band_summary(player_stats(spark, data_dir))


BAND_VALUES_SQL = f"""
SELECT band, unnest(['win_rate', 'elo_gain']) AS metric, unnest([win_rate, elo_gain]) AS value
FROM (VALUES ('beginner'), ('intermediate'), ('advanced')) bands(band)
LEFT JOIN ({RATING_BANDS_SQL}) USING (band)"""

BAND_SUMMARY_SQL = f"""
SELECT band, metric, count(value) AS n, quantile_disc(value, 0.5) AS p50,
       quantile_disc(value, 0.75) AS p75, max(value) AS max, avg(value) AS mean,
       stddev_samp(value) AS stddev
FROM ({BAND_VALUES_SQL}) GROUP BY band, metric"""


def approx_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of win rate and rating gain per rating band."""
    return screening.approx_band_summary(player_stats(spark, data_dir))


def screening_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the screening thresholds from the advanced rating band."""
    return screening.compute_screening_thresholds(player_stats(spark, data_dir))


SCREENING_LIMITS_SQL = f"""
SELECT count(*) AS players, quantile_disc(win_rate, 0.75) AS win_rate_limit,
       quantile_disc(elo_gain, 0.75) + stddev_samp(elo_gain) AS elo_gain_limit
FROM ({PLAYER_STATS_SQL}) WHERE avg_elo > 1900"""

WIN_RATE_LIMIT_SQL = f"SELECT win_rate_limit FROM ({SCREENING_LIMITS_SQL})"


def high_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players in any rating band who meet the win-rate threshold."""
    return screening.high_win_rate(Dataset(spark, data_dir).stats)


HIGH_WIN_RATE_SQL = (
    f"SELECT * FROM ({PLAYER_STATS_SQL}) WHERE win_rate >= ({WIN_RATE_LIMIT_SQL})"
)


def steady_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players whose average gain is between six and ten rating points per game."""
    return player_stats(spark, data_dir).filter(screening.has_steady_gain())


STEADY_GAINERS_SQL = f"SELECT * FROM ({PLAYER_STATS_SQL}) WHERE {STEADY_GAIN_SQL}"


def flagged_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active players with a high win rate and steady rating gain, highest win rate first."""
    return sort_by_win_rate(screening.flagged_players(Dataset(spark, data_dir).stats))


FLAGGED_PLAYERS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY win_rate DESC, player) AS place
FROM ({HIGH_WIN_RATE_SQL}) WHERE games_played > 10 AND {STEADY_GAIN_SQL}"""


def infraction_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The players who lost a slow game through a rules infraction."""
    return screening.find_infraction_players(Dataset(spark, data_dir).games)


INFRACTIONS_SQL = """
SELECT game_id, CASE result WHEN '1-0' THEN black WHEN '0-1' THEN white END AS player, started_at
FROM games WHERE base_seconds > 300 AND termination = 'Rules infraction' AND player IS NOT NULL"""

INFRACTION_PLAYERS_SQL = f"""
SELECT player, count(*) AS infractions FROM ({INFRACTIONS_SQL}) GROUP BY player"""


def suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players who were flagged by their metrics or lost due to a rules infraction."""
    return Dataset(spark, data_dir).suspects


SUSPECTS_SQL = f"""
SELECT player, place IS NOT NULL AS by_stats, infractions IS NOT NULL AS by_infraction
FROM ({FLAGGED_PLAYERS_SQL}) FULL JOIN ({INFRACTION_PLAYERS_SQL}) USING (player)"""


def rolling_window_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rolling 14-day windows in which a player meets the flagging rule."""
    dataset = Dataset(spark, data_dir)
    return screening.flag_rolling_windows(dataset.games, player_stats(spark, data_dir))


ROLLING_WINDOW_FLAGS_SQL = f"""
WITH sides AS (
    SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS game_date
    FROM ({HUMAN_GAMES_SQL}) WHERE started_at IS NOT NULL),
stretches AS (
    SELECT player, end_date, count(*) AS games_played,
           {build_ratio_sql("count(*) FILTER (result_code = 1)", "count(*)")} AS win_rate,
           CAST(sum(rating_diff) AS BIGINT) AS elo_gain
    FROM (SELECT DISTINCT player, game_date AS end_date FROM sides) JOIN sides USING (player)
    WHERE game_date BETWEEN end_date - 13 AND end_date GROUP BY player, end_date)
SELECT * FROM stretches
WHERE games_played > 10 AND win_rate >= ({WIN_RATE_LIMIT_SQL}) AND {STEADY_GAIN_SQL}"""


def respelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics for accounts that played under multiple case variants of their name."""
    return screening.aggregate_name_variants(Dataset(spark, data_dir).games)


RESPELLED_ACCOUNTS_SQL = f"""
WITH lowered AS (SELECT * REPLACE (lower(white) AS white, lower(black) AS black) FROM games),
counted AS (
    SELECT lower(player) AS player, count(*) AS spellings FROM ({PLAYER_STATS_SQL}) GROUP BY 1)
SELECT player AS account, * EXCLUDE (player),
       (games_played > 10 AND win_rate >= ({WIN_RATE_LIMIT_SQL}) AND {STEADY_GAIN_SQL}) IS TRUE
           AS flagged
FROM counted JOIN ({substitute_games_sql("FROM lowered", PLAYER_STATS_SQL)}) USING (player)
WHERE spellings > 1"""


def suspect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare suspects in the archives' new games with suspects in the stored games."""
    return screening.suspect_changes(
        Dataset(spark, data_dir).games, pgn_games(spark, data_dir)
    )


SUSPECT_CHANGES_SQL = f"""
WITH new_games AS (SELECT * FROM ({PGN_GAMES_SQL}) ANTI JOIN games USING (game_id))
SELECT player,
       CASE WHEN earlier.by_stats IS NULL THEN 'new' WHEN later.by_stats IS NOT NULL THEN 'repeat'
            WHEN player IN (
                SELECT player FROM ({substitute_games_sql("FROM new_games", PLAYER_GAMES_SQL)}))
            THEN 'cleared' ELSE 'absent' END AS trend,
       old_stats.win_rate AS old_win_rate, new_stats.win_rate AS new_win_rate
FROM ({SUSPECTS_SQL}) earlier
FULL JOIN ({substitute_games_sql("FROM new_games", SUSPECTS_SQL)}) later USING (player)
LEFT JOIN ({PLAYER_STATS_SQL}) old_stats USING (player)
LEFT JOIN ({substitute_games_sql("FROM new_games", PLAYER_STATS_SQL)}) new_stats USING (player)"""
