"""Queries that assign players to cohorts and compare the cohorts."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.operators import cohorts, significance
from rookwatch.operators.cohorts import (
    filter_to_cohort,
    exclude_cohort,
    filter_cohort_sides,
    exclude_cohort_sides,
)
from rookwatch.operators.histories import player_histories
from rookwatch.operators.players import filter_active_players
from rookwatch.queries.accounts import CONFIRMED_SQL
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.players import (
    ACTIVE_PLAYERS_SQL,
    BOT_ACCOUNTS_SQL,
    PLAYER_HISTORIES_SQL,
)

COHORT_SQL = f"""CASE WHEN player IN ({BOT_ACCOUNTS_SQL}) THEN 'bot'
    WHEN player IN ({CONFIRMED_SQL}) THEN 'confirmed' WHEN player IS NOT NULL THEN 'other' END"""


def build_t_test_sql(summary_sql: str) -> str:
    """Build pooled t-test SQL, using midpoint integration of the t density for the p-value."""
    return f"""
WITH summary AS ({summary_sql}),
pooled AS (
    SELECT metric, a.n AS n_other, b.n AS n_confirmed, a.mean AS mean_other,
           b.mean AS mean_confirmed,
           (a.n - 1) * a.stddev ** 2 + (b.n - 1) * b.stddev ** 2 AS squares,
           CASE WHEN squares > 0 THEN a.n + b.n - 2 END AS dof,
           (a.mean - b.mean) / sqrt(squares / dof * (1 / a.n + 1 / b.n)) AS t,
           atan(abs(t) / sqrt(dof)) AS angle
    FROM summary a JOIN summary b USING (metric)
    WHERE a.cohort = 'other' AND b.cohort = 'confirmed'),
tested AS (
    SELECT *, exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * (pi() - 2 * angle)
              * list_avg([2 * x * cos(angle + (pi() / 2 - angle) * x * x) ** (dof - 1)
                          FOR x IN [(i + 0.5) / 100000 FOR i IN range(100000)]]) AS tail
    FROM pooled)
SELECT * EXCLUDE (squares, angle, tail), if(tail < 1e-300, 0, tail) AS p_value FROM tested"""


def cohort_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's game history, labelled `bot`, `confirmed` or `other`."""
    data = Dataset(spark, folder)
    labelled_histories = player_histories(data.sides).join(
        data.labels, "player", "left"
    )
    columns = "player", "cohort", "game_ids", "opponents", "results"
    return labelled_histories.fillna(cohorts.OTHER, "cohort").select(*columns)


COHORT_HISTORIES_SQL = f"""
SELECT player, {COHORT_SQL} AS cohort, game_ids, opponents, results FROM ({PLAYER_HISTORIES_SQL})"""


def bot_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return game histories for bot accounts."""
    data = Dataset(spark, folder)
    return player_histories(filter_cohort_sides(data.sides, data.bots))


BOT_HISTORIES_SQL = (
    f"SELECT * FROM ({PLAYER_HISTORIES_SQL}) WHERE player IN ({BOT_ACCOUNTS_SQL})"
)


def human_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return game histories for non-bot accounts."""
    data = Dataset(spark, folder)
    return player_histories(exclude_cohort_sides(data.sides, data.bots))


HUMAN_HISTORIES_SQL = f"""
SELECT * FROM ({PLAYER_HISTORIES_SQL}) WHERE player NOT IN ({BOT_ACCOUNTS_SQL})"""


def confirmed_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return game histories for confirmed players, excluding bots."""
    data = Dataset(spark, folder)
    return player_histories(
        filter_cohort_sides(data.sides, exclude_cohort(data.confirmed, data.bots))
    )


CONFIRMED_HISTORIES_SQL = (
    f"SELECT * FROM ({HUMAN_HISTORIES_SQL}) WHERE player IN ({CONFIRMED_SQL})"
)


def other_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Return game histories for players who are neither bots nor confirmed."""
    data = Dataset(spark, folder)
    return player_histories(exclude_cohort_sides(data.sides, data.labels))


OTHER_HISTORIES_SQL = (
    f"SELECT * FROM ({HUMAN_HISTORIES_SQL}) WHERE player NOT IN ({CONFIRMED_SQL})"
)


def confirmed_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for active confirmed players."""
    data = Dataset(spark, folder)
    return filter_to_cohort(filter_active_players(data.stats), data.confirmed)


CONFIRMED_STATS_SQL = (
    f"SELECT * FROM ({ACTIVE_PLAYERS_SQL}) WHERE player IN ({CONFIRMED_SQL})"
)


def other_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return metrics for active players who are not confirmed."""
    data = Dataset(spark, folder)
    return exclude_cohort(filter_active_players(data.stats), data.confirmed)


OTHER_STATS_SQL = (
    f"SELECT * FROM ({ACTIVE_PLAYERS_SQL}) WHERE player NOT IN ({CONFIRMED_SQL})"
)


def comparison_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return each active player's cohort, win rate, average Elo and Elo gain."""
    return Dataset(spark, folder).compared


COMPARISON_COLUMNS_SQL = f"""
SELECT player, if(player IN ({CONFIRMED_SQL}), 'confirmed', 'other') AS cohort,
       win_rate, avg_elo, elo_gain
FROM ({ACTIVE_PLAYERS_SQL})"""

COHORT_VALUES_SQL = f"""
SELECT cohort, player, unnest(['win_rate', 'avg_elo', 'elo_gain']) AS metric,
       unnest([win_rate, avg_elo, elo_gain]) AS value
FROM (VALUES ('confirmed'), ('other')) cohorts(cohort)
LEFT JOIN ({COMPARISON_COLUMNS_SQL}) USING (cohort)"""


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the active players in the `confirmed` and `other` cohorts."""
    return cohorts.count_cohort_players(Dataset(spark, folder).compared)


COHORT_SIZES_SQL = f"""
SELECT cohort, count(DISTINCT player) AS players FROM ({COHORT_VALUES_SQL}) GROUP BY cohort"""


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quartiles, mean and standard deviation per cohort and comparison metric."""
    return cohorts.cohort_summary(Dataset(spark, folder).compared)


COHORT_SUMMARY_SQL = f"""
SELECT cohort, metric, count(player) AS players, count(value) AS n,
       quantile_disc(value, 0.25) AS p25, quantile_disc(value, 0.5) AS p50,
       quantile_disc(value, 0.75) AS p75, avg(value) AS mean, stddev_samp(value) AS stddev
FROM ({COHORT_VALUES_SQL}) GROUP BY cohort, metric"""


def cohort_ttest(spark: SparkSession, folder: str) -> DataFrame:
    """Run t-tests comparing the `other` cohort with the `confirmed` cohort."""
    return significance.run_cohort_t_test(cohort_summary(spark, folder))


COHORT_TTEST_SQL = f"""
SELECT * EXCLUDE (mean_other, mean_confirmed), if(t < 0, p_value / 2, 1 - p_value / 2) AS p_less,
       p_value < 0.05 AS significant
FROM ({build_t_test_sql(COHORT_SUMMARY_SQL)})"""


def cohort_rank_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run Mann-Whitney U tests comparing the `confirmed` cohort with the `other` cohort."""
    return significance.run_mann_whitney_test(Dataset(spark, folder).compared)


COHORT_RANK_TEST_SQL = f"""
WITH ranked AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN count(*) OVER (PARTITION BY metric, value) END
                  AS tied,
           rank() OVER (PARTITION BY metric ORDER BY value NULLS LAST) + (tied - 1) / 2 AS midrank
    FROM ({COHORT_VALUES_SQL})),
sums AS (
    SELECT metric, count(value) FILTER (cohort = 'other') AS n_other,
           count(value) FILTER (cohort = 'confirmed') AS n_confirmed, count(value) AS n,
           coalesce(sum(midrank) FILTER (cohort = 'confirmed'), 0) AS rank_sum,
           sum(tied * tied - 1) AS ties, min(value) < max(value) AS varies
    FROM ranked GROUP BY metric)
SELECT metric, n_other, n_confirmed, rank_sum - n_confirmed * (n_confirmed + 1) / 2 AS u,
       u / nullif(n_other * n_confirmed, 0) AS superiority,
       CASE WHEN varies AND n_other * n_confirmed > 0
            THEN (u - n_other * n_confirmed / 2)
                 / sqrt(n_other * n_confirmed / 12 * (n + 1 - ties / (n * (n - 1)))) END AS z
FROM sums"""


def cohort_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute bootstrap confidence intervals for the differences between cohorts."""
    return significance.cohort_bootstrap(Dataset(spark, folder).compared)


def matched_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Match each confirmed player to the three `other` players closest in rating."""
    return cohorts.match_controls(Dataset(spark, folder).compared)


MATCHED_CONTROLS_SQL = f"""
WITH rated AS (SELECT * FROM ({COMPARISON_COLUMNS_SQL}) WHERE avg_elo IS NOT NULL),
gaps AS (
    SELECT a.player, b.player AS control, round(100 * abs(a.avg_elo - b.avg_elo)) / 100 AS elo_gap,
           a.win_rate, b.win_rate AS control_win_rate
    FROM rated a JOIN rated b ON a.cohort < b.cohort)
SELECT player,
       CAST(row_number() OVER (PARTITION BY player ORDER BY elo_gap, control) AS INT) AS place,
       control, elo_gap, win_rate, control_win_rate
FROM gaps QUALIFY place <= 3"""
