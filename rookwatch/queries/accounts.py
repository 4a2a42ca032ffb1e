"""Queries that process account service replies and evaluate the screening against them."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.jobs import incremental
from rookwatch.operators import accounts, tuning
from rookwatch.plans.lineage import new_work_dir
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.games import PLAYER_GAMES_SQL
from rookwatch.queries.players import ACTIVE_PLAYERS_SQL, PLAYER_STATS_SQL, player_stats
from rookwatch.queries.screening import (
    FLAGGED_PLAYERS_SQL,
    HIGH_WIN_RATE_SQL,
    INFRACTION_PLAYERS_SQL,
    INFRACTIONS_SQL,
    SUSPECTS_SQL,
)
from rookwatch.streaming.runner import split_by_arrival_time


def lookup_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch suspects into request bodies of 300 usernames, and of 10 for conservative clients."""
    return accounts.lookup_batches(Dataset(spark, data_dir).suspects, sizes=(300, 10))


LOOKUP_BATCHES_SQL = f"""
SELECT batch_size, number // batch_size AS batch, CAST(count(*) AS INT) AS n,
       string_agg(player, ',' ORDER BY player) AS body
FROM (
    SELECT *, unnest([300, 10]) AS batch_size
    FROM (SELECT player, row_number() OVER (ORDER BY player) - 1 AS number FROM ({SUSPECTS_SQL})))
GROUP BY 1, 2"""


def account_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account and reply, with its violation mark."""
    return accounts.decode_replies(Dataset(spark, data_dir).replies)


ACCOUNT_REPLIES_SQL = """
WITH bodies AS (
    SELECT DISTINCT reply_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS body
    FROM lookup_replies),
elements AS (
    SELECT reply_id, fetched_at, unnest(json_extract(body, '$[*]')) AS element FROM bodies)
SELECT reply_id, fetched_at, json_extract_string(element, '$.username') AS username,
       coalesce(CAST(json_extract(element, '$.tosViolation') AS VARCHAR) = 'true', false)
           AS tos_violation
FROM elements WHERE json_type(element, '$.username') = 'VARCHAR'"""

ACCOUNT_MARKS_SQL = f"""
SELECT lower(username) AS account, bool_or(tos_violation) AS marked,
       max(fetched_at) AS last_fetched_at
FROM ({ACCOUNT_REPLIES_SQL}) GROUP BY 1"""

OBSERVATIONS_SQL = f"""
SELECT lower(username) AS account, fetched_at, bool_or(tos_violation) AS tos_violation
FROM ({ACCOUNT_REPLIES_SQL}) GROUP BY 1, 2"""

CONFIRMED_SQL = f"""
SELECT player FROM ({SUSPECTS_SQL})
WHERE lower(player) IN (SELECT account FROM ({ACCOUNT_MARKS_SQL}) WHERE marked)"""


def account_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert replies into a status table in two batches and return each account's latest mark."""
    output_dir = new_work_dir(spark, "account-status")
    for batch in split_by_arrival_time(
        Dataset(spark, data_dir).replies, "fetched_at", 2
    ):
        incremental.update_account_status(batch, output_dir)
    return incremental.status_table(spark, output_dir).read().drop("reply_id")


ACCOUNT_STATUS_SQL = f"""
SELECT lower(username) AS account, username, tos_violation, fetched_at,
       min(fetched_at) FILTER (tos_violation) OVER whole AS first_marked_at,
       count(DISTINCT reply_id) OVER whole AS replies
FROM ({ACCOUNT_REPLIES_SQL})
WINDOW whole AS (PARTITION BY lower(username))
QUALIFY row_number() OVER (PARTITION BY lower(username)
    ORDER BY fetched_at DESC, reply_id DESC, tos_violation DESC, username DESC) = 1"""


def account_mark_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each account was known as marked or unmarked (SCD Type 2)."""
    return accounts.build_mark_periods(Dataset(spark, data_dir).replies)


ACCOUNT_MARK_PERIODS_SQL = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY account ORDER BY fetched_at)
              - row_number() OVER (PARTITION BY account, tos_violation ORDER BY fetched_at) AS run
    FROM ({OBSERVATIONS_SQL}))
SELECT account, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY account ORDER BY min(fetched_at)) AS valid_to,
       tos_violation, count(*) AS observations
FROM runs GROUP BY account, tos_violation, run"""


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmarked suspects whose account lookup is missing or stale."""
    dataset = Dataset(spark, data_dir)
    return accounts.lookup_gaps(dataset.suspects, dataset.marks, dataset.sides)


LOOKUP_GAPS_SQL = f"""
SELECT player,
       CASE WHEN last_fetched_at IS NULL THEN 'unanswered'
            WHEN last_fetched_at < last_game_at THEN 'stale' END AS reason,
       last_fetched_at, last_game_at
FROM ({SUSPECTS_SQL})
JOIN (SELECT player, max(started_at) AS last_game_at FROM ({PLAYER_GAMES_SQL}) GROUP BY 1)
    USING (player)
LEFT JOIN ({ACCOUNT_MARKS_SQL}) ON account = lower(player)
WHERE marked IS NOT TRUE AND reason IS NOT NULL"""


def games_while_marked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slow games that an account started while it was known to be marked."""
    dataset = Dataset(spark, data_dir)
    return accounts.find_games_while_marked(dataset.sides, dataset.replies)


GAMES_WHILE_MARKED_SQL = f"""
SELECT game_id, side, player, started_at, max(fetched_at) AS seen_at
FROM ({PLAYER_GAMES_SQL}) JOIN ({OBSERVATIONS_SQL})
  ON account = lower(player) AND fetched_at <= started_at
GROUP BY ALL HAVING arg_max(tos_violation, fetched_at)"""


def screening_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players that match each screening rule, and how many of them are marked."""
    dataset = Dataset(spark, data_dir)
    return tuning.screening_funnel(dataset.stats, dataset.games, dataset.marks)


SCREENING_FUNNEL_SQL = f"""
WITH members AS (
    SELECT 'human' AS stage, player FROM ({PLAYER_STATS_SQL})
    UNION ALL SELECT 'active', player FROM ({ACTIVE_PLAYERS_SQL})
    UNION ALL SELECT 'high_win_rate', player FROM ({HIGH_WIN_RATE_SQL}) WHERE games_played > 10
    UNION ALL SELECT 'flagged', player FROM ({FLAGGED_PLAYERS_SQL})
    UNION ALL SELECT 'infraction', player FROM ({INFRACTION_PLAYERS_SQL})
    UNION ALL SELECT 'suspect', player FROM ({SUSPECTS_SQL})
    UNION ALL
    SELECT unnest(['human', 'active', 'high_win_rate', 'flagged', 'infraction', 'suspect']), NULL)
SELECT stage, count(player) AS players, count(marks.marked) AS looked_up,
       count(*) FILTER (marks.marked) AS marked, avg(CAST(marks.marked AS INT)) AS hit_rate
FROM members LEFT JOIN ({ACCOUNT_MARKS_SQL}) marks ON account = lower(player) GROUP BY stage"""


def screening_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flagging rule's hit rate and recall over a grid of thresholds."""
    return tuning.sweep_thresholds(
        player_stats(spark, data_dir), Dataset(spark, data_dir).marks
    )


SCREENING_THRESHOLD_SWEEP_SQL = f"""
WITH stats AS (
    SELECT * FROM ({PLAYER_STATS_SQL}) LEFT JOIN ({ACCOUNT_MARKS_SQL}) ON account = lower(player)),
rates AS (
    SELECT win_rate, 100 * count(*) OVER (ORDER BY win_rate) / count(*) OVER () AS reached
    FROM stats WHERE avg_elo > 1900),
settings AS (
    SELECT *, (SELECT min(win_rate) FROM rates WHERE reached >= pct) AS win_rate_limit
    FROM (SELECT *, unnest([10, 20]) AS gain_high
          FROM (SELECT *, unnest([2, 4, 6]) AS gain_low
                FROM (SELECT *, unnest([50, 75, 90]) AS pct
                      FROM (SELECT unnest([5, 10, 20]) AS games_above)))))
SELECT settings.*, count(player) AS flagged, count(stats.marked) AS looked_up,
       count(*) FILTER (stats.marked) AS marked, avg(CAST(stats.marked AS INT)) AS hit_rate,
       count(*) FILTER (stats.marked) / nullif((SELECT count(*) FROM stats WHERE marked), 0)
           AS recall
FROM settings LEFT JOIN stats
  ON games_played > games_above AND win_rate >= win_rate_limit
 AND elo_gain > gain_low * games_played AND elo_gain < gain_high * games_played
GROUP BY 1, 2, 3, 4, 5"""


def time_to_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of accounts seen as marked, by days since their first infraction."""
    dataset = Dataset(spark, data_dir)
    return tuning.estimate_time_to_mark(dataset.games, dataset.replies)


TIME_TO_MARK_SQL = f"""
WITH lookups AS (
    SELECT account, tos_violation, (epoch_us(fetched_at) - epoch_us(since)) // 86400000000 AS days
    FROM (SELECT lower(player) AS account, min(started_at) AS since
          FROM ({INFRACTIONS_SQL}) GROUP BY 1)
    JOIN ({OBSERVATIONS_SQL}) USING (account) WHERE fetched_at >= since),
waits AS (
    SELECT coalesce(min(days) FILTER (tos_violation), max(days)) AS days,
           bool_or(tos_violation) AS is_marked
    FROM lookups GROUP BY account)
SELECT *, 1 - product(1 - marked / waiting) OVER (ORDER BY days) AS marked_share
FROM (
    SELECT days, (SELECT count(*) FROM waits later WHERE later.days >= waits.days) AS waiting,
           count(*) FILTER (is_marked) AS marked
    FROM waits GROUP BY days)"""
