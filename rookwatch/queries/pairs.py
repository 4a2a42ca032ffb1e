"""Queries for player pairs, openings and shared move sequences."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.operators import openings, pairs
from rookwatch.operators.games import slow_games
from rookwatch.queries.accounts import CONFIRMED_SQL
from rookwatch.queries.cohorts import COHORT_SQL
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.games import PLAYER_GAMES_SQL
from rookwatch.queries.players import BOT_ACCOUNTS_SQL

GAME_MOVES_SQL = r"""
SELECT game_id, white, black,
       [rtrim(word, '!?')
        FOR word IN regexp_split_to_array(
            regexp_replace(movetext, '\{[^}]*\}?', ' ', 'g'), '[ \t\n\v\f\r]')
        IF regexp_matches(word, '^[A-Za-z]')] AS moves
FROM games"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the head-to-head record of each pair of opponents in slow games."""
    return pairs.head_to_head(slow_games(Dataset(spark, data_dir).games))


HEAD_TO_HEAD_SQL = f"""
SELECT player AS player_a, opponent AS player_b, count(*) AS games,
       count(*) FILTER (result_code = 1) AS a_wins, count(*) FILTER (result_code = 0) AS b_wins,
       count(*) FILTER (result_code = 2) AS draws,
       min(started_at) AS first_at, max(started_at) AS last_at
FROM ({PLAYER_GAMES_SQL}) WHERE player < opponent GROUP BY 1, 2"""


def boosting_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely rating-boosting pairs, where one account exists mainly to lose to the other."""
    dataset = Dataset(spark, data_dir)
    return pairs.find_boosting_pairs(dataset.sides, dataset.bots)


BOOSTING_PAIRS_SQL = f"""
WITH sides AS ({PLAYER_GAMES_SQL}), bots AS ({BOT_ACCOUNTS_SQL}),
records AS (
    SELECT player AS winner, opponent AS feeder, count(*) AS games,
           count(*) FILTER (result_code = 1) AS wins,
           count(*) / (SELECT count(*) FROM sides theirs WHERE theirs.player = sides.opponent)
               AS feeder_share,
           CAST(sum(rating_diff) AS BIGINT) AS elo_gain
    FROM sides
    WHERE player <> opponent AND player NOT IN (FROM bots) AND opponent NOT IN (FROM bots)
    GROUP BY player, opponent)
SELECT * FROM records WHERE games >= 5 AND 10 * wins >= 9 * games AND feeder_share >= 0.5"""


def rating_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the rating points that each fair player lost to confirmed players."""
    dataset = Dataset(spark, data_dir)
    return pairs.rating_refunds(dataset.sides, dataset.bots, dataset.confirmed)


RATING_REFUNDS_SQL = f"""
SELECT player, count(*) AS losses, count(DISTINCT opponent) AS offenders,
       CAST(sum(if(rating_diff < 0, -rating_diff, 0)) AS BIGINT) AS refund
FROM ({PLAYER_GAMES_SQL})
WHERE result_code = 0 AND opponent IN ({CONFIRMED_SQL}) AND {COHORT_SQL} = 'other'
GROUP BY player"""


def repeated_move_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find complete move sequences that are duplicated across games."""
    return openings.repeated_move_sequences(Dataset(spark, data_dir).games)


REPEATED_MOVE_SEQUENCES_SQL = f"""
SELECT md5(array_to_string(moves, ' ')) AS moves_md5, CAST(len(moves) AS INT) AS half_moves,
       count(*) AS games, len(list_distinct(list(white) || list(black))) AS players,
       min(game_id) AS first_game_id
FROM ({GAME_MOVES_SQL}) WHERE len(moves) >= 16 GROUP BY moves HAVING count(*) > 1"""


def opening_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game counts and results by cohort and opening."""
    dataset = Dataset(spark, data_dir)
    return openings.opening_results(slow_games(dataset.games), dataset.labels)


OPENING_RESULTS_SQL = f"""
WITH sides AS (
    SELECT {COHORT_SQL} AS cohort, result_code, eco
    FROM ({PLAYER_GAMES_SQL}) JOIN games USING (game_id) WHERE player IS NOT NULL),
counted AS (
    SELECT *, unnest(if(regexp_full_match(eco, '[A-E][0-9][0-9]'),
                        [eco, eco[1], 'all'], ['unknown', 'all'])) AS opening
    FROM sides)
SELECT cohort, opening, count(*) AS games, count(*) FILTER (result_code = 1) AS wins,
       count(*) FILTER (result_code = 2) AS draws, wins / count(*) AS win_rate,
       count(*) / (SELECT count(*) FROM sides WHERE sides.cohort = counted.cohort) AS share
FROM counted GROUP BY cohort, opening"""


def similar_repertoires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs whose opening repertoires as White have high Jaccard similarity."""
    return openings.find_similar_repertoires(
        openings.build_repertoires(Dataset(spark, data_dir).games)
    )


SIMILAR_REPERTOIRES_SQL = f"""
WITH lines AS (
    SELECT white AS player, moves[1:11:2] AS line, count(*) OVER (PARTITION BY white) AS size
    FROM ({GAME_MOVES_SQL}) WHERE white IS NOT NULL AND len(moves) >= 11
    GROUP BY 1, 2 QUALIFY size >= 3)
SELECT a.player AS player_a, b.player AS player_b, count(*) AS shared_lines,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM lines a JOIN lines b ON a.line = b.line AND a.player < b.player
GROUP BY a.player, b.player, a.size, b.size HAVING similarity >= 0.5"""
