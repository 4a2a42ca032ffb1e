"""Queries that run a move-processing job in a new work directory and return its main table."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.jobs import moves
from rookwatch.plans.lineage import new_work_dir
from rookwatch.queries.cohorts import COHORT_SQL
from rookwatch.queries.dataset import Dataset, stage_input_tables
from rookwatch.queries.games import PLAYER_GAMES_SQL, SLOW_GAMES_SQL
from rookwatch.queries.pairs import GAME_MOVES_SQL
from rookwatch.queries.screening import SUSPECTS_SQL
from rookwatch.sources.store import read_table


def build_opening_book(spark: SparkSession, folder: str) -> DataFrame:
    """Write the common opening lines and each game's book exit point; return the lines."""
    output_dir = new_work_dir(spark, "opening-book")
    moves.build_opening_book(spark, folder, output_dir)
    return read_table(spark, output_dir, "opening_book")


BUILD_OPENING_BOOK_SQL = f"""
WITH passing AS (
    SELECT moves, result, unnest(range(len(moves) + 1)) AS depth
    FROM ({GAME_MOVES_SQL}) JOIN ({SLOW_GAMES_SQL}) USING (game_id) WHERE len(moves) > 0),
lines AS (
    SELECT moves[1:depth] AS line, count(*) AS games,
           count(*) FILTER (result = '1-0') AS white_wins,
           count(*) FILTER (result = '0-1') AS black_wins,
           count(*) FILTER (result = '1/2-1/2') AS draws
    FROM passing GROUP BY 1 HAVING count(*) > 10)
SELECT array_to_string(own.line, ' ') AS line, CAST(len(own.line) AS INT) AS half_moves,
       own.games, own.white_wins, own.black_wins, own.draws, own.games / parent.games AS share
FROM lines own JOIN lines parent ON parent.line = array_pop_back(own.line)
WHERE len(own.line) > 0"""


def move_accuracy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write move accuracy per game, player and cohort; return the per-player table."""
    data = Dataset(spark, folder)
    work_dir = stage_input_tables(spark, bots=data.bots, confirmed=data.confirmed)
    moves.move_accuracy_report(spark, [work_dir, folder], work_dir)
    return read_table(spark, work_dir, "player_accuracy").drop(
        "total_loss", "flawless_moves"
    )


EVALUATIONS_SQL = r"""
WITH noted AS (
    SELECT game_id,
           [regexp_extract(word, '\[%eval ([+-]?\d+(\.\d\d?)?|#-?\d+)\]', 1)
            FOR word IN regexp_extract_all(movetext, '([^\s\v{]+|\{[^}]*\}?)([\s\v]*\{[^}]*\}?)*')
            IF regexp_matches(word, '^[A-Za-z]')] AS notes
    FROM games)
SELECT game_id, ply,
       CASE WHEN note LIKE '#-%' THEN -1000 WHEN note LIKE '#%' THEN 1000
            ELSE round(100 * least(greatest(CAST(note AS DOUBLE), -10), 10)) END AS evaluation
FROM (SELECT game_id, unnest(notes) AS note, unnest(range(len(notes))) AS ply FROM noted)
WHERE note <> ''
"""

MOVE_ACCURACY_REPORT_SQL = f"""
WITH evaluated AS ({EVALUATIONS_SQL}),
judged AS (
    SELECT own.game_id, if(own.ply % 2 = 0, 'White', 'Black') AS side,
           greatest(if(side = 'White', 1, -1) * (earlier.evaluation - own.evaluation), 0) AS loss
    FROM evaluated own
    JOIN evaluated earlier ON own.game_id = earlier.game_id AND own.ply = earlier.ply + 1)
SELECT player, {COHORT_SQL} AS cohort, count(DISTINCT (game_id, side)) AS games, count(*) AS moves,
       avg(loss) AS mean_loss, count(*) FILTER (loss = 0) / count(*) AS flawless_share
FROM ({PLAYER_GAMES_SQL}) JOIN judged USING (game_id, side)
WHERE player IS NOT NULL GROUP BY player"""


def export_suspect_games(spark: SparkSession, folder: str) -> DataFrame:
    """Export suspects' slow games as PGN archives and verify them; return the records."""
    work_dir = stage_input_tables(spark, suspects=Dataset(spark, folder).suspects)
    moves.export_suspect_games(spark, [work_dir, folder], work_dir)
    return read_table(spark, work_dir, "suspect_games")


EXPORT_SUSPECT_GAMES_SQL = f"""
WITH listed AS (SELECT player FROM ({SUSPECTS_SQL})),
exported AS (
    SELECT game_id, make_timestamp(epoch_us(started_at)) AS utc,
           [['Event', coalesce(event, '?')], ['GameId', game_id], ['White', white],
            ['Black', black], ['Result', result],
            ['UTCDate', strftime(utc, '%Y.%m.%d')], ['UTCTime', strftime(utc, '%H:%M:%S')],
            ['WhiteElo', white_elo::VARCHAR], ['BlackElo', black_elo::VARCHAR],
            ['WhiteRatingDiff', printf('%+d', white_rating_diff)],
            ['BlackRatingDiff', printf('%+d', black_rating_diff)],
            ['WhiteTitle', white_title], ['BlackTitle', black_title], ['ECO', eco],
            ['TimeControl', base_seconds || coalesce('+' || increment_seconds, '')],
            ['Termination', termination]] AS tags,
           ['[' || tag[1] || ' "' || tag[2] || '"]' FOR tag IN tags IF tag[2] IS NOT NULL]
           || ['', concat_ws(' ', nullif(movetext, ''),
                             if(result IN ('1-0', '0-1', '1/2-1/2'), result, '*'))] AS lines
    FROM ({SLOW_GAMES_SQL}) WHERE white IN (FROM listed) OR black IN (FROM listed))
SELECT game_id,
       array_to_string([translate(line, chr(13) || chr(10), '  ') FOR line IN lines], chr(10))
           AS record
FROM exported"""
