"""Queries that parse the raw PGN archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch.functions import pgn
from rookwatch.functions.numbers import integer_or_null
from rookwatch.functions.results import is_bot, winner
from rookwatch.jobs.quarantine import quarantine_records
from rookwatch.operators import records
from rookwatch.plans.lineage import new_work_dir
from rookwatch.queries.dataset import Dataset
from rookwatch.sources.archives import read_archives


def _extract_tag_sql(name: str) -> str:
    first_line = (
        f"list_filter(tag_lines, lambda line: starts_with(line, '[{name} '))[1]"
    )
    return f"""nullif(regexp_extract({first_line}, '"(.*)"', 1), '')"""


def _parse_integer_sql(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]{{1,9}}') THEN CAST({expr} AS INT) END"


_IS_TAG_LINE_SQL = r"""regexp_full_match(line, '\[[A-Za-z0-9_]+ ".*"\][ \t]*')"""
_TAG_COLUMNS_SQL = ", ".join(
    f"{_extract_tag_sql(tag)} AS {name}" for name, tag in records.TAG_COLUMNS.items()
)
_RATING_COLUMNS_SQL = ", ".join(
    f"{_parse_integer_sql(name)} AS {name}" for name in records.RATING_COLUMNS
)
_TIME_CONTROL_COLUMNS_SQL = f"""
    {_parse_integer_sql("split_part(time_control, '+', 1)")} AS base_seconds,
    {_parse_integer_sql("regexp_extract(time_control, '[+](.*)', 1)")} AS increment_seconds"""
_WINNER_SQL = """
    CASE result WHEN '1-0' THEN 'White' WHEN '0-1' THEN 'Black' WHEN '1/2-1/2' THEN 'Tie' END"""
_BOT_FLAG_COLUMNS_SQL = """
    coalesce(white_title = 'BOT', false) AS white_is_bot,
    coalesce(black_title = 'BOT', false) AS black_is_bot"""

RECORDS_SQL = r"""
WITH files AS (
    SELECT file_id, received_at,
           string_split(replace(regexp_replace(content, '^\x{FEFF}', ''), chr(13), ''), chr(10))
               AS lines
    FROM pgn_files),
lines AS (
    SELECT file_id, received_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM files),
numbered AS (
    SELECT *, sum(CAST(starts_with(line, '[Event ') AS INT))
                  OVER (PARTITION BY file_id ORDER BY number) AS record_number
    FROM lines)
SELECT file_id, received_at,
       rtrim(string_agg(line, chr(10) ORDER BY number), ' ' || chr(9) || chr(10)) AS record
FROM numbered WHERE record_number > 0 GROUP BY file_id, received_at, record_number"""

PARSED_RECORDS_SQL = rf"""
WITH split AS (
    SELECT *, list_filter(string_split(record, chr(10)), lambda line: {_IS_TAG_LINE_SQL}) AS tag_lines,
           regexp_extract_all(coalesce(array_to_string(
               list_filter(string_split(record, chr(10)), lambda line: NOT {_IS_TAG_LINE_SQL}), ' '), ''),
               '[^ \t]+') AS words
    FROM ({RECORDS_SQL})),
tagged AS (
    SELECT *, {_TAG_COLUMNS_SQL},
           CASE WHEN words[-1] IN ('1-0', '0-1', '1/2-1/2', '*') THEN words[-1] END AS closing
    FROM split)
SELECT *, coalesce(id_tag, md5(record)) AS game_id,
       coalesce(array_to_string(if(closing IS NULL, words, words[:-2]), ' '), '') AS movetext,
       contains(movetext, '1. ') AS has_moves
FROM tagged"""

BEST_RECORDS_SQL = f"""
SELECT * FROM ({PARSED_RECORDS_SQL}) WHERE has_moves
QUALIFY row_number() OVER (
    PARTITION BY game_id ORDER BY closing IS NULL, received_at DESC, record DESC) = 1"""


def pgn_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archives as text files and return every raw record."""
    return read_archives(spark, Dataset(spark, data_dir).archive_folder).select(
        "file_id", "record"
    )


PGN_SCAN_SQL = f"SELECT file_id, record FROM ({RECORDS_SQL})"


def game_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw record's header tags as string columns."""
    return records.with_tags(Dataset(spark, data_dir).records).drop(
        "received_at", "record"
    )


GAME_TAGS_SQL = (
    f"SELECT file_id, {', '.join(records.TAG_COLUMNS)} FROM ({PARSED_RECORDS_SQL})"
)


def game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stable game id of each raw record."""
    return records.with_game_id(Dataset(spark, data_dir).records).select(
        "file_id", "game_id"
    )


GAME_IDS_SQL = f"SELECT file_id, game_id FROM ({PARSED_RECORDS_SQL})"


def game_movetext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw record's movetext, separated from its tags and trailing result token."""
    parsed = records.with_movetext(
        records.with_game_id(Dataset(spark, data_dir).records)
    )
    return parsed.select("file_id", "game_id", "movetext", "closing", "has_moves")


GAME_MOVETEXT_SQL = f"""
SELECT file_id, game_id, movetext, closing, has_moves FROM ({PARSED_RECORDS_SQL})"""


def base_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's time control into base time and increment."""
    time_control = F.col("time_control")
    return game_tags(spark, data_dir).select(
        "id_tag",
        time_control,
        pgn.base_seconds(time_control).alias("base_seconds"),
        pgn.increment_seconds(time_control).alias("increment_seconds"),
    )


BASE_SECONDS_SQL = (
    f"SELECT id_tag, time_control, {_TIME_CONTROL_COLUMNS_SQL} FROM ({GAME_TAGS_SQL})"
)


def rating_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw record's ratings and rating changes as integers, or null if malformed."""
    rating_cols = [
        integer_or_null(F.col(name)).alias(name) for name in records.RATING_COLUMNS
    ]
    return game_tags(spark, data_dir).select("id_tag", *rating_cols)


RATING_NUMBERS_SQL = f"SELECT id_tag, {_RATING_COLUMNS_SQL} FROM ({GAME_TAGS_SQL})"


def bot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether White and Black have the bot title in each raw record."""
    return _with_bot_flags(
        game_tags(spark, data_dir).select("id_tag", "white_title", "black_title")
    )


BOT_FLAGS_SQL = f"SELECT id_tag, {_BOT_FLAG_COLUMNS_SQL} FROM ({GAME_TAGS_SQL})"


def game_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning colour of each raw record."""
    tags = game_tags(spark, data_dir)
    return tags.select("id_tag", "result", winner(F.col("result")).alias("winner"))


GAME_WINNER_SQL = (
    f"SELECT id_tag, result, {_WINNER_SQL} AS winner FROM ({GAME_TAGS_SQL})"
)


def pgn_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one typed row per game, preferring complete records and then the latest."""
    return records.parse_games(Dataset(spark, data_dir).records)


PGN_GAMES_SQL = rf"""
SELECT game_id, event,
       CASE WHEN regexp_full_match(utc_date, '\d\d\d\d\.\d\d\.\d\d') AND utc_date >= '0001'
             AND regexp_full_match(utc_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN timezone('UTC', try_strptime(utc_date || ' ' || utc_time, '%Y.%m.%d %H:%M:%S'))
       END AS started_at,
       white, black, result, {_RATING_COLUMNS_SQL}, white_title, black_title, {_TIME_CONTROL_COLUMNS_SQL},
       eco, termination, movetext, received_at AS stored_at, {_WINNER_SQL} AS winner
FROM ({BEST_RECORDS_SQL})"""


def pgn_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse only the tags required by the player metrics for each game in the archives."""
    required_cols = "white", "black", "result", *records.RATING_COLUMNS, "base_seconds"
    raw_records = Dataset(spark, data_dir).records
    return _with_bot_flags(
        records.parse_columns(
            raw_records, [*required_cols, "white_title", "black_title"]
        )
    )


PGN_RATINGS_SQL = f"""
SELECT game_id, white, black, result, white_elo, black_elo, white_rating_diff, black_rating_diff,
       base_seconds, {_BOT_FLAG_COLUMNS_SQL}
FROM ({PGN_GAMES_SQL})"""


def pgn_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and return them with their rejection reason."""
    output_dir = new_work_dir(spark, "quarantine")
    return quarantine_records(Dataset(spark, data_dir).records, output_dir).drop(
        "record"
    )


PGN_REJECTS_SQL = f"""
WITH texts AS (
    SELECT record, game_id, has_moves, closing, count(*) AS copies,
           min(received_at) AS first_received_at
    FROM ({PARSED_RECORDS_SQL}) GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN NOT has_moves THEN 'no_moves'
                   WHEN record IN (SELECT record FROM ({BEST_RECORDS_SQL})) THEN 'repeat'
                   WHEN closing IS NULL THEN 'cut_off' ELSE 'superseded' END AS reason
    FROM texts)
SELECT md5(record) AS record_md5, game_id, reason,
       copies - CAST(reason = 'repeat' AS INT) AS dropped, first_received_at
FROM judged WHERE dropped > 0"""


def _with_bot_flags(df: DataFrame) -> DataFrame:
    flags = {
        f"{side}_is_bot": is_bot(F.col(f"{side}_title")) for side in ("white", "black")
    }
    return df.withColumns(flags).drop("white_title", "black_title")
