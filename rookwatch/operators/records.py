"""Deduplicate and parse raw PGN records into typed games, and report rejected records."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.functions import pgn
from rookwatch.functions.numbers import integer_or_null
from rookwatch.functions.results import winner
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize, materialize_with_metrics

# Maps each column name to the PGN header tag it is extracted from.
TAG_COLUMNS = {
    "id_tag": "GameId",
    "event": "Event",
    "white": "White",
    "black": "Black",
    "result": "Result",
    "utc_date": "UTCDate",
    "utc_time": "UTCTime",
    "white_elo": "WhiteElo",
    "black_elo": "BlackElo",
    "white_rating_diff": "WhiteRatingDiff",
    "black_rating_diff": "BlackRatingDiff",
    "white_title": "WhiteTitle",
    "black_title": "BlackTitle",
    "eco": "ECO",
    "time_control": "TimeControl",
    "termination": "Termination",
}
RATING_COLUMNS = ("white_elo", "black_elo", "white_rating_diff", "black_rating_diff")
# Game columns required to compute player metrics.
METRIC_COLUMNS = (
    *("white", "black", "result", *RATING_COLUMNS),
    *("white_title", "black_title", "base_seconds", "started_at"),
)
# Maximum number of arrival timestamps collected to the driver to select the files to re-read.
_MOST_ARRIVALS = 10_000


def with_tags(records: DataFrame, tags: Mapping[str, str] = TAG_COLUMNS) -> DataFrame:
    """Add one string column per tag. Tags unused downstream are pruned and never extracted."""
    return records.withColumns(
        {name: pgn.tag(F.col("record"), tag) for name, tag in tags.items()}
    )


def with_game_id(records: DataFrame, id_tag: str = "GameId") -> DataFrame:
    """Add `game_id` from `id_tag`, falling back to a hash of the record."""
    return records.withColumn("game_id", pgn.game_id(F.col("record"), id_tag))


def with_movetext(records: DataFrame) -> DataFrame:
    """Add `movetext`, its `closing` result token and `has_moves`."""
    tokens = F.col("words")
    return (
        records.withColumn("body", pgn.body(F.col("record")))
        .withColumn("words", pgn.words(F.col("body")))
        .withColumns({"movetext": pgn.movetext(tokens), "closing": pgn.closing(tokens)})
        .withColumn("has_moves", pgn.has_moves(F.col("movetext")))
        .drop("body", "words")
    )


def best_records(records: DataFrame, id_tag: str = "GameId") -> DataFrame:
    """Deduplicate records, keeping the highest-ranked record with moves for each game.

    Returns `game_id`, `complete`, `received_at` and `record`. Records are ranked by completeness,
    then by latest arrival, with the raw text as the tiebreaker. Partial aggregation keeps one
    record per game in each task before the shuffle.
    """
    return (
        _with_rank(records, id_tag)
        .groupBy("game_id")
        .agg(F.max(F.struct("rank.*", "record")).alias("best"))
        .filter("best.has_moves")
        .select("game_id", "best.complete", "best.received_at", "best.record")
    )


def parse_best_records(best: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse the output of `best_records`. Malformed numbers and dates become null."""
    return with_movetext(with_tags(best)).select(
        "game_id",
        "event",
        pgn.started_at(F.col("utc_date"), F.col("utc_time")).alias("started_at"),
        "white",
        "black",
        "result",
        *(integer_or_null(F.col(name)).alias(name) for name in RATING_COLUMNS),
        "white_title",
        "black_title",
        pgn.base_seconds(F.col("time_control")).alias("base_seconds"),
        pgn.increment_seconds(F.col("time_control")).alias("increment_seconds"),
        "eco",
        "termination",
        "movetext",
        F.col("received_at").alias("stored_at"),
        winner(F.col("result")).alias("winner"),
        *extra_cols,
    )


def parse_games(records: DataFrame, id_tag: str = "GameId") -> DataFrame:
    """Deduplicate and parse records into one typed row per game."""
    return parse_best_records(best_records(records, id_tag))


def parse_columns(
    records: DataFrame, columns: Sequence[str] = METRIC_COLUMNS, id_tag: str = "GameId"
) -> DataFrame:
    """Return `game_id` and the given narrow `columns` of `parse_games` without shuffling raw text.

    Records are ranked by a hash of those columns instead of their text. Source files are re-read
    to break ties on the raw text only when a game's tied records differ in those columns.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64("game_id", *columns, *map(F.isnull, columns))
    rank, digest = F.col("rank"), F.col("digest")
    best = F.max(F.struct(rank, digest, *columns))
    min_digest = F.bitwise_not(
        F.max(F.struct(rank, F.bitwise_not(digest).alias("not")))["not"]
    )
    games, metrics = materialize_with_metrics(
        parse_best_records(_with_rank(records, id_tag), "rank")
        .withColumn("digest", row_hash)
        .groupBy("game_id")
        .agg(best.alias("best"), (best["digest"] != min_digest).alias("tied"))
        .filter("best.rank.has_moves"),
        ties=F.count_if("tied"),
    )
    untied = games.filter(~F.col("tied")).select(
        "game_id", *(f"best.{name}" for name in columns)
    )
    if not metrics["ties"]:
        return untied
    tied = Lookup(
        games.filter("tied").select("game_id", "best.rank.received_at"), "game_id"
    )
    candidates = _filter_by_received_at(records, tied.table)
    prefiltered = tied.prefilter(candidates, pgn.game_id(F.col("record"), id_tag))
    resolved = parse_games(prefiltered, id_tag).select("game_id", *columns)
    if not tied.is_small:
        resolved = resolved.join(tied.table, "game_id", "left_semi")
    return untied.unionByName(materialize(resolved))


def rejected_records(records: DataFrame, id_tag: str = "GameId") -> DataFrame:
    """Return one row per distinct record text with copies dropped by `parse_games`.

    The `reason` is `no_moves`, `repeat` (duplicates of a retained record), `cut_off` or
    `superseded`. The `dropped` counts plus the parsed game count equal the input record count.
    Records are compared by hash, and raw text is fetched only for rejected or tied records.
    """
    records = records.withColumn("record_md5", F.md5("record"))
    versions = materialize(
        _with_rank(records, id_tag)
        .groupBy("game_id", "record_md5")
        .agg(
            F.max("rank").alias("rank"),
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    rank_counts = versions.groupBy("game_id", "rank").count().groupBy("game_id")
    is_top_ranked = F.col("rank.has_moves") & (F.col("rank") == F.col("top.rank"))
    to_fetch = Lookup(
        versions.join(
            rank_counts.agg(F.max(F.struct("rank", "count")).alias("top")), "game_id"
        )
        .filter(~is_top_ranked | (F.col("top.count") > 1) | (F.col("copies") > 1))
        .select(*versions.columns, is_top_ranked.alias("leads")),
        "record_md5",
    )
    fetched = to_fetch.prefilter(
        records.select("record_md5", "record"), F.col("record_md5")
    )
    fetched = materialize(
        fetched.dropDuplicates(["record_md5"]).join(to_fetch.table, "record_md5")
    )
    retained = (
        fetched.filter("leads").groupBy("game_id").agg(F.max_by("record_md5", "record"))
    )
    is_retained = F.col("record_md5").eqNullSafe(F.col("kept"))
    reason = (
        F.when(~F.col("rank.has_moves"), "no_moves")
        .when(is_retained, "repeat")
        .when(~F.col("rank.complete"), "cut_off")
        .otherwise("superseded")
    )
    return (
        fetched.join(retained.toDF("game_id", "kept"), "game_id", "left")
        .withColumns(
            {"reason": reason, "dropped": F.col("copies") - is_retained.cast("int")}
        )
        .filter(F.col("dropped") > 0)
        .select(
            "record_md5", "game_id", "reason", "dropped", "first_received_at", "record"
        )
    )


def _filter_by_received_at(records: DataFrame, tied: DataFrame) -> DataFrame:
    """Drop records whose arrival time differs from all those in `tied`, as they cannot be tied.

    The timestamps are passed as literals so Spark can skip other small archives without opening
    them.
    """
    micros = F.unix_micros("received_at")
    arrival_times = [
        row[0] for row in tied.select(micros).distinct().take(_MOST_ARRIVALS + 1)
    ]
    if len(arrival_times) > _MOST_ARRIVALS:
        return records
    return records.filter(micros.isin(arrival_times) | micros.isNull())


def _with_rank(records: DataFrame, id_tag: str) -> DataFrame:
    """Add `game_id` and the deduplication `rank`, which takes precedence over the raw text."""
    rank = F.struct(
        "has_moves", F.col("closing").isNotNull().alias("complete"), "received_at"
    )
    parsed = with_movetext(with_game_id(records, id_tag))
    return parsed.select(*records.columns, "game_id", rank.alias("rank"))
