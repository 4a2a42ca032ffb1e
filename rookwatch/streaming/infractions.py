"""Rules infractions on a stream: their rate over time, and the marks that follow them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookwatch.functions.results import RULES_INFRACTION
from rookwatch.functions.times import MICROS_PER_HOUR
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.accounts import parse_marked_account_records
from rookwatch.operators.games import slow_games
from rookwatch.operators.screening import infractions
from rookwatch.plans.blocks import Span, least, with_range_blocks, running, total
from rookwatch.plans.lineage import materialize
from rookwatch.sources.upserts import UpsertTable
from rookwatch.streaming.runner import start

_WINDOWS_SCHEMA = """
    window_start timestamp, window_end timestamp, games bigint, infractions bigint,
    infraction_rate double"""
_MARKS_SCHEMA = "account string, reply_id bigint, fetched_at timestamp"
_MATCHES_SCHEMA = """
    account string, game_id string, player string, started_at timestamp, replies bigint,
    first_marked_at timestamp"""
_INFRACTION_COLUMNS = ("account", "game_id", "player", "started_at")

# Tie-break order for events with the same timestamp, which makes both interval bounds inclusive.
_OPENS, _MARK, _CLOSES = range(3)


def get_window_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of game and infraction counts per window."""
    return UpsertTable(
        spark, f"{output}/infraction_windows", _WINDOWS_SCHEMA, ["window_start"]
    )


def get_quarantine_path(output: str) -> str:
    """Return the path of the Parquet table of games excluded from the window counts."""
    return f"{output}/set_aside_games"


def start_infraction_windows(
    games: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
    lateness_hours: int = 48,
) -> list[StreamingQuery]:
    """Count slow games and infractions in sliding windows, and quarantine undated or late games.

    Lateness is measured per game, from `started_at` to `stored_at`. A watermark would make the
    counts depend on batch boundaries, and one future-dated game would cause valid games to be
    dropped. Without a watermark, state grows by only a few rows per day.
    """
    eligible_games = slow_games(games, limits)
    delay_micros = F.unix_micros("stored_at") - F.unix_micros("started_at")
    is_on_time = (delay_micros <= lateness_hours * MICROS_PER_HOUR).eqNullSafe(True)
    window_counts = (
        eligible_games.filter(is_on_time)
        .groupBy(F.window("started_at", length, slide))
        .agg(
            F.count("*").alias("games"),
            F.count_if(F.col("termination") == RULES_INFRACTION).alias("infractions"),
        )
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "window_end": F.col("window.end"),
                "infraction_rate": F.col("infractions") / F.col("games"),
            }
        )
    )

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        get_window_table(updates.sparkSession, output).upsert(updates, batch_id)

    window_writer = window_counts.writeStream.outputMode("update").foreachBatch(
        process_batch
    )
    quarantined_games = eligible_games.filter(~is_on_time)
    quarantine_writer = quarantined_games.writeStream.format("parquet").option(
        "path", get_quarantine_path(output)
    )
    return [
        start(window_writer, output, "infraction_windows", every),
        start(quarantine_writer, output, "set_aside_games", every),
    ]


def get_match_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of all infractions, each with its count of matching account marks."""
    return UpsertTable(
        spark, f"{output}/infraction_matches", _MATCHES_SCHEMA, ["account", "game_id"]
    )


def start_confirmed_infractions(
    games: DataFrame,
    replies: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
    within_hours: int = 336,
) -> list[StreamingQuery]:
    """Match each infraction to replies showing its loser as marked up to `within_hours` later.

    Infractions and replies may arrive in either order and with any delay. Both are persisted, and
    each micro-batch recomputes matches only for the accounts it contains.
    """

    def process_batch(events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        mark_table = UpsertTable(
            spark, f"{output}/marks", _MARKS_SCHEMA, ["account", "reply_id"]
        )
        match_table = get_match_table(spark, output)
        events = materialize(events.distinct())
        accounts = events.select("account")
        mark_table.upsert(events.filter(F.col("reply_id").isNotNull()), batch_id)
        incoming = events.filter(F.col("game_id").isNotNull()).select(
            *_INFRACTION_COLUMNS
        )
        existing = match_table.read_matching(accounts, before=batch_id).select(
            *_INFRACTION_COLUMNS
        )
        marks = mark_table.read_matching(accounts, before=batch_id + 1)
        match_table.upsert(
            count_marks_after_infractions(
                existing.union(incoming), marks, within_hours
            ),
            batch_id,
        )

    dated_games = games.filter(F.col("started_at").isNotNull())
    infraction_events = infractions(dated_games, limits).withColumn(
        "account", F.lower("player")
    )
    mark_events = parse_marked_account_records(replies).select(
        "account", "reply_id", "fetched_at"
    )
    writer = infraction_events.unionByName(
        mark_events, allowMissingColumns=True
    ).writeStream.foreachBatch(process_batch)
    return [start(writer, output, "infraction_matches", every)]


def count_marks_after_infractions(
    infraction_events: DataFrame, marks: DataFrame, within_hours: int
) -> DataFrame:
    """Return the count and earliest time of `marks` up to `within_hours` after each infraction.

    This is equivalent to a range join but avoids generating row pairs: the count is the difference
    between the account's running mark count at the end of the interval and at its start.
    """
    event_type = F.col("kind")
    offset_micros = F.when(
        event_type == _CLOSES, within_hours * MICROS_PER_HOUR
    ).otherwise(0)
    boundaries = infraction_events.withColumn(
        "kind", F.explode(F.lit([_OPENS, _CLOSES]))
    )
    boundaries = boundaries.withColumn(
        "at", F.unix_micros("started_at") + offset_micros
    )
    mark_events = marks.withColumns(
        {"kind": F.lit(_MARK), "at": F.unix_micros("fetched_at")}
    )
    timeline = boundaries.unionByName(mark_events, allowMissingColumns=True)
    running_counts = running(
        with_range_blocks(timeline, "account", "at", "kind", "game_id", "reply_id"),
        ["account"],
        ["at", "kind"],
        so_far=total((event_type == _MARK).cast("int")),
        next_mark=least("fetched_at", Span.ONWARD),
    )
    mark_count = F.max("so_far") - F.min("so_far")
    first_marked_at = F.when(mark_count > 0, F.min("next_mark"))
    per_infraction = running_counts.filter(event_type != _MARK).groupBy(
        *_INFRACTION_COLUMNS
    )
    return per_infraction.agg(
        mark_count.alias("replies"), first_marked_at.alias("first_marked_at")
    )
