"""Streaming ingestion of archive files into the slow games table."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.games import is_slow
from rookwatch.operators.records import best_records, parse_best_records
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize_with_metrics
from rookwatch.schemas import PARSED_GAMES_SCHEMA
from rookwatch.sources.archives import split_pgn_files
from rookwatch.sources.upserts import IS_NEW_COLUMN, UpsertTable
from rookwatch.streaming.runner import start

_BEST_RECORDS_SCHEMA = """
    game_id string, complete boolean, received_at timestamp, record string, was_known boolean"""


def get_slow_game_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table holding the highest-ranked version of each slow game."""
    return UpsertTable(spark, f"{output}/slow_games", PARSED_GAMES_SCHEMA, ["game_id"])


def start_ingest(
    deliveries: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Run `start_record_ingest` on a stream with one delivered file per row."""
    return start_record_ingest(split_pgn_files(deliveries), output, limits, every)


def start_record_ingest(
    record_stream: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Upsert the game in each incoming record, unless a higher-ranked version is already stored.

    The best record is tracked for games of all speeds, as a correction may change a game's speed.
    """

    def process_batch(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        best_record_table = UpsertTable(
            spark, f"{output}/best_records", _BEST_RECORDS_SCHEMA, ["game_id"]
        )
        incoming = best_records(records)
        if batch_id == 0:
            upserts = incoming.withColumn("was_known", F.lit(False))
        else:
            upserts = _select_records_to_upsert(
                incoming, best_record_table.read_log(before=batch_id)
            )
        best_record_table.upsert(upserts, batch_id)
        games = parse_best_records(
            best_record_table.read_changes(batch_id), "was_known"
        )
        is_removed = ~is_slow(limits).eqNullSafe(True)
        changes = games.withColumn("removed", is_removed).filter(
            ~is_removed | F.col("was_known")
        )
        changes = changes.withColumn(IS_NEW_COLUMN, ~F.col("was_known"))
        get_slow_game_table(spark, output).upsert(changes, batch_id)

    writer = record_stream.writeStream.foreachBatch(process_batch)
    return [start(writer, output, "slow_games", every)]


def _select_records_to_upsert(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming records that outrank all existing ones for their game, adding `was_known`.

    Existing records are ranked in one scan of three narrow columns, with unrelated games filtered
    out before any shuffle. Record text only breaks ties on `received_at`, so existing text is read
    only if an incoming game's best existing record falls within this batch's time range.
    """
    received_micros = F.unix_micros("received_at")
    incoming, metrics = materialize_with_metrics(
        incoming, first=F.min(received_micros), last=F.max(received_micros)
    )
    batch_start, batch_end = (
        F.timestamp_micros(F.lit(metrics[bound] or 0)) for bound in ("first", "last")
    )
    existing = Lookup(incoming.select("game_id"), "game_id").prefilter(
        existing, F.col("game_id")
    )

    rank = F.struct("complete", "received_at")
    overlap_observation = Observation()
    overlap_count = F.count_if(
        F.col("known.received_at").between(batch_start, batch_end)
    )
    existing_ranks = existing.groupBy("game_id").agg(F.max(rank).alias("known"))
    rank_lookup = Lookup(
        existing_ranks.observe(overlap_observation, overlap_count.alias("games")),
        "game_id",
    )
    should_skip = F.col("known") > rank
    if overlap_observation.get["games"]:
        full_rank = F.struct("complete", "received_at", "record")
        overlapping_records = existing.filter(
            F.col("received_at").between(batch_start, batch_end)
        )
        tiebreakers = overlapping_records.groupBy("game_id").agg(
            F.max(full_rank).alias("rival")
        )
        joined = incoming.join(rank_lookup.table, "game_id", "left").join(
            tiebreakers, "game_id", "left"
        )
        should_skip |= F.col("rival") >= full_rank
    else:
        joined = rank_lookup.join_sparse(incoming)
    upserts = joined.filter(~should_skip.eqNullSafe(True))
    return upserts.withColumn("was_known", F.col("known").isNotNull())
