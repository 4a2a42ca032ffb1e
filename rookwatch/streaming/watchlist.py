"""Streaming move-time statistics for watchlisted players."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.cohorts import normalize_watchlist
from rookwatch.operators.games import timed_games
from rookwatch.operators.move_times import compute_side_move_time_stats
from rookwatch.plans.joins import Lookup
from rookwatch.sources.upserts import UpsertTable
from rookwatch.streaming.runner import start

_WATCHED_SIDES_SCHEMA = """
    game_id string, side string, player string, lists array<string>, mean double, stddev double"""


def get_watched_sides_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the watched sides table. It is append-only, so `read_log` gives its current state."""
    return UpsertTable(
        spark,
        f"{output}/watched_move_times",
        _WATCHED_SIDES_SCHEMA,
        ["game_id", "side"],
    )


def start_watchlist_move_times(
    games: DataFrame,
    output: str,
    watchlist: DataFrame,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Append statistics for each side of a timed game whose player was watchlisted at `stored_at`.

    The watchlist is read once at startup. Entries with a null `added_at` apply at all times.
    """
    min_timestamp = F.lit(-(2**63))
    effective_from = F.min(F.coalesce(F.unix_micros("added_at"), min_timestamp)).alias(
        "since"
    )
    entries = (
        normalize_watchlist(watchlist)
        .groupBy("account", "list_name")
        .agg(effective_from)
    )
    entries_agg = F.sort_array(F.collect_list(F.struct("list_name", "since"))).alias(
        "entries"
    )
    watchlist_lookup = Lookup(entries.groupBy("account").agg(entries_agg), "account")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = watchlist_lookup.prefilter(
            batch_df, F.lower("white"), F.lower("black")
        )
        sides = compute_side_move_time_stats(candidates, "stored_at").withColumn(
            "account", F.lower("player")
        )
        active_entries = F.filter(
            "entries", lambda entry: entry["since"] <= F.unix_micros("stored_at")
        )
        joined = watchlist_lookup.join(sides).withColumn(
            "lists", active_entries["list_name"]
        )
        get_watched_sides_table(batch_df.sparkSession, output).upsert(
            joined.filter(F.size("lists") > 0), batch_id
        )

    writer = timed_games(games, limits).writeStream.foreachBatch(process_batch)
    return [start(writer, output, "watched_move_times", every)]
