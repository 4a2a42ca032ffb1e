"""Incremental jobs that update stored tables, writing only the rows a load changes.

For additive aggregates, a ledger tracks the records already processed, making loads idempotent.
The ledger is written first and the aggregate second, under the same version. A load that fails
between the two writes leaves that version uncommitted, and the next load overwrites it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookwatch import schemas
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.accounts import merge_status, extract_reply_statuses
from rookwatch.operators.games import explode_sides, slow_games
from rookwatch.operators.players import TOTALS, player_totals, compute_stats_from_totals
from rookwatch.plans.lineage import materialize
from rookwatch.sources.upserts import UpsertTable

_COUNTED_GAMES_SCHEMA = """
    game_id string, started_at timestamp, white string, black string, result string,
    white_elo int, black_elo int, white_rating_diff int, black_rating_diff int,
    white_title string, black_title string, base_seconds int"""
_STATUS_SCHEMA = """
    account string, username string, tos_violation boolean, fetched_at timestamp, reply_id bigint,
    first_marked_at timestamp, replies bigint"""


def game_table(spark: SparkSession, base_path: str) -> UpsertTable:
    """Return the games table maintained by `merge_games`."""
    return UpsertTable(spark, f"{base_path}/games", schemas.GAMES_SCHEMA, ["game_id"])


def merge_games(games: DataFrame, base_path: str) -> int:
    """Upsert `games` into the stored table and return the new version."""
    table = game_table(games.sparkSession, base_path)
    version = table.next_version()
    table.upsert(games, version)
    return version


def read_games_with_merge_status(
    spark: SparkSession, base_path: str, since: int
) -> DataFrame:
    """Read the games, labeled `kept`, `replaced` or `inserted` from version `since` onward."""
    table = game_table(spark, base_path)
    previous_ids = table.read(before=since).select(
        "game_id", F.lit(True).alias("was_known")
    )
    merge_action = (
        F.when(F.col("version") < since, "kept")
        .when(F.col("was_known"), "replaced")
        .otherwise("inserted")
    )
    joined = table.read_with_versions().join(previous_ids, "game_id", "left")
    return joined.select(*table.columns, merge_action.alias("origin"))


def totals_table(spark: SparkSession, base_path: str) -> UpsertTable:
    """Return the table of exact per-player totals from which the metrics are derived."""
    return UpsertTable(
        spark, f"{base_path}/player_totals", schemas.PLAYER_TOTALS_SCHEMA, ["player"]
    )


def update_player_totals(
    games: DataFrame, base_path: str, limits: Limits = DEFAULT_LIMITS
) -> int:
    """Add `games` to the stored totals and return the new version.

    If a game was already processed, its previous contribution is retracted first. All loads into
    the same `base_path` must use the same `limits`.
    """
    spark = games.sparkSession
    totals = totals_table(spark, base_path)
    ledger = UpsertTable(
        spark, f"{base_path}/counted_games", _COUNTED_GAMES_SCHEMA, ["game_id"]
    )
    version = totals.next_version()
    ledger.upsert(games, version)
    upserted = ledger.read_changes(version)
    replaced = ledger.read_matching(upserted.select("game_id"), before=version)

    def compute_deltas(batch: DataFrame, sign: int) -> DataFrame:
        batch_totals = player_totals(explode_sides(slow_games(batch, limits)))
        return batch_totals.withColumns({name: sign * F.col(name) for name in TOTALS})

    deltas = materialize(
        compute_deltas(upserted, 1).unionByName(compute_deltas(replaced, -1))
    )
    combined = deltas.unionByName(
        totals.read_matching(deltas.select("player"), before=version)
    )
    totals.upsert(
        combined.groupBy("player").agg(*(F.sum(c).alias(c) for c in TOTALS)), version
    )
    return version


def read_player_stats(spark: SparkSession, base_path: str) -> DataFrame:
    """Compute metrics from the stored totals for players with at least one game."""
    totals = totals_table(spark, base_path).read()
    return compute_stats_from_totals(totals.filter(F.col("games_played") > 0))


def read_stats_with_games_added(
    spark: SparkSession, base_path: str, since: int
) -> DataFrame:
    """Return the current metrics with the net `games_added` from version `since` onward."""
    previous_totals = totals_table(spark, base_path).read(before=since)
    previous_totals = previous_totals.select(
        "player", F.col("games_played").alias("games_before")
    )
    return (
        read_player_stats(spark, base_path)
        .join(previous_totals, "player", "left")
        .withColumn("games_added", F.col("games_played") - F.zeroifnull("games_before"))
        .drop("games_before")
    )


def status_table(spark: SparkSession, base_path: str) -> UpsertTable:
    """Return the account status table maintained by `update_account_status`."""
    return UpsertTable(
        spark, f"{base_path}/account_status", _STATUS_SCHEMA, ["account"]
    )


def update_account_status(replies: DataFrame, base_path: str) -> None:
    """Merge lookup replies into each account's stored status. Loads may arrive out of order."""
    spark = replies.sparkSession
    statuses = status_table(spark, base_path)
    ledger = UpsertTable(
        spark, f"{base_path}/counted_replies", "reply_id bigint", ["reply_id"]
    )
    version = statuses.next_version()
    processed_replies = ledger.read_log(before=version)
    new_statuses = materialize(
        extract_reply_statuses(replies).join(processed_replies, "reply_id", "left_anti")
    )
    ledger.upsert(new_statuses.select("reply_id").distinct(), version)
    existing_statuses = statuses.read_matching(
        new_statuses.select("account"), before=version
    )
    statuses.upsert(merge_status(new_statuses.unionByName(existing_statuses)), version)
