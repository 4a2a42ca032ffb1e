"""Streaming jobs for per-player metrics, playing sessions and alerts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rookwatch.functions.numbers import rounded_ratio
from rookwatch.functions.results import WIN
from rookwatch.functions.times import MICROS_PER_MINUTE, period_number
from rookwatch.jobs.incremental import totals_table
from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.games import explode_sides, filter_human_sides, slow_games
from rookwatch.operators.players import player_totals
from rookwatch.operators.screening import meets_flagging_rule
from rookwatch.plans.blocks import with_range_blocks, running, total
from rookwatch.plans.lineage import materialize, materialize_with_metrics
from rookwatch.sources.upserts import UpsertTable
from rookwatch.streaming.runner import start

_SESSIONS_SCHEMA = """
    player string, first_at timestamp, last_at timestamp, games bigint, wins bigint,
    elo_gain bigint"""
_ALERTS_SCHEMA = """
    player string, game_id string, stored_at timestamp, games_played bigint, win_rate double,
    elo_gain bigint"""
_RUNNING_TOTALS_SCHEMA = """
    player string, games_played bigint, wins bigint, elo_gain bigint, alerted boolean,
    counted_to struct<stored_at: timestamp, game_id: string, seat: int>"""
_PROCESSED_SIDES_SCHEMA = """
    player string, stored_at timestamp, game_id string, seat int, games_played int, wins int,
    elo_gain int"""
_ARRIVAL_ORDER = ("stored_at", "game_id", "seat")


def start_player_stats(
    games: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
) -> list[StreamingQuery]:
    """Incrementally update the player totals read by `incremental.read_player_stats`.

    There is no watermark, because games count no matter how late they arrive. State is one small
    row per player, and each micro-batch writes only the players it updates.
    """

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        totals_table(updates.sparkSession, output).upsert(updates, batch_id)

    totals = player_totals(explode_sides(slow_games(games, limits)))
    writer = totals.writeStream.outputMode("update").foreachBatch(process_batch)
    return [start(writer, output, "player_totals", every)]


def get_session_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of playing sessions."""
    return UpsertTable(
        spark, f"{output}/sessions", _SESSIONS_SCHEMA, ["player", "first_at"]
    )


def start_play_sessions(
    games: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
    gap_minutes: int = 60,
) -> list[StreamingQuery]:
    """Sessionize each human player's games, splitting on gaps longer than `gap_minutes`.

    A late game may extend or merge sessions of any age. Spark's session windows support that only
    by rewriting all sessions after each batch, so batches are merged with stored sessions instead.
    """
    gap_micros = gap_minutes * MICROS_PER_MINUTE

    def process_batch(sides: DataFrame, batch_id: int) -> None:
        session_table = get_session_table(sides.sparkSession, output)
        # Games in the same gap-sized time bucket always share a session. Pre-aggregating them
        # limits even the most active player to one row per bucket.
        time_buckets = sides.groupBy(
            "player", period_number("first_at", gap_micros).alias("period")
        )
        incoming, metrics = materialize_with_metrics(
            time_buckets.agg(*_session_aggregates()).drop("period"),
            earliest=F.min(F.unix_micros("first_at")),
        )
        # Skip sessions that ended over one gap before the batch's first game; they cannot change.
        is_merge_candidate = F.col("last_at") >= F.timestamp_micros(
            F.lit((metrics["earliest"] or 0) - gap_micros)
        )
        existing = session_table.read_matching(
            incoming.select("player"), before=batch_id, only=is_merge_candidate
        )
        session_table.upsert(_merge_sessions(existing, incoming, gap_micros), batch_id)

    dated_games = slow_games(games, limits).filter(F.col("started_at").isNotNull())
    single_game_sessions = filter_human_sides(explode_sides(dated_games)).select(
        "player",
        F.col("started_at").alias("first_at"),
        F.col("started_at").alias("last_at"),
        F.lit(1).alias("games"),
        F.col("result_code").eqNullSafe(WIN).cast("int").alias("wins"),
        F.col("rating_diff").alias("elo_gain"),
    )
    return [
        start(
            single_game_sessions.writeStream.foreachBatch(process_batch),
            output,
            "sessions",
            every,
        )
    ]


def get_alert_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the table of alerts, which is append-only as long as games arrive in order."""
    return UpsertTable(spark, f"{output}/alerts", _ALERTS_SCHEMA, ["player"])


def start_gain_alerts(
    games: DataFrame,
    output: str,
    limits: Limits = DEFAULT_LIMITS,
    every: str | None = None,
    least_win_rate: float = 0.6,
) -> list[StreamingQuery]:
    """Emit one alert per player, at the first game where their totals meet the flagging rule.

    Games are counted in `stored_at` order regardless of batching. If a game arrives out of order,
    the player's history is replayed and their alert is corrected. Totals are stored in a table and
    updated with running sums, because a stateful function would process all of a highly active
    player's games in a single task.
    """

    def process_batch(incoming: DataFrame, batch_id: int) -> None:
        spark = incoming.sparkSession
        state_table = UpsertTable(
            spark, f"{output}/running_totals", _RUNNING_TOTALS_SCHEMA, ["player"]
        )
        history_table = UpsertTable(
            spark,
            f"{output}/counted_sides",
            _PROCESSED_SIDES_SCHEMA,
            ["player", "seat", "game_id"],
        )
        history_table.upsert(incoming, batch_id)
        sides = history_table.read_changes(batch_id)
        first_arrivals = sides.groupBy("player").agg(
            F.min(F.struct(*_ARRIVAL_ORDER)).alias("first")
        )
        previous_totals = state_table.read_matching(
            sides.select("player"), before=batch_id
        ).join(first_arrivals, "player")
        is_late = F.col("first") < F.col("counted_to")
        previous_totals, metrics = materialize_with_metrics(
            previous_totals, late=F.count_if(is_late)
        )
        players_to_replay = previous_totals.filter(is_late).select("player")
        if metrics["late"]:
            sides = sides.unionByName(
                history_table.read_matching(players_to_replay, before=batch_id)
            )

        initial_totals = previous_totals.filter(~is_late).drop("first", "counted_to")
        updated_totals = materialize(
            _update_running_totals(initial_totals, sides, least_win_rate, limits)
        )
        has_alert = F.col("alert").isNotNull()
        alert_changes = updated_totals.filter(has_alert & ~F.col("alerted"))
        if metrics["late"]:
            alert_changes = alert_changes.union(
                updated_totals.filter(~has_alert).join(
                    players_to_replay, "player", "left_semi"
                )
            )
        alerts = alert_changes.select(
            "player", "alert.*", (~has_alert).alias("removed")
        )
        get_alert_table(spark, output).upsert(alerts, batch_id)
        state_table.upsert(
            updated_totals.withColumn("alerted", has_alert | F.col("alerted")), batch_id
        )

    increments = filter_human_sides(
        explode_sides(slow_games(games, limits), "stored_at")
    ).select(
        "player",
        *_ARRIVAL_ORDER,
        F.lit(1).alias("games_played"),
        F.col("result_code").eqNullSafe(WIN).cast("int").alias("wins"),
        F.col("rating_diff").alias("elo_gain"),
    )
    return [
        start(
            increments.writeStream.foreachBatch(process_batch), output, "alerts", every
        )
    ]


def _session_aggregates() -> list[Column]:
    sums = [F.sum(name).alias(name) for name in ("games", "wins", "elo_gain")]
    return [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        *sums,
    ]


def _merge_sessions(
    existing: DataFrame, incoming: DataFrame, gap_micros: int
) -> DataFrame:
    """Return new and updated sessions, plus tombstones for the existing sessions they replace."""
    partial_sessions = existing.withColumn("stored_as", F.col("first_at"))
    partial_sessions = partial_sessions.unionByName(incoming, allowMissingColumns=True)
    player_window = Window.partitionBy("player").orderBy("first_at")
    previous_end = F.max("last_at").over(
        player_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = (
        F.unix_micros("first_at") - F.unix_micros(previous_end) > gap_micros
    )
    return (
        partial_sessions.withColumn("opens", is_session_start)
        .withColumn("session", F.count_if("opens").over(player_window))
        .groupBy("player", "session")
        .agg(
            *_session_aggregates(),
            F.collect_list("stored_as").alias("keys"),
            F.count("*").alias("pieces"),
        )
        .filter(F.col("pieces") > F.size("keys"))
        .withColumn("key", F.explode(F.array_union(F.array("first_at"), "keys")))
        .withColumns(
            {"removed": F.col("key") != F.col("first_at"), "first_at": F.col("key")}
        )
    )


def _update_running_totals(
    previous_totals: DataFrame,
    increments: DataFrame,
    least_win_rate: float,
    limits: Limits,
) -> DataFrame:
    """Return each player's updated totals, prior `alerted` flag and first `alert` in the batch."""
    increment_columns = {
        name: f"{name}_share" for name in ("games_played", "wins", "elo_gain")
    }
    # Previous totals have a null arrival time, so they sort before the player's games.
    timeline = previous_totals.unionByName(
        increments, allowMissingColumns=True
    ).withColumnsRenamed(increment_columns)
    running_totals = running(
        with_range_blocks(timeline, "player", *_ARRIVAL_ORDER),
        ["player"],
        _ARRIVAL_ORDER,
        **{name: total(increment) for name, increment in increment_columns.items()},
    )
    alert = F.struct(*_ARRIVAL_ORDER, "games_played", "win_rate", "elo_gain")
    should_alert = F.col("game_id").isNotNull() & meets_flagging_rule(
        least_win_rate, limits
    )
    return (
        running_totals.withColumn(
            "win_rate", rounded_ratio(F.col("wins"), F.col("games_played"))
        )
        .groupBy("player")
        .agg(
            *(
                F.sum(increment).alias(name)
                for name, increment in increment_columns.items()
            ),
            (F.count_if("alerted") > 0).alias("alerted"),
            F.min(F.when(should_alert, alert)).alias("alert"),
            F.max(F.struct(*_ARRIVAL_ORDER)).alias("counted_to"),
        )
    )
