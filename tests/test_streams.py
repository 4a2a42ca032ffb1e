"""Tests that streaming results match batch despite out-of-order data, small batches and a crash."""

import bz2
import gzip
import os
from collections.abc import Callable
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from rookwatch import schemas
from rookwatch.jobs import streams
from rookwatch.jobs.incremental import read_player_stats
from rookwatch.queries import streams as queries
from rookwatch.queries.archives import PGN_GAMES_SQL
from rookwatch.streaming import infractions, ingest, players, watchlist
from rookwatch.streaming.runner import await_all, read_parquet_stream
from tests.compare import assert_same_rows, collect_by_key, collect_dicts, run_sql
from tests.failures import stopped_after_writing
from tests.rows import make_arrow_table, at, game, record, make_reply


class StreamInputFolder:
    """A streaming source folder for one table, populated one Parquet file at a time."""

    def __init__(self, parent: Path, table: str) -> None:
        self.table = table
        self.folder = parent / f"{table}_inbox"
        self.path = str(self.folder)
        self.folder.mkdir()

    def deliver(self, rows: list[dict]) -> None:
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows, schemas.TABLE_SCHEMAS[self.table]),
            self.folder / filename,
        )


@pytest.fixture
def games(tmp_path) -> StreamInputFolder:
    return StreamInputFolder(tmp_path, "games")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def feed(odd_folder) -> Callable:
    """Return a runner that feeds a job edge-case data in three batches, crashing on the second."""

    def run(
        job: Callable,
        crash_at: str,
        *sources: StreamInputFolder,
        sort_key: Callable | None = None,
    ) -> None:
        tables = [
            pq.read_table(f"{odd_folder}/{source.table}.parquet").to_pylist()
            for source in sources
        ]
        tables = [
            sorted(t, key=sort_key) if sort_key else Random(7).sample(t, len(t))
            for t in tables
        ]
        for batch in range(3):
            for source, rows in zip(sources, tables):
                source.deliver(
                    rows[batch * len(rows) // 3 : (batch + 1) * len(rows) // 3]
                )
            if batch == 1:
                with stopped_after_writing(crash_at):
                    job()
            else:
                job()

    return run


@pytest.mark.parametrize("crash_at", ["best_records", "slow_games"])
def test_ingest(spark, odd_folder, feed, tmp_path, output, crash_at):
    source = StreamInputFolder(tmp_path, "pgn_files")

    def run_ingest():
        await_all(
            ingest.start_ingest(
                read_parquet_stream(spark, source.path, schemas.PGN_FILES_SCHEMA),
                output,
            )
        )

    feed(run_ingest, crash_at, source)
    expected = run_sql(odd_folder, f"FROM ({PGN_GAMES_SQL}) WHERE base_seconds > 300")
    assert_same_rows(ingest.get_slow_game_table(spark, output).read(), expected)


def test_pgn_corrections_apply_across_speed_categories(spark, tmp_path, output):
    def ingest_file(
        name: str, mtime_offset: int, moves: str, **time_controls: str
    ) -> dict[str, str]:
        records = [
            record(moves, GameId=key, TimeControl=control)
            for key, control in time_controls.items()
        ]
        path = tmp_path / "archives" / "day" / f"{name}.pgn"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n\n".join(records))
        os.utime(path, (0, at(seconds=mtime_offset).timestamp()))
        streams.stream_archives(spark, str(tmp_path / "archives"), output)
        stored_df = ingest.get_slow_game_table(spark, output).read()
        return dict(stored_df.select("game_id", "movetext").collect())

    assert ingest_file("first", 1, "1. a4 *", x="600+0", y="60+0") == {"x": "1. a4"}
    assert ingest_file("later", 2, "1. b4 *", x="60+0", y="600+0") == {"y": "1. b4"}
    assert ingest_file("cut", 3, "1. c4", x="600+0", y="600+0") == {"y": "1. b4"}
    assert ingest_file("tied", 2, "1. d4 *", y="600+0") == {"y": "1. d4"}
    assert ingest_file("old", -(10**7), "1. e4 *", y="600", z="600") == {
        "y": "1. d4",
        "z": "1. e4",
    }


def test_compressed_and_split_archives_are_streamed(spark, configure, tmp_path, output):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    folder = tmp_path / "archives"
    expected_ids = set()
    folder.mkdir()
    for suffix, compress in {
        "": bytes,
        ".gz": gzip.compress,
        ".bz2": bz2.compress,
    }.items():
        game_ids = [f"g{i}{suffix}" for i in range(50)]
        text = "\n\n".join(
            [*(record(GameId=game_id) for game_id in game_ids), "[Event "]
        )
        (folder / f"month.pgn{suffix}").write_bytes(compress(text.encode()))
        expected_ids.update(game_ids)
    streams.stream_archives(spark, str(folder), output)
    assert (
        collect_by_key(
            ingest.get_slow_game_table(spark, output).read(), "game_id"
        ).keys()
        == expected_ids
    )


def test_player_stats(spark, odd_folder, feed, games, output):
    feed(
        partial(streams.stream_player_stats, spark, games.path, output),
        "player_totals",
        games,
    )
    expected = run_sql(odd_folder, queries.STREAM_PLAYER_STATS_SQL)
    assert_same_rows(read_player_stats(spark, output), expected)


def test_processing_time_trigger_picks_up_new_games(spark, games, output):
    stream = read_parquet_stream(spark, games.path, schemas.GAMES_SCHEMA)
    (query,) = players.start_player_stats(stream, output, every="100 milliseconds")
    try:
        for expected_count in (1, 2):
            games.deliver([game("ann", None)])
            query.processAllAvailable()
            assert (
                read_player_stats(spark, output).first()["games_played"]
                == expected_count
            )
    finally:
        query.stop()


def test_infraction_windows(spark, odd_folder, feed, games, output):
    job = partial(streams.stream_infraction_windows, spark, games.path, output)
    feed(job, "infraction_windows", games)
    expected = run_sql(odd_folder, queries.STREAM_INFRACTION_WINDOWS_SQL)
    assert_same_rows(infractions.get_window_table(spark, output).read(), expected)
    quarantine_sql = """
        FROM games
        WHERE base_seconds > 300 AND coalesce(started_at < stored_at - INTERVAL 48 HOURS, true)"""
    quarantined_df = spark.read.parquet(infractions.get_quarantine_path(output))
    assert_same_rows(quarantined_df, run_sql(odd_folder, quarantine_sql))


def test_play_sessions(spark, odd_folder, feed, games, output):
    feed(
        partial(streams.stream_play_sessions, spark, games.path, output),
        "sessions",
        games,
    )
    expected = run_sql(odd_folder, queries.STREAM_PLAY_SESSIONS_SQL)
    assert_same_rows(players.get_session_table(spark, output).read(), expected)


def test_late_arriving_game_merges_two_sessions(spark, games, output):
    for minutes in ([0, 120, 181], [60]):
        games.deliver(
            [game("ann", None, started_at=at(minutes=minute)) for minute in minutes]
        )
        streams.stream_play_sessions(spark, games.path, output)
    sessions = collect_dicts(
        players.get_session_table(spark, output).read().orderBy("first_at")
    )
    assert [(row["first_at"], row["last_at"], row["games"]) for row in sessions] == [
        (at(), at(minutes=120), 3),
        (at(minutes=181), at(minutes=181), 1),
    ]


@pytest.mark.parametrize("crash_at", ["alerts", "running_totals"])
def test_gain_alerts(spark, odd_folder, feed, games, output, crash_at):
    job = partial(streams.stream_gain_alerts, spark, games.path, output)
    feed(job, crash_at, games, sort_key=lambda row: (row["stored_at"], row["game_id"]))
    expected = run_sql(odd_folder, queries.STREAM_GAIN_ALERTS_SQL)
    assert_same_rows(players.get_alert_table(spark, output).read_log(), expected)


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_gain_alerts_do_not_depend_on_how_unordered_files_are_batched(
    spark, games, output, files_per_batch
):
    def make_player_games(player: str, result: str, minutes: range) -> list[dict]:
        return [
            game(player, None, result, stored_at=at(minutes=minute))
            for minute in minutes
        ]

    # On their own, the later games would trigger alerts for both players at minute 20.
    games.deliver(
        make_player_games("ann", "1-0", range(10, 22))
        + make_player_games("bob", "1-0", range(10, 22))
    )
    games.deliver(
        make_player_games("ann", "1-0", range(3))
        + make_player_games("bob", "0-1", range(9))
    )
    stream = read_parquet_stream(
        spark, games.path, schemas.GAMES_SCHEMA, files_per_batch
    )
    await_all(players.start_gain_alerts(stream, output))
    [alert] = collect_dicts(players.get_alert_table(spark, output).read())
    assert (alert["player"], alert["games_played"]) == ("ann", 11)
    assert alert["stored_at"] == at(minutes=17)


@pytest.mark.parametrize("crash_at", ["marks", "infraction_matches"])
def test_confirmed_infractions(
    spark, odd_folder, feed, games, tmp_path, output, crash_at
):
    replies = StreamInputFolder(tmp_path, "lookup_replies")
    job = partial(
        streams.stream_confirmed_infractions, spark, games.path, replies.path, output
    )
    feed(job, crash_at, games, replies)
    expected = run_sql(odd_folder, queries.STREAM_CONFIRMED_INFRACTIONS_SQL)
    assert_same_rows(
        infractions.get_match_table(spark, output).read().drop("account"), expected
    )


def test_two_week_match_window_bounds_are_inclusive(spark, games, tmp_path, output):
    replies = StreamInputFolder(tmp_path, "lookup_replies")
    fetch_times = [
        at(microseconds=-1),
        at(),
        at(hours=336),
        at(hours=336, microseconds=1),
    ]
    replies.deliver(
        [make_reply(fetched_at, BOB=True, cyd=False) for fetched_at in fetch_times]
    )
    games.deliver(
        [game("ann", loser, termination="Rules infraction") for loser in ("Bob", "cyd")]
    )
    streams.stream_confirmed_infractions(spark, games.path, replies.path, output)
    matches = collect_by_key(infractions.get_match_table(spark, output).read())
    assert {
        p: (row["replies"], row["first_marked_at"]) for p, row in matches.items()
    } == {
        "Bob": (2, at()),
        "cyd": (0, None),
    }


def test_watchlist_move_times(spark, odd_folder, feed, games, output):
    job = partial(
        streams.stream_watchlist_move_times, spark, games.path, odd_folder, output
    )
    feed(job, "watched_move_times", games)
    expected = run_sql(odd_folder, queries.STREAM_WATCHLIST_MOVE_TIMES_SQL)
    assert_same_rows(
        watchlist.get_watched_sides_table(spark, output).read_log(), expected
    )
