"""Tests for how much input the jobs scan. All games and records are synthetic."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame

from rookwatch import schemas
from rookwatch.operators import move_times, records
from rookwatch.operators.cohorts import build_cohort_labels, create_cohort
from rookwatch.plans.lineage import write_and_reload
from rookwatch.session import get_shuffle_partitions
from rookwatch.sources import files
from rookwatch.sources.archives import read_game_records
from rookwatch.sources.upserts import UpsertTable
from rookwatch.streaming import ingest
from rookwatch.streaming.runner import await_all, read_parquet_stream
from tests.compare import assert_same_rows
from tests.rows import (
    at,
    make_clock_movetext,
    make_pgn_file,
    frame,
    game,
    make_games_df,
    record,
)
from tests.test_records import make_records_df
from tests.test_streams import StreamInputFolder
from tests.test_traffic import count_exchanged_rows

BEST_RECORDS_SCHEMA = (
    "game_id string, complete boolean, received_at timestamp, record string"
)


def iter_plan_nodes(plan) -> Iterator:
    """Yield the nodes of a physical plan as it was last executed."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        yield from iter_plan_nodes(plan.executedPlan())
    elif name.endswith("QueryStage"):
        yield from iter_plan_nodes(plan.plan())
    else:
        yield plan
        for i in range(plan.children().size()):
            yield from iter_plan_nodes(plan.children().apply(i))


def rows_read(table: DataFrame) -> int:
    """Return the number of rows scanned from files when `table` was computed."""
    nodes = iter_plan_nodes(table._jdf.queryExecution().executedPlan())
    scans = [
        node
        for node in nodes
        if node.getClass().getSimpleName() == "FileSourceScanExec"
    ]
    return sum(scan.longMetric("numOutputRows").value() for scan in scans)


@pytest.fixture
def computed(spark, monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames that are collected or checkpointed during the test."""
    df_class, captured_dfs = type(spark.range(0)), []

    def spy_on(action):
        return lambda table: captured_dfs.append(table) or action(table)

    for name in ("collect", "checkpoint"):
        monkeypatch.setattr(df_class, name, spy_on(getattr(df_class, name)))
    return captured_dfs


def test_each_cohort_reads_only_its_own_move_times(spark, either_size):
    games = [game("engine", "ann"), game("cheat", "ann"), game("bob", "cheat")]
    labels = build_cohort_labels(
        create_cohort(spark, ["engine"]), create_cohort(spark, ["cheat"])
    )
    max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    cohort_dfs = move_times.split_move_times_by_cohort(
        make_games_df(spark, games), labels
    )
    counts = {
        cohort: (len(df.collect()), rows_read(df)) for cohort, df in cohort_dfs.items()
    }
    assert counts == {"bot": (1, 1), "confirmed": (2, 2), "other": (3, 3)}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == max_writers


def test_move_times_by_cohort_handles_nulls_duplicates_and_empty_cohorts(
    spark, either_size
):
    duplicate = game(
        "engine", "ann", movetext=make_clock_movetext([600, 600, 590, 598, 575, 590])
    )
    edge_cases = [
        duplicate,
        duplicate,
        game(None, "engine"),
        game("ann", "bob", movetext=None, game_id=None),
    ]
    bots = create_cohort(spark, ["engine"])
    confirmed = create_cohort(spark, [])
    for games in (make_games_df(spark, edge_cases), make_games_df(spark, [])):
        cohort_dfs = move_times.split_move_times_by_cohort(
            games, build_cohort_labels(bots, confirmed)
        )
        assert_same_rows(cohort_dfs["bot"], move_times.bot_move_times(games, bots))
        assert_same_rows(
            cohort_dfs["other"], move_times.other_move_times(games, bots, confirmed)
        )
        assert cohort_dfs["confirmed"].isEmpty()


def test_file_listing_hash_uses_bounded_task_count(
    spark, configure, computed, tmp_path
):
    assert files.hash_file_listing(spark, str(tmp_path)) is None
    for i in range(20):
        (tmp_path / f"{i}.pgn").write_text(record())
    configure("spark.sql.files.maxPartitionBytes", 1000)
    digest = files.hash_file_listing(spark, str(tmp_path))
    # Each task shuffles one partial hash, so the shuffled row count equals the task count.
    num_tasks = count_exchanged_rows(computed[-1]._jdf.queryExecution().executedPlan())[
        "shuffled"
    ]
    assert 0 < num_tasks <= get_shuffle_partitions(spark)
    listing_df = spark.read.load(str(tmp_path), "binaryFile")
    hash_df = listing_df.selectExpr("bit_xor(xxhash64(path, length, modificationTime))")
    assert digest == hash_df.first()[0]


def write_archives_with_a_tie(folder) -> str:
    """Write 20 PGN files; the last two share a modification time and conflict on game `tied`."""
    texts = [record(GameId=f"g{i}") for i in range(17)]
    texts += [record(GameId="tied", White=name) for name in ("zed", "cat", "bea")]
    for i, text in enumerate(texts):
        (folder / f"{i}.pgn").write_text(text)
        os.utime(folder / f"{i}.pgn", (0, at(hours=min(i, 18)).timestamp()))
    return str(folder)


def test_only_archives_with_ties_are_rescanned(spark, either_size, computed, tmp_path):
    raw_df = read_game_records(spark, write_archives_with_a_tie(tmp_path))
    actual = dict(records.parse_columns(raw_df, ["white"]).collect())
    assert len(actual) == 18 and actual["tied"] == "cat"
    assert sum(map(rows_read, computed)) == 20 + 2


def test_ties_are_resolved_when_archives_are_read_in_chunks(spark, tmp_path):
    raw_df = read_game_records(
        spark, write_archives_with_a_tie(tmp_path), whole_up_to=0
    )
    actual = dict(records.parse_columns(raw_df, ["white"]).collect())
    assert len(actual) == 18 and actual["tied"] == "cat"


@pytest.mark.parametrize("most_arrivals", [1, 2])
def test_tie_breaking_handles_nulls_duplicates_and_arrivals_over_limit(
    spark, either_size, monkeypatch, most_arrivals
):
    monkeypatch.setattr(records, "_MOST_ARRIVALS", most_arrivals)
    dated, undated = (
        [record(GameId=key, White=name) for name in "bca"] for key in "xy"
    )
    raw_df = make_records_df(
        spark,
        make_pgn_file(*dated, *dated),
        make_pgn_file(*undated, received_at=None),
        make_pgn_file(record("1. e4", GameId="x", White="cut"), received_at=at(days=1)),
        make_pgn_file(content=None),
    )
    assert sorted(records.parse_columns(raw_df, ["white"]).collect()) == [
        ("x", "c"),
        ("y", "c"),
    ]


def collect_upserts(
    spark, incoming: list[tuple], existing: list[tuple]
) -> dict[str, bool]:
    """Map each game ID selected for upsert to whether it already existed."""
    existing_df = write_and_reload(frame(spark, existing, BEST_RECORDS_SCHEMA))
    upserts_df = ingest._select_records_to_upsert(
        frame(spark, incoming, BEST_RECORDS_SCHEMA), existing_df
    )
    return {row.game_id: row.was_known for row in upserts_df.collect()}


def test_batch_scans_existing_records_once_and_does_not_shuffle_new_records(
    spark, either_size, computed
):
    existing = [(f"g{i}", True, at(days=0), "text") for i in range(100)]
    incoming = [(f"g{i}", True, at(days=1), "text") for i in range(99, 200)]
    assert collect_upserts(spark, incoming, existing) == {
        row[0]: row[0] == "g99" for row in incoming
    }
    assert sum(map(rows_read, computed)) == len(existing)
    assert (
        count_exchanged_rows(computed[-1]._jdf.queryExecution().executedPlan())[
            "shuffled"
        ]
        < 10
    )


def test_upsert_selection_handles_ties_duplicates_nulls_and_empty_batches(
    spark, either_size
):
    now = at(days=1)
    existing = [
        (key, True, now, "m") for key in ("less", "same", "more", "cut", "late", "more")
    ]
    existing.append(("undated", True, None, "m"))
    tied = [
        ("less", True, now, "a"),
        ("same", True, now, "m"),
        ("more", True, now, "z"),
    ]
    untied = [
        ("cut", False, None, "z"),
        ("late", True, at(), "z"),
        ("undated", True, None, "a"),
    ]
    assert collect_upserts(spark, untied, existing) == {"undated": True}
    assert collect_upserts(spark, tied + untied, existing) == {
        "more": True,
        "undated": True,
    }
    assert collect_upserts(spark, tied, []) == {
        "less": False,
        "same": False,
        "more": False,
    }
    assert collect_upserts(spark, [("new", True, now, "a")], existing) == {"new": False}
    assert collect_upserts(spark, [], existing) == {}


def test_reading_ingested_games_rescans_and_shuffles_only_corrections(spark, tmp_path):
    source = StreamInputFolder(tmp_path, "pgn_files")
    output = str(tmp_path / "output")
    for day in range(2):
        texts = [record(GameId=f"g{day}-{i}") for i in range(50)]
        corrected = record(GameId="corrected", White=f"day{day}")
        source.deliver([make_pgn_file(*texts, corrected, received_at=at(days=day))])
        await_all(
            ingest.start_ingest(
                read_parquet_stream(spark, source.path, schemas.PGN_FILES_SCHEMA),
                output,
            )
        )
    games = ingest.get_slow_game_table(spark, output).read()
    assert sorted(row.white for row in games.collect()) == ["ann"] * 100 + ["day1"]
    assert rows_read(games) == 102 + 1
    assert (
        count_exchanged_rows(games._jdf.queryExecution().executedPlan())["shuffled"]
        == 1
    )


@pytest.mark.parametrize("fold_every", [2, 16])
def test_upserts_with_and_without_is_new_flag(spark, tmp_path, fold_every):
    schema = "name string, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["name"], fold_every)
    batches = [
        {"a": 1},
        {"a": 2, "b": 2},
        {"b": None, "c": 3},
        {"c": 4, "d": 4},
        {},
        {"b": 6},
    ]
    batches += [{"e": 7}, {"a": None, "d": 8, "f": 8}]
    state = {}
    for version, batch in enumerate(batches):
        rows = [
            (name, value, value is None, name not in state)
            for name, value in batch.items()
        ]
        batch_df = frame(spark, rows, f"{schema}, removed boolean, is_new boolean")
        table.upsert(batch_df.drop("is_new") if version == 1 else batch_df, version)
        state |= batch
        assert sorted(table.read().collect()) == sorted(
            row for row in state.items() if row[1]
        )
        assert sorted(table.read_changes(version).collect()) == [
            r for r in batch.items() if r[1]
        ]
