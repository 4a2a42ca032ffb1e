"""Tests for table storage: overwrites, recursive directory reads and upserts."""

import pyarrow.parquet as pq
import pytest

from rookwatch.sources import files, layouts
from rookwatch.sources.store import read_table, write_table
from rookwatch.sources.upserts import UpsertTable
from tests.compare import assert_same_rows
from tests.rows import make_arrow_table, at, frame, game, make_games_df

KEY_VALUE_SCHEMA = "name string, value int"


def test_date_partitioned_write_removes_stale_partitions(spark, configure, tmp_path):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    path = str(tmp_path / "games")
    layouts.write_partitioned_by_date(
        make_games_df(spark, [game("old", "old", started_at=at(days=9))]), path
    )
    start_times = [at(seconds=-1), at(), None]
    games = make_games_df(
        spark, [game("ann", "bob", started_at=start) for start in start_times]
    )
    layouts.write_partitioned_by_date(games, path)

    partitions = sorted(
        folder.name for folder in (tmp_path / "games").glob("game_date=*")
    )
    assert partitions == [
        "game_date=2025-02-28",
        "game_date=2025-03-01",
        "game_date=unknown",
    ]
    assert_same_rows(
        layouts.read_partitioned_by_date(spark, path).drop("game_date"), games
    )


def test_reads_directories_recursively_and_ignores_non_parquet_files(spark, tmp_path):
    root = tmp_path / "by speed"
    base_times = {"a": None, "b": 300, "c": 600, "D": 600, "e": 1800}
    games = [
        game(name, None, game_id=name, base_seconds=base)
        for name, base in base_times.items()
    ]
    layouts.write_partitioned_by_speed(make_games_df(spark, games), str(root))
    (root / "slow" / "notes.txt").write_text("no table")
    (root / "empty").mkdir()
    assert sorted(layouts.summarize_directories(spark, str(root)).collect()) == [
        ("fast", 1, 1, "b"),
        ("slow/1800", 1, 1, "e"),
        ("slow/600", 2, 2, "D"),
        ("untimed", 1, 1, "a"),
    ]


def test_reads_table_from_first_folder_containing_it(spark, tmp_path):
    folders = [str(tmp_path / name) for name in "abc"]
    for folder in folders[1:]:
        write_table(frame(spark, [(folder,)], "player string"), folder, "bots")
    assert read_table(spark, folders, "bots").collect() == [(folders[1],)]
    with pytest.raises(FileNotFoundError, match="suspects"):
        read_table(spark, folders, "suspects")


@pytest.mark.parametrize("fold_every", [2, 3, 16])
def test_upserts_match_dict_update_semantics(spark, tmp_path, fold_every):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["name"], fold_every)
    batches = [
        {"a": 1, "b": 1},
        {"b": 2, "c": 2},
        {"a": None},
        {},
        {"a": 5, "c": None},
        {"d": 6},
    ]
    snapshots = [{}]
    for batch in batches:
        rows = [(name, value, value is None) for name, value in batch.items()]
        table.upsert(
            frame(spark, rows, f"{KEY_VALUE_SCHEMA}, removed boolean"),
            table.next_version(),
        )
        snapshots.append(
            {name: value for name, value in (snapshots[-1] | batch).items() if value}
        )

    lookup_keys = frame(spark, [("a",), ("a",)], "name string")
    for version, snapshot in enumerate(snapshots):
        assert dict(table.read(before=version).collect()) == snapshot
        matching = dict(table.read_matching(lookup_keys, before=version).collect())
        assert matching == {
            name: value for name, value in snapshot.items() if name == "a"
        }
    assert dict(table.read().collect()) == {"a": 5, "b": 2, "d": 6}


def test_compaction_is_incremental_and_idempotent(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["name"], fold_every=2)
    for version in (0, 1, 2, 3, 3, 4, 5, 6):
        table.upsert(frame(spark, [(str(version), version)], KEY_VALUE_SCHEMA), version)
    log_df = table.read_log()
    assert {path.split("/")[-2] for path in log_df.inputFiles()} == {
        "0-3",
        "4-5",
        "6-6",
    }
    assert sorted(row.value for row in log_df.collect()) == list(range(7))


def test_skips_folders_superseded_by_compaction(spark, tmp_path, monkeypatch):
    for name in ("0-0", "0-4095", "4096-4096", "4096-4111", "4112-4112"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "_SUCCESS").touch()
    exists, calls = files.exists, []
    monkeypatch.setattr(
        files, "exists", lambda *args: calls.append(args) or exists(*args)
    )
    assert (
        UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["name"]).next_version()
        == 4113
    )
    assert len(calls) < 20


def test_uncommitted_upsert_is_ignored_then_overwritten(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["name"])
    table.upsert(frame(spark, [("a", 1)], KEY_VALUE_SCHEMA), 0)
    (tmp_path / "1-1").mkdir()
    uncommitted = make_arrow_table(
        [("a", 9, False, 1)], f"{KEY_VALUE_SCHEMA}, removed boolean, version bigint"
    )
    pq.write_table(uncommitted, tmp_path / "1-1" / "part-0.parquet")
    assert (table.read().collect(), table.next_version()) == ([("a", 1)], 1)

    table.upsert(frame(spark, [("b", 2)], KEY_VALUE_SCHEMA), 1)
    assert dict(table.read().collect()) == {"a": 1, "b": 2}
