"""End-to-end tests for the batch jobs: output tables, reruns and failure recovery."""

import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookwatch import Limits, cli, schemas
from rookwatch.jobs import analysis, incremental, ingest
from rookwatch.jobs.study import run_study
from rookwatch.operators.histories import explode_histories
from rookwatch.queries import (
    accounts,
    archives,
    clocks,
    cohorts,
    jobs,
    players,
    reports,
    screening,
)
from rookwatch.queries.dataset import Dataset
from rookwatch.sources.store import read_table, get_table_path, write_table
from tests.compare import assert_same_rows, collect_by_key, collect_dicts, run_sql
from tests.failures import stopped_after_writing
from tests.rows import game, make_games_df, record, write_data_folder

STUDY_TABLES = {
    "histories": players.PLAYER_HISTORIES_SQL,
    "bots": players.BOT_ACCOUNTS_SQL,
    "player_stats": players.PLAYER_STATS_SQL,
    "band_summary": screening.BAND_SUMMARY_SQL,
    "flagged_players": screening.FLAGGED_PLAYERS_SQL,
    "suspects": screening.SUSPECTS_SQL,
    "lookup_batches": f"FROM ({accounts.LOOKUP_BATCHES_SQL}) WHERE batch_size = 300",
    "confirmed": accounts.CONFIRMED_SQL,
    "bot_histories": cohorts.BOT_HISTORIES_SQL,
    "human_histories": cohorts.HUMAN_HISTORIES_SQL,
    "bot_move_times": clocks.BOT_MOVE_TIMES_SQL,
    "confirmed_move_times": clocks.CONFIRMED_MOVE_TIMES_SQL,
    "other_move_times": clocks.OTHER_MOVE_TIMES_SQL,
    "cohort_summary": cohorts.COHORT_SUMMARY_SQL,
    "elo_distribution": reports.ELO_DISTRIBUTION_SQL,
    "top_infraction_controls": reports.TOP_INFRACTION_CONTROLS_SQL,
    "cohort_tests": cohorts.COHORT_TTEST_SQL,
    "verdicts": jobs.VERDICTS_SQL,
}


def run(command: str, **options: object) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def archive_folder(spark, odd_folder, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("archives"))
    run("unpack-archives", inputs=odd_folder, output=folder)
    return folder


@pytest.fixture(scope="module")
def study(odd_folder, archive_folder, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("study"))
    run("run-study", archives=archive_folder, lookups=odd_folder, output=folder)
    return folder


@pytest.mark.parametrize("name", STUDY_TABLES)
def test_study_writes_each_table_with_declared_schema(spark, odd_folder, study, name):
    stored_df = spark.read.parquet(get_table_path(study, name))
    assert stored_df.schema == StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
    sql = screening.substitute_games_sql(archives.PGN_GAMES_SQL, STUDY_TABLES[name])
    assert_same_rows(stored_df, run_sql(odd_folder, sql))


def test_games_table_matches_slow_games_and_contains_all_history_ids(
    spark, odd_folder, study
):
    stored_df = spark.read.parquet(get_table_path(study, "games"))
    slow_games_sql = f"FROM ({archives.PGN_GAMES_SQL}) WHERE base_seconds > 300"
    assert_same_rows(stored_df, run_sql(odd_folder, slow_games_sql))
    history_games_df = explode_histories(read_table(spark, study, "histories"))
    assert history_games_df.join(stored_df, "game_id", "left_anti").isEmpty()


def test_study_resumes_from_failed_stage(
    spark, odd_folder, archive_folder, study, tmp_path
):
    def fail(*args):
        raise RuntimeError("stopped on purpose")

    study_args = spark, archive_folder, odd_folder, str(tmp_path)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(analysis, "compare_cohorts", fail)
        run_study(*study_args)
    assert run_study(*study_args) == ["comparison", "report", "verdicts"]
    assert run_study(*study_args) == []
    for name in STUDY_TABLES:
        assert_same_rows(
            read_table(spark, str(tmp_path), name), read_table(spark, study, name)
        )


def test_study_rewrites_table_after_failed_write(
    spark, odd_folder, archive_folder, study, tmp_path
):
    output = shutil.copytree(study, str(tmp_path / "copy"))
    failing_df = read_table(spark, study, "cohort_tests").withColumn(
        "t", F.expr("1 / (n_other * 0)")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        write_table(failing_df, output, "cohort_tests")
    assert run_study(spark, archive_folder, odd_folder, output) == [
        "report",
        "verdicts",
    ]
    assert read_table(spark, output, "cohort_tests").count() == 3


def test_changed_replies_or_limits_rerun_downstream_stages(
    spark, archive_folder, study, tmp_path
):
    output = shutil.copytree(study, str(tmp_path / "copy"))
    study_args = (
        spark,
        archive_folder,
        write_data_folder(tmp_path / "no replies"),
        output,
    )
    assert run_study(*study_args)[0] == "confirmation"
    assert read_table(spark, output, "confirmed").isEmpty()
    assert run_study(*study_args, Limits(active_above=10_000))[0] == "screening"
    assert read_table(spark, output, "flagged_players").isEmpty()


def test_rerun_overwrites_tables(spark, study, odd_folder, tmp_path):
    output = shutil.copytree(study, str(tmp_path / "copy"))
    (tmp_path / "new").mkdir()
    (tmp_path / "new" / "one.pgn").write_text(
        record(GameId="only", TimeControl="180+2")
    )
    for command in ("build-games-and-histories", "build-bots-and-player-stats"):
        run(command, archives=tmp_path / "new", output=output, slow_above=60)
    run("screen-players", inputs=output, output=output)
    cli.main(["confirm-suspects", "--inputs", output, odd_folder, "--output", output])

    expected_counts = {
        "games": 1,
        "histories": 2,
        "bots": 0,
        "player_stats": 2,
        "suspects": 0,
    }
    assert {
        name: read_table(spark, output, name).count() for name in expected_counts
    } == expected_counts
    confirmed_df = spark.read.parquet(get_table_path(output, "confirmed"))
    assert (confirmed_df.dtypes, confirmed_df.count()) == ([("player", "string")], 0)


def test_history_pagination_is_opt_in_and_preserves_page_numbers(
    spark, study, tmp_path
):
    output = str(tmp_path)
    unpaged_df = read_table(spark, study, "human_histories")
    assert len(collect_by_key(unpaged_df)) == unpaged_df.count()
    ingest.store_histories(read_table(spark, study, "games"), output, page_size=4)
    analysis.compare_cohorts(spark, [output, study], output, page_size=4)
    paged_df = read_table(spark, output, "human_history_pages")
    assert paged_df.agg(F.max(F.size("game_ids"))).first()[0] == 4
    assert (
        paged_df.select("player", "page").distinct().count()
        == paged_df.count()
        > unpaged_df.count()
    )
    assert_same_rows(explode_histories(paged_df), explode_histories(unpaged_df))
    assert not list(tmp_path.glob("*histories*"))


def test_archive_change_with_same_file_size_reruns_study(
    spark, odd_folder, tmp_path, monkeypatch
):
    def fail(*args):
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(ingest, "store_histories", fail)
    archive = tmp_path / "archives" / "one.pgn"
    output = str(tmp_path / "study")
    archive.parent.mkdir()
    for result in ("1-0", "0-1"):
        archive.write_text(record(f"1. e4 {result}", GameId="only", Result=result))
        with pytest.raises(RuntimeError, match="on purpose"):
            run_study(spark, str(archive.parent), odd_folder, output)
        assert read_table(spark, output, "games").first()["result"] == result


def test_each_game_is_either_clean_or_quarantined(spark, odd_folder, tmp_path):
    run("check-games", inputs=odd_folder, output=tmp_path)
    clean_df = read_table(spark, str(tmp_path), "clean_games")
    quarantined_df = read_table(spark, str(tmp_path), "quarantined_games")
    assert_same_rows(
        clean_df.union(quarantined_df.drop("problems")),
        Dataset(spark, odd_folder).games,
    )


def test_rejected_records_are_stored_with_raw_text(
    spark, odd_folder, archive_folder, tmp_path
):
    run("check-archives", archives=archive_folder, output=tmp_path)
    stored_df = read_table(spark, str(tmp_path), "rejected_records")
    hashed_df = stored_df.withColumn("record_md5", F.md5("record")).drop("record")
    assert_same_rows(hashed_df, run_sql(odd_folder, archives.PGN_REJECTS_SQL))


def test_queries_run_on_games_partitioned_by_day(spark, odd_folder, tmp_path):
    run("store-games-by-day", inputs=odd_folder, output=tmp_path)
    run("query", name="player_stats", data=tmp_path, output=tmp_path)
    expected = run_sql(odd_folder, players.PLAYER_STATS_SQL)
    assert_same_rows(read_table(spark, str(tmp_path), "player_stats"), expected)


def test_interrupted_and_repeated_loads_count_each_game_exactly_once(
    spark, odd_folder, archive_folder, tmp_path
):
    loads_folder = tmp_path / "loads"
    published_folder = str(tmp_path / "published")
    run("load-games", inputs=odd_folder, output=loads_folder)
    with stopped_after_writing("counted_games"):
        run("load-archives", archives=archive_folder, output=loads_folder)
    for _ in range(2):
        run("load-archives", archives=archive_folder, output=loads_folder)
    run("publish-loads", loads=loads_folder, output=published_folder)

    merged_sql = f"SELECT * EXCLUDE (origin) FROM ({jobs.MERGED_GAMES_SQL})"
    refreshed_sql = (
        f"SELECT * EXCLUDE (games_added) FROM ({jobs.REFRESH_PLAYER_STATS_SQL})"
    )
    assert_same_rows(
        read_table(spark, published_folder, "games"), run_sql(odd_folder, merged_sql)
    )
    assert_same_rows(
        read_table(spark, published_folder, "player_stats"),
        run_sql(odd_folder, refreshed_sql),
    )


def test_corrected_game_retracts_previous_contribution_to_totals(spark, tmp_path):
    original = game("ann", "gone")
    for game_version in (
        original,
        original | {"black": "bob", "white_rating_diff": None},
    ):
        incremental.update_player_totals(
            make_games_df(spark, [game_version]), str(tmp_path)
        )
    stats = collect_by_key(
        incremental.read_stats_with_games_added(spark, str(tmp_path), since=1)
    )
    assert {p: (row["games_added"], row["elo_gain"]) for p, row in stats.items()} == {
        "ann": (0, None),
        "bob": (1, -8),
    }


def test_account_status_loads_are_order_independent_and_idempotent(
    spark, odd_folder, tmp_path
):
    replies_df = Dataset(spark, odd_folder).replies
    folder = str(tmp_path)
    incremental.update_account_status(
        replies_df.orderBy(F.desc("fetched_at"), "reply_id").limit(15), folder
    )
    with stopped_after_writing("counted_replies"):
        incremental.update_account_status(replies_df, folder)
    for _ in range(2):
        run("load-replies", inputs=odd_folder, output=folder)
    table = incremental.status_table(spark, folder)
    assert_same_rows(
        table.read().drop("reply_id"), run_sql(odd_folder, accounts.ACCOUNT_STATUS_SQL)
    )
    assert collect_dicts(table.read_changes(2)) == []


@pytest.mark.parametrize("job", cli.JOBS, ids=lambda job: job.__name__)
def test_every_command_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0
    assert "--output" in capsys.readouterr().out
