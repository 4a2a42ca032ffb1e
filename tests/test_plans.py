"""Test that the plan helpers match standard windows and joins and mitigate key skew."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rookwatch.graph.network import values_fit_broadcast
from rookwatch.plans import lineage
from rookwatch.plans.blocks import (
    BLOCK_COLUMN,
    Span,
    greatest,
    least,
    with_global_row_number,
    with_range_blocks,
    running,
    total,
)
from rookwatch.plans.concurrency import run_concurrently
from rookwatch.plans.joins import SALT_COLUMN, HotKeySalter, Lookup
from rookwatch.queries.catalog import discover_queries
from tests.compare import assert_same_rows

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where one player has half the rows and every seventh value is null."""
    return spark.range(NUM_ROWS).selectExpr(
        "if(id % 2 = 0, 'hot', string(id % 401)) AS player",
        "id AS game_id",
        "if(id % 7 = 0, null, hash(id) % 100) AS value",
    )


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def get_max_group_size(df, *keys: str) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def test_running_aggregates_match_standard_windows(skewed, either_size):
    window = Window.partitionBy("player").orderBy("game_id")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing
    frame_bounds = {
        Span.THROUGH: (start, 0),
        Span.BEFORE: (start, -1),
        Span.ONWARD: (0, end),
        Span.WHOLE: (start, end),
    }
    measures, expected_columns = {}, {}
    for measure, aggregate in ((total, F.sum), (greatest, F.max), (least, F.min)):
        for frame, bounds in frame_bounds.items():
            name = f"{measure.__name__}_{frame.name}"
            measures[name] = measure("value", frame)
            expected_columns[name] = aggregate("value").over(
                window.rowsBetween(*bounds)
            )
    actual_df = running(
        with_range_blocks(skewed, "player", "game_id"),
        ["player"],
        ["game_id"],
        **measures,
    )
    assert_same_rows(actual_df.drop(BLOCK_COLUMN), skewed.withColumns(expected_columns))


def test_global_row_number_matches_unpartitioned_window(skewed, either_size):
    sort_keys = F.desc("value"), "game_id"
    row_number = F.row_number().over(Window.orderBy(*sort_keys)).cast("bigint")
    assert_same_rows(
        with_global_row_number(skewed, *sort_keys),
        skewed.withColumn("place", row_number),
    )


def test_range_blocks_and_salting_split_hot_key(skewed, as_if_large, configure):
    configure("spark.sql.shuffle.partitions", 20)
    assert (
        get_max_group_size(with_range_blocks(skewed, "player", "game_id"), BLOCK_COLUMN)
        < NUM_ROWS / 10
    )
    salted_df = HotKeySalter(skewed, "player").assign(
        skewed, "player", spread_by="game_id"
    )
    assert get_max_group_size(salted_df, "player", SALT_COLUMN) < NUM_ROWS / 10
    assert salted_df.filter(F.col(SALT_COLUMN) > 0).select(
        "player"
    ).distinct().collect() == [("hot",)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, either_size, how):
    facts_df = skewed.withColumn(
        "player", F.when(F.col("game_id") % 3 > 0, F.col("player"))
    )
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("7", 2), ("unused", 3)], "player string, label int"
    )
    assert_same_rows(
        Lookup(lookup_df).join(facts_df, how), facts_df.join(lookup_df, "player", how)
    )


@pytest.mark.parametrize(
    ("threshold", "is_small"), [("1m", True), ("4KB", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_if_measured_size_fits_threshold(
    skewed, configure, threshold, is_small
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert Lookup(skewed.select("player").distinct()).is_small == is_small


@pytest.mark.parametrize(("longest", "fits"), [(10, True), (5000, False)])
def test_value_broadcast_estimate_assumes_max_name_length(
    spark, configure, longest, fits
):
    configure("spark.sql.autoBroadcastJoinThreshold", "100k")
    player_expr = f"if(id = 0, repeat('a', {longest}), string(id)) AS player"
    players = Lookup(spark.range(1000).selectExpr(player_expr))
    assert players.is_small
    assert values_fit_broadcast(players) == fits


@pytest.mark.parametrize("stored", [10_000, 300_000])
def test_prefilter_keeps_all_matches_with_few_false_positives_and_no_shuffle(
    spark, either_size, capsys, stored
):
    keys = Lookup(spark.range(0, 5000, 5), "id")
    facts_df = spark.range(stored)
    filtered_df = keys.prefilter(facts_df, F.col("id"))
    assert not re.search(r"\) Exchange", explain_plan(filtered_df, capsys))
    assert keys.table.exceptAll(filtered_df).isEmpty()
    assert (
        filtered_df.count()
        == stored - keys.bypass(facts_df, F.col("id")).count()
        < 1000 + stored / 200
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark, skewed):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in lineage.write_and_reload(skewed).inputFiles()
    )
    assert b"ReliableCheckpointRDD" in lineage.materialize(skewed).rdd.toDebugString()
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        lineage.get_checkpoint_dir(spark)


def test_local_session_reads_checkpoint_dir_from_env_var(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(type(spark.conf), "get", lambda *args: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", lambda path: None)
    monkeypatch.setenv("ROOKWATCH_WORK_DIR", str(tmp_path))
    assert lineage.get_checkpoint_dir(spark) == str(tmp_path)


def test_size_estimates_stay_bounded_across_iterative_joins(spark, capsys):
    df = spark.range(3)
    for _ in range(12):
        df = lineage.materialize(df.join(df, "id"))
        df.explain("cost")
        assert not re.search(r"E\+\d{4}", capsys.readouterr().out)
    assert df.count() == 3


def test_run_concurrently_propagates_exceptions(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_player_stats_use_one_pruned_scan_and_one_shuffle(spark, sample_folder, capsys):
    plan = explain_plan(
        discover_queries()["player_stats"](spark, sample_folder), capsys
    )
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 1)
    assert "GreaterThan(base_seconds,300)" in plan
    assert "partial_sum" in plan
    assert "movetext" not in plan


def test_player_histories_use_one_scan_and_two_shuffles(spark, sample_folder, capsys):
    plan = explain_plan(
        discover_queries()["player_histories"](spark, sample_folder), capsys
    )
    assert (plan.count(") Scan parquet"), plan.count(") Exchange")) == (1, 2)


@pytest.mark.parametrize(
    "name", ["player_games", "game_tags", "move_times", "game_move_time_stats"]
)
def test_per_game_queries_avoid_shuffles_and_python_udfs(
    spark, sample_folder, capsys, name
):
    plan = explain_plan(discover_queries()[name](spark, sample_folder), capsys)
    assert not re.search("Exchange|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "other_move_times",
        "player_pace_profiles",
        "think_time_by_move",
        "move_time_ttest",
    ],
)
def test_movetext_is_parsed_once_and_never_shuffled(
    spark, sample_folder, either_size, capsys, name
):
    plan = explain_plan(discover_queries()[name](spark, sample_folder), capsys)
    assert plan.count("%clk") == 1
    assert not re.search(r"Exchange\nInput.*movetext", plan)


@pytest.mark.parametrize("name", ["think_time_by_move", "approx_move_time_quantiles"])
def test_clock_readings_are_aggregated_before_shuffle(
    spark, sample_folder, either_size, capsys, name
):
    plan = explain_plan(discover_queries()[name](spark, sample_folder), capsys)
    assert re.search(r"Exchange\nInput.*value#", plan)
    assert not re.search(r"Exchange\nInput.*clocks#", plan)
