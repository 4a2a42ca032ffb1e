"""Tests for the number of rows shuffled and broadcast per step of the iterative algorithms."""

from collections import Counter
from itertools import combinations, pairwise

import pytest

from rookwatch.graph import communities, ratings, tiles
from rookwatch.graph.network import Links
from rookwatch.operators.cohorts import create_cohort
from rookwatch.plans.joins import Lookup
from rookwatch.queries import network as queries
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.rows import at, game, write_data_folder
from tests.test_network import (
    collect_column_by_player,
    build_network,
    make_sides_df,
    compute_reference_strengths,
)

NUM_PLAYERS = 400


def count_exchanged_rows(plan) -> Counter:
    """Count the `shuffled` and `broadcast` rows in an executed plan, excluding cached inputs."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan":
        return count_exchanged_rows(plan.executedPlan())
    if node_name.endswith("QueryStage"):
        return count_exchanged_rows(plan.plan())
    row_counts, children = Counter(), plan.children()
    if node_name == "Exchange":
        row_counts["shuffled"] = plan.longMetric("shuffleRecordsWritten").value()
    elif node_name == "BroadcastExchange":
        row_counts["broadcast"] = plan.longMetric("numOutputRows").value()
    return sum(
        (count_exchanged_rows(children.apply(i)) for i in range(children.size())),
        row_counts,
    )


@pytest.fixture
def steps(spark, monkeypatch) -> list[tuple[list[str], Counter]]:
    """Record the columns and exchanged row counts of each DataFrame the test checkpoints."""
    dataframe_cls = type(spark.range(0))
    recorded_steps = []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_and_record(df):
        checkpointed_df = original_checkpoint(df)
        recorded_steps.append(
            (df.columns, count_exchanged_rows(df._jdf.queryExecution().executedPlan()))
        )
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_and_record)
    return recorded_steps


def make_ring_games(result: str, **columns) -> list[dict]:
    """Build a ring of games in which each player has White against the next player."""
    return [
        game(f"p{i}", f"p{(i + 1) % NUM_PLAYERS}", result, **columns)
        for i in range(NUM_PLAYERS)
    ]


def test_strength_fit_iteration_exchanges_arrays_not_player_rows(
    spark, either_size, steps
):
    strengths_df = ratings.fit_player_strengths(
        make_sides_df(spark, make_ring_games("1/2-1/2"))
    )
    assert list(
        collect_column_by_player(strengths_df, "strength").values()
    ) == pytest.approx([1500] * NUM_PLAYERS)
    rows_per_iteration = [
        row_counts.total() for columns, row_counts in steps if "moving" in columns
    ]
    assert 0 < max(rows_per_iteration) < NUM_PLAYERS / 4


def test_strengths_match_reference_with_multiple_blocks_per_band(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(tiles, "_PLAYERS_PER_BLOCK", 2)
    games = [game(f"winner{i}", f"loser{i}") for i in range(15)]
    strengths_df = ratings.fit_player_strengths(make_sides_df(spark, games))
    assert collect_column_by_player(strengths_df, "strength") == pytest.approx(
        compute_reference_strengths(games), rel=1e-7
    )


def test_pagerank_scores_are_not_broadcast_every_iteration(spark, steps):
    pagerank_df = ratings.compute_win_pagerank(
        make_sides_df(spark, make_ring_games("1-0"))
    )
    assert list(
        collect_column_by_player(pagerank_df, "score").values()
    ) == pytest.approx([1 / NUM_PLAYERS] * NUM_PLAYERS)
    assert sum(row_counts["broadcast"] for _, row_counts in steps) <= NUM_PLAYERS


def test_values_above_threshold_are_not_broadcast_after_compression(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "12k")
    players = Lookup(
        spark.range(NUM_PLAYERS, numPartitions=1).selectExpr("string(id) AS player")
    )
    with Links(
        players.table.selectExpr("player", "'hub' AS opponent"), players
    ) as links:
        joined_df = links.with_player(players.table)
        assert len(joined_df.collect()) == NUM_PLAYERS
        assert (
            count_exchanged_rows(joined_df._jdf.queryExecution().executedPlan())[
                "broadcast"
            ]
            == 0
        )


def test_ratings_below_threshold_are_not_broadcast_every_day(spark, configure, steps):
    configure("spark.sql.autoBroadcastJoinThreshold", "32k")
    games = [
        row
        for day in range(3)
        for row in make_ring_games("1-0", started_at=at(days=day))
    ]
    games.append(game("p0", "p1", started_at=at(days=3)))
    ratings_df = ratings.replay_ratings(
        make_sides_df(spark, games), create_cohort(spark, [])
    )
    initial_ratings = {f"p{i}": 1500 for i in range(NUM_PLAYERS)}
    assert collect_column_by_player(ratings_df, "final_elo") == initial_ratings | {
        "p0": 1510,
        "p1": 1490,
    }
    assert sum(row_counts["broadcast"] for _, row_counts in steps) < NUM_PLAYERS


def make_clique_games(clique_size: int) -> list[dict]:
    """Build games forming three cliques, with a single game connecting consecutive cliques."""
    cliques = [[f"{prefix}{i}" for i in range(clique_size)] for prefix in "abc"]
    games = [game(*pair) for clique in cliques for pair in combinations(clique, 2)]
    return games + [game(first[0], second[1]) for first, second in pairwise(cliques)]


def max_exchanged_rows_per_move(steps) -> int:
    return max(row_counts.total() for columns, row_counts in steps if "best" in columns)


def test_community_move_step_shuffles_players_not_edges(spark, steps):
    games = make_clique_games(30)
    communities_df = communities.detect_communities(build_network(spark, games))
    assert Counter(collect_column_by_player(communities_df, "community").values()) == {
        "a0": 30,
        "b0": 30,
        "c0": 30,
    }
    assert 0 < max_exchanged_rows_per_move(steps) < len(games) / 2


def test_salting_hubs_and_large_groups_preserves_communities(
    spark, as_if_large, monkeypatch
):
    games = make_clique_games(4) + [
        game("hub", f"{prefix}{i}") for prefix in "abc" for i in (2, 3)
    ]
    unsalted_df = communities.detect_communities(build_network(spark, games))
    monkeypatch.setattr(communities, "_HUB_LINKS", 4)
    monkeypatch.setattr(communities, "_DEGREE_PER_LANE", 3)
    assert_same_rows(
        communities.detect_communities(build_network(spark, games)), unsalted_df
    )


def test_community_report_does_not_shuffle_edges_in_move_steps(spark, steps, tmp_path):
    games = make_clique_games(30)
    report_df = queries.opponent_communities(
        spark, write_data_folder(tmp_path, games=games)
    )
    counts_df = report_df.select("community", "members", "confirmed")
    assert collect_sorted_tuples(counts_df) == [
        ("a0", 30, 0),
        ("b0", 30, 0),
        ("c0", 30, 0),
    ]
    assert 0 < max_exchanged_rows_per_move(steps) < len(games) / 2
