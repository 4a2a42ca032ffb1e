"""Test graph algorithms against brute force on a network with a hub, a chain and closed groups."""

import math
from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from rookwatch.graph import communities, connectivity, ratings
from rookwatch.graph.network import build_human_network
from rookwatch.graph.tiles import TiledLinks
from rookwatch.operators.cohorts import create_cohort
from rookwatch.operators.games import explode_sides, slow_games
from rookwatch.operators.players import find_bot_accounts
from rookwatch.plans.joins import Lookup
from rookwatch.queries import network as queries
from tests.brute_force import (
    filter_valid_sides,
    expected_score,
    group_by,
    read_games,
    get_slow_game_sides,
)
from tests.compare import assert_same_rows, collect_by_key, collect_sorted_tuples
from tests.rows import at, frame, game, make_games_df


def _generate_network_games() -> list[dict]:
    rng = Random(3)
    players = [f"p{i}" for i in range(20)] + ["P1", "é", ""]
    pairs = [("hub", rng.choice(players)) for _ in range(60)]
    pairs += [tuple(rng.sample(players, 2)) for _ in range(50)]
    pairs += list(pairwise(["ring0", *(f"chain{i}" for i in range(6))])) * 3
    pairs += list(combinations(["ring0", "ring1", "ring2"], 2)) * 3
    games = [
        game(
            *rng.sample(pair, 2),
            rng.choice(["1-0", "1-0", "0-1", "1/2-1/2", "*", None]),
            started_at=rng.choice(
                [None, *(at(hours=hour) for hour in range(0, 96, 8))]
            ),
            white_elo=rng.choice([None, 900, 1500, 2100]),
        )
        for pair in pairs
    ]
    games += [
        game("booster", "feeder", white_elo=None, black_elo=450) for _ in range(12)
    ]
    return games + [
        game("robo", "hub", white_title="BOT"),
        game("robo", "ring1", "0-1"),
        game("loner", "loner"),
        game("orphan", None),
        game("hub", "ring2", base_seconds=300),
    ]


GAMES = _generate_network_games()


def build_network(spark, games):
    games_df = make_games_df(spark, games)
    return build_human_network(games_df, find_bot_accounts(games_df))


def make_sides_df(spark, games):
    return explode_sides(slow_games(make_games_df(spark, games)))


def meetings(games) -> dict[str, Counter]:
    """Return the adjacency map of human players, weighted by slow games played per pair."""
    sides = get_slow_game_sides(games)
    humans = (
        {s.player for s in sides}
        - {s.player for s in sides if s.title == "BOT"}
        - {None}
    )
    by_player = group_by(sides, lambda side: side.player)
    return {
        p: Counter(s.opponent for s in by_player[p] if s.opponent in humans - {p})
        for p in humans
    }


def compute_reference_distances(
    adjacency: dict[str, Counter], source: str
) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for player in queue:
        for opponent in adjacency[player].keys() - distances.keys():
            distances[opponent] = distances[player] + 1
            queue.append(opponent)
    return distances


def compute_reference_k_core(games) -> list[dict]:
    adjacency = meetings(games)
    game_counts = Counter(side.player for side in get_slow_game_sides(games))
    core = set(adjacency)
    while True:
        partners = {
            p: [
                n for opponent, n in adjacency[p].items() if opponent in core and n >= 3
            ]
            for p in core
        }
        if all(len(counts) >= 2 for counts in partners.values()):
            break
        core = {p for p, counts in partners.items() if len(counts) >= 2}
    return [
        {
            "player": p,
            "partners": len(n),
            "partner_games": sum(n),
            "partner_share": sum(n) / game_counts[p],
        }
        for p, n in partners.items()
    ]


def compute_reference_pagerank(games) -> dict[str, float]:
    losses = [
        side
        for side in filter_valid_sides(get_slow_game_sides(games))
        if side.points == 0
    ]
    names = sorted({name for side in losses for name in (side.player, side.opponent)})
    weights = np.zeros((len(names), len(names)))
    for side in losses:
        weights[names.index(side.opponent), names.index(side.player)] += 1
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(names)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            names, np.linalg.solve(coefficients, np.full(len(names), 0.15 / len(names)))
        )
    )


def compute_reference_strengths(games) -> dict[str, float]:
    """Fit all player strengths jointly using Newton's method."""
    by_player = group_by(
        filter_valid_sides(get_slow_game_sides(games)), lambda side: side.player
    )
    index = {name: idx for idx, name in enumerate(by_player)}
    listed_elos = [
        np.mean([s.elo for s in sides if s.elo is not None] or [1500])
        for sides in by_player.values()
    ]
    strengths = np.array(listed_elos)
    for _ in range(40):
        prior = expected_score(strengths, np.array(listed_elos))
        residuals = 1 - 2 * prior
        jacobian = np.diag(2 * prior * (1 - prior))
        for side in (side for sides in by_player.values() for side in sides):
            i, j = index[side.player], index[side.opponent]
            win_prob = expected_score(strengths[i], strengths[j])
            residuals[i] += side.points - win_prob
            jacobian[i, [i, j]] += np.array([1, -1]) * win_prob * (1 - win_prob)
        strengths += np.clip(
            400 / math.log(10) * np.linalg.solve(jacobian, residuals), -100, 100
        )
    return dict(zip(by_player, np.maximum(strengths, 400)))


def collect_column_by_player(df, column: str) -> dict:
    return {player: row[column] for player, row in collect_by_key(df).items()}


def get_shuffled_columns(plan) -> set[str]:
    """Return the columns shuffled by any Exchange in a physical plan, excluding cached inputs."""
    columns = (
        set(plan.schema().fieldNames()) if plan.nodeName() == "Exchange" else set()
    )
    children = plan.children()
    return columns.union(
        *(get_shuffled_columns(children.apply(n)) for n in range(children.size()))
    )


def compute_modularity(
    adjacency: dict[str, Counter], community: dict[str, str]
) -> float:
    total_degree = sum(neighbors.total() for neighbors in adjacency.values())
    internal_weight = sum(
        n
        for p, neighbors in adjacency.items()
        for o, n in neighbors.items()
        if community[o] == community[p]
    )
    degrees = [
        sum(adjacency[p].total() for p in group)
        for group in group_by(adjacency, community.get).values()
    ]
    return internal_weight / total_degree - sum(
        (degree / total_degree) ** 2 for degree in degrees
    )


def run_reference_louvain(adjacency: dict[str, Counter], rng: Random) -> dict[str, str]:
    """Run sequential Louvain, moving nodes in random order until modularity stops improving."""
    community = {player: player for player in adjacency}
    total_degree = sum(neighbors.total() for neighbors in adjacency.values())
    while True:
        labels = {node: node for node in adjacency}
        community_degree = Counter(
            {node: neighbors.total() for node, neighbors in adjacency.items()}
        )
        moved = True
        while moved:
            moved = False
            for node in rng.sample(sorted(adjacency), len(adjacency)):
                current, weights = labels[node], Counter({labels[node]: 0})
                for neighbor in sorted(adjacency[node].keys() - {node}):
                    weights[labels[neighbor]] += adjacency[node][neighbor]
                node_degree = adjacency[node].total()
                community_degree[current] -= node_degree
                best = max(
                    weights,
                    key=lambda label: weights[label] * total_degree
                    - node_degree * community_degree[label],
                )
                community_degree[best] += node_degree
                labels[node], moved = best, moved or best != current
        if len(set(labels.values())) == len(adjacency):
            return community
        community = {player: labels[node] for player, node in community.items()}
        aggregated = {label: Counter() for label in labels.values()}
        for node, neighbors in adjacency.items():
            aggregated[labels[node]].update(
                labels[neighbor] for neighbor in neighbors.elements()
            )
        adjacency = aggregated


def test_connected_components_match_reference(spark, either_size):
    adjacency = meetings(GAMES)
    reachable = {
        player: compute_reference_distances(adjacency, player) for player in adjacency
    }
    expected = [
        {"player": p, "component": min(r), "members": len(r)}
        for p, r in reachable.items()
    ]
    assert_same_rows(
        connectivity.find_connected_components(build_network(spark, GAMES)), expected
    )


def test_long_chain_forms_single_component(spark):
    chain = [game(f"n{i:03d}", f"n{i + 1:03d}") for i in range(300)]
    actual_df = (
        connectivity.find_connected_components(build_network(spark, chain))
        .drop("player")
        .distinct()
    )
    assert_same_rows(actual_df, [{"component": "n000", "members": 301}])


@pytest.mark.parametrize("sources", [["ring1", "ring2", "p3", "robo", "stranger"], []])
def test_hop_distances_match_reference(spark, either_size, sources):
    adjacency = meetings(GAMES)
    by_source = {
        source: compute_reference_distances(adjacency, source)
        for source in sources
        if source in adjacency
    }
    expected = []
    for player in adjacency:
        paths = [
            (distances[player], source)
            for source, distances in by_source.items()
            if player in distances
        ]
        hops, nearest = min(paths, default=(None, None))
        expected.append({"player": player, "hops": hops, "nearest": nearest})
    actual_df = connectivity.compute_hop_distances(
        build_network(spark, GAMES), create_cohort(spark, sources)
    )
    assert_same_rows(actual_df, expected)


def test_k_core_keeps_cycle_and_prunes_dangling_chain(spark, either_size):
    core_df = connectivity.find_repeat_opponent_core(build_network(spark, GAMES))
    assert_same_rows(core_df, compute_reference_k_core(GAMES))
    assert set(collect_by_key(core_df)) == {"ring0", "ring1", "ring2"}


def test_k_core_prunes_long_dangling_chain_and_keeps_path_between_cycles(spark):
    pairs = [pair for cycle in ("abc", "xyz") for pair in combinations(cycle, 2)]
    pairs += pairwise(["a", *(f"bridge{i}" for i in range(9)), "x"])
    pairs += pairwise(["b", *(f"tail{i}" for i in range(400))])
    games = [game(*pair) for pair in pairs * 3]
    core_df = connectivity.find_repeat_opponent_core(build_network(spark, games))
    assert_same_rows(core_df, compute_reference_k_core(games))


def test_k_core_matches_reference_on_sample_data(spark, sample_folder):
    expected = compute_reference_k_core(read_games(sample_folder))
    assert_same_rows(queries.repeat_opponent_core(spark, sample_folder), expected)


def test_win_pagerank_matches_reference(spark, either_size):
    ranks_df = ratings.compute_win_pagerank(make_sides_df(spark, GAMES))
    assert collect_column_by_player(ranks_df, "score") == pytest.approx(
        compute_reference_pagerank(GAMES), rel=1e-7
    )
    assert (
        collect_column_by_player(ranks_df, "wins")["booster"],
        collect_column_by_player(ranks_df, "losses")["booster"],
    ) == (12, 0)


def test_win_pagerank_matches_reference_on_sample_data(spark, sample_folder):
    scores = collect_column_by_player(
        queries.win_graph_rank(spark, sample_folder), "score"
    )
    assert scores == pytest.approx(
        compute_reference_pagerank(read_games(sample_folder)), rel=1e-7
    )


def test_strengths_match_reference(spark, either_size):
    strengths_df = ratings.fit_player_strengths(make_sides_df(spark, GAMES))
    assert collect_column_by_player(strengths_df, "strength") == pytest.approx(
        compute_reference_strengths(GAMES), rel=1e-7
    )
    assert collect_column_by_player(strengths_df, "listed_elo")["booster"] == 1500
    assert collect_column_by_player(strengths_df, "games")["feeder"] == 12


def test_tiled_join_shuffles_vertex_values_but_not_edges(spark, as_if_large):
    pairs = [(0, neighbor) for neighbor in range(1, 50)] + list(pairwise(range(1, 50)))
    edges = [(f"p{a}", f"p{b}", a + b) for a, b in pairs]
    edges = frame(spark, edges, "player string, opponent string, games int")
    values = [(f"p{i}", float(i)) for i in range(50)]
    players = Lookup(frame(spark, values, "player string, value double"))
    with TiledLinks(edges, players) as links:
        joined_df = links.with_both_ends(players.table)
        plan = joined_df._jdf.queryExecution().executedPlan().executedPlan()
        shuffled_columns = get_shuffled_columns(plan)
        assert collect_sorted_tuples(joined_df) == sorted(
            (f"p{a}", f"p{b}", a + b, a, b) for a, b in pairs
        )
    assert "value" in shuffled_columns
    assert not shuffled_columns & {"opponent", "opponent_slot", "games"}


def test_strengths_match_reference_on_sample_data(spark, sample_folder):
    strengths = collect_column_by_player(
        queries.player_strengths(spark, sample_folder), "strength"
    )
    assert strengths == pytest.approx(
        compute_reference_strengths(read_games(sample_folder)), rel=1e-7
    )


def test_strengths_converge_for_pair_with_many_games(spark):
    games = [game("ann", "bob", white_elo=300, black_elo=900) for _ in range(3000)]
    games += [game("bob", "ann", white_elo=900, black_elo=300) for _ in range(100)]
    strengths = collect_column_by_player(
        ratings.fit_player_strengths(make_sides_df(spark, games)), "strength"
    )
    assert strengths == pytest.approx(compute_reference_strengths(games), rel=1e-7)
    assert strengths["bob"] == 400


def test_strengths_handle_extreme_listed_ratings(spark):
    games = [game("ann", "bob", "0-1", white_elo=10**9) for _ in range(3)]
    games += [game("ann", "bob", white_elo=10**9) for _ in range(3)]
    games += [game("bob", "cyd", "1/2-1/2") for _ in range(4)]
    games.append(game("giant", "cyd", white_elo=10**9))
    strengths = collect_column_by_player(
        ratings.fit_player_strengths(make_sides_df(spark, games)), "strength"
    )
    assert strengths["giant"] == pytest.approx(10**9)
    assert 6 * expected_score(strengths["ann"], strengths["bob"]) == pytest.approx(
        3 + 1
    )


def test_rating_replay_matches_reference(spark, either_size):
    excluded = {"p3", "chain2"}
    sides = [
        side
        for side in filter_valid_sides(get_slow_game_sides(GAMES))
        if side.game["started_at"] and not excluded & {side.player, side.opponent}
    ]
    sides.sort(key=lambda side: (side.game["started_at"], side.game["game_id"]))
    by_player = group_by(sides, lambda side: side.player)
    start_elo = {
        p: next((s.elo for s in player_sides if s.elo is not None), 1500)
        for p, player_sides in by_player.items()
    }
    current_elo = {player: float(elo) for player, elo in start_elo.items()}
    for day_sides in group_by(
        sides, lambda side: side.game["started_at"].date()
    ).values():
        day_start_elo = dict(current_elo)
        for player, player_sides in group_by(
            day_sides, lambda side: side.player
        ).items():
            residual = sum(
                s.points
                - expected_score(day_start_elo[player], day_start_elo[s.opponent])
                for s in player_sides
            )
            current_elo[player] += 20 * min(1, 10 / len(player_sides)) * residual

    assert_same_rows(
        ratings.replay_ratings(
            make_sides_df(spark, GAMES), create_cohort(spark, excluded)
        ),
        [
            {
                "player": p,
                "games": len(player_sides),
                "start_elo": start_elo[p],
                "final_elo": current_elo[p],
            }
            for p, player_sides in by_player.items()
        ],
    )


def test_communities_recover_cliques_connected_by_single_edges(spark, either_size):
    cliques = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcd"]
    games = [
        game(*pair) for clique in cliques for pair in list(combinations(clique, 2)) * 2
    ]
    games += [game(first[0], second[1]) for first, second in pairwise(cliques)]
    games.append(game("loner", None))
    expected = [
        {"player": player, "community": clique[0], "members": len(clique)}
        for clique in [*cliques, ["loner"]]
        for player in clique
    ]
    assert_same_rows(
        communities.detect_communities(build_network(spark, games)), expected
    )


def test_modularity_is_comparable_to_sequential_louvain_on_sample_data(
    spark, sample_folder
):
    adjacency = meetings(read_games(sample_folder))
    labels = collect_column_by_player(
        queries.community_members(spark, sample_folder), "community"
    )
    component = {
        player: min(compute_reference_distances(adjacency, player))
        for player in adjacency
    }
    assert {player: component[label] for player, label in labels.items()} == component
    assert (
        compute_modularity(adjacency, labels)
        > compute_modularity(adjacency, component) + 0.1
    )
    # Sequential Louvain's local optimum depends on node order, so average over several seeds.
    reference_scores = [
        compute_modularity(adjacency, run_reference_louvain(adjacency, Random(seed)))
        for seed in range(20)
    ]
    assert compute_modularity(adjacency, labels) > np.mean(reference_scores) - 0.01


def test_community_report_flags_overrepresentation_of_confirmed_players(spark):
    members = [(f"a{i}", "a0") for i in range(4)]
    members += [(f"b{i}", "b0") for i in range(36)]
    report_df = communities.build_community_report(
        frame(spark, members, "player string, community string"),
        create_cohort(spark, ["a0", "a1", "a2", "b7", "outsider"]),
    )
    flagged, unflagged = (
        collect_by_key(report_df, "community")[name] for name in ("a0", "b0")
    )
    assert (flagged["members"], flagged["confirmed"], flagged["notable"]) == (
        4,
        3,
        True,
    )
    assert flagged["lift"] == pytest.approx(7.5)
    assert flagged["p_value"] == pytest.approx(4 * 0.1**3 * 0.9 + 0.1**4)
    assert (unflagged["confirmed"], unflagged["notable"]) == (1, False)
