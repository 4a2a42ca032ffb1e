"""Graph connectivity: connected components, hop distances and k-cores."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.graph.contraction import (
    contract_edges,
    label_final_groups,
    resolve_groups,
)
from rookwatch.graph.network import Links, Network, symmetrize_edges
from rookwatch.operators.cohorts import filter_to_cohort
from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_LAYERS_PER_PLAN = 32
_LAYERS_PER_CONTRACTION = 5


def find_connected_components(network: Network) -> DataFrame:
    """Return each player's `component` (its minimum player name) and its size in `members`."""
    levels = _contract_components(network.pairs.drop("games"))
    return label_final_groups(network.players, levels).withColumnRenamed(
        "group", "component"
    )


def label_components(nodes: DataFrame, key_col: str, pairs: DataFrame) -> DataFrame:
    """Add a connected component label, `group`, to any nodes, using `pairs` of keys as edges."""
    levels = _contract_components(pairs.toDF("player", "opponent"))
    labelled_df = resolve_groups(nodes.withColumnRenamed(key_col, "player"), levels)
    return labelled_df.withColumnRenamed("player", key_col)


def compute_hop_distances(network: Network, sources: DataFrame) -> DataFrame:
    """Return each player's distance in `hops` to the `nearest` source; null if unreachable.

    This is a multi-source breadth-first search, with ties broken by minimum source name. The graph
    is undirected, so each new frontier only has to be checked against the previous two.
    """
    players = Lookup(network.players)
    source_nodes = filter_to_cohort(players.table, sources).select(
        "player", F.col("player").alias("nearest")
    )
    frontier, frontier_size = materialize_with_count(source_nodes)
    prev_frontier = frontier
    distances = frontier.withColumn("hops", F.lit(0))
    with Links(symmetrize_edges(network.pairs.drop("games")), players) as links:
        hops = 0
        while frontier_size:
            hops += 1
            next_frontier = _expand_frontier(links, frontier, prev_frontier)
            prev_frontier = frontier
            frontier, frontier_size = materialize_with_count(next_frontier)
            distances = distances.unionByName(frontier.withColumn("hops", F.lit(hops)))
            if hops % _LAYERS_PER_PLAN == 0:
                distances = materialize(distances.hint("rebalance"))
    return players.table.join(distances, "player", "left").select(
        "player", "hops", "nearest"
    )


def find_repeat_opponent_core(
    network: Network, min_games: int = 3, min_partners: int = 2
) -> DataFrame:
    """Find the k-core of the repeat-opponent graph, with k = `min_partners`.

    Partners are players who met at least `min_games` times. Players with too few partners are
    removed iteratively. The edges are not reshuffled; only the degrees of the removed players'
    partners are decremented. Every few iterations, cascading removals are applied in a single step.
    """
    edges = materialize(
        symmetrize_edges(network.pairs.filter(F.col("games") >= min_games))
    )
    degree_aggs = F.count("*").alias("partners"), F.sum("games").alias("partner_games")
    players = Lookup(edges.groupBy("player").agg(*degree_aggs))
    members = players.table
    is_below_min = F.col("partners") < min_partners
    with Links(edges, players) as links:
        for iteration in count(1):
            removed_df = members.filter(is_below_min).select("player")
            if iteration % _LAYERS_PER_CONTRACTION == 0:
                removed_df = _find_cascading_removals(links, members, min_partners)
            decrements = (
                links.with_player(removed_df).groupBy("opponent").agg(*degree_aggs)
            )
            remaining_df = (
                members.join(removed_df, "player", "left_anti")
                .join(decrements.toDF("player", "lost", "lost_games"), "player", "left")
                .withColumn("partners", F.col("partners") - F.zeroifnull("lost"))
                .withColumn(
                    "partner_games", F.col("partner_games") - F.zeroifnull("lost_games")
                )
                .select(*members.columns)
            )
            members, metrics = materialize_with_metrics(
                remaining_df, loose=F.count_if(is_below_min)
            )
            if not metrics["loose"]:
                break
    share = (F.col("partner_games") / F.col("games")).alias("partner_share")
    return members.join(network.players, "player").select(*members.columns, share)


def _find_cascading_removals(
    links: Links, members: DataFrame, min_partners: int
) -> DataFrame:
    """Find members below `min_partners` and connected chains of members exactly at that minimum."""
    candidates = members.filter(F.col("partners") <= min_partners).select(
        "player", "partners"
    )
    pairs = links.with_player(candidates).join(
        candidates.selectExpr("player AS opponent"), "opponent"
    )
    labelled_df = materialize(
        label_components(candidates, "player", pairs.select("player", "opponent"))
    )
    removed_groups = (
        labelled_df.filter(F.col("partners") < min_partners).select("group").distinct()
    )
    return materialize(
        Lookup(removed_groups, "group")
        .join(labelled_df, spread_by="player")
        .select("player")
    )


def _contract_components(pairs: DataFrame) -> list[Lookup]:
    """Return the contraction levels that reduce each connected component to one node.

    Each node is assigned to the node with the lowest hash among itself and its neighbours. This
    repeats on the contracted graph until no edges remain (Bögeholz et al., ICDE 2020). Even a
    long chain takes only a logarithmic number of iterations.
    """
    edges, num_edges = materialize_with_count(symmetrize_edges(pairs))
    levels: list[Lookup] = []
    while num_edges:
        seed = len(levels)
        representative = F.min(
            F.least(
                _random_sort_key("player", seed), _random_sort_key("opponent", seed)
            )
        )["name"]
        levels.append(
            Lookup(edges.groupBy("player").agg(representative.alias("group")))
        )
        contracted_edges = contract_edges(edges, levels[-1]).filter(
            F.col("player") != F.col("opponent")
        )
        edges, num_edges = materialize_with_count(contracted_edges.distinct())
    return levels


def _expand_frontier(
    links: Links, frontier: DataFrame, prev_frontier: DataFrame
) -> DataFrame:
    """Return the unvisited neighbours of `frontier`, each with its minimum source name."""
    neighbours = links.with_player(frontier).selectExpr(
        "opponent AS player", "nearest", "false AS seen"
    )
    return (
        neighbours.unionByName(
            frontier.unionByName(prev_frontier).withColumn("seen", F.lit(True))
        )
        .groupBy("player")
        .agg(F.min("nearest").alias("nearest"), F.max("seen").alias("seen"))
        .filter(~F.col("seen"))
        .drop("seen")
    )


def _random_sort_key(col_name: str, seed: int) -> Column:
    """Build a sort key that gives a different pseudorandom order for each seed."""
    return F.struct(
        F.xxhash64(col_name, F.lit(seed)).alias("lot"), F.col(col_name).alias("name")
    )
