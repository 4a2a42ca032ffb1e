"""Detect player communities and report where confirmed players are overrepresented."""

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.functions.distributions import binomial_upper_tail
from rookwatch.graph.contraction import label_final_groups
from rookwatch.graph.groupings import Groupings, locate_nodes
from rookwatch.graph.network import Network, symmetrize_edges
from rookwatch.graph.tiles import EDGES_PER_TILE, Arrays, TiledLinks, should_use_tiles
from rookwatch.plans.joins import SALT_COLUMN, Lookup
from rookwatch.plans.lineage import materialize, materialize_with_metrics

# Simultaneous moves can oscillate. Stop after this many consecutive iterations without improvement.
_FRUITLESS_MOVES = 8

_LEAST_TILES = 8
# Nodes with more edges than this are treated as hubs, because they would skew tile sizes.
_HUB_LINKS = EDGES_PER_TILE // 4
_DEGREE_PER_LANE = 1 << 18

_OPTIONS = """tile int, home_gain double, possible double, block int, place array<int>,
group array<long>, best array<long>"""
_HUB_OFFERS = """player string, degree long, tile int, block int, place int, group long,
group_degree long, home boolean, games long"""


def detect_communities(network: Network, tolerance: float = 1e-3) -> DataFrame:
    """Return each player's `community` (its minimum player name) and its size in `members`.

    This is a parallel variant of the Louvain method (Blondel et al., 2008), with edges weighted by
    game count. Nodes move to the neighbouring group with the highest modularity gain until the
    total potential gain is below `tolerance`. Groups are then contracted into the nodes of a
    smaller graph, and the process repeats until no such moves remain. The result is deterministic.
    """
    edges, metrics = materialize_with_metrics(
        symmetrize_edges(network.pairs), games=F.sum("games")
    )
    volume = metrics["games"]
    levels: list[Lookup] = []
    while volume:
        node_aggs = F.sum("games").alias("degree"), (F.count("*") > _HUB_LINKS).alias(
            "hub"
        )
        nodes = Lookup(edges.groupBy("player").agg(*node_aggs))
        hubs = Lookup(nodes.table.filter("hub"))
        with TiledLinks(_partition_edges(edges, nodes, hubs), nodes) as links:
            with Groupings(links, nodes.table) as groupings:
                level = _move_nodes(
                    groupings, hubs, volume, tolerance, seed=len(levels)
                )
            if level is None:
                break
            levels.append(level)
            edges = _aggregate_group_edges(links, level)
    return label_final_groups(network.players, levels).withColumnRenamed(
        "group", "community"
    )


def build_community_report(
    members: DataFrame,
    confirmed: DataFrame,
    level: float = 0.05,
    min_confirmed: int = 2,
) -> DataFrame:
    """Compare each community's share of confirmed players to the base rate, sorted by p-value.

    `p_value` is the probability of at least as many confirmed players in a random group of the same
    size. A community is `notable` if it has at least `min_confirmed` of them and `p_value` is below
    `level`. There is no multiple-testing correction, so treat this only as a lead to investigate.
    """
    counts_df = (
        members.join(confirmed.withColumn("hit", F.lit(True)), "player", "left")
        .groupBy("community")
        .agg(F.count("*").alias("members"), F.count("hit").alias("confirmed"))
    )
    size = F.col("members")
    num_confirmed = F.col("confirmed")
    counts_df, metrics = materialize_with_metrics(
        counts_df, rate=F.try_divide(F.sum(num_confirmed), F.sum(size))
    )
    base_rate = F.lit(metrics["rate"] or 0.0)
    return (
        counts_df.withColumn("confirmed_share", num_confirmed / size)
        .withColumn("lift", F.try_divide("confirmed_share", base_rate))
        .withColumn("p_value", binomial_upper_tail(num_confirmed, size, base_rate))
        .withColumn(
            "notable", (num_confirmed >= min_confirmed) & (F.col("p_value") < level)
        )
        .orderBy("p_value", "community")
    )


def _move_nodes(
    groupings: Groupings, hubs: Lookup, volume: int, tolerance: float, seed: int
) -> Lookup | None:
    """Run Louvain local moving and return the best grouping, or None if singletons are best."""
    # `quality` is the modularity before this iteration's moves, up to a constant.
    metric_exprs = {
        "quality": F.sum("home_gain") / volume,
        "possible": 2 * F.sum("possible") / volume,
    }
    grouping = groupings.singles()
    best_grouping = None
    best_modularity = -math.inf
    best_iteration = 0
    for iteration in count():
        candidates = _find_candidate_moves(groupings, grouping, hubs, volume)
        candidates, metrics = materialize_with_metrics(candidates, **metric_exprs)
        if (modularity := round(metrics["quality"], 9)) > best_modularity:
            best_grouping = grouping
            best_modularity = modularity
            best_iteration = iteration
        if (
            metrics["possible"] < tolerance
            or iteration - best_iteration >= _FRUITLESS_MOVES
        ):
            break
        # Nodes only move to a group with a higher hash than their own, which prevents swaps.
        grouping = groupings.moved(
            grouping, candidates, F.xxhash64("name", F.lit(f"{seed}.{iteration}"))
        )
    return (
        Lookup(_resolve_group_names(groupings, best_grouping))
        if best_iteration
        else None
    )


def _partition_edges(edges: DataFrame, nodes: Lookup, hubs: Lookup) -> DataFrame:
    """Assign each edge a `tile` by hashing its player, so a player's edges are co-located.

    Hub edges are partitioned by opponent instead and carry the `hub_degree`. A zero-weight
    self-loop on each node ensures that its current group is always a candidate.
    """
    num_edges = edges.count()
    num_tiles = max(
        _LEAST_TILES if should_use_tiles(num_edges, nodes) else 1,
        num_edges // EDGES_PER_TILE + 1,
    )
    all_edges = edges.unionByName(
        nodes.table.selectExpr("player", "player AS opponent", "0L AS games")
    )
    hub_degree = F.lit(0).cast("long")
    if hubs.rows:
        all_edges = hubs.join(all_edges, "left", spread_by="opponent")
        hub_degree = F.zeroifnull("degree")
    partition_key = F.when(hub_degree > 0, F.col("opponent")).otherwise(F.col("player"))
    tile = F.pmod(F.xxhash64(partition_key), num_tiles)
    return all_edges.select(
        *edges.columns, hub_degree.alias("hub_degree"), tile.alias("tile")
    )


def _aggregate_group_edges(links: TiledLinks, level: Lookup) -> DataFrame:
    """Sum edge weights between and within groups, with partial aggregation before the shuffle."""
    labelled_edges = links.with_both_ends(
        level.table.withColumnRenamed("group", "value")
    )
    edges = labelled_edges.selectExpr(
        "value AS player", "opponent_value AS opponent", "games"
    )
    return materialize(
        edges.groupBy("player", "opponent").agg(F.sum("games").alias("games"))
    )


def _resolve_group_names(groupings: Groupings, grouping: DataFrame) -> DataFrame:
    """Look up each player's `group` name with a salted join; salt count scales with group degree."""
    num_salts = F.ceil(F.col("group_degree") / _DEGREE_PER_LANE)
    salt = F.pmod(F.xxhash64("player"), num_salts).alias(SALT_COLUMN)
    members = materialize(groupings.members(grouping).select("player", "group", salt))
    salted_names = groupings.with_name(
        members.select("group", SALT_COLUMN).distinct(), "group"
    )
    joined_df = members.join(salted_names.hint("merge"), ["group", SALT_COLUMN])
    return joined_df.select("player", F.col("name").alias("group"))


def _find_candidate_moves(
    groupings: Groupings, grouping: DataFrame, hubs: Lookup, volume: int
) -> DataFrame:
    """Return arrays of candidate moves from a node's `group` to its `best` neighbouring group.

    `home_gain` sums the gain of all nodes in their current groups, and `possible` is the additional
    gain from the moves. Ties go to the current group, then to the group whose name sorts last.
    """
    candidates = groupings.map_tiles(
        grouping, partial(_find_tile_moves, volume), _OPTIONS
    )
    if not hubs.rows:
        return candidates
    partial_weights = groupings.map_tiles(
        grouping, _sum_partial_hub_weights, _HUB_OFFERS
    )
    return candidates.unionByName(_find_hub_moves(partial_weights, volume))


def _find_neighbour_groups(tile: Arrays, edge_mask: np.ndarray) -> Arrays:
    """Sum the selected edges' weights per node and adjacent group, sorted by node and group name."""
    groups = tile["group"]
    src = tile["slot"][edge_mask]
    dst = tile["opponent_slot"][edge_mask]
    _, group_ranks = np.unique(groups, return_inverse=True)
    pair_keys = src.astype(np.int64) << 32 | group_ranks[dst]
    _, first_idx, pair_idx = np.unique(
        pair_keys, return_index=True, return_inverse=True
    )
    node, neighbour = src[first_idx], dst[first_idx]
    # Ignore self-loop weights, which are internal to whichever group the node joins.
    games = np.where(src == dst, 0, tile["games"][edge_mask])
    return {
        "node": node,
        "group": groups[neighbour],
        "group_degree": tile["group_degree"][neighbour],
        "home": groups[node] == groups[neighbour],
        "games": np.bincount(pair_idx, games).astype(np.int64),
    }


def _find_tile_moves(volume: int, tile: Arrays) -> Arrays:
    """Find candidate moves for non-hub nodes, whose edges are all in this tile."""
    node, group, group_degree, is_current, games = _find_neighbour_groups(
        tile, tile["hub_degree"] == 0
    ).values()
    degree = np.bincount(tile["slot"], tile["games"])[node]
    gain = games - degree / volume * (group_degree - is_current * degree)

    node_starts = np.flatnonzero(np.diff(node, prepend=-1))
    max_gain = np.maximum.reduceat(gain, node_starts)
    is_max_gain = gain == np.repeat(max_gain, np.diff(node_starts, append=len(node)))
    best_group = np.maximum.reduceat(np.where(is_max_gain, group, 0), node_starts)
    move_idx = np.flatnonzero(max_gain > gain[is_current])

    block, position = locate_nodes(tile, node[is_current])
    blocks, block_starts = np.unique(block, return_index=True)
    offsets = np.searchsorted(move_idx, [*block_starts, len(block)])
    move_cols = {"place": position, "group": group[is_current], "best": best_group}
    return {
        "tile": np.full(len(blocks), tile["tile"], np.int32),
        "home_gain": np.add.reduceat(gain[is_current], block_starts),
        "possible": np.add.reduceat(max_gain - gain[is_current], block_starts),
        "block": blocks,
    } | {
        name: pa.ListArray.from_arrays(offsets, values[move_idx])
        for name, values in move_cols.items()
    }


def _sum_partial_hub_weights(tile: Arrays) -> Arrays:
    """Compute this tile's partial sum of edge weights between each hub and each group."""
    partial_weights = _find_neighbour_groups(tile, tile["hub_degree"] > 0)
    node = partial_weights.pop("node")
    block, position = locate_nodes(tile, node)
    return {
        "player": tile["names"].take(node),
        "degree": tile["hub_degree"][np.searchsorted(tile["slot"], node)],
        "tile": np.full(len(node), tile["tile"], np.int32),
        "block": block,
        "place": position,
    } | partial_weights


def _find_hub_moves(partial_weights: DataFrame, volume: int) -> DataFrame:
    """Find candidate moves for hub nodes by summing their partial weights across tiles."""
    degree = F.col("degree")
    is_current = F.col("home")
    degree_without_node = F.col("group_degree") - F.when(is_current, degree).otherwise(
        0
    )
    gain = F.col("games") - degree / volume * degree_without_node
    return (
        partial_weights.groupBy("player", "degree", "group", "group_degree", "home")
        .agg(
            F.sum("games").alias("games"),
            F.min(F.struct("tile", "block", "place")).alias("at"),
        )
        .groupBy("player")
        .agg(
            F.max(F.struct(gain.alias("gain"), is_current, "group")).alias("best"),
            F.max(
                F.when(is_current, F.struct(gain.alias("gain"), "group", "at.*"))
            ).alias("own"),
        )
        .select(
            "own.tile",
            F.col("own.gain").alias("home_gain"),
            (F.col("best.gain") - F.col("own.gain")).alias("possible"),
            "own.block",
            *(F.array(f"own.{name}").alias(name) for name in ("place", "group")),
            F.array("best.group").alias("best"),
        )
    )
