"""Multilevel graph contraction by merging nodes into groups.

A level maps each node, in the `player` column, to its `group`. Groups are the next level's nodes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize


def contract_edges(edges: DataFrame, level: Lookup) -> DataFrame:
    """Replace both endpoints of each edge with their groups."""
    endpoints = {"player": F.col("group"), "opponent": F.col("opponent_group")}
    return (
        level.join_both_ends(edges)
        .withColumns(endpoints)
        .drop("group", "opponent_group")
    )


def resolve_groups(players: DataFrame, levels: Sequence[Lookup]) -> DataFrame:
    """Add each player's final `group` after applying all contraction levels.

    Levels are resolved from coarsest to finest, so each is joined only once.
    """

    def remap_groups(nodes: DataFrame, parent_level: Lookup | None) -> DataFrame:
        if parent_level is None:
            return nodes
        joined_df = parent_level.join(
            nodes, "left", on="group", spread_by="player", prefix="next_"
        )
        return joined_df.withColumn("group", F.coalesce("next_group", "group")).select(
            *nodes.columns
        )

    resolved = None
    for level in reversed(levels):
        resolved = Lookup(remap_groups(level.table, resolved)) if resolved else level
    return remap_groups(players.withColumn("group", F.col("player")), resolved)


def label_final_groups(players: DataFrame, levels: Sequence[Lookup]) -> DataFrame:
    """Return each player's final `group` (its minimum player name) and its size in `members`."""
    assignments = materialize(resolve_groups(players.select("player"), levels))
    group_labels = assignments.groupBy("group").agg(
        F.min("player").alias("name"), F.count("*").alias("members")
    )
    labelled_df = Lookup(group_labels, "group").join(assignments, spread_by="player")
    return labelled_df.select("player", F.col("name").alias("group"), "members")
