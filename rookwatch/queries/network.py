"""Graph queries over the opponent network."""

from pyspark.sql import DataFrame, SparkSession

from rookwatch.graph import communities, connectivity, ratings
from rookwatch.graph.network import build_human_network
from rookwatch.queries.accounts import CONFIRMED_SQL
from rookwatch.queries.dataset import Dataset
from rookwatch.queries.games import PLAYER_GAMES_SQL
from rookwatch.queries.players import BOT_ACCOUNTS_SQL

HUMANS_SQL = f"""
SELECT player, count(*) AS games FROM ({PLAYER_GAMES_SQL})
WHERE player IS NOT NULL AND player NOT IN ({BOT_ACCOUNTS_SQL}) GROUP BY player"""

HUMAN_LINKS_SQL = f"""
WITH bots AS ({BOT_ACCOUNTS_SQL})
SELECT player, opponent, count(*) AS games FROM ({PLAYER_GAMES_SQL})
WHERE player <> opponent AND player NOT IN (FROM bots) AND opponent NOT IN (FROM bots)
GROUP BY player, opponent"""


def opponent_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the human opponent network."""
    dataset = Dataset(spark, data_dir)
    return connectivity.find_connected_components(
        build_human_network(dataset.games, dataset.bots)
    )


OPPONENT_COMPONENTS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({HUMAN_LINKS_SQL}),
labels(player, component) USING KEY (player) AS (
    SELECT player, player FROM ({HUMANS_SQL})
    UNION ALL
    SELECT opponent, min(labels.component)
    FROM labels JOIN links USING (player) JOIN recurring.labels known ON known.player = opponent
    WHERE labels.component < known.component GROUP BY opponent)
SELECT *, count(*) OVER (PARTITION BY component) AS members FROM labels"""


def hops_from_confirmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each human player's hop distance to the nearest confirmed player."""
    dataset = Dataset(spark, data_dir)
    return connectivity.compute_hop_distances(
        build_human_network(dataset.games, dataset.bots), dataset.confirmed
    )


HOPS_FROM_CONFIRMED_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED ({HUMAN_LINKS_SQL}), humans AS ({HUMANS_SQL}),
reached(player, hops, nearest) USING KEY (player) AS (
    SELECT player, 0, player FROM humans WHERE player IN ({CONFIRMED_SQL})
    UNION ALL
    SELECT opponent, min(hops) + 1, min(nearest) FROM reached JOIN links USING (player)
    WHERE opponent NOT IN (SELECT player FROM recurring.reached) GROUP BY opponent)
SELECT player, hops, nearest FROM humans LEFT JOIN reached USING (player)"""


def repeat_opponent_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the densely connected core of human players who repeatedly play each other."""
    dataset = Dataset(spark, data_dir)
    return connectivity.find_repeat_opponent_core(
        build_human_network(dataset.games, dataset.bots)
    )


def community_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each human player to a community in the opponent network."""
    dataset = Dataset(spark, data_dir)
    return communities.detect_communities(
        build_human_network(dataset.games, dataset.bots)
    )


def opponent_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report confirmed players per community, marking unusually high counts as `notable`."""
    members = community_members(spark, data_dir)
    return communities.build_community_report(
        members, Dataset(spark, data_dir).confirmed
    )


def win_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's PageRank in the win graph."""
    return ratings.compute_win_pagerank(Dataset(spark, data_dir).sides)


def player_strengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly estimate all players' strengths from game results."""
    return ratings.fit_player_strengths(Dataset(spark, data_dir).sides)


def clean_rating_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute ratings, excluding games that involve confirmed players."""
    dataset = Dataset(spark, data_dir)
    return ratings.replay_ratings(dataset.sides, dataset.confirmed)
