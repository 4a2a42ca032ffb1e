"""The graph of human opponents, and edge caching for iterative algorithms."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.limits import DEFAULT_LIMITS, Limits
from rookwatch.operators.cohorts import exclude_cohort
from rookwatch.operators.games import explode_sides, slow_games
from rookwatch.operators.pairs import head_to_head
from rookwatch.operators.players import count_games_per_player
from rookwatch.plans.joins import SALT_COLUMN, HotKeySalter, Lookup, fits_broadcast
from rookwatch.plans.lineage import materialize

# The player name plus two value columns.
_MAX_FIELDS = 3


class Network(NamedTuple):
    """A graph of `players` with their total `games`, and one row in `pairs` per opponent pair."""

    players: DataFrame
    pairs: DataFrame


def build_human_network(
    games: DataFrame, bots: DataFrame, limits: Limits = DEFAULT_LIMITS
) -> Network:
    """Build the opponent graph from slow games. Bots are excluded because they play everyone."""
    slow_df = slow_games(games, limits)
    bot_lookup = Lookup(bots)
    pairs = head_to_head(slow_df).select("player_a", "player_b", "games")
    pairs = bot_lookup.join_both_ends(
        pairs.toDF("player", "opponent", "games"), "left_anti"
    )
    return Network(
        exclude_cohort(
            count_games_per_player(explode_sides(slow_df)), bot_lookup.table
        ),
        pairs,
    )


def symmetrize_edges(pairs: DataFrame) -> DataFrame:
    """Return each edge in both directions, with its other columns unchanged."""
    forward = F.struct("player", "opponent")
    backward = F.struct(
        F.col("opponent").alias("player"), F.col("player").alias("opponent")
    )
    attribute_cols = pairs.drop("player", "opponent").columns
    return pairs.select(F.inline(F.array(forward, backward)), *attribute_cols)


def values_fit_broadcast(players: Lookup) -> bool:
    """Return whether two values (numbers or names) per player fit within the broadcast limit."""
    if not players.is_small:
        return False
    max_name_bytes = players.table.agg(F.max(F.octet_length("player"))).first()[0] or 0
    max_row_bytes = 8 + _MAX_FIELDS * (8 + max_name_bytes)
    return fits_broadcast(players.table.sparkSession, players.rows * max_row_bytes)


class Links:
    """Context manager that caches `player` to `opponent` edges for repeated joins.

    Each iteration joins up to two numbers or names per player. These are broadcast if they would
    fit assuming the longest name for all `players`. Otherwise the edges are partitioned and sorted
    once, with hot keys salted, and only the values are shuffled.
    """

    def __init__(self, edges: DataFrame, players: Lookup) -> None:
        edges = materialize(edges)
        self._lanes = (
            None if values_fit_broadcast(players) else HotKeySalter(edges, "player")
        )
        if self._lanes:
            edges = self._lanes.assign(edges, "player", spread_by="opponent")
            edges = edges.repartition("player", SALT_COLUMN).sortWithinPartitions(
                "player", SALT_COLUMN
            )
        self._edges = edges

    def __enter__(self) -> Self:
        self._edges.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._edges.unpersist()

    def with_player(self, values: DataFrame) -> DataFrame:
        """Inner-join the edges with `values` on `player`."""
        if len(values.columns) > _MAX_FIELDS:
            raise ValueError("a pass attaches at most two values per player")
        if self._lanes is None:
            return self._edges.join(F.broadcast(values), "player")
        # Without the hint, Spark would still broadcast highly compressible values every iteration.
        salted_values = self._lanes.replicate(values, "player").hint("merge")
        return self._edges.join(salted_values, ["player", SALT_COLUMN]).drop(
            SALT_COLUMN
        )
