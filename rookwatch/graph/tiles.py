"""2D edge partitioning for iterative algorithms that need values from both endpoints."""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize, materialize_with_count

# Each tile or block is a single row; these sizes keep it at 10 to 30 MiB.
EDGES_PER_TILE = 1 << 19
_PLAYERS_PER_BLOCK = 1 << 16
_LEAST_BANDS = 4
# Up to this many edges, task startup takes longer than an iteration.
_FEW_EDGES = 1 << 13
# Spark would reshuffle a single-partition cache for every join.
LEAST_PARTITIONS = 2

# The columns of one tile or block inside a task: numbers as NumPy arrays, nested arrays as lists of
# NumPy arrays, and strings and structs as Arrow arrays.
Arrays = dict[str, Any]
Terms = tuple[Sequence[np.ndarray], Sequence[np.ndarray]]


class TiledLinks:
    """Context manager that caches `player` to `opponent` edges, partitioned into tiles.

    The `players` are hash-partitioned into bands, each made up of blocks. The edges between two
    bands form a tile, unless they already have a zero-based `tile` column. Each tile and block is
    one row of arrays, and names are resolved to array indices (slots) once. Tiles are never
    reshuffled: each iteration sends a player's value once to every tile containing one of their
    edges. This spreads high-degree nodes across many tiles and requires no broadcast.
    """

    def __init__(self, edges: DataFrame, players: Lookup) -> None:
        self._columns = edges.columns
        self._players = players.table
        self._carried = edges.drop("player", "opponent", "tile").columns
        edges, num_edges = materialize_with_count(edges)
        min_bands = _LEAST_BANDS if should_use_tiles(num_edges, players) else 1
        num_bands = max(min_bands, math.ceil(math.sqrt(2 * num_edges / EDGES_PER_TILE)))
        num_blocks = num_bands * (players.rows // (num_bands * _PLAYERS_PER_BLOCK) + 1)
        player_block, opponent_block = (
            F.pmod(F.xxhash64(endpoint), num_blocks)
            for endpoint in ("player", "opponent")
        )
        self._block = player_block.alias("block")
        self.block_count = num_blocks
        if "tile" not in edges.columns:
            low_band, high_band = (
                func(player_block % num_bands, opponent_block % num_bands)
                for func in (F.least, F.greatest)
            )
            edges = edges.withColumn("tile", high_band * (high_band + 1) / 2 + low_band)
        partition_cols = {
            "tile": F.col("tile").cast("int"),
            "block": player_block,
            "opponent_block": opponent_block,
        }
        tiles, num_tiles = materialize_with_count(
            _tiles(edges.withColumns(partition_cols), self._carried)
        )
        self._partitions = max(num_tiles, LEAST_PARTITIONS)
        self._tiles = self._by_tile(tiles).sortWithinPartitions("tile")
        self._routes = materialize(
            _routes(tiles, players.table.select(self._block, "player"))
        )

    def __enter__(self) -> Self:
        # Cache eagerly: the planner only uses a cache's partitioning once it is materialized.
        self._tiles.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._tiles.unpersist()

    def pack(self, values: DataFrame) -> DataFrame:
        """Pack one row for every `player` into one row per block, with other columns as arrays."""
        return (
            self._by_block(values)
            .drop("player")
            .join(self._routes.hint("merge"), "block")
        )

    def unpack(self, blocks: DataFrame) -> DataFrame:
        """Return one row per player, with their `value` from `blocks`."""
        values = blocks.select("block", "value").hint("merge")
        joined = self._by_block(self._players).join(values, "block")
        return joined.select(F.inline(F.arrays_zip(*self._players.columns, "value")))

    def with_values(self, blocks: DataFrame) -> DataFrame:
        """Return the tiles with a `values` array, looked up in `blocks` and aligned with `names`.

        An edge's `slot` and `opponent_slot` are the indices of its endpoints in both arrays.
        """
        routes = blocks.select(
            "block", "value", F.inline(F.arrays_zip("tiles", "slots"))
        )
        tile_values = F.transform("slots", lambda slot: F.get("value", slot))
        payloads = routes.select(
            F.col("tiles").alias("tile"), "block", tile_values.alias("value")
        )
        return (
            self.with_parts(payloads)
            .withColumn("values", F.flatten("parts"))
            .drop("parts")
        )

    def with_parts(self, payloads: DataFrame) -> DataFrame:
        """Return the tiles with each payload's `value` collected into `parts`, in `block` order."""
        sorted_values = F.sort_array(F.collect_list(F.struct("block", "value")))[
            "value"
        ]
        per_tile = (
            self._by_tile(payloads).groupBy("tile").agg(sorted_values.alias("parts"))
        )
        return self._tiles.join(per_tile.hint("merge"), "tile")

    def with_both_ends(self, values: DataFrame) -> DataFrame:
        """Add `value` and `opponent_value` to each edge, given a `value` for every `player`."""
        tiles = self.with_values(self.pack(values))
        player_slot = F.col("own_slot")
        opponent_slot = F.get("opponent_slot", "edge")
        columns = {name: F.get(name, "edge") for name in self._carried} | {
            "player": F.get("names", player_slot),
            "opponent": F.get("names", opponent_slot),
            "value": F.get("values", player_slot),
            "opponent_value": F.get("values", opponent_slot),
        }
        edges = tiles.select("*", F.posexplode("slot").alias("edge", "own_slot"))
        return edges.withColumns(columns).select(
            *self._columns, "value", "opponent_value"
        )

    def sums(self, blocks: DataFrame, terms: Callable[[Arrays], Terms]) -> DataFrame:
        """Compute per-tile partial sums over each player's edges.

        `terms` receives a tile's edges, with `value` and `opponent_value` from `blocks`. It returns
        their contributions to each of the player's sums and to each of the opponent's sums.
        """

        def aggregate_tile(tile: Arrays) -> Arrays:
            values = tile["values"]
            player_slots = tile["slot"]
            opponent_slots = tile["opponent_slot"]
            edges = tile | {
                "value": values[player_slots],
                "opponent_value": values[opponent_slots],
            }
            sums = [
                np.bincount(player_slots, player_term, len(values))
                + np.bincount(opponent_slots, opponent_term, len(values))
                for player_term, opponent_term in zip(*terms(edges))
            ]
            bounds = zip(tile["start"], tile["start"] + tile["size"])
            block_sums = [[total[start:end] for total in sums] for start, end in bounds]
            tile_ids = np.full(len(block_sums), tile["tile"], np.int32)
            return {"block": tile["block"], "tile": tile_ids, "sums": block_sums}

        tiles = self.with_values(blocks).drop("names")
        return map_tiles(
            tiles, aggregate_tile, "block long, tile int, sums array<array<double>>"
        )

    def _by_block(self, values: DataFrame) -> DataFrame:
        sorted_rows = F.sort_array(F.collect_list(F.struct(*values.columns))).alias(
            "rows"
        )
        blocks = values.groupBy(self._block).agg(sorted_rows)
        return blocks.select(
            "block", *(F.col("rows")[name].alias(name) for name in values.columns)
        )

    def _by_tile(self, rows: DataFrame) -> DataFrame:
        return rows.repartitionById(self._partitions, "tile")


def should_use_tiles(num_edges: int, players: Lookup) -> bool:
    """Return whether the graph is large enough to benefit from multiple tiles."""
    return num_edges > _FEW_EDGES or not players.is_small


def map_tiles(
    tiles: DataFrame, func: Callable[[Arrays], Arrays], schema: str
) -> DataFrame:
    """Apply `func` to each tile and build a DataFrame from the columns it returns."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(tile))
            for batch in batches
            for tile in _iter_rows(batch)
        )

    return tiles.mapInArrow(map_batches, schema)


def update_blocks(
    blocks: DataFrame, sums: DataFrame, update: Callable[[Arrays, np.ndarray], Arrays]
) -> DataFrame:
    """Call `update` on each block and its aggregated `sums`, replacing the columns it returns."""
    columns = blocks.columns

    def update_block(rows: pa.Table) -> pa.Table:
        is_block = rows["tile"].is_null()
        block_table = rows.select(columns).filter(is_block)
        (block,) = _iter_rows(block_table)
        partial_sums = rows.select(["tile", "sums"]).filter(pc.invert(is_block))
        sums_by_tile = {row["tile"]: row["sums"] for row in _iter_rows(partial_sums)}
        # Sum the tiles in a fixed order so floating-point rounding is the same in every iteration.
        slots = np.concatenate(block["slots"])
        terms = np.hstack([sums_by_tile[tile] for tile in block["tiles"]])
        totals = np.array(
            [np.bincount(slots, term, len(block["value"])) for term in terms]
        )
        for name, values in update(block, totals).items():
            field = block_table.field(name)
            block_table = block_table.set_column(
                columns.index(name), field, pa.array([values], field.type)
            )
        return block_table

    combined = blocks.unionByName(sums, allowMissingColumns=True)
    return combined.groupBy("block").applyInArrow(
        update_block, combined.select(*columns).schema
    )


def _tiles(edges: DataFrame, attribute_cols: list[str]) -> DataFrame:
    """Build one row per tile: `names`, each block's `start` and `size` in them, and edge slots."""

    def pack_tile(rows: pa.Table) -> pa.Table:
        players = rows.select(["block", "player"])
        opponents = rows.select(["opponent_block", "opponent"]).rename_columns(
            players.column_names
        )
        endpoints = pa.concat_tables([players, opponents], promote_options="default")
        nodes = endpoints.group_by(players.column_names, use_threads=False).aggregate(
            []
        )
        nodes = nodes.sort_by([(name, "ascending") for name in players.column_names])
        names = nodes["player"].combine_chunks()
        block_ranges = np.unique(
            nodes["block"].to_numpy(), return_index=True, return_counts=True
        )
        columns = {name: rows[name].to_numpy() for name in attribute_cols} | {
            "slot": pc.index_in(rows["player"], names).to_numpy(),
            "opponent_slot": pc.index_in(rows["opponent"], names).to_numpy(),
        }
        order = np.lexsort([columns["opponent_slot"], columns["slot"]])
        return pa.table(
            {
                "tile": rows["tile"][:1],
                "names": pa.ListArray.from_arrays([0, len(names)], names),
            }
            | {
                name: [values]
                for name, values in zip(("block", "start", "size"), block_ranges)
            }
            | {name: [values[order]] for name, values in columns.items()}
        )

    element_types = {
        "names": "string",
        "block": "long",
        "start": "long",
        "size": "long",
    }
    element_types |= dict(edges.select(*attribute_cols).dtypes) | {
        "slot": "int",
        "opponent_slot": "int",
    }
    array_fields = ", ".join(
        f"`{name}` array<{dtype}>" for name, dtype in element_types.items()
    )
    return edges.groupBy("tile").applyInArrow(pack_tile, f"tile int, {array_fields}")


def _routes(tiles: DataFrame, players: DataFrame) -> DataFrame:
    """Build the routing table: per block, the `tiles` using its players and the `slots` of each."""

    def build_block_routes(block_players: pa.Table, requests: pa.Table) -> pa.Table:
        names, requests = block_players[
            "player"
        ].combine_chunks().sort(), requests.sort_by("tile")
        slots = [
            pc.index_in(tile_names.values, names).to_numpy()
            for tile_names in requests["names"]
        ]
        return pa.table(
            {
                "block": block_players["block"][:1],
                "tiles": [requests["tile"].to_numpy()],
                "slots": pa.array([slots], pa.list_(pa.list_(pa.int32()))),
            }
        )

    block_ranges = tiles.select(
        "tile", "names", F.inline(F.arrays_zip("block", "start", "size"))
    )
    names_slice = F.slice(
        "names", (F.col("start") + 1).cast("int"), F.col("size").cast("int")
    )
    requests = block_ranges.select("block", "tile", names_slice.alias("names"))
    cogrouped = players.groupBy("block").cogroup(requests.groupBy("block"))
    return cogrouped.applyInArrow(
        build_block_routes, "block long, tiles array<int>, slots array<array<int>>"
    )


def _iter_rows(table: pa.Table | pa.RecordBatch) -> Iterator[Arrays]:
    def convert_scalar(scalar: pa.Scalar) -> Any:
        if not pa.types.is_list(scalar.type):
            return scalar.as_py()
        if pa.types.is_list(scalar.type.value_type):
            return [convert_scalar(element) for element in scalar.values]
        if pa.types.is_primitive(scalar.type.value_type):
            return scalar.values.to_numpy(zero_copy_only=False)
        return scalar.values

    for row_idx in range(table.num_rows):
        yield {
            name: convert_scalar(table[name][row_idx]) for name in table.column_names
        }
