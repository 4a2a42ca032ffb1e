"""Iterative node-to-group assignment that shuffles only compressed integers to the edge tiles."""

import zlib
from collections.abc import Callable
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.graph.tiles import LEAST_PARTITIONS, Arrays, TiledLinks, map_tiles
from rookwatch.plans.blocks import with_global_row_number
from rookwatch.plans.lineage import materialize

_NODE_ID_BITS = 40
_GROUPING_SCHEMA = "block int, groups binary, adders array<int>, shares array<binary>"
_TOTALS_SCHEMA = "block int, adder int, totals binary"


class Groupings:
    """Context manager that caches the `nodes` of `links` and computes their group assignments.

    Node IDs are assigned in name order, and a group takes the ID of its initial node. A grouping
    has one row per block, with its nodes' group IDs (`groups`) and partial sums of the group
    degrees (`shares`). Several reducers (`adders`) combine the partial sums, so group size is
    unbounded. Node names, degrees and tile routes are not reshuffled between iterations.
    """

    def __init__(self, links: TiledLinks, nodes: DataFrame) -> None:
        self._links = links
        self._count = max(links.block_count, LEAST_PARTITIONS)
        nodes = with_global_row_number(
            nodes.select("player", "degree"), "player", name="number"
        )
        names = nodes.select("number", "player").repartition(self._count, "number")
        self._names = names.sortWithinPartitions("number")
        blocks = materialize(
            links.pack(nodes).withColumn("block", F.col("block").cast("int"))
        )
        self._blocks = self._by(blocks, "block").sortWithinPartitions("block")

    def __enter__(self) -> Self:
        # Cache eagerly: the planner only uses a cache's partitioning once it is materialized.
        self._names.persist().count()
        self._blocks.persist().count()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._names.unpersist()
        self._blocks.unpersist()

    def singles(self) -> DataFrame:
        """Return the initial grouping, with each node in a singleton group."""
        return materialize(
            map_tiles(
                self._blocks,
                partial(_init_singleton_groups, self._count),
                _GROUPING_SCHEMA,
            )
        )

    def moved(
        self, grouping: DataFrame, proposed_moves: DataFrame, priority: Column
    ) -> DataFrame:
        """Apply the proposed moves that target a higher-priority group and return the new grouping.

        Args:
            proposed_moves: Per `tile` and `block`, arrays of the candidate nodes' offset (`place`,
                see `locate_nodes`), current `group` and target group (`best`).
            priority: A numeric expression derived from a group's `name`.
        """
        group_ids = proposed_moves.select(
            "block", F.explode(F.array_union("group", "best")).alias("group")
        )
        priority_struct = F.struct("group", priority.alias("lot")).alias("lots")
        priorities = self.with_name(group_ids, "group").select("block", priority_struct)
        moves = proposed_moves.selectExpr(
            "block", "struct(tile, place, best) AS wishes"
        )
        blocks = self._delivered(grouping, priorities, moves).drop("number")
        return materialize(
            map_tiles(blocks, partial(_apply_moves, self._count), _GROUPING_SCHEMA)
        )

    def with_name(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add the `name` of the node or group whose ID is in `id_col`."""
        return df.join(self._names.toDF(id_col, "name").hint("merge"), id_col)

    def members(self, grouping: DataFrame) -> DataFrame:
        """Return each `player` with their `group` ID and `group_degree`."""
        schema = "block int, value array<struct<group long, group_degree long>>"
        blocks = map_tiles(
            self._with_totals(grouping), partial(_decode_members, self._count), schema
        )
        return self._links.unpack(blocks).select("player", "value.*")

    def map_tiles(
        self, grouping: DataFrame, func: Callable[[Arrays], Arrays], schema: str
    ) -> DataFrame:
        """Apply `func` to each tile, adding `group` and `group_degree` aligned with its `names`."""
        blocks = self._with_totals(grouping)
        payloads = map_tiles(
            blocks,
            partial(_build_tile_payloads, self._count),
            "tile int, block int, value binary",
        )
        tiles = self._links.with_parts(payloads)
        return map_tiles(
            tiles, lambda tile: func(tile | _decode_tile_payloads(tile)), schema
        )

    def _with_totals(self, grouping: DataFrame) -> DataFrame:
        """Return the blocks with their `groups` and the aggregated group degrees (`totals`)."""
        partial_sums = grouping.selectExpr(
            "block", "inline(arrays_zip(adders, shares))"
        )
        partial_sums = partial_sums.selectExpr(
            "adders AS adder", "struct(block, shares) AS shares"
        )
        totals = map_tiles(
            self._gathered(partial_sums, "adder"), _sum_group_degrees, _TOTALS_SCHEMA
        )
        totals = totals.selectExpr("block", "struct(adder, totals) AS totals")
        return self._delivered(grouping, totals).drop("number", "degree")

    def _delivered(self, grouping: DataFrame, *message_dfs: DataFrame) -> DataFrame:
        """Join each block to its `groups` and to one sorted array per message type."""
        combined = grouping.select("block", "groups")
        for message_df in message_dfs:
            combined = combined.unionByName(message_df, allowMissingColumns=True)
        per_block = self._gathered(combined, "block").withColumn(
            "groups", F.get("groups", 0)
        )
        return self._blocks.join(per_block.hint("merge"), "block")

    def _gathered(self, df: DataFrame, key: str) -> DataFrame:
        agg_exprs = (
            F.expr(f"sort_array(collect_list({c})) AS {c}")
            for c in df.columns
            if c != key
        )
        return self._by(df, key).groupBy(key).agg(*agg_exprs)

    def _by(self, df: DataFrame, key: str) -> DataFrame:
        return df.repartitionById(self._count, key)


def locate_nodes(tile: Arrays, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each slot's block ID and its offset among the tile's nodes from that block."""
    block_idx = np.searchsorted(tile["start"], slots, side="right") - 1
    return tile["block"][block_idx].astype(np.int32), (
        slots - tile["start"][block_idx]
    ).astype(np.int32)


def _init_singleton_groups(adders: int, block: Arrays) -> Arrays:
    return _encode_grouping(adders, block, block["number"])


def _apply_moves(adders: int, block: Arrays) -> Arrays:
    groups = _decompress(block["groups"])
    group_ids, priorities = (column.to_numpy() for column in block["lots"].flatten())
    slots_by_tile = dict(zip(block["tiles"], block["slots"]))
    for moves in block["wishes"]:
        offsets, targets = (moves[name].values.to_numpy() for name in ("place", "best"))
        slots = slots_by_tile[moves["tile"].as_py()][offsets]
        accepted = (
            priorities[np.searchsorted(group_ids, targets)]
            > priorities[np.searchsorted(group_ids, groups[slots])]
        )
        groups[slots[accepted]] = targets[accepted]
    return _encode_grouping(adders, block, groups)


def _encode_grouping(adders: int, block: Arrays, groups: np.ndarray) -> Arrays:
    keys, key_indices = _build_group_keys(adders, groups)
    degrees = np.bincount(key_indices, block["degree"]).astype(np.int64)
    reducer_ids, starts = np.unique(keys >> _NODE_ID_BITS, return_index=True)
    chunks = zip(np.split(keys, starts[1:]), np.split(degrees, starts[1:]))
    return {
        "block": np.int32([block["block"]]),
        "groups": [_compress(groups)],
        "adders": [reducer_ids.astype(np.int32)],
        "shares": [
            [
                _compress(np.diff(chunk_keys, prepend=0), chunk_degrees)
                for chunk_keys, chunk_degrees in chunks
            ]
        ],
    }


def _build_group_keys(adders: int, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct group keys (reducer ID in the high bits) and inverse indices."""
    return np.unique((groups % adders) << _NODE_ID_BITS | groups, return_inverse=True)


def _sum_group_degrees(adder: Arrays) -> Arrays:
    block_ids, partial_sums = adder["shares"].flatten()
    key_deltas, degrees = zip(
        *(np.split(_decompress(payload), 2) for payload in partial_sums.to_pylist())
    )
    _, group_indices = np.unique(
        np.concatenate([np.cumsum(chunk) for chunk in key_deltas]), return_inverse=True
    )
    totals = np.bincount(group_indices, np.concatenate(degrees)).astype(np.int64)[
        group_indices
    ]
    per_block = np.split(totals, np.cumsum([len(chunk) for chunk in key_deltas])[:-1])
    return {
        "block": block_ids,
        "adder": np.full(len(per_block), adder["adder"], np.int32),
        "totals": [_compress(chunk) for chunk in per_block],
    }


def _decode_groups_and_degrees(
    adders: int, block: Arrays
) -> tuple[np.ndarray, np.ndarray]:
    """Return the group ID and group degree of each node in a block."""
    groups = _decompress(block["groups"])
    totals = np.concatenate(
        [
            _decompress(payload)
            for payload in block["totals"].field("totals").to_pylist()
        ]
    )
    return groups, totals[_build_group_keys(adders, groups)[1]]


def _decode_members(adders: int, block: Arrays) -> Arrays:
    members = pa.StructArray.from_arrays(
        _decode_groups_and_degrees(adders, block), ["group", "group_degree"]
    )
    value = pa.ListArray.from_arrays([0, len(members)], members)
    return {"block": np.int32([block["block"]]), "value": value}


def _build_tile_payloads(adders: int, block: Arrays) -> Arrays:
    """Encode one payload per tile: its nodes' group IDs, then each distinct group's degree."""
    groups, degrees = _decode_groups_and_degrees(adders, block)
    payloads = []
    for slots in block["slots"]:
        _, first_indices = np.unique(groups[slots], return_index=True)
        payloads.append(_compress(groups[slots], degrees[slots[first_indices]]))
    block_ids = np.full(len(payloads), block["block"], np.int32)
    return {"tile": block["tiles"], "block": block_ids, "value": payloads}


def _decode_tile_payloads(tile: Arrays) -> Arrays:
    groups, degrees = [], []
    for payload, size in zip(tile["parts"].to_pylist(), tile["size"]):
        group_ids, group_degrees = np.split(_decompress(payload), [size])
        groups.append(group_ids)
        degrees.append(group_degrees[np.unique(group_ids, return_inverse=True)[1]])
    return {"group": np.concatenate(groups), "group_degree": np.concatenate(degrees)}


def _compress(*arrays: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers, low bytes first, so zero high bytes compress well."""
    byte_matrix = np.concatenate(arrays).astype("<i8").view(np.uint8).reshape(-1, 8)
    compressor = zlib.compressobj(memLevel=5, strategy=zlib.Z_RLE)
    return compressor.compress(byte_matrix.T.tobytes()) + compressor.flush()


def _decompress(compressed: bytes) -> np.ndarray:
    byte_matrix = np.frombuffer(zlib.decompress(compressed), np.uint8).reshape(8, -1)
    return byte_matrix.T.copy().view("<i8").ravel()
