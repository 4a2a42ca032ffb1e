"""Link 64-bit fingerprints within a small Hamming distance using a grid-based range join.

Each fingerprint is mapped to a point whose coordinates are the popcounts of its 16 segments.
Flipping a bit changes one coordinate by 1, so the Manhattan distance between two points is a lower
bound on the Hamming distance. Cells are refined axis by axis, and out-of-range cells are pruned.
Spark handles the leading axes with an equi-join of neighbouring cells. Each task then handles the
remaining axes and checks the exact Hamming distance of the candidate pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookwatch.plans.joins import Lookup
from rookwatch.session import get_shuffle_partitions

SEGMENT_BITS = 4
AXES = 64 // SEGMENT_BITS
_LEVELS = SEGMENT_BITS + 1
_SEGMENT_MASK = (1 << SEGMENT_BITS) - 1
# Two random segments have the same popcount with probability 70/256.
_CELLS_PER_AXIS = 256 / 70
_SMALLEST_TILE, _LARGEST_TILE = 1 << 13, 1 << 19
_PROBES_PER_STEP = 1 << 15


def find_spanning_edges(
    fingerprints: DataFrame,
    num_rows: int,
    max_distance: int,
    tile_size: int | None = None,
) -> DataFrame:
    """Return edges `a`, `b` with the same connected components as all pairs within `max_distance`.

    `fingerprints` has about `num_rows` distinct values in its `fingerprint` column. Cells are split
    into tiles of at most roughly `tile_size` rows to spread skewed cells across tasks. The tile
    size only affects load balancing, and its default is derived from the shuffle partition count.
    """
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    tile_size = tile_size or min(
        max(num_rows // num_partitions, _SMALLEST_TILE), _LARGEST_TILE
    )
    num_axes = min(
        max(math.ceil(math.log(num_rows / tile_size + 1, _CELLS_PER_AXIS)), 1), AXES
    )
    with_cell = fingerprints.select(
        "fingerprint", _cell_id(F.col("fingerprint"), num_axes).alias("cell")
    )
    tiles_per_cell = F.ceil(F.count("*") / tile_size).alias("parts")
    cells = Lookup(with_cell.groupBy("cell").agg(tiles_per_cell), "cell")
    tiles = (
        cells.join(with_cell, spread_by="fingerprint")
        .groupBy(
            _tile_id("cell", F.pmod(F.xxhash64("fingerprint"), "parts")).alias("tile")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_tile = grid = None
        for batch in batches:
            for tile, members, probes in zip(*batch.columns):
                if tile != current_tile:
                    current_tile = tile
                    grid = Grid(members.values.to_numpy())
                yield pa.record_batch(grid.link(probes.values.to_numpy(), max_distance))

    return (
        _find_neighbouring_tiles(cells.table, num_axes, max_distance)
        .join(tiles.toDF("visitor", "visitors").hint("merge"), "visitor")
        .repartition(num_partitions, "tile")
        .join(tiles.hint("merge"), "tile")
        .select("tile", "members", "visitors")
        .mapInArrow(find_partition_edges, "a long, b long")
    )


class Grid:
    """Index of the cells occupied by a set of fingerprints at each refinement level."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        points = embed(fingerprints)
        order = np.lexsort(points[::-1])
        self._fingerprints = fingerprints[order]
        # One table per axis, mapping (parent cell, coordinate) to the child cell, or -1 if empty.
        self._refinements = []
        cell = np.zeros(len(order), np.int64)
        for coordinate in points[:, order]:
            slot = cell * _LEVELS + coordinate
            children = np.full((cell[-1] + 1) * _LEVELS, -1, np.int32)
            cell = np.cumsum(np.diff(slot, prepend=slot[0]) > 0)
            children[slot] = cell
            self._refinements.append(children.reshape(-1, _LEVELS))
        self._bounds = np.append(0, np.cumsum(np.bincount(cell)))

    def link(self, probes: np.ndarray, max_distance: int) -> dict[str, np.ndarray]:
        """Return a spanning forest of the matches between `probes` and the indexed fingerprints.

        A match is a pair within `max_distance` bits. At most one edge is emitted per node.
        """
        nodes = np.concatenate([self._fingerprints, probes])
        roots = np.arange(len(nodes))
        for probe, cell in self._cells_in_range(embed(probes), max_distance):
            member = self._bounds[cell]
            end = self._bounds[cell + 1]
            while len(member):
                diff_bits = (probes[probe] ^ nodes[member]).view(np.uint64)
                is_match = (np.bitwise_count(diff_bits) <= max_distance) & (
                    diff_bits > 0
                )
                _union_roots(
                    roots, member[is_match], len(self._fingerprints) + probe[is_match]
                )
                has_more = member + 1 < end
                probe = probe[has_more]
                member = member[has_more] + 1
                end = end[has_more]
        is_linked = nodes != nodes[roots]
        return {"a": nodes[is_linked], "b": nodes[roots[is_linked]]}

    def _cells_in_range(
        self, points: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (point, leaf cell) index pairs within Manhattan distance `radius`."""
        levels = np.arange(_LEVELS, dtype=np.int8)
        distances = np.abs(levels[:, None] - levels)
        count = points.shape[1]
        stack = [
            (
                0,
                np.arange(count),
                np.zeros(count, np.int32),
                np.full(count, radius, np.int8),
            )
        ]
        while stack:
            axis, point, cell, slack = stack.pop()
            if axis == AXES:
                yield point, cell
                continue
            children = self._refinements[axis].take(cell, axis=0).ravel()
            slack = (
                slack.repeat(_LEVELS)
                - distances.take(points[axis][point], axis=0).ravel()
            )
            candidates = np.flatnonzero((children >= 0) & (slack >= 0))
            for start in range(0, len(candidates), _PROBES_PER_STEP):
                batch = candidates[start : start + _PROBES_PER_STEP]
                stack.append(
                    (axis + 1, point[batch // _LEVELS], children[batch], slack[batch])
                )


def embed(fingerprints: np.ndarray) -> np.ndarray:
    """Return the grid coordinates (per-segment popcounts), indexed as `[axis, fingerprint]`."""
    shifts = SEGMENT_BITS * np.arange(AXES)[:, None]
    return np.bitwise_count(fingerprints >> shifts & _SEGMENT_MASK)


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each (`left`, `right`) node pair, updating `roots` in place."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _cell_id(fingerprint: Column, num_axes: int) -> Column:
    """Encode the first `num_axes` coordinates as the digits of a base-`_LEVELS` cell id."""
    segments = [
        F.shiftright(fingerprint, SEGMENT_BITS * axis) for axis in range(num_axes)
    ]
    digits = [
        F.bit_count(segment.bitwiseAND(_SEGMENT_MASK)).cast("long")
        for segment in segments
    ]
    return sum(digit * _LEVELS**axis for axis, digit in enumerate(digits))


def _tile_id(cell_col: str, tile_index: Column) -> Column:
    return F.col(cell_col) + tile_index * _LEVELS**AXES


def _find_neighbouring_tiles(cells: DataFrame, num_axes: int, radius: int) -> DataFrame:
    """Return one row per unordered pair of tiles whose cells are within `radius`.

    `visitor` is the probe side of the pair and `tile` is the build side.
    """
    neighbours = cells.toDF("home", "home_parts").withColumns(
        {"cell": F.lit(0), "slack": F.lit(radius)}
    )
    for axis in range(num_axes):
        origin = F.expr(f"home div {_LEVELS**axis} % {_LEVELS}")
        slack = F.col("slack")
        bounds = F.greatest(origin - slack, F.lit(0)), F.least(
            origin + slack, F.lit(SEGMENT_BITS)
        )
        level = F.col("level")
        neighbours = neighbours.withColumn(
            "level", F.explode(F.sequence(*bounds))
        ).withColumns(
            {
                "cell": F.col("cell") + level * _LEVELS**axis,
                "slack": slack - F.abs(level - origin),
            }
        )
    probe, tile = F.col("visitor"), F.col("tile")
    # Choose the probe side of each pair by hash to balance the probe load across tiles.
    probe_is_lower = F.xxhash64(F.least(probe, tile), F.greatest(probe, tile)) > 0
    return (
        neighbours.join(cells, "cell")
        .withColumn(
            "home_part", F.explode(F.sequence(F.lit(0), F.col("home_parts") - 1))
        )
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(_tile_id("home", F.col("home_part")), _tile_id("cell", F.col("part")))
        .toDF("visitor", "tile")
        .filter((probe == tile) | ((probe < tile) == probe_is_lower))
    )
