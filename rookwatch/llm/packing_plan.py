"""Plan sequence packing from a length histogram, at a cost independent of the number of pieces."""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class Pattern(NamedTuple):
    """A packing pattern: the piece `lengths` in a sequence, and how many `sequences` use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack `histogram[length]` pieces of each length into sequences no longer than `capacity`.

    In descending order of length, the gap left by each piece is filled exactly where possible:
    first with single pieces, then pairs, then triples. The rest are packed by best-fit decreasing.

    If one piece nearly fills a gap, filling it with two or three others can leave that piece with
    no gap to fit in. Several near-fit tolerances are therefore tried, and the plan with the fewest
    sequences is returned.
    """
    tolerances = sorted({0, *(capacity // 4**power for power in range(5))})
    plans = (
        _plan_with_tolerance(histogram, capacity, tolerance) for tolerance in tolerances
    )
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


class _PieceInventory:
    """Remaining piece counts, with a hash index from each sum to the length pairs that add to it.

    Index entries are built lazily. The most balanced splits come first, which saves short pieces
    for gaps that nothing else can fill.
    """

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = {length: count for length, count in histogram.items() if count}
        self._pairs: dict[int, list[int]] = {}

    def combinations(self, size: int, total: int) -> Iterator[tuple[int, ...]]:
        """Yield the combinations of `size` available lengths that sum to `total`."""
        if size == 0 and total == 0:
            yield ()
        elif size == 1 and total in self.counts:
            yield (total,)
        elif size == 2:
            yield from (
                (total - shortest, shortest)
                for shortest in reversed(self._pair_index(total))
            )
        elif size == 3:
            for shortest in range(total // 3, 0, -1):
                for pair in (
                    self.combinations(2, total - shortest)
                    if shortest in self.counts
                    else ()
                ):
                    if pair[1] < shortest or shortest not in self.counts:
                        break
                    yield (*pair, shortest)

    def consume(self, lengths: tuple[int, ...], at_most: float = math.inf) -> int:
        """Remove up to `at_most` complete sets of `lengths`, and return the number removed."""
        if not all(length in self.counts for length in lengths):
            return 0
        required = Counter(lengths)
        n_sets = min(
            at_most,
            *(self.counts[length] // copies for length, copies in required.items()),
        )
        for length, copies in required.items():
            self.counts[length] -= n_sets * copies
            if not self.counts[length]:
                del self.counts[length]
        return n_sets

    def _pair_index(self, total: int) -> list[int]:
        """Return the shorter length of each pair summing to `total`, evicting exhausted pairs."""
        candidates = self._pairs.get(total, range(1, total // 2 + 1))
        counts = self.counts
        self._pairs[total] = [
            n for n in candidates if n in counts and total - n in counts
        ]
        return self._pairs[total]


def _plan_with_tolerance(
    histogram: Mapping[int, int], capacity: int, tolerance: int
) -> list[Pattern]:
    """Fill gaps exactly, deferring to best fit those that one piece fills to within `tolerance`."""
    inventory = _PieceInventory(histogram)
    patterns = []
    for size in range(4):
        for length in sorted(inventory.counts, reverse=True):
            gap = capacity - length
            if size > 1 and not inventory.counts.keys().isdisjoint(
                range(gap - tolerance, gap)
            ):
                continue
            for fill_lengths in inventory.combinations(size, gap):
                if length not in inventory.counts:
                    break
                if n_sequences := inventory.consume((length, *fill_lengths)):
                    patterns.append(Pattern((length, *fill_lengths), n_sequences))
    return patterns + _best_fit_decreasing(inventory, capacity)


def _best_fit_decreasing(inventory: _PieceInventory, capacity: int) -> list[Pattern]:
    """Pack the remaining pieces by best-fit decreasing, batching sequences that share a pattern."""
    patterns_by_gap: dict[int, list[Pattern]] = defaultdict(list)
    patterns_by_gap[capacity].append(Pattern((), sum(inventory.counts.values())))
    for length in sorted(inventory.counts, reverse=True):
        for gap in range(length, capacity + 1):
            while patterns_by_gap.get(gap) and length in inventory.counts:
                packed_lengths, n_sequences = patterns_by_gap[gap].pop()
                fill_lengths = (length,) * min(gap // length, inventory.counts[length])
                n_filled = inventory.consume(fill_lengths, at_most=n_sequences)
                patterns_by_gap[gap - sum(fill_lengths)].append(
                    Pattern(packed_lengths + fill_lengths, n_filled)
                )
                if n_filled < n_sequences:
                    patterns_by_gap[gap].append(
                        Pattern(packed_lengths, n_sequences - n_filled)
                    )
    return [
        pattern
        for gap in sorted(patterns_by_gap)
        for pattern in patterns_by_gap[gap]
        if pattern.lengths
    ]
