"""Skew-resistant running aggregates and global row numbering.

A window over `partitionBy(key)` sends a hot key to a single task. To avoid this, the ordered rows
are first split into blocks. One window runs within each block, a second runs over the per-block
aggregates, and the two results are merged.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rookwatch.plans.lineage import materialize

BLOCK_COLUMN = "block"


def with_range_blocks(df: DataFrame, *order: str | Column) -> DataFrame:
    """Range-partition into blocks of similar size, adding a `block` id non-decreasing in `order`.

    Range boundaries are sampled, so the result is materialized to ensure that all consumers and
    retries see the same blocks.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, F.spark_partition_id())
    )


def with_fixed_width_blocks(df: DataFrame, value: str, width: float) -> DataFrame:
    """Add a `block` id by binning `value` into intervals of `width`, without triggering a job.

    Suited to histograms of rounded values, where each interval has a fixed number of values.
    """
    return df.withColumn(BLOCK_COLUMN, F.zeroifnull(F.floor(F.col(value) / width)))


class Span(Enum):
    """The frame of a running aggregate within its key, relative to the current row."""

    THROUGH = "up to and including it"
    BEFORE = "before it"
    ONWARD = "from it on"
    WHOLE = "all of them"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be reapplied to its partial results, such as a sum or a maximum.

    `merge` combines two partial results, either of which may be null.
    """

    value: str | Column
    aggregate: Callable[[str | Column], Column]
    merge: Callable[[Column, Column], Column]
    span: Span = Span.THROUGH


def total(value: str | Column, span: Span = Span.THROUGH) -> RunningAggregate:
    """Define a running sum that ignores nulls and is null if the frame has no non-null values."""
    return RunningAggregate(value, F.sum, lambda a, b: F.coalesce(a + b, a, b), span)


def greatest(value: str | Column, span: Span = Span.THROUGH) -> RunningAggregate:
    """Define a running maximum."""
    return RunningAggregate(value, F.max, F.greatest, span)


def least(value: str | Column, span: Span = Span.THROUGH) -> RunningAggregate:
    """Define a running minimum."""
    return RunningAggregate(value, F.min, F.least, span)


def running(
    blocked_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add a column per running aggregate, partitioned by `keys` and sorted by ascending `order`.

    `blocked_df` comes from `with_range_blocks` or `with_fixed_width_blocks`. Keys must not be null.
    """
    block_keys = [*keys, BLOCK_COLUMN]
    partial_aggs = []
    cross_block_cols = []
    within_block_cols = {}
    for name, measure in measures.items():
        aggregate, span = measure.aggregate, measure.span
        partial_aggs.append(aggregate(measure.value).alias(name))
        if span is Span.WHOLE:
            cross_block_cols.append(
                aggregate(name).over(Window.partitionBy(*keys)).alias(name)
            )
            continue
        cross_block_window = _build_running_window(
            keys, [BLOCK_COLUMN], span, inclusive=False
        )
        within_block_window = _build_running_window(
            block_keys, order, span, inclusive=span is not Span.BEFORE
        )
        cross_block_cols.append(
            aggregate(name).over(cross_block_window).alias(f"{name}_carried")
        )
        within_block_cols[name] = aggregate(measure.value).over(within_block_window)

    cross_block_df = (
        blocked_df.groupBy(*block_keys)
        .agg(*partial_aggs)
        .select(*block_keys, *cross_block_cols)
    )
    merged_cols = {
        name: measures[name].merge(F.col(name), F.col(f"{name}_carried"))
        for name in within_block_cols
    }
    return (
        blocked_df.withColumns(within_block_cols)
        .join(cross_block_df, block_keys)
        .withColumns(merged_cols)
        .select(*blocked_df.columns, *measures)
    )


def with_global_row_number(
    df: DataFrame, *order: str | Column, name: str = "place"
) -> DataFrame:
    """Sort by `order` and add a 1-based global row number, shuffling the rows only once.

    Generated ids are consecutive within a partition, so each sorted block only needs an offset.
    Only block statistics are collected to the driver, one row per shuffle partition.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                BLOCK_COLUMN: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    block_stats = sorted(
        sorted_df.groupBy(BLOCK_COLUMN).agg(F.count("*"), F.max(name)).collect()
    )
    offsets, cumulative_count = {}, 0
    for block, row_count, max_id in block_stats:
        cumulative_count += row_count
        offsets[block] = cumulative_count - max_id
    offsets_sql = ", ".join(
        f"{offsets.get(block, 0)}L" for block in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        name, F.col(name) + F.expr(f"array({offsets_sql})[{BLOCK_COLUMN}]")
    ).drop(BLOCK_COLUMN)


def _build_running_window(
    keys: Sequence[str], order: Sequence[str], span: Span, inclusive: bool
) -> WindowSpec:
    # Spark recomputes a frame that ends at "unbounded following" for every row, so
    # forward-looking frames reverse the sort order instead.
    direction = F.desc if span is Span.ONWARD else F.asc
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
