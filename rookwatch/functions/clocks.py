"""Column expressions for the `[%clk H:MM:SS]` annotations in PGN movetext.

Spark evaluates an expression inside an array lambda once per element. Where a function requires a
precomputed column, pass an existing DataFrame column rather than an inline expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a clock reading in hours, minutes and seconds.
_CLOCK_PATTERN = r"%clk (\d++:\d++:\d++)"
_MAX_SECONDS = 2**63 - 1


def has_clock_readings(movetext: Column) -> Column:
    """Return whether the movetext contains a clock reading; never null."""
    return F.coalesce(movetext.rlike(_CLOCK_PATTERN), F.lit(False))


def readings(movetext: Column) -> Column:
    """Extract `H:M:S` readings in order, without fractional seconds; empty if there are none."""
    return F.regexp_extract_all(
        F.coalesce(movetext, F.lit("")), F.lit(_CLOCK_PATTERN), 1
    )


def seconds(clock_strings: Column) -> Column:
    """Convert clock readings to seconds, capped at the maximum bigint. Hours may exceed 23."""

    def to_seconds(text: Column) -> Column:
        hour = F.substring_index(text, ":", 1)
        minute = F.substring_index(F.substring_index(text, ":", 2), ":", -1)
        second = F.substring_index(text, ":", -1)
        total = hour.try_cast("bigint")
        for part in (minute, second):
            total = F.try_add(F.try_multiply(total, F.lit(60)), part.try_cast("bigint"))
        return F.coalesce(total, F.lit(_MAX_SECONDS))

    return F.transform(clock_strings, to_seconds)


def clocks_for_side(clocks: Column, side: int | Column) -> Column:
    """Select one side's readings: even indices for White (`side` 0), odd for Black (`side` 1)."""
    return F.filter(clocks, lambda _, index: index.bitwiseAND(1) == side)


def move_times(clocks: Column) -> Column:
    """Return the absolute differences between one side's consecutive clock readings.

    Requires a precomputed column. The result is not adjusted for the increment, so it equals
    thinking time only in games without one.
    """
    next_clocks = F.slice(clocks, 2, F.size(clocks))
    return F.transform(
        next_clocks, lambda clock, index: F.abs(clock - F.get(clocks, index))
    )


def thinking_time(
    clock_before: Column, clock_after: Column, increment: Column
) -> Column:
    """Return the time spent between two readings, adjusted for the increment; never negative."""
    clock_delta = clock_before - clock_after
    return F.greatest(
        F.coalesce(F.try_add(clock_delta, increment), clock_delta), F.lit(0)
    )


def thinking_times(clocks: Column, increment: Column) -> Column:
    """Return one side's thinking times from its second move on. Requires a precomputed column."""
    next_clocks = F.slice(clocks, 2, F.size(clocks))
    return F.transform(
        next_clocks,
        lambda clock, index: thinking_time(F.get(clocks, index), clock, increment),
    )


def game_duration(clocks: Column, increment: Column) -> Column:
    """Return game duration in seconds from both sides' readings. Requires a precomputed column."""
    next_clocks = F.slice(clocks, 3, F.size(clocks))
    times = F.transform(
        next_clocks,
        lambda clock, ply: thinking_time(F.get(clocks, ply), clock, increment),
    )
    return F.aggregate(times, F.lit(0.0), lambda acc, time: acc + time)


def mean(times: Column) -> Column:
    """Return the mean move time, or 0 for fewer than two values."""
    time_sum = F.aggregate(times, F.lit(0.0), lambda acc, time: acc + time)
    return F.when(F.size(times) > 1, time_sum / F.size(times)).otherwise(0.0)


def stddev(times: Column, mean_time: Column) -> Column:
    """Return the sample standard deviation, or 0 for fewer than two values.

    `mean_time` must be a precomputed column.
    """
    sum_of_squares = F.aggregate(
        times,
        F.lit(0.0),
        lambda acc, time: acc + (time - mean_time) * (time - mean_time),
    )
    return F.when(
        F.size(times) > 1, F.sqrt(sum_of_squares / (F.size(times) - 1))
    ).otherwise(0.0)
