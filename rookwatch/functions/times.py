"""Timestamp arithmetic in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rookwatch.functions.numbers import integer_divide

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def period_number(timestamp: str | Column, period_micros: int) -> Column:
    """Return the index, from the Unix epoch, of the fixed-length period containing `timestamp`."""
    epoch_micros = F.unix_micros(timestamp)
    return integer_divide(
        epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def utc_date(timestamp: str | Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))
