"""Arithmetic on ``timestamp_ntz`` columns. Every day has 86,400 seconds, regardless of the session time zone.

``timestampdiff``, ``unix_micros`` and ``date_format`` use the session time zone and shift timestamps that fall into a
daylight-saving gap, so they are avoided here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "1970-01-01"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(text).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr(_MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since 1970-01-01 00:00."""
    return micros_between(timestamp_literal(_EPOCH), timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return timestamp_literal(_EPOCH) + micros * F.expr(_MICROSECOND)


def period_index(micros: Column, period_micros: int) -> Column:
    """Return the index of the period containing ``micros``, using floor division to handle times before 1970."""
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.unix_date(timestamp.cast("date"))


def week_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(timestamp.cast("date"), "week")


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)


def daily_rate(count: Column, start: Column, end: Column) -> Column:
    """Divide ``count`` by the fractional days from ``start`` to ``end`` (at least 1); null if either bound is null."""
    days = micros_between(start, end) / DAY
    return F.when(days.isNotNull(), count / F.greatest(days, F.lit(1.0)))
