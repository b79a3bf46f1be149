"""Wall-clock timestamp arithmetic, independent of the session time zone and daylight saving time.

``timestamp_diff`` and ``date_trunc`` are avoided because they convert through the session time
zone, which shifts any timestamp that falls in the spring DST gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_sub,
    expr,
    rint,
    to_date,
    try_divide,
    weekday,
)

MICROS_PER_MINUTE = 60_000_000
HOURS_PER_BUCKET = 4


def duration_min(start: str = "dispatch_time", end: str = "delivered_time") -> Column:
    """Return signed fractional minutes from ``start`` to ``end``, with microsecond precision."""
    micros = call_function("div", col(end) - col(start), expr("INTERVAL 1 MICROSECOND"))
    return micros / MICROS_PER_MINUTE


def mean_minutes(minutes: Column) -> Column:
    """Aggregate: return the mean duration in minutes, summing as integer microseconds.

    Integer sums do not depend on row order, so equal means compare equal and rounding ties are
    detected exactly.
    """
    micros = rint(minutes * MICROS_PER_MINUTE).cast("long").cast("decimal(28, 0)")
    return try_divide(F.sum(micros).cast("double"), count(minutes)) / MICROS_PER_MINUTE


def add_minutes(time: Column, minutes: Column | float) -> Column:
    """Add a possibly fractional number of minutes to ``time``."""
    return time + expr("INTERVAL 1 MINUTE") * minutes


def at_hour(time: Column, hour: Column | int) -> Column:
    """Return the given hour on the date of ``time``; hours from 24 roll over to the next day."""
    return to_date(time).cast("timestamp_ntz") + expr("INTERVAL 1 HOUR") * hour


def hour_start(time: Column) -> Column:
    """Truncate ``time`` to the hour."""
    return at_hour(time, F.hour(time))


def hour_bucket(time: Column, hours: int = HOURS_PER_BUCKET) -> Column:
    """Return the zero-based time-of-day bucket of ``time``."""
    return (F.hour(time) / hours).cast("int")


def week_start(time: Column) -> Column:
    """Return the Monday on or before the date of ``time``."""
    return date_sub(to_date(time), weekday(time))
