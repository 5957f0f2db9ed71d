"""Wall-clock arithmetic that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` all convert TIMESTAMP_NTZ to a zoned instant,
which shifts timestamps that fall in a DST gap. This module indexes timestamps by *slot* instead:
the number of whole buckets since a fixed epoch, a Monday midnight that precedes every valid date.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1, 1, 1)
QUARTER_HOUR = 15


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def wall_clock(moment: datetime) -> Column:
    """A TIMESTAMP_NTZ literal; ``F.lit`` would attach a time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'")


def floor_divide(dividend: Column | str, divisor: int) -> Column:
    """Divide a non-negative integer by ``divisor``, rounding down."""
    return F.call_function("div", as_column(dividend), F.lit(divisor))


def time_to_slot(time: Column | str, minutes: int = QUARTER_HOUR) -> Column:
    """Return the index of the bucket containing a timestamp (start inclusive, end exclusive)."""
    seconds = (as_column(time) - wall_clock(EPOCH)).cast("long")
    return floor_divide(seconds, 60 * minutes)


def first_slot_at_or_after(moment: datetime, minutes: int = QUARTER_HOUR) -> int:
    """Return the index of the first bucket that starts at or after ``moment``."""
    return -((EPOCH - moment) // timedelta(minutes=minutes))


def slot_to_time(slot: Column | str, minutes: int = QUARTER_HOUR) -> Column:
    """Return the start timestamp of a slot."""
    return wall_clock(EPOCH) + as_column(slot) * F.expr(f"INTERVAL {minutes} MINUTES")


def floor_time(time: Column | str, minutes: int = QUARTER_HOUR) -> Column:
    """Truncate a timestamp to the start of its bucket; much cheaper than converting via its slot.

    Uses a tumbling window, so only one is allowed per projection and rows with a null timestamp
    are dropped.
    """
    offset = (EPOCH - datetime(1970, 1, 1)) // timedelta(minutes=1) % minutes
    return F.window(time, f"{minutes} minutes", startTime=f"{offset} minutes")["start"]


def floor_hour(time: Column | str) -> Column:
    return floor_time(time, 60)


def week_number(time: Column | str) -> Column:
    """Return the index of a timestamp's Monday-to-Sunday week, counted from ``EPOCH``."""
    return time_to_slot(time, 7 * 24 * 60)


def month_start(time: Column | str) -> Column:
    """Return the first day of a timestamp's month; a cheaper grouping key than ``month_label``."""
    return F.trunc(as_column(time).cast("date"), "month")


def month_number(time: Column | str) -> Column:
    """Return a timestamp's month as an index that is continuous across years."""
    day = as_column(time).cast("date")
    return F.year(day) * 12 + F.month(day)


def month_label(time: Column | str) -> Column:
    """Format a timestamp's month as yyyy-MM."""
    return F.substring_index(month_start(time).cast("string"), "-", 2)
