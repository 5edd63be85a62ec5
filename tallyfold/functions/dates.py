"""Date and timestamp arithmetic.

Reports count the day, hour or month boundaries crossed between two timestamps, so 23:50 to 00:10
is one day. Only :func:`elapsed_days` measures elapsed time.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    datediff,
    hour,
    lit,
    make_interval,
    month,
    timestamp_diff,
    to_date,
    trunc,
    year,
)

from tallyfold.functions.columns import ColumnOrName

# Default reference time that reports treat as "now".
DEFAULT_AS_OF = datetime(2024, 5, 31, tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating naive datetimes as UTC."""
    return lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def lookback_start(
    as_of: datetime, *, months: int = 0, weeks: int = 0, days: int = 0
) -> Column:
    """Return the start of a lookback window as a constant, which allows predicate pushdown."""
    interval = make_interval(months=lit(months), weeks=lit(weeks), days=lit(days))
    return timestamp_literal(as_of) - interval


def week_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the date of that week's Monday."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first date of its month."""
    return trunc(to_date(timestamp), "month")


def format_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return date_format(timestamp, "yyyy-MM")


def calendar_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the day boundaries from ``start`` to ``end``; negative if ``end`` is earlier."""
    return datediff(end, start)


def clock_hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the hour boundaries from ``start`` to ``end``."""
    return (
        calendar_days_between(start, end).cast("bigint") * 24 + hour(end) - hour(start)
    )


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the month boundaries from ``start`` to ``end``."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the complete 24-hour periods from ``start`` to ``end``."""
    return timestamp_diff("DAY", start, end).cast("int")
